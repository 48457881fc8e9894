"""The operators applied to a folder of Parquet tables: each takes (spark, data_dir) and returns a DataFrame.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regatlas.llm import (centroid_clusters, jaccard_join, licenses, masked_lm, packing, quality_rules, source_divergence,
                          source_mix, term_fingerprints, token_counts, token_files, url_filter)
from regatlas.llm.encode import tokenizer_file
from regatlas.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and containment."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids as wavelet-matrix files, read them back and digest each document's ids."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more over four-word shingles."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents"), words=4, percent=85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with cutoffs certified per language on the labelled ones."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return source_mix.mix_sources(_table(spark, data_dir, "documents"))


def fingerprint_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they compare with those of edited and of other texts."""
    return term_fingerprints.edit_robustness(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    return masked_lm.score_texts(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which documents have over 4096."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def source_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language diverge in their words, and by which words each stands out."""
    return source_divergence.audit_sources(_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the 64-dimensional embeddings, after five rounds."""
    vectors = centroid_clusters.whole_vectors(_table(spark, data_dir, "embeddings"), dimensions=64, scale=256)
    return centroid_clusters.cluster_vectors(vectors, centroid_clusters.starting_centroids(vectors, 40, seed=2), rounds=5)
