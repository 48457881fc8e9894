"""From raw documents to packed training sequences: filter, deduplicate, mix, pack.

``STAGES`` are applied in order; each stage's result is written as Parquet and
read again as the next one's documents, so a lost executor costs one stage's
work at most.  All stages but the last return the columns of ``documents``.
Stages find documents by id, so the first one gives every row an id of its own:
rows without an id, and all but one of the rows that share an id, get new ones
above the largest given id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatlas.llm.encode import tokenizer_file
from regatlas.llm.jaccard_join import similar_groups
from regatlas.llm.packing import pack_documents
from regatlas.llm.quality_rules import judge_quality
from regatlas.llm.source_mix import mix_sources
from regatlas.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality rules reject, and give the others ids of their own."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    rows = materialize(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    ids = rows.select(F.col(key).alias("row"), "doc_id")
    judged_once = ids.where("doc_id is not null").groupBy("doc_id").agg(F.min("row").alias("row"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").join(judged_once, "doc_id").select(F.col("row").alias("doc_id"), "quality")
    verdicts = judge_quality(rows.withColumn("doc_id", F.col(key)), labels)
    kept = materialize(verdicts.where("kept").select(F.col("doc_id").alias("row")).join(ids, "row"), "kept-rows")
    owners = kept.where("doc_id is not null").groupBy("doc_id").agg(F.min("row").alias("row"))
    largest = ids.agg(F.greatest(F.max("doc_id"), F.lit(0))).first()[0]
    named = kept.select("row").join(owners, "row", "left").select(
        F.col("row").alias(key), F.coalesce("doc_id", F.col("row") + F.lit(largest + 1)).alias("doc_id"))
    return rows.drop("doc_id").join(named, key).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by five-word shingles at 0.8 similarity."""
    groups = similar_groups(docs, words=5, percent=80)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents that the source mix takes, as often as it does."""
    repeats = mix_sources(docs).where("repeats > 0").groupBy("doc_id").agg(F.max("repeats").alias("n"))
    copies = repeats.select("doc_id", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select("doc_id")
    return docs.join(copies, "doc_id").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
