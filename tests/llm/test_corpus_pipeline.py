"""The stages of the corpus pipeline, each on what its predecessor kept."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_follow_each_other(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_small)
        assert after.columns == docs.columns, name
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after.cache()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.where("piece = 0").count() == counts[-1]


def test_rows_loaded_twice_leave_one_document(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    twice = docs.unionByName(docs)
    for _, stage in corpus_pipeline.STAGES[:2]:
        twice = stage(spark, twice, sf_small).cache()
    n = twice.count()
    assert 0 < n == twice.select("doc_id").distinct().count() == twice.select("text").distinct().count()


def test_rows_without_an_id_are_judged_by_their_text(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    unnamed = docs.selectExpr(*("cast(null as long) doc_id" if c == "doc_id" else c for c in docs.columns))
    kept = corpus_pipeline.keep_good(spark, unnamed, sf_small).cache()
    assert 0 < kept.count() == kept.where("doc_id is not null").select("doc_id").distinct().count()


def test_a_column_named_like_the_row_key_survives(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("*", "concat('k', doc_id) row_key", "1 row_key_")
    kept = corpus_pipeline.keep_good(spark, docs, sf_small)
    assert kept.columns == docs.columns
    assert kept.where("row_key = concat('k', doc_id) and row_key_ = 1").count() == kept.count() > 0


def test_no_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small)
        assert docs.count() == 0
