"""Deal documents into ranges of ascending id, so that tasks can work on neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "part int, guest boolean, doc_id long, text string"


def _deal(batches: Iterator[pa.RecordBatch], firsts: list[int]) -> Iterator[pa.RecordBatch]:
    edges = np.array(firsts, np.int64)
    for batch in batches:
        ids = batch.column("doc_id")
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        value = ids.fill_null(0).to_numpy()
        part = np.searchsorted(edges, value, side="right") - 1
        part = np.where(known, np.maximum(part, 0), len(edges) - 1).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(np.zeros(len(part), bool)), ids, batch.column("text")],
            ["part", "guest", "doc_id", "text"])
        lead = np.flatnonzero(known & np.isin(value, edges))
        if len(lead):
            before = ((part[lead] - 1) % len(edges)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(before), pa.array(np.ones(len(lead), bool)), ids.take(pa.array(lead)),
                 batch.column("text").take(pa.array(lead))], ["part", "guest", "doc_id", "text"])


def in_order(docs: DataFrame) -> DataFrame:
    """``part``, ``guest``, ``doc_id`` and ``text`` of all documents, one part per partition, sorted within it.

    Parts follow each other by id and rows without an id come last.  Every part
    ends with a guest row: the first document of the next part, and for the last
    part the first of all.  Rows that share an id are sorted by text.  The
    ranges start at approximate quantiles of the ids, so one pass over that
    column deals the texts out evenly.
    """
    spark = docs.sparkSession
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", [i / parts for i in range(1, parts)] or [0.5], 4 * parts)).first()
    lowest, quantiles = found[0], found[1] or []
    firsts = sorted({0 if lowest is None else lowest, *quantiles})
    return (rows.mapInArrow(partial(_deal, firsts=firsts), _SCHEMA).repartitionById(len(firsts), "part")
            .sortWithinPartitions("part", "guest", F.col("doc_id").asc_nulls_last(), "text"))
