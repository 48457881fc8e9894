"""Mix sources to target weights, preferring good documents where a source is used in part."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regatlas.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    runs = F.split(F.coalesce(text.cast("string"), F.lit("")), r"[ \t\n\x0B\f\r]+")
    return F.size(F.filter(runs, lambda w: w != "")).cast("long")


def text_quality(text: Column) -> Column:
    """A sampling weight from 0.1 to 1 that falls with the share of characters other than letters and spaces."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    odd = F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>!=_~^{}[]0123456789", ""))
    return 0.1 + 0.9 * F.exp(-20 * odd / F.greatest(F.char_length(text), F.lit(1)))


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float = MAX_REPEATS) -> list[float]:
    """Split the total size by weight; what exceeds ``most`` times a source's size goes to the others by weight."""
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    open_ = list(range(len(sizes)))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if level * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else level * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def _running_total(rows: DataFrame) -> DataFrame:
    """Add ``before``: the sizes of all earlier rows of the source in key order.

    Rows are sorted over all partitions, so a large source is spread over many
    tasks; each adds up its own rows, and one row per partition and source
    carries the sums of the partitions before.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(rows.repartitionByRange(parts, "source", "key", "doc_id")
                        .withColumn("part", F.spark_partition_id()), "mix-order")
    own = Window.partitionBy("part", "source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = materialize(dealt.groupBy("source", "part").agg(F.sum("size").alias("total"))
                       .select(F.col("source").alias("s"), F.col("part").alias("p"),
                               F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")), "mix-offsets")
    return (dealt.withColumn("before", F.coalesce(F.sum("size").over(own), F.lit(0)))
            .join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
            .withColumn("before", F.col("before") + F.col("offset")).drop("s", "p", "part", "offset"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, quality: Column | None = None,
                seed: int = 17) -> DataFrame:
    """How many words a mix of the sources takes from every document.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Sources in code-point
    order, null last, get the ``weights`` in turn and share the size of the
    whole corpus; no source is used more than three times.  A source is first
    used in full as often as its target allows.  The rest is drawn without
    replacement (Efraimidis and Spirakis): each document has an exponential key
    divided by its ``quality`` weight, the source is sorted by key, and
    documents are taken while the running total stays within the budget.  One
    more document, the closest in size, fills the gap if that brings the source
    nearer to its target.  Keys depend on the id and ``seed``
    alone, so reruns agree.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``repeats``.  Null texts
    have size 0 and are taken 0 words.  Repeated rows are drawn one by one.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) * 2.0 ** -53
    sized = materialize(docs.select(
        F.col("doc_id"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"),
        (-F.log(uniform) / (text_quality(F.col("text")) if quality is None else quality)).alias("key")), "mix-sizes")
    # One row per source: what the mix is about, so small by nature.
    sources = sized.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    targets = share_out([r["n"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))])
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], r["n"], t) for r, t in zip(sources, targets)], "s string, source_size long, target double")
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    ordered = materialize(_running_total(sized).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("s")))
                          .withColumn("epochs", F.when(F.col("size") > 0, epochs).otherwise(0))
                          .withColumn("budget", F.col("target") - epochs * F.col("source_size")), "mix-order")
    fits = F.col("before") + F.col("size") <= F.col("budget")
    # One row per source: what is still missing, and the document left over that comes closest to it.
    gaps = ordered.groupBy("s").agg((F.first("budget") - F.coalesce(F.max(F.when(fits, F.col("before") + F.col("size"))),
                                                                    F.lit(0))).alias("gap"))
    last = (ordered.where(~fits & (F.col("size") > 0)).join(gaps.withColumnRenamed("s", "of"), F.col("s").eqNullSafe(F.col("of")))
            .where(F.col("size") < 2 * F.col("gap")).groupBy("of")
            .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "before")).alias("best"))
            .select("of", F.col("best.before").alias("last_before")))
    drawn = (fits | F.coalesce(F.col("before") == F.col("last_before"), F.lit(False))).cast("long")
    ordered = ordered.join(F.broadcast(last), F.col("s").eqNullSafe(F.col("of")), "left")
    return (ordered.withColumn("repeats", F.when(F.col("size") > 0, F.col("epochs") + drawn).otherwise(F.lit(0)).cast("long"))
            .select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "repeats"))
