"""Running aggregates along a sort order without a single-task global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatlas.session import checkpoint_root


def exclusive_prefix_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prefix_max",
                         partitions: int | None = None) -> DataFrame:
    """For each distinct ``order_col`` value, the max of ``value_col`` over strictly smaller ones.

    Rows are first reduced to one per order value (partial aggregation, so a
    value held by many rows is cheap), then range-partitioned on the order.
    Each partition computes its own running max with a window, and the max of
    all earlier partitions is added from a table with one row per partition.
    Returns (``order_col``, ``out_col``); ``out_col`` is null before any value.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_key = df.groupBy(order_col).agg(F.max(value_col).alias("_v"))
    checkpoint_root(spark)
    # Frozen so that both uses below see the same partitions, also after an executor is lost.
    ranged = (per_key.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    within = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_v").over(within))
    part_max = ranged.groupBy("_part").agg(F.max("_v").alias("_pmax"))
    # One row per partition: bounded by the partition count.
    before = part_max.select("_part", F.max("_pmax").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    return (local.join(F.broadcast(before), "_part", "left")
            .select(order_col, F.greatest("_local", "_before").alias(out_col)))
