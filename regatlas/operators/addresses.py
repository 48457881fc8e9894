"""The manufacturing-address dimension: distinct pairs, stable ids and the geocoding backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatlas.functions.text import address_key
from regatlas.session import checkpoint_root

PAIR = ["diachisanxuat", "nuocsanxuat"]
BATCH_SIZE = 50


def distinct_addresses(reg: DataFrame) -> DataFrame:
    """Distinct exact (address, country) pairs of the registrations, both non-null.

    ``reg`` uses working names.  No normalisation: case and space variants stay
    apart and empty strings are values.
    """
    return (reg.where(F.col("site_address").isNotNull() & F.col("site_country").isNotNull())
            .select(F.col("site_address").alias("diachisanxuat"),
                    F.col("site_country").alias("nuocsanxuat"))
            .distinct())


def unseen_pairs(pairs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Pairs not yet in the dimension (an anti-join on the exact pair)."""
    return pairs.join(dimension.select(*PAIR), PAIR, "left_anti")


def max_id(dimension: DataFrame, column: str = "id") -> int:
    """Largest id of the dimension, 0 when it is empty (a single scalar)."""
    value = dimension.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_address_ids(new_pairs: DataFrame, start_after: int, partitions: int | None = None) -> DataFrame:
    """Give each pair the id ``start_after + its rank`` in (address, country) order.

    Ranks are computed without a global window: the pairs are range-partitioned
    and checkpointed (so a lost executor cannot reshuffle them into different
    partitions), numbered inside each partition, and shifted by the running
    count of the partitions before it.  Ids are dense, distinct, above every
    existing id and independent of the partition count.
    """
    spark = new_pairs.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (new_pairs.repartitionByRange(n, *PAIR)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition, so this small window and broadcast are bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*PAIR))
    numbered = ranged.withColumn("_rn", local).join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.lit(start_after) + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn")).cast("bigint").alias("id"),
        *PAIR)


def new_address_rows(reg: DataFrame, dimension: DataFrame) -> DataFrame:
    """Rows to append to the dimension: unseen pairs of ``reg`` with fresh ids."""
    return assign_address_ids(unseen_pairs(distinct_addresses(reg), dimension), max_id(dimension))


def extend_dimension(reg: DataFrame, dimension: DataFrame) -> DataFrame:
    """The dimension after adding every unseen pair; existing rows are unchanged."""
    return dimension.select("id", *PAIR).unionByName(new_address_rows(reg, dimension))


def pending_addresses(addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Dimension rows with no stored geocode row, whatever that row holds."""
    return (addresses.join(geocodes.select(F.col("address_id").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("address_id"), *PAIR))


def next_geocode_batch(pending: DataFrame, size: int = BATCH_SIZE, after_id: int = 0) -> DataFrame:
    """The ``size`` pending addresses with the lowest ids above ``after_id``, in id order."""
    return pending.where(F.col("address_id") > after_id).orderBy("address_id").limit(size)


def addresses_without_registrations(addresses: DataFrame, reg: DataFrame) -> DataFrame:
    """Dimension rows whose exact pair no registration names."""
    named = distinct_addresses(reg)
    return addresses.join(named, PAIR, "left_anti").select("id", *PAIR)


def orphan_geocodes(geocodes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Stored geocode rows whose id is not in the dimension, copied unchanged."""
    return geocodes.join(addresses.select(F.col("id").alias("address_id")), "address_id", "left_anti")


def address_key_conflicts(addresses: DataFrame) -> DataFrame:
    """Address keys (lower-cased, spaces trimmed) shared by two or more dimension rows."""
    return (addresses.groupBy(address_key(F.col("diachisanxuat")).alias("address_key"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("pairs"),
                 F.countDistinct("diachisanxuat").cast("bigint").alias("spellings"),
                 F.countDistinct("nuocsanxuat").cast("bigint").alias("countries"),
                 F.min("id").cast("bigint").alias("lowest_id"))
            .where(F.col("pairs") >= 2))
