"""Approximate aggregates and stratified sampling for large registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatlas.functions.labels import registrant_origin
from regatlas.operators.profiles import ingredient_list

QUANTILE_ACCURACY = 10_000


def approx_distinct_manufacturers_per_year(reg: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct exact manufacturer names per issue year."""
    return (reg.where(F.col("issued_at").isNotNull() & F.col("manufacturer").isNotNull())
            .groupBy(F.year("issued_at").cast("int").alias("year"))
            .agg(F.approx_count_distinct("manufacturer", rsd).cast("double").alias("manufacturers")))


def validity_days(issued, expires):
    """Validity length in fractional days (12 hours = 0.5)."""
    return F.expr(f"timestampdiff(MICROSECOND, {issued}, {expires})") / F.lit(86_400_000_000.0)


def approx_validity_quantiles(reg: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of validity days per category code.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    groups are never sorted or gathered.
    """
    rows = (reg.where(F.col("category_code").isNotNull() & F.col("issued_at").isNotNull()
                      & F.col("expires_at").isNotNull() & (F.col("expires_at") >= F.col("issued_at")))
            .select("category_code", validity_days("issued_at", "expires_at").alias("days")))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("category_code").agg(q.alias("q"))
            .select("category_code", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_ingredients(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ingredients named by at least ``min_share`` of the records that list ingredients.

    Each record's text is split and its ingredients are counted, with partial
    counts before the shuffle, so no long text is moved.  The counts are exact,
    which more than meets any error bound.
    """
    named = raw.where(F.col("hoatchat").isNotNull())
    total = named.count()
    counts = (named.select(F.explode(ingredient_list(F.col("hoatchat"))).alias("ingredient"))
              .groupBy("ingredient").agg(F.count(F.lit(1)).alias("n")))
    return (counts.where(F.col("n") >= F.lit(total * min_share))
            .select("ingredient", F.col("n").cast("double").alias("registrations")))


def stratified_sample(df: DataFrame, strata: list[str], fraction: float = 0.01, seed: int = 17,
                      spread: float = 6.0) -> DataFrame:
    """Exactly ceil(m * fraction) rows of every stratum of m rows, each row equally likely.

    Every row draws a uniform number.  Rows below a per-stratum lower bound are
    surely in the sample, rows above an upper bound surely out; only the thin
    band between the bounds (a few standard deviations of the binomial count)
    is ranked, so no stratum is ever sorted or gathered in one task.  The bounds,
    one small row per stratum, go to every task and the rows stay where they are
    read.  Should a
    band miss the needed rank (odds below one in a billion), that stratum's
    band widens to everything and the draw stays exact.
    """
    if not strata:
        raise ValueError("at least one stratum column is needed")
    drawn = df.withColumn("_u", F.rand(seed))
    sizes = drawn.groupBy(*strata).agg(F.count(F.lit(1)).alias("_m"))
    k = F.ceil(F.col("_m") * F.lit(fraction))
    slack = F.lit(spread) * F.sqrt(k) + F.lit(10.0)
    bounds = sizes.select(*strata, k.alias("_k"),
                          F.greatest(F.lit(0.0), (k - slack) / F.col("_m")).alias("_lo"),
                          F.least(F.lit(1.0), (k + slack) / F.col("_m")).alias("_hi")).cache()
    joined = drawn.join(F.broadcast(bounds), strata, "inner")
    tally = (joined.groupBy(*strata)
             .agg(F.count(F.when(F.col("_u") < F.col("_lo"), 1)).alias("_below"),
                  F.count(F.when((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")), 1)).alias("_band")))
    checked = bounds.join(tally, strata, "left").fillna(0, ["_below", "_band"])
    good = (F.col("_below") <= F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_band"))
    plan = checked.select(*strata, "_k",
                          F.when(good, F.col("_lo")).otherwise(F.lit(0.0)).alias("_lo"),
                          F.when(good, F.col("_hi")).otherwise(F.lit(1.01)).alias("_hi"),
                          F.when(good, F.col("_below")).otherwise(F.lit(0)).alias("_below")).cache()
    rows = drawn.join(F.broadcast(plan), strata, "inner")
    sure = rows.where(F.col("_u") < F.col("_lo"))
    band = rows.where((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    ranked = band.withColumn("_r", F.row_number().over(Window.partitionBy(*strata).orderBy("_u")))
    picked = ranked.where(F.col("_r") <= F.col("_k") - F.col("_below")).drop("_r")
    return sure.unionByName(picked).drop("_u", "_k", "_lo", "_hi", "_below")


def sampled_registration_audit(reg: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A stratified one-percent sample per (registrant origin, category code) for manual audit."""
    base = (reg.where(F.col("category_code").isNotNull())
            .select(registrant_origin(F.col("registrant_country")).alias("registrant_origin"),
                    "category_code", F.col("registration_no").alias("sodangky"),
                    F.col("manufacturer").alias("tencongtysanxuat"),
                    F.col("issued_at").alias("ngaycapsodangky"), F.col("expires_at").alias("ngayhethansodangky"),
                    "loaded_at"))
    return stratified_sample(base, ["registrant_origin", "category_code"], fraction, seed)

