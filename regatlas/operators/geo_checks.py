"""Checks and aggregates over stored geocodes: coverage, conflicts, outliers, density."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.functions.geo import EARTH_RADIUS_KM, haversine_km
from regatlas.functions.numbers import usable
from regatlas.functions.text import address_key, address_parts, address_suffixes, strip_white_space
from regatlas.operators.locations import dedupe_geocodes, usable_geocodes
from regatlas.session import materialize

OUTLIER_KM = 1500.0


def _keyed_registrations(reg: DataFrame) -> DataFrame:
    return reg.where(F.col("site_address").isNotNull()).withColumn(
        "address_key", address_key(F.col("site_address")))


def geocode_coverage_by_country(reg: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per exact manufacturing country: registrations with an address and how many the map places.

    Registrations are first counted per (country, key), so the join sees one
    row per distinct address rather than one per record.
    """
    keys = usable_geocodes(geocodes).select(address_key(F.col("diachisanxuat")).alias("address_key")).distinct()
    per_key = (_keyed_registrations(reg).groupBy("site_country", "address_key")
               .agg(F.count(F.lit(1)).alias("n")))
    flagged = per_key.join(keys.withColumn("_hit", F.lit(True)), "address_key", "left")
    return (flagged.groupBy("site_country")
            .agg(F.sum("n").cast("bigint").alias("registrations"),
                 F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0)).cast("bigint").alias("located"))
            .withColumn("share", (F.col("located") / F.col("registrations")).cast("double")))


def sites_per_country(geocodes: DataFrame) -> DataFrame:
    """Geocoded sites and distinct map points per exact manufacturing country."""
    return (geocodes.where(usable(F.col("latitude"), F.col("longitude")))
            .groupBy(F.col("nuocsanxuat").alias("site_country"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("sites"),
                 F.countDistinct("latitude", "longitude").cast("bigint").alias("points")))


def production_grid_density(reg: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Registrations and distinct manufacturers per one-degree cell of production location."""
    points = dedupe_geocodes(geocodes).select("address_key", "latitude", "longitude")
    per_key = (_keyed_registrations(reg).groupBy("address_key", "manufacturer")
               .agg(F.count(F.lit(1)).alias("n")))
    located = per_key.join(points, "address_key")
    cells = located.select(F.floor("latitude").cast("int").alias("cell_lat"),
                           F.floor("longitude").cast("int").alias("cell_lon"), "manufacturer", "n")
    return (cells.groupBy("cell_lat", "cell_lon")
            .agg(F.sum("n").cast("bigint").alias("registrations"),
                 F.countDistinct("manufacturer").cast("bigint").alias("manufacturers")))


def registrations_per_place_suffix(reg: DataFrame) -> DataFrame:
    """Registrations under every place level (address suffix) of their manufacturing address.

    Records are counted per exact address first; suffixes are exploded once
    per distinct address and weighted by that count.
    """
    per_address = (reg.where(F.col("site_address").isNotNull())
                   .groupBy("site_address").agg(F.count(F.lit(1)).alias("n")))
    places = per_address.select(F.explode(address_suffixes(address_parts(F.col("site_address")))).alias("place"),
                                "n")
    return places.groupBy("place").agg(F.sum("n").cast("bigint").alias("registrations"))


# Most distinct points of one address key handled as a single array in one task.
MAX_POINTS_PER_BLOCK = 2048


def _farthest(left, right):
    """Largest haversine distance between two arrays of (latitude, longitude) structs."""
    return F.array_max(F.transform(left, lambda p: F.array_max(F.transform(
        right, lambda q: haversine_km(p["latitude"], p["longitude"], q["latitude"], q["longitude"])))))


def geocode_conflicts(geocodes: DataFrame, block: int = MAX_POINTS_PER_BLOCK) -> DataFrame:
    """Address keys whose usable stored geocodes hold two or more distinct points.

    Points are deduplicated per key first, so a key carries only its distinct
    coordinates.  The largest great-circle distance is taken over blocks of at
    most about ``block`` points: a key's points are hashed into
    ceil(points / block) blocks, and every pair of its blocks is compared in
    its own partition with array functions in the JVM.  No task holds more
    than two blocks of one key, however many points that key has.
    """
    rows = (usable_geocodes(geocodes)
            .select(address_key(F.col("diachisanxuat")).alias("address_key"), "latitude", "longitude")
            .where(F.col("address_key").isNotNull()))
    per_point = rows.groupBy("address_key", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    per_key = (per_point.groupBy("address_key")
               .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("points"))
               .where(F.col("points") >= 2))
    blocks = F.ceil(F.col("points") / F.lit(block))
    keyed = per_point.join(per_key.select("address_key", blocks.alias("_blocks")), "address_key")
    grouped = (keyed.withColumn("_block", F.pmod(F.xxhash64("latitude", "longitude"), F.col("_blocks")))
               .groupBy("address_key", "_block", "_blocks")
               .agg(F.collect_list(F.struct("latitude", "longitude")).alias("pts")))
    # Each block is sent to every pair it belongs to, keyed by (key, first block, second block),
    # so each pair of blocks meets in its own partition.
    left = grouped.select("address_key", F.col("_block").alias("_b1"), F.col("pts").alias("_p1"),
                          F.explode(F.sequence(F.col("_block"), F.col("_blocks") - 1)).alias("_b2"))
    right = grouped.select("address_key", F.col("_block").alias("_b2"), F.col("pts").alias("_p2"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_block"))).alias("_b1"))
    farthest = (left.join(right, ["address_key", "_b1", "_b2"])
                .groupBy("address_key").agg(F.max(_farthest(F.col("_p1"), F.col("_p2"))).alias("max_km")))
    return per_key.join(farthest, "address_key").select("address_key", "rows", "points", "max_km")


def geocode_distance_outliers(geocodes: DataFrame, localities: DataFrame,
                              threshold_km: float = OUTLIER_KM) -> DataFrame:
    """Stored geocodes farther than ``threshold_km`` from their country's reference point."""
    countries = (localities.where(F.col("level") == "country")
                 .select(F.col("place").alias("country_place"), F.col("latitude").alias("_clat"),
                         F.col("longitude").alias("_clon")))
    rows = (geocodes.where(usable(F.col("latitude"), F.col("longitude")) & F.col("nuocsanxuat").isNotNull())
            .select("address_id", "latitude", "longitude",
                    strip_white_space(F.substring_index("nuocsanxuat", "/", 1)).alias("country_place")))
    return (rows.join(countries, "country_place")
            .select("address_id", "country_place",
                    haversine_km(F.col("latitude"), F.col("longitude"), F.col("_clat"), F.col("_clon"))
                    .alias("distance_km"))
            .where(F.col("distance_km") > threshold_km))


def stale_geocodes(geocodes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Stored geocodes whose coordinates differ from what the place lists give today."""
    current = resolved.where(F.col("latitude").isNotNull()).select(
        "address_id", F.col("latitude").alias("current_latitude"), F.col("longitude").alias("current_longitude"))
    stored = geocodes.select("address_id", F.col("latitude").alias("stored_latitude"),
                             F.col("longitude").alias("stored_longitude"))

    def differs(s, c):
        return s.isNull() | F.isnan(s) | (s != c)

    return (stored.join(current, "address_id")
            .where(differs(F.col("stored_latitude"), F.col("current_latitude"))
                   | differs(F.col("stored_longitude"), F.col("current_longitude")))
            .select("address_id", "stored_latitude", "stored_longitude", "current_latitude", "current_longitude"))


_FAR = 1.0e9


# Cell sizes in degrees of the successive searches; the last one covers the globe.
GRID_CELLS = (1, 5, 20, 90, 360)


def nearest_locality(geocodes: DataFrame, localities: DataFrame, cells: tuple[int, ...] = GRID_CELLS,
                     radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """For each usable stored geocode, the nearest locality (ties to the smallest place).

    Each round lays a coarser grid over the globe and joins every geocode that is
    still open with the localities of its own cell and the eight around it.  A
    geocode is settled once its best distance is below a lower bound on the
    distance to anything outside those cells: to the latitudes north and south
    of them, and to the meridians east and west.  Most settle in the first
    round, so few are compared with many localities.  Each round is written to
    the checkpoint folder.
    """
    spark = geocodes.sparkSession
    open_points = materialize(geocodes.where(usable(F.col("latitude"), F.col("longitude")))
                              .select("address_id", "latitude", "longitude"), "nearest-open")
    best = spark.createDataFrame([], "address_id bigint, best struct<d:double,place:string,level:string>")
    around = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    for cell in cells:
        columns = 360 // cell
        row, column = F.floor(F.col("latitude") / cell).cast("int"), F.floor(F.col("longitude") / cell).cast("int")
        placed = open_points.withColumn("_pi", row).withColumn("_pj", column)
        places = localities.select("place", "level", F.col("latitude").alias("_llat"), F.col("longitude").alias("_llon"),
                                   row.alias("_ci"), F.pmod(column, F.lit(columns)).alias("_cj"))
        searched = (placed.select("address_id", "latitude", "longitude", "_pi", "_pj", F.explode(around).alias("_o"))
                    .select("address_id", "latitude", "longitude", (F.col("_pi") + F.col("_o.di")).alias("_ci"),
                            F.pmod(F.col("_pj") + F.col("_o.dj"), F.lit(columns)).alias("_cj")).distinct())
        hits = (searched.join(places, ["_ci", "_cj"])
                .select("address_id", F.struct(
                    haversine_km(F.col("latitude"), F.col("longitude"), F.col("_llat"), F.col("_llon"), radius)
                    .alias("d"), "place", "level").alias("best")))
        best = materialize(best.unionByName(hits).groupBy("address_id").agg(F.min("best").alias("best")), "nearest-best")
        south = F.when((F.col("_pi") - 1) * cell <= -90, F.lit(_FAR)).otherwise(
            F.lit(radius) * F.radians(F.col("latitude") - (F.col("_pi") - 1) * cell))
        north = F.when((F.col("_pi") + 2) * cell > 90, F.lit(_FAR)).otherwise(
            F.lit(radius) * F.radians((F.col("_pi") + 2) * cell - F.col("latitude")))
        gap = F.radians(F.least(F.col("longitude") - (F.col("_pj") - 1) * cell, (F.col("_pj") + 2) * cell - F.col("longitude")))
        to_pole = F.lit(math.pi / 2) - F.abs(F.radians("latitude"))
        side = F.lit(_FAR) if 3 * cell >= 360 else F.lit(radius) * F.when(
            gap < math.pi / 2, F.asin(F.sin(gap) * F.cos(F.radians("latitude")))).otherwise(to_pole)
        settled = (best.join(placed.select("address_id", F.least(south, north, side).alias("_bound")), "address_id")
                   .where(F.col("best.d") < F.col("_bound")).select("address_id"))
        open_points = materialize(open_points.join(settled, "address_id", "left_anti"), "nearest-open")
        if open_points.limit(1).count() == 0:
            break
    return best.select("address_id", "best.place", "best.level", F.col("best.d").alias("distance_km"))


def unresolved_backlog_by_impact(pending: DataFrame, reg: DataFrame) -> DataFrame:
    """Pending addresses with the number of registrations naming their exact pair, most first."""
    counts = (reg.where(F.col("site_address").isNotNull() & F.col("site_country").isNotNull())
              .groupBy(F.col("site_address").alias("diachisanxuat"), F.col("site_country").alias("nuocsanxuat"))
              .agg(F.count(F.lit(1)).alias("registrations")))
    return (pending.join(counts, ["diachisanxuat", "nuocsanxuat"], "left")
            .select("address_id", "diachisanxuat", "nuocsanxuat",
                    F.coalesce("registrations", F.lit(0)).cast("bigint").alias("registrations"))
            .orderBy(F.desc("registrations"), "address_id"))

