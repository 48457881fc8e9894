"""Map data: usable stored geocodes per normalised address, GeoJSON points and the
production-locations mart that joins them to the registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.functions.numbers import geojson_point, usable
from regatlas.functions.text import address_key


def usable_geocodes(geocodes: DataFrame) -> DataFrame:
    """Stored geocodes the map can use: a location text and real (non-NaN) coordinates."""
    return geocodes.where(F.col("location").isNotNull() & usable(F.col("latitude"), F.col("longitude")))


def dedupe_geocodes(geocodes: DataFrame) -> DataFrame:
    """One usable geocode per address key, taken whole from the row with the lowest id.

    The key ignores case and surrounding ASCII spaces but not the country, so a
    row can stand for several countries.  ``min`` over a struct led by the id
    aggregates partially before the shuffle, so a hot key never lands whole in
    one task.
    """
    best = F.min(F.struct("address_id", "diachisanxuat", "latitude", "longitude", "location"))
    return (usable_geocodes(geocodes)
            .groupBy(address_key(F.col("diachisanxuat")).alias("address_key"))
            .agg(best.alias("g"))
            .select("address_key", "g.address_id", "g.diachisanxuat", "g.latitude",
                    "g.longitude", "g.location"))


def geojson_features(geocodes: DataFrame) -> DataFrame:
    """A GeoJSON point feature text per stored geocode with real coordinates."""
    return (geocodes.where(usable(F.col("latitude"), F.col("longitude")))
            .select("address_id", geojson_point(F.col("latitude"), F.col("longitude")).alias("geometry")))


def production_locations(reg: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Every registration with an address, with the coordinates and GeoJSON of its address key.

    A left join against one row per key: rows are never multiplied, and a miss
    keeps null coordinates.  The geocode side is chosen for broadcast only by
    AQE's runtime size check, since it grows with the number of addresses.
    """
    points = (dedupe_geocodes(geocodes)
              .select("address_key", "latitude", "longitude", "location",
                      geojson_point(F.col("latitude"), F.col("longitude")).alias("geometry")))
    regs = (reg.where(F.col("site_address").isNotNull())
            .select("registration_no", "manufacturer", "site_address", "site_country",
                    address_key(F.col("site_address")).alias("address_key")))
    return (regs.join(points, "address_key", "left")
            .select("registration_no", "manufacturer", "site_address", "site_country",
                    "latitude", "longitude", "location", "geometry",
                    F.col("geometry").alias("geometry_text")))


POINT = ["latitude", "longitude", "location", "geometry"]


def changed_points(old_geocodes: DataFrame, new_geocodes: DataFrame) -> DataFrame:
    """Address keys whose map point differs between two geocode tables: ``old`` and ``new``, null where there is none."""
    old, new = (dedupe_geocodes(g).select("address_key", F.struct(
        "latitude", "longitude", "location", geojson_point(F.col("latitude"), F.col("longitude")).alias("geometry")).alias(name))
        for g, name in ((old_geocodes, "old"), (new_geocodes, "new")))
    return old.join(new, "address_key", "full").where(~F.col("old").eqNullSafe(F.col("new")))


def move_points(located: DataFrame, changes: DataFrame) -> DataFrame:
    """The production-locations mart with the new points of changed address keys; all other rows stay as they are.

    Only the changed keys are joined, not the whole geocode table.
    """
    moved = changes.select("address_key", "new", F.lit(True).alias("changed"))
    rows = located.withColumn("address_key", address_key(F.col("site_address"))).join(moved, "address_key", "left")
    points = {c: F.when(F.col("changed"), F.col(f"new.{c}")).otherwise(F.col(c)) for c in POINT}
    return (rows.withColumns(points).withColumn("geometry_text", F.col("geometry")).select(located.columns))
