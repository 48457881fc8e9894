"""Geocoding as table operators.

An address is looked up by falling back from the full address to ever shorter
suffixes of its comma-separated parts and finally to its country.  Instead of
one remote call per row, every candidate place of every address becomes a row,
candidates are equi-joined with the place lists, and the first hit per address
is an aggregation.  The retry policy of a flaky lookup service is reproduced
the same way, from a table of faulty calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regatlas.functions.numbers import location_text, usable
from regatlas.functions.text import address_parts, address_suffixes, country_place

GEOCODED_AT = dt.datetime(2025, 9, 1)
FAULTS = ["timeout", "error"]


class DuplicatePlaceError(ValueError):
    """Raised when the place lists give one place text two answers."""


def _parts(addresses: DataFrame) -> DataFrame:
    return addresses.select(F.col("id").alias("address_id"), "nuocsanxuat",
                            address_parts(F.col("diachisanxuat")).alias("parts"))


def address_suffix_candidates(addresses: DataFrame) -> DataFrame:
    """(address_id, priority, place) for every suffix of every address, longest first."""
    return (_parts(addresses)
            .select("address_id", F.posexplode(address_suffixes(F.col("parts"))).alias("priority", "place"))
            .select("address_id", F.col("priority").cast("int"), "place"))


def country_fallback_candidates(addresses: DataFrame) -> DataFrame:
    """(address_id, priority, place): the country before its first '/', after all suffixes."""
    return (_parts(addresses)
            .select("address_id", F.size("parts").cast("int").alias("priority"),
                    country_place(F.col("nuocsanxuat")).alias("place"))
            .where(F.col("place").isNotNull() & (F.col("place") != "")))


def candidates(addresses: DataFrame) -> DataFrame:
    """All candidates of each address in lookup order, with ``is_country`` marking the last resort.

    One explode per address builds both kinds, so the addresses are scanned once.
    """
    parts = F.col("parts")
    suffixes = F.transform(address_suffixes(parts), lambda s, i: F.struct(
        i.cast("int").alias("priority"), s.alias("place"), F.lit(False).alias("is_country")))
    country = F.filter(
        F.array(F.struct(F.size(parts).cast("int").alias("priority"),
                         country_place(F.col("nuocsanxuat")).alias("place"),
                         F.lit(True).alias("is_country"))),
        lambda c: c["place"].isNotNull() & (c["place"] != ""))
    return _parts(addresses).select("address_id", F.inline(F.concat(suffixes, country)))


def place_index(gazetteer: DataFrame, localities: DataFrame, check_unique: bool = True) -> DataFrame:
    """Street-level and higher-level places as one (place, latitude, longitude) list.

    With ``check_unique`` a place given twice fails the job before any lookup.
    """
    places = gazetteer.select("place", "latitude", "longitude").unionByName(
        localities.select("place", "latitude", "longitude"))
    if check_unique:
        twice = places.groupBy("place").count().where(F.col("count") > 1).select("place").limit(5).collect()
        if twice:
            raise DuplicatePlaceError(
                "places listed more than once: " + ", ".join(repr(r["place"]) for r in twice))
    return places


def lookup_places(cands: DataFrame, places: DataFrame) -> DataFrame:
    """Each distinct candidate place once, with its coordinates or nulls on a miss."""
    return cands.select("place").distinct().join(places, "place", "left")


def resolve_addresses(addresses: DataFrame, cands: DataFrame, places: DataFrame) -> DataFrame:
    """Per dimension row, the lowest-priority candidate that the place lists know.

    Candidates are equi-joined with the place lists (one row per place, so a
    hit never multiplies rows; a place shared by very many addresses is a
    skewed key that adaptive execution splits).  The first hit per address is
    a ``min`` over (priority, ...) that aggregates partially before its
    shuffle.  Addresses without a hit keep null place and coordinates.
    """
    hits = (cands.join(places.select("place", "latitude", "longitude"), "place")
            .groupBy("address_id")
            .agg(F.min(F.struct("priority", "place", "latitude", "longitude", "is_country")).alias("h")))
    return (addresses.select(F.col("id").alias("address_id"))
            .join(hits, "address_id", "left")
            .select("address_id", F.col("h.place").alias("place"), F.col("h.priority").alias("priority"),
                    F.col("h.latitude").alias("latitude"), F.col("h.longitude").alias("longitude"),
                    F.col("h.is_country").alias("is_country")))


def accepted_geocodes(addresses: DataFrame, resolved: DataFrame, reject_zero: bool = True) -> DataFrame:
    """Resolved addresses whose coordinates pass the acceptance test, with their location text.

    Both coordinates must be present and not NaN; with ``reject_zero`` (the
    registry's rule, a truth test on each value) a coordinate of exactly 0 is
    rejected too.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    if reject_zero:
        ok = ok & (lat != 0) & (lon != 0)
    return (resolved.where(ok)
            .join(addresses.select(F.col("id").alias("address_id"), "diachisanxuat", "nuocsanxuat"),
                  "address_id")
            .select("address_id", "diachisanxuat", "nuocsanxuat", "latitude", "longitude",
                    location_text(lat, lon).alias("location")))


def stamp(accepted: DataFrame, now: dt.datetime = GEOCODED_AT) -> DataFrame:
    """Stored geocode rows for accepted results, written at ``now``."""
    return accepted.withColumn("geocoded_at", F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz"))


def upsert_geocodes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert by address_id, replacing every value of a stored row with the same id.

    Untouched rows keep their values, ``geocoded_at`` included.
    """
    cols = ["address_id", "diachisanxuat", "nuocsanxuat", "latitude", "longitude", "location", "geocoded_at"]
    kept = existing.select(*cols).join(updates.select("address_id"), "address_id", "left_anti")
    return kept.unionByName(updates.select(*cols))


def resolution_levels(resolved: DataFrame) -> DataFrame:
    """How many addresses resolve by full address, shorter suffix, country or not at all."""
    level = (F.when(F.col("priority").isNull(), "none")
             .when(F.col("is_country"), "country")
             .when(F.col("priority") == 0, "full")
             .otherwise("suffix"))
    counts = resolved.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n"))
    levels = resolved.sparkSession.createDataFrame(
        [("full",), ("suffix",), ("country",), ("none",)], "level string")
    return (levels.join(F.broadcast(counts), "level", "left")
            .select("level", F.coalesce("n", F.lit(0)).cast("bigint").alias("addresses")))


def lookup_with_retries(addresses: DataFrame, cands: DataFrame, places: DataFrame,
                        faults: DataFrame) -> DataFrame:
    """Resolve every address against a lookup service that sometimes fails.

    A call for place p at attempt k answers with the listed fault for (p, k),
    else a hit when the place lists know p, else 'empty'.  A suffix is tried
    once more after a timeout or an empty answer and abandoned after an error;
    the country gets a single call.  A hit ends the search.  Calls are counted
    per address up to and including the hit (all of them on a miss), and
    ``faulty`` tells whether one of them timed out or failed.
    """
    distinct_places = cands.select("place").distinct()
    known = places.select("place", "latitude", "longitude")
    # A fault may be recorded more than once (copies); one outcome per (place, attempt).
    outcome = faults.groupBy("place", "attempt").agg(F.min("outcome").alias("outcome"))
    f1 = outcome.where(F.col("attempt") == 1).select("place", F.col("outcome").alias("fault1"))
    f2 = outcome.where(F.col("attempt") == 2).select("place", F.col("outcome").alias("fault2"))
    answers = (distinct_places.join(known, "place", "left").join(f1, "place", "left").join(f2, "place", "left")
               .select("place", "latitude", "longitude",
                       F.coalesce("fault1", F.when(F.col("latitude").isNotNull(), "hit").otherwise("empty"))
                       .alias("first"),
                       F.coalesce("fault2", F.when(F.col("latitude").isNotNull(), "hit").otherwise("empty"))
                       .alias("second")))
    first, second = F.col("first"), F.col("second")
    retried = ~F.col("is_country") & first.isin("timeout", "empty")
    tried = (cands.join(answers, "place")
             .select("address_id", "priority", "place", "latitude", "longitude",
                     F.when(retried, 2).otherwise(1).alias("calls"),
                     (first.isin(FAULTS) | (retried & second.isin(FAULTS))).alias("faulty"),
                     ((first == "hit") | (retried & (second == "hit"))).alias("hit")))
    per_address = (tried.groupBy("address_id")
                   .agg(F.min(F.when(F.col("hit"), F.struct("priority", "place", "latitude", "longitude")))
                        .alias("h"),
                        F.collect_list(F.struct("priority", "calls", "faulty")).alias("tries"))
                   .withColumn("tries", F.filter("tries", lambda t: F.col("h").isNull() | (t["priority"] <= F.col("h.priority")))))
    used = F.aggregate("tries", F.lit(0), lambda acc, t: acc + t["calls"])
    return (addresses.select(F.col("id").alias("address_id"))
            .join(per_address, "address_id", "left")
            .select("address_id", F.coalesce(used, F.lit(0)).cast("int").alias("calls"),
                    F.col("h.place").alias("place"), F.col("h.priority").cast("int").alias("priority"),
                    F.col("h.latitude").alias("latitude"), F.col("h.longitude").alias("longitude"),
                    F.coalesce(F.exists("tries", lambda t: t["faulty"]), F.lit(False)).alias("faulty")))


def lookup_outcomes(looked_up: DataFrame) -> DataFrame:
    """Per lookup: 'found' with its coordinates, else 'failed' if a call timed out or failed, else 'not_found'.

    Coordinates of which one is missing, NaN or exactly 0 don't count as found.
    """
    found = usable(F.col("latitude"), F.col("longitude")) & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    found = F.coalesce(found, F.lit(False))
    return looked_up.select(
        "address_id", "calls", F.when(found, "found").when(F.col("faulty"), "failed").otherwise("not_found").alias("outcome"),
        F.when(found, F.col("latitude")).alias("latitude"), F.when(found, F.col("longitude")).alias("longitude"))


def latest_misses(misses: DataFrame) -> DataFrame:
    """The reason of each address pair's latest lookup that brought nothing."""
    return misses.groupBy("diachisanxuat", "nuocsanxuat").agg(F.max_by("reason", F.struct("missed_at", "reason")).alias("reason"))


def ask_service(addresses: DataFrame, resolver, partitions: int = 2) -> DataFrame:
    """Look every address up with a caller's geocoding function; columns as :func:`lookup_with_retries`.

    ``resolver(place)`` answers as in :func:`service_lookup` and is called in
    the same order and as often as there.  ``partitions`` bounds how many
    lookups run at once.
    """
    def call(batches):
        import pandas as pd

        for frame in batches:
            rows = []
            for address_id, places in zip(frame["address_id"], frame["places"]):
                calls, faulty, hit = 0, False, None
                for candidate in () if places is None else places:
                    answer, tries, fault = _ask(resolver, candidate["place"], 1 if candidate["is_country"] else 2)
                    calls, faulty = calls + tries, faulty or fault
                    if answer:
                        hit = (candidate["place"], candidate["priority"], *answer)
                        break
                rows.append((address_id, calls, *(hit or (None,) * 4), faulty))
            out = pd.DataFrame(rows, columns=["address_id", "calls", "place", "priority", "latitude", "longitude", "faulty"])
            yield out.astype({"priority": "Int32", "latitude": "float64", "longitude": "float64"})

    places = candidates(addresses).groupBy("address_id").agg(
        F.array_sort(F.collect_list(F.struct("priority", "place", "is_country"))).alias("places"))
    listed = addresses.select(F.col("id").alias("address_id")).join(places, "address_id", "left")
    return listed.repartition(partitions).mapInPandas(
        call, "address_id long, calls int, place string, priority int, latitude double, longitude double, faulty boolean")


def _ask(resolver, place: str, attempts: int) -> tuple[tuple[float, float] | None, int, bool]:
    """One place's coordinates, the calls made for it, and whether one of them timed out or failed."""
    faulty = False
    for tries in range(1, attempts + 1):
        try:
            hit = resolver(place)
        except TimeoutError:
            faulty = True
            continue
        except Exception:
            return None, tries, True
        if hit:
            return (float(hit[0]), float(hit[1])), tries, faulty
    return None, attempts, faulty


SERVICE_SCHEMA = "place string, is_country boolean, latitude double, longitude double, calls int"


def service_lookup(places: DataFrame, resolver, partitions: int = 2) -> DataFrame:
    """Look up (place, is_country) rows with a caller's geocoding function, under the retry policy.

    ``resolver(place)`` returns ``(latitude, longitude)``, or None for an empty
    answer, and raises ``TimeoutError`` on a timeout; any other exception is an
    error.  A suffix gets a second attempt after a timeout or an empty answer
    and is abandoned after an error; a country gets one attempt.  Failures are
    misses, never job failures.  ``partitions`` bounds how many lookups run at
    once, which is what a rate-limited service needs.
    """
    def call(batches):
        import pandas as pd

        for frame in batches:
            rows = []
            for place, is_country in zip(frame["place"], frame["is_country"]):
                hit, calls, _ = _ask(resolver, place, 1 if is_country else 2)
                lat, lon = hit or (None, None)
                rows.append((place, bool(is_country), lat, lon, calls))
            yield pd.DataFrame(rows, columns=["place", "is_country", "latitude", "longitude", "calls"])

    return places.repartition(partitions).mapInPandas(call, SERVICE_SCHEMA)
