"""End-to-end jobs: extract addresses, geocode the backlog, rebuild the marts.

Each job reads its inputs lazily, writes every table it owns as a new complete
version in a :class:`~regatlas.sources.tables.TableStore`, and returns what it
wrote read back from storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regatlas.functions.text import address_key
from regatlas.operators import addresses as addr
from regatlas.operators import geocoding as geo
from regatlas.operators import locations, marts
from regatlas.operators.merging import merge_states
from regatlas.operators.trends import merge_yearly_counts
from regatlas.schema import ADDRESS_SCHEMA, GEOCODE_SCHEMA
from regatlas.plans import backlog
from regatlas.session import materialize
from regatlas.sources import registry
from regatlas.sources.connectors import write_target
from regatlas.sources.tables import TableStore

MART_NAMES = [
    "total_registrations", "valid_registrations", "expired_registrations", "expiring_registrations",
    "registrations_per_year", "top_manufacturers", "category_by_origin", "production_locations",
]


def mart_frames(reg: DataFrame, geocodes: DataFrame, as_of=marts.REPORTING_DATE) -> dict[str, DataFrame]:
    """The eight marts as lazy DataFrames over the same inputs and reporting date."""
    return {
        "total_registrations": marts.total_registrations(reg),
        "valid_registrations": marts.valid_registrations(reg, as_of),
        "expired_registrations": marts.expired_registrations(reg, as_of),
        "expiring_registrations": marts.expiring_registrations(reg, as_of),
        "registrations_per_year": marts.registrations_per_year(reg),
        "top_manufacturers": marts.top_manufacturers(reg),
        "category_by_origin": marts.category_by_origin(reg),
        "production_locations": locations.production_locations(reg, geocodes),
    }


def publish(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return it read back."""
    return store.replace(name, df)


def publish_all(store: TableStore, frames: dict[str, DataFrame], threads: int = 8) -> DataFrame:
    """Write several tables as concurrent Spark jobs; one (table_name, row_count) row each.

    A failed table keeps its previous version readable; the others still commit.
    """
    spark = store.spark

    def write(item):
        name, df = item
        return name, store.replace(name, df).count()

    with ThreadPoolExecutor(max_workers=threads) as pool:
        counts = list(pool.map(write, frames.items()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def rebuild_marts(spark: SparkSession, reg: DataFrame, geocodes: DataFrame, store: TableStore,
                  as_of=marts.REPORTING_DATE) -> DataFrame:
    """Rebuild all eight marts with one reporting date; returns their row counts."""
    return publish_all(store, mart_frames(reg, geocodes, as_of))


def publish_catalog_marts(spark: SparkSession, database: str, as_of=marts.REPORTING_DATE, threads: int = 8) -> DataFrame:
    """Build the eight marts from a catalog database's tables and replace its tables of those names.

    Each name is switched only once its new rows are complete.  If a mart
    fails, readers keep its last version, the others are still replaced, and
    the error is raised at the end.  Returns (table_name, row_count, value),
    read back by name; ``value`` is the number that a mart of one number holds.
    """
    source = f"{registry.CATALOG}{database}"
    frames = mart_frames(registry.load_registrations(spark, source), registry.read_geocodes(spark, source), as_of)
    with ThreadPoolExecutor(max_workers=threads) as pool:
        written = [pool.submit(write_target, df, f"table:{database}.{name}") for name, df in frames.items()]
    for job in written:
        job.result()
    rows = []
    for name in frames:
        table = spark.table(f"{database}.{name}")
        single = len(table.columns) == 1
        rows.append((name, table.count(), table.first()[0] if single else None))
    return spark.createDataFrame(rows, "table_name string, row_count long, value long")


def merge_registry_states(store: TableStore, dimension: DataFrame, geocodes: DataFrame, given_dimension: DataFrame,
                          given_geocodes: DataFrame) -> DataFrame:
    """Merge a given system's tables into the stored ones, write both, and return the merged addresses.

    Columns: ``address_id``, the pair, ``given_id`` (the pair's lowest id in the
    given system, null without one), ``latitude`` and ``longitude``.
    """
    merged, merged_geocodes = merge_states(dimension, geocodes, given_dimension, given_geocodes)
    merged = store.replace(registry.ADDRESSES, merged)
    merged_geocodes = store.replace(registry.GEOCODES, merged_geocodes)
    given = given_dimension.groupBy(addr.PAIR).agg(F.min("id").alias("given_id"))
    points = merged_geocodes.select(F.col("address_id").alias("id"), "latitude", "longitude")
    return (merged.join(given, addr.PAIR, "left").join(points, "id", "left")
            .select(F.col("id").alias("address_id"), *addr.PAIR, "given_id", "latitude", "longitude"))


def refresh_with_lookups(spark: SparkSession, reg: DataFrame, dimension: DataFrame, geocodes: DataFrame, misses: DataFrame,
                         look_up: Callable[[DataFrame], DataFrame], store: TableStore, work: TableStore,
                         as_of=marts.REPORTING_DATE, now: dt.datetime = geo.GEOCODED_AT) -> DataFrame:
    """Refresh addresses, geocodes, the log of misses and the marts; returns what became of each pending address.

    Addresses that the log says no service knows are not looked up again; those
    whose last lookup failed are.  See :func:`~regatlas.plans.backlog.look_up_pending`.
    """
    grown = work.read(registry.ADDRESSES)
    if grown is None:  # kept for a restart, so that new addresses keep their ids
        start = max(addr.max_id(dimension), addr.max_id(geocodes, "address_id"))
        new = addr.assign_address_ids(addr.unseen_pairs(addr.distinct_addresses(reg), dimension), start)
        grown = work.replace(registry.ADDRESSES, dimension.select("id", *addr.PAIR).unionByName(new))
    outcomes = backlog.look_up_pending(addr.pending_addresses(grown, geocodes), misses, look_up, work)
    store.replace(registry.ADDRESSES, grown)
    refreshed = store.replace(registry.GEOCODES, geo.upsert_geocodes(geocodes, backlog.found_geocodes(outcomes, now)))
    store.replace(registry.MISSES, misses.unionByName(backlog.new_misses(outcomes, now)))
    rebuild_marts(spark, reg, refreshed, store, as_of)
    return outcomes.select(*addr.PAIR, "outcome", "calls", "latitude", "longitude")


def extract_addresses(reg: DataFrame, dimension: DataFrame, store: TableStore,
                      name: str = registry.ADDRESSES) -> DataFrame:
    """Append every unseen (address, country) pair with a fresh id and store the dimension.

    Existing rows and ids never change, and a rerun on the same input adds nothing.
    """
    return store.replace(name, addr.extend_dimension(reg, dimension))


def geocode_backlog(addresses: DataFrame, geocodes: DataFrame, places: DataFrame | None,
                    now: dt.datetime = geo.GEOCODED_AT, batch_size: int | None = None,
                    after_id: int = 0, resolve: Callable[[DataFrame], DataFrame] | None = None,
                    ) -> tuple[DataFrame, DataFrame]:
    """Resolve pending addresses (optionally only the next batch) and upsert accepted results.

    ``resolve`` takes the pending addresses and replaces the lookup in ``places``.
    Returns (rows written by this run, geocode table after the run).  Stored
    rows are never looked up again; misses stay pending for the next run.
    """
    pending = addr.pending_addresses(addresses, geocodes)
    if batch_size is not None:
        pending = addr.next_geocode_batch(pending, batch_size, after_id)
    work = pending.select(F.col("address_id").alias("id"), "diachisanxuat", "nuocsanxuat")
    resolved = resolve(work) if resolve else geo.resolve_addresses(work, geo.candidates(work), places)
    written = geo.stamp(geo.accepted_geocodes(work, resolved), now)
    return written, geo.upsert_geocodes(geocodes, written)


def regeocode_all(addresses: DataFrame, geocodes: DataFrame, places: DataFrame,
                  now: dt.datetime = geo.GEOCODED_AT) -> DataFrame:
    """Re-resolve every dimension address and upsert the accepted results."""
    resolved = geo.resolve_addresses(addresses, geo.candidates(addresses), places)
    return geo.upsert_geocodes(geocodes, geo.stamp(geo.accepted_geocodes(addresses, resolved), now))


def refresh_map(spark: SparkSession, reg: DataFrame, old_geocodes: DataFrame, new_geocodes: DataFrame, store: TableStore) -> DataFrame:
    """Bring the stored production map up to new geocodes and list the address keys whose point appeared, moved or went.

    Without a stored map it is built from the old geocodes first.  Returns the
    key's old and new coordinates and the number of registrations there; keys
    that no registration has are left out.
    """
    located = store.read("production_locations")
    if located is None:
        located = store.replace("production_locations", locations.production_locations(reg, old_geocodes))
    changes = materialize(locations.changed_points(old_geocodes, new_geocodes), "map-changes")
    store.replace("production_locations", locations.move_points(located, changes))
    named = reg.where(F.col("site_address").isNotNull()).groupBy(address_key(F.col("site_address")).alias("address_key")).agg(
        F.count("*").alias("registrations"))
    moved = changes.where(~(F.col("old.latitude").eqNullSafe(F.col("new.latitude"))
                            & F.col("old.longitude").eqNullSafe(F.col("new.longitude"))))
    return moved.join(named, "address_key").select("address_key", *[
        F.col(f"{when}.{c}").alias(f"{when}_{c}") for when in ("old", "new") for c in ("latitude", "longitude")], "registrations")


def refresh_registry(spark: SparkSession, source_dir: str, store: TableStore,
                     as_of=marts.REPORTING_DATE, now: dt.datetime = geo.GEOCODED_AT, resolver=None) -> DataFrame:
    """Bring the dimension, the geocodes and the eight marts up to date, in that order.

    Pending addresses are looked up in the place lists, or with ``resolver``, a
    geocoding function as :func:`resolve_with_service` takes it.  Its answers
    are kept for the day of ``now``: a run that was stopped goes on from them,
    and a run on a later day asks again for places that had no answer.

    State comes from ``store`` and from the tables in ``source_dir``: stored rows
    keep their ids, and given addresses and geocodes that the store lacks are
    taken in, under new ids if need be (see :func:`merge_states`).  Every
    table is written as a complete new version, so a stop leaves the last one
    whole, and a rerun converges to the same tables without duplicates.
    """
    reg = registry.load_registrations(spark, source_dir)
    dimension = registry.read_optional(spark, source_dir, registry.ADDRESSES, ADDRESS_SCHEMA)
    geocodes = registry.read_optional(spark, source_dir, registry.GEOCODES, GEOCODE_SCHEMA)
    stored, placed = store.read(registry.ADDRESSES), store.read(registry.GEOCODES)
    if stored is not None:
        if placed is None:  # a run stopped before it wrote the geocodes: those whose id means the same stay as given
            same = stored.select(F.col("id").alias("address_id"), *addr.PAIR)
            taken = stored.select("id").union(dimension.select("id")).withColumnRenamed("id", "address_id")
            placed = geocodes.join(same, same.columns, "left_semi").unionByName(geocodes.join(taken, "address_id", "left_anti"))
        dimension, geocodes = merge_states(stored, placed, dimension, geocodes)
    places = resolve = None
    if resolver is None:
        places = geo.place_index(*registry.read_places(spark, source_dir))
    else:
        answers = TableStore(spark, f"{store.root}/service-{now:%Y-%m-%d}")

        def resolve(pending: DataFrame) -> DataFrame:
            return resolve_with_service(pending, resolver, answers)

    dimension = extract_addresses(reg, dimension, store)
    geocodes = store.replace(registry.GEOCODES, geocode_backlog(dimension, geocodes, places, now, resolve=resolve)[1])
    counts = [(registry.ADDRESSES, dimension.count()), (registry.GEOCODES, geocodes.count())]
    mart_counts = rebuild_marts(spark, reg, geocodes, store, as_of)
    head = spark.createDataFrame(counts, "table_name string, row_count bigint")
    return head.unionByName(mart_counts)


LOAD_CUTOFF = dt.datetime(2024, 1, 1)


def yearly_counts_incremental(spark: SparkSession, source_dir: str, store: TableStore,
                              cutoff: dt.datetime = LOAD_CUTOFF) -> DataFrame:
    """Maintain registrations per year and origin from the records loaded since ``cutoff``.

    ``store`` keeps the export's needed columns in one folder per month of
    loading.  The state is the per-year table over records loaded before the
    cutoff; it is counted once and kept.  The update then opens only the
    folders of months from the cutoff on, and adds their counts to the state.
    The result equals a full recount.
    """
    bound = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    months = store.read("registrations_by_month")
    if months is None:
        reg = registry.load_registrations(spark, source_dir)
        months = store.replace("registrations_by_month", reg.select(
            "issued_at", "registrant_country", "loaded_at", F.date_format("loaded_at", "yyyy-MM").alias("load_month")),
            partition_by="load_month")
    state = store.read(f"registrations_per_year_before_{cutoff:%Y%m%dT%H%M%S}")
    if state is None:
        state = store.replace(f"registrations_per_year_before_{cutoff:%Y%m%dT%H%M%S}",
                              marts.registrations_per_year(months.where(F.col("loaded_at") < bound)))
    return store.replace("registrations_per_year", merge_yearly_counts(state, marts.registrations_per_year(
        loaded_since(months, cutoff))))


def loaded_since(months: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Records loaded at or after ``cutoff``; the folders of earlier months are not opened."""
    bound = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return months.where((F.col("load_month") >= f"{cutoff:%Y-%m}") & (F.col("loaded_at") >= bound))


def geocode_rounds(addresses: DataFrame, places: DataFrame, work: TableStore) -> DataFrame:
    """Geocode in rounds by fallback level and report each round's work.

    Round r looks up the priority-r candidate of every address that has one
    and no hit in an earlier round.  Each round's lookups are written to
    ``work`` before the next round starts.  A run that was stopped resumes
    there; once a run completes, the next one looks everything up again.
    Returns (round, looked_up, resolved, distinct_places) for rounds 0 to the
    largest priority.
    """
    spark = addresses.sparkSession
    cands = geo.candidates(addresses).select("address_id", "priority", "place")
    top = cands.agg(F.max("priority")).first()[0]
    known = places.select("place", F.lit(True).alias("hit")).distinct()
    rounds = []
    finished = work.latest_path("finished_runs")
    run = finished.rsplit("/", 1)[-1] if finished else "v000000"
    for r in range(0 if top is None else top + 1):
        name = f"after_{run}_round_{r:04d}"
        done = work.read(name)
        if done is None:
            todo = cands.where(F.col("priority") == r)
            for earlier in rounds:
                todo = todo.join(earlier.where(F.col("hit")).select("address_id"), "address_id", "left_anti")
            looked = (todo.join(known, "place", "left")
                      .select("address_id", "place", F.coalesce("hit", F.lit(False)).alias("hit")))
            done = work.replace(name, looked)
        rounds.append(done)
    if not rounds:
        return spark.createDataFrame([], "round int, looked_up bigint, resolved bigint, distinct_places bigint")
    stats = [df.agg(F.lit(r).cast("int").alias("round"),
                    F.count(F.lit(1)).cast("bigint").alias("looked_up"),
                    F.count(F.when(F.col("hit"), 1)).cast("bigint").alias("resolved"),
                    F.countDistinct("place").cast("bigint").alias("distinct_places"))
             for r, df in enumerate(rounds)]
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return work.replace("finished_runs", out)


def resolve_with_service(addresses: DataFrame, resolver, work: TableStore, partitions: int = 2) -> DataFrame:
    """Resolve addresses with a caller's geocoding function, in rounds by fallback level.

    Round r sends each distinct priority-r candidate of the addresses still
    unresolved to :func:`~regatlas.operators.geocoding.service_lookup`, so the
    search stops at the first hit as the one-address-at-a-time loop does, and
    a place shared by many addresses is requested once.  Each round's answers
    are written to ``work`` before the next round, so later actions (and a
    rerun with the same ``work``) never call the service again for them; only
    places without a stored answer are looked up.
    Returns (address_id, place, priority, latitude, longitude), nulls when
    nothing hit.
    """
    cands = geo.candidates(addresses)
    top = cands.agg(F.max("priority")).first()[0]
    hits = addresses.sparkSession.createDataFrame(
        [], "address_id bigint, place string, priority int, latitude double, longitude double")
    for r in range(0 if top is None else top + 1):
        todo = cands.where(F.col("priority") == r).join(hits.select("address_id"), "address_id", "left_anti")
        name = f"service_round_{r:04d}"
        asked = todo.select("place", "is_country").distinct()
        answers = work.read(name)
        if answers is not None:
            asked = asked.join(answers, ["place", "is_country"], "left_anti")
        if answers is None or asked.limit(1).count():
            new = geo.service_lookup(asked, resolver, partitions)
            answers = work.replace(name, new if answers is None else answers.unionByName(new))
        found = (todo.join(answers.where(F.col("latitude").isNotNull()), ["place", "is_country"])
                 .select("address_id", "place", F.col("priority").cast("int"), "latitude", "longitude"))
        hits = work.replace(f"service_hits_{r:04d}", hits.unionByName(found))
    return (addresses.select(F.col("id").alias("address_id"))
            .join(hits, "address_id", "left"))
