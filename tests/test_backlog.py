"""The geocoding backlog in saved batches, through a faulty service, and merged from another system.

All addresses, places and answers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from regatlas.operators import geocoding as geo
from regatlas.operators.merging import merge_states
from regatlas.plans import entrypoints, pipeline
from regatlas.schema import ADDRESS_SCHEMA, GEOCODE_SCHEMA
from regatlas.sources.tables import TableStore

NOW = dt.datetime(2025, 9, 1)
PLACES = "place string, latitude double, longitude double"


def _geocode(i: int, address: str, lat: float | None, lon: float | None, day: int | None = 1) -> tuple:
    return i, address, "C", lat, lon, f"{lat},{lon}", None if day is None else dt.datetime(2025, 1, day)


@pytest.fixture
def addresses(spark):
    return spark.createDataFrame([(i, f"street {i}", "C") for i in range(-2, 23)], ADDRESS_SCHEMA)


@pytest.fixture
def places(spark):
    return spark.createDataFrame([(f"street {i}", 1.5 + i, 2.5) for i in range(-2, 23) if i % 3], PLACES)


def test_one_batch_joins_the_geocode_table(spark, sf_small):
    before = entrypoints.registry.read_geocodes(spark, sf_small).count()
    added = entrypoints.geocode_one_batch(spark, sf_small).collect()
    table = entrypoints.stored_geocodes(spark, sf_small)
    assert table.count() >= before + len(added) and added
    assert {r.address_id for r in added} <= {r.address_id for r in table.select("address_id").collect()}


def test_second_refresh_asks_only_for_what_failed(spark, sf_small):
    first = Counter(r.outcome for r in entrypoints.refresh_through_lookup_service(spark, sf_small).collect())
    again = entrypoints.refresh_through_lookup_service(spark, sf_small, from_store=True).collect()
    second = Counter(r.outcome for r in again)
    assert first["found"] and not second["found"] and not second["not_found"]
    assert second == {k: v for k, v in {"failed": first["failed"], "known_miss": first["known_miss"] + first["not_found"]}.items() if v}
    assert all((r.calls > 0) == (r.outcome == "failed") for r in again)
    store = entrypoints.store_for(spark, sf_small, "lookup_service")
    assert all(store.exists(name) for name in pipeline.MART_NAMES)


def test_a_callers_service_is_asked_as_the_policy_says(spark):
    addresses = spark.createDataFrame([(1, "a, b", "X / Y"), (2, "slow", "X"), (3, "broken, b", "X"), (4, " , ", ""), (5, "zero", "Z")], ADDRESS_SCHEMA)

    def resolver(place):
        if place == "slow":
            raise TimeoutError
        if place.startswith("broken"):
            raise OSError
        return {"b": (1.5, 2.5), "zero": (0.0, 1.0)}.get(place)

    asked = geo.ask_service(addresses, resolver)
    got = {r.address_id: (r.calls, r.place, r.priority, r.latitude, r.faulty) for r in asked.collect()}
    assert got == {1: (3, "b", 1, 1.5, False), 2: (3, None, None, None, True), 3: (2, "b", 1, 1.5, True),
                   4: (0, None, None, None, False), 5: (1, "zero", 0, 0.0, False)}
    assert {r.address_id: r.outcome for r in geo.lookup_outcomes(asked).collect()} == {
        1: "found", 2: "failed", 3: "found", 4: "not_found", 5: "not_found"}


def test_merging_keeps_pairs_and_geocodes_whose_ids_clash(spark):
    store = spark.createDataFrame([(1, "mine", "C"), (2, "both", "C"), (3, "placed", "C")], ADDRESS_SCHEMA)
    placed = spark.createDataFrame([_geocode(3, "placed", 7.5, 7.5), _geocode(8, "orphan", 1.5, 1.5)], GEOCODE_SCHEMA)
    given = spark.createDataFrame([(1, "theirs", "C"), (3, "both", "C"), (900, "far", "C"), (4, "placed", "C")], ADDRESS_SCHEMA)
    points = spark.createDataFrame([
        _geocode(1, "theirs", 2.5, 2.5), _geocode(3, "both", 3.5, 3.5, None), _geocode(5, "both", 4.5, 4.5, 2), _geocode(6, "both", 5.5, 5.5, 2),
        _geocode(9, "both", float("nan"), 1.5, 3), _geocode(4, "placed", 8.5, 8.5), _geocode(77, "only here", 6.5, 6.5)], GEOCODE_SCHEMA)
    merged, geocodes = merge_states(store, placed, given, points)
    ids = {r.diachisanxuat: r.id for r in merged.collect()}
    assert {k: ids[k] for k in ("mine", "both", "placed")} == {"mine": 1, "both": 2, "placed": 3}
    assert len(set(ids.values())) == len(ids) == 6 and min(ids[k] for k in ("theirs", "far", "only here")) > 8
    assert {(r.address_id, r.latitude) for r in geocodes.collect()} == {
        (3, 7.5), (8, 1.5), (2, 5.5), (ids["theirs"], 2.5), (ids["only here"], 6.5)}
    again, same = merge_states(merged, geocodes, given, points)
    assert Counter(again.collect()) == Counter(merged.collect()) and Counter(same.collect()) == Counter(geocodes.collect())


def test_refresh_loses_no_given_row_whose_id_the_store_uses(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    read = entrypoints.registry
    given, points = read.read_addresses(spark, sf_small), read.read_geocodes(spark, sf_small)
    # The store has given every second id to another address.
    store.replace(read.ADDRESSES, given.where("id % 2 = 0").selectExpr("id", "concat('other ', id) diachisanxuat", "nuocsanxuat"))
    pipeline.refresh_registry(spark, sf_small, store)
    merged, pair = store.read(read.ADDRESSES), ["diachisanxuat", "nuocsanxuat"]
    assert given.join(merged, pair, "left_anti").count() == 0
    assert merged.groupBy("id").count().where("count > 1").count() == 0
    assert merged.where("diachisanxuat = concat('other ', id)").count() == given.where("id % 2 = 0").count()
    usable = points.where("latitude is not null and not isnan(latitude) and not isnan(longitude)")
    kept = store.read(read.GEOCODES)
    assert usable.join(kept, [*pair, "latitude", "longitude"], "left_anti").count() == 0
    assert kept.groupBy("address_id").count().where("count > 1").count() == 0
