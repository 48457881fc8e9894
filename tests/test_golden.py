"""Hand-built edge cases with expected results worked out by hand.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from regatlas.functions.labels import DOMESTIC as DOM
from regatlas.functions.labels import FOREIGN as FOR
from regatlas.operators import addresses as addr
from regatlas.operators import geocoding as geo
from regatlas.operators import locations, marts
from regatlas.plans import pipeline
from regatlas.schema import ADDRESS_SCHEMA, EXPORT_SCHEMA, GEOCODE_SCHEMA
from regatlas.sources.registry import to_working_names

AS_OF = dt.date(2025, 8, 31)


def ts(text):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text if len(text) > 10 else text + " 00:00:00")


# row, registration_no, issued, expires, registrant country, manufacturer, address, site country, code
ROWS = [
    (1, "R1", "2020-01-15", "2025-08-30", "Việt Nam", "Alpha", "1 Lê Lợi, Huế", "Việt Nam", 1),
    (2, "R2", "2020-12-31", "2025-08-31", "VIỆT NAM", "Alpha", " 1 LÊ LỢI, HUẾ ", "việt nam", 1),
    (3, "R3", "2021-01-01", "2025-08-31 12:00:00", "Việt Nam ", "Beta", "Lot 9,, Pune", "India", 2),
    (4, "R3", "2021-06-01", "2026-02-28", None, "Beta", "Lot 9,, Pune", "India", 8),
    (5, None, "2021-07-01", "2026-02-28 12:00:00", "India", None, "Nowhere", "France / Germany", 0),
    (6, "R6", None, None, "France", "Gamma", None, "France", None),
    (7, "R7", "2022-03-01", "2030-01-01", "Việt Nam", "Beta", "1 Lê Lợi, Huế", None, 3),
    (8, "R8", "2022-04-01", "2024-01-01", "France", "Delta", " , ", "Atlantis", 7),
    (9, "R9", "2022-05-01", "2026-03-01", "Ecuador", "Delta", "Equator", "Ecuador", 7),
]

GAZETTEER = [
    ("1 Lê Lợi, Huế", 16.4637, 107.5909), ("Huế", 16.5, 107.6), ("HUẾ", 16.5, 107.6),
    ("Pune", 18.5, 74.0), ("India", 22.35, 78.67), ("France", 46.6, 0.0005), ("Equator", 0.0, -78.45),
]


def export_rows(rows):
    out = []
    for row, no, issued, expires, rc, mf, address, sc, code in rows:
        values = {c: None for c in EXPORT_SCHEMA.fieldNames()}
        values.update(sodangky=no, tenthuoc=f"row {row}", ngaycapsodangky=ts(issued),
                      ngayhethansodangky=ts(expires), nuocdangky=rc, tencongtysanxuat=mf,
                      diachisanxuat=address, nuocsanxuat=sc, phanloaithuocenum=code,
                      loaded_at=dt.datetime(2025, 1, 1))
        out.append(tuple(values[c] for c in EXPORT_SCHEMA.fieldNames()))
    return out


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(export_rows(ROWS), EXPORT_SCHEMA)


@pytest.fixture(scope="module")
def reg(raw):
    return to_working_names(raw)


@pytest.fixture(scope="module")
def places(spark):
    gaz = spark.createDataFrame(GAZETTEER, "place string, latitude double, longitude double")
    return geo.place_index(gaz, spark.createDataFrame([], "place string, latitude double, longitude double"))


def row_ids(df):
    return sorted(int(r["tenthuoc"].split()[1]) for r in df.select("tenthuoc").collect())


def test_counts(reg):
    assert marts.total_registrations(reg).collect()[0]["total_count"] == 8
    assert marts.valid_registrations(reg, AS_OF).collect()[0]["valid_count"] == 5


def test_expired_and_expiring_keep_whole_rows(reg, raw):
    expired = marts.expired_registrations(reg, AS_OF)
    assert expired.columns == raw.columns
    assert row_ids(expired) == [1, 2, 8]
    assert row_ids(marts.expiring_registrations(reg, AS_OF)) == [3, 4]


def test_registrations_per_year(reg):
    got = {tuple(r) for r in marts.registrations_per_year(reg).collect()}
    assert got == {(2020, DOM, 2), (2021, FOR, 3), (2022, DOM, 1), (2022, FOR, 2)}


def test_top_manufacturers(reg):
    got = [tuple(r) for r in marts.top_manufacturers(reg).orderBy("registrant_origin", "rank").collect()]
    assert got == [("Beta", FOR, 2, 1), ("Delta", FOR, 2, 2), ("Gamma", FOR, 1, 3), (None, FOR, 1, 4),
                   ("Alpha", DOM, 2, 1), ("Beta", DOM, 1, 2)]


def test_category_by_origin_order(reg):
    got = [(r["category_code"], r["manufacturing_origin"], r["registration_count"])
           for r in marts.category_by_origin(reg).collect()]
    assert got == [(0, FOR, 1), (1, FOR, 1), (1, DOM, 1), (2, FOR, 1), (7, FOR, 2), (8, FOR, 1)]
    names = {r["category_code"]: r["category_name"] for r in marts.category_by_origin(reg).collect()}
    assert names[0] == names[8] == "Không xác định"


def test_address_dimension_from_empty_state(spark, reg):
    empty = spark.createDataFrame([], ADDRESS_SCHEMA)
    dim = addr.extend_dimension(reg, empty).orderBy("id").collect()
    assert [(r["id"], r["diachisanxuat"], r["nuocsanxuat"]) for r in dim] == [
        (1, " , ", "Atlantis"), (2, " 1 LÊ LỢI, HUẾ ", "việt nam"), (3, "1 Lê Lợi, Huế", "Việt Nam"),
        (4, "Equator", "Ecuador"), (5, "Lot 9,, Pune", "India"), (6, "Nowhere", "France / Germany")]


def test_candidates_in_order(spark, reg):
    dim = addr.extend_dimension(reg, spark.createDataFrame([], ADDRESS_SCHEMA))
    rows = geo.candidates(dim).collect()
    by_id = {}
    for r in sorted(rows, key=lambda r: (r["address_id"], r["priority"])):
        by_id.setdefault(r["address_id"], []).append(r["place"])
    assert by_id == {1: ["Atlantis"], 2: ["1 LÊ LỢI, HUẾ", "HUẾ", "việt nam"],
                     3: ["1 Lê Lợi, Huế", "Huế", "Việt Nam"], 4: ["Equator", "Ecuador"],
                     5: ["Lot 9, Pune", "Pune", "India"], 6: ["Nowhere", "France"]}


@pytest.mark.parametrize("reject_zero, expected", [
    (False, {2: "16.5,107.6", 3: "16.4637,107.5909", 4: "0.0,-78.45", 5: "18.5,74.0", 6: "46.6,0.0005"}),
    (True, {2: "16.5,107.6", 3: "16.4637,107.5909", 5: "18.5,74.0", 6: "46.6,0.0005"}),
])
def test_geocoding_from_empty_state(spark, reg, places, reject_zero, expected):
    dim = addr.extend_dimension(reg, spark.createDataFrame([], ADDRESS_SCHEMA))
    resolved = geo.resolve_addresses(dim, geo.candidates(dim), places)
    accepted = geo.accepted_geocodes(dim, resolved, reject_zero=reject_zero)
    assert {r["address_id"]: r["location"] for r in accepted.collect()} == expected


def test_production_locations(spark, reg, places):
    dim = addr.extend_dimension(reg, spark.createDataFrame([], ADDRESS_SCHEMA))
    resolved = geo.resolve_addresses(dim, geo.candidates(dim), places)
    stored = geo.stamp(geo.accepted_geocodes(dim, resolved, reject_zero=False))
    out = locations.production_locations(reg, stored)
    rows = {r["registration_no"] or "none": r for r in out.collect()}
    assert out.count() == 8
    assert rows["R1"]["location"] == rows["R2"]["location"] == rows["R7"]["location"] == "16.5,107.6"
    assert rows["none"]["location"] == "46.6,0.0005"
    assert rows["R9"]["geometry"] == (
        '{"type": "Feature", "geometry": {"type": "Point", "coordinates": [-78.45, 0]}, "properties": {}}')
    assert rows["R8"]["latitude"] is None and rows["R8"]["geometry"] is None
    assert rows["R9"]["geometry_text"] == rows["R9"]["geometry"]


def test_empty_input_gives_zero_counts(spark):
    empty = to_working_names(spark.createDataFrame([], EXPORT_SCHEMA))
    assert marts.total_registrations(empty).collect()[0][0] == 0
    assert marts.valid_registrations(empty).collect()[0][0] == 0
    assert marts.registrations_per_year(empty).count() == 0
    assert marts.top_manufacturers(empty).count() == 0


def test_twelve_tied_manufacturers_keep_first_ten_by_name(spark):
    rows = [(1, f"N{i}", "2020-01-01", None, "France", f"M{i:02d}", None, None, 1) for i in range(12)]
    reg = to_working_names(spark.createDataFrame(export_rows(rows), EXPORT_SCHEMA))
    got = [r["manufacturer"] for r in marts.top_manufacturers(reg).orderBy("rank").collect()]
    assert got == [f"M{i:02d}" for i in range(10)]


def test_decomposed_home_country_is_foreign(spark):
    nfd = unicodedata.normalize("NFD", "Việt Nam")
    rows = [(1, "A", "2020-01-01", None, nfd, "X", None, nfd, 1)]
    reg = to_working_names(spark.createDataFrame(export_rows(rows), EXPORT_SCHEMA))
    assert marts.registrations_per_year(reg).collect()[0]["registrant_origin"] == FOR
    assert marts.category_by_origin(reg).collect()[0]["manufacturing_origin"] == FOR


def test_date_columns_work_like_timestamps(spark):
    df = spark.createDataFrame([(dt.date(2025, 8, 31),), (dt.date(2025, 9, 1),), (dt.date(2026, 2, 28),)],
                               "expires_at date").withColumn("registration_no", F.lit("x"))
    assert marts.valid_registrations(df, AS_OF).collect()[0][0] == 2
    assert marts.expiring_registrations(df, AS_OF).count() == 2


def test_tabs_and_nbsp_are_stripped_for_lookup_but_kept_in_the_map_key(spark):
    dim = spark.createDataFrame([(1, "\tLot 1, Huế ", "X")], ADDRESS_SCHEMA)
    assert [r["place"] for r in geo.address_suffix_candidates(dim).orderBy("priority").collect()] == [
        "Lot 1, Huế", "Huế"]
    key = dim.select(F.trim(F.lower("diachisanxuat"))).collect()[0][0]
    assert key == "\tlot 1, huế "


def test_unusable_geocodes_are_dropped_before_dedupe(spark):
    rows = [(1, "A", "X", float("nan"), 1.0, "nan,nan", None), (2, "a ", "Y", None, 1.0, "x", None),
            (3, " A", "Z", 1.0, 2.0, None, None), (4, "A", "W", 5.0, 6.0, "5.0,6.0", None)]
    out = locations.dedupe_geocodes(spark.createDataFrame(rows, GEOCODE_SCHEMA)).collect()
    assert [(r["address_key"], r["address_id"]) for r in out] == [("a", 4)]


def test_upsert_touches_only_new_and_changed_ids(spark):
    old = dt.datetime(2024, 1, 1)
    existing = spark.createDataFrame([(1, "a", "x", 1.0, 1.0, "1.0,1.0", old),
                                      (2, "b", "x", 2.0, 2.0, "2.0,2.0", old)], GEOCODE_SCHEMA)
    updates = geo.stamp(spark.createDataFrame([(2, "b", "x", 3.0, 3.0, "3.0,3.0"), (3, "c", "x", 4.0, 4.0, "4.0,4.0")],
                                              "address_id bigint, diachisanxuat string, nuocsanxuat string, "
                                              "latitude double, longitude double, location string"))
    got = {r["address_id"]: (r["latitude"], r["geocoded_at"]) for r in geo.upsert_geocodes(existing, updates).collect()}
    assert got == {1: (1.0, old), 2: (3.0, geo.GEOCODED_AT), 3: (4.0, geo.GEOCODED_AT)}


# Scripted lookup service: (place list, faulty calls) -> (calls, winning priority)
RETRY_CASES = [
    ({"a, b"}, [], 1, 0),
    ({"a, b"}, [("a, b", 1, "timeout")], 2, 0),
    ({"b"}, [], 3, 1),
    ({"a, b", "b"}, [("a, b", 1, "error")], 2, 1),
    ({"X"}, [], 5, 2),
    ({"a, b", "b", "X"}, [("a, b", 1, "timeout"), ("a, b", 2, "timeout"), ("b", 1, "timeout"),
                          ("b", 2, "timeout"), ("X", 1, "timeout")], 5, None),
]


@pytest.mark.parametrize("known, faults, calls, priority", RETRY_CASES)
def test_retry_policy(spark, known, faults, calls, priority):
    dim = spark.createDataFrame([(1, "a, b", "X/Y")], ADDRESS_SCHEMA)
    places = spark.createDataFrame([(p, 1.0, 2.0) for p in sorted(known)], "place string, latitude double, longitude double")
    fault_df = spark.createDataFrame(faults, "place string, attempt int, outcome string")
    row = geo.lookup_with_retries(dim, geo.candidates(dim), places, fault_df).collect()[0]
    assert row["calls"] == calls
    assert row["priority"] == priority


def test_duplicate_places_fail(spark):
    gaz = spark.createDataFrame([("Huế", 1.0, 2.0)], "place string, latitude double, longitude double")
    with pytest.raises(geo.DuplicatePlaceError):
        geo.place_index(gaz, gaz)


def test_geocode_batch_is_bounded_and_ordered(spark, reg, places):
    dim = addr.extend_dimension(reg, spark.createDataFrame([], ADDRESS_SCHEMA))
    empty = spark.createDataFrame([], GEOCODE_SCHEMA)
    batch = addr.next_geocode_batch(addr.pending_addresses(dim, empty), size=2, after_id=2)
    assert [r["address_id"] for r in batch.collect()] == [3, 4]
    written, table = pipeline.geocode_backlog(dim, empty, places, batch_size=2)
    assert sorted(r["address_id"] for r in written.collect()) == [2]
    assert table.count() == 1


def test_sources_by_name(spark, sf_small):
    from regatlas.sources import connectors
    raw = connectors.read_source(spark, f"parquet:{sf_small}/pharmaceutical_data.parquet")
    assert raw.count() == spark.read.parquet(f"{sf_small}/pharmaceutical_data.parquet").count()
    small = marts.registrations_per_year(to_working_names(raw))
    connectors.write_target(small, "table:registrations_per_year_copy")
    back = connectors.read_source(spark, "table:registrations_per_year_copy")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, small.collect()))
    with pytest.raises(ValueError):
        connectors.read_source(spark, "jdbc:derby:memory:x")


def test_caller_resolver_with_retries_and_rounds(spark):
    import tempfile

    from regatlas.sources.tables import TableStore
    # A scripted stand-in for a remote geocoding service, made up for the test.
    known = {"b": (1.0, 2.0), "X": (3.0, 4.0)}

    def resolver(place):
        if place == "slow, b":
            raise TimeoutError
        if place == "broken, q":
            raise RuntimeError("service error")
        return known.get(place)

    dim = spark.createDataFrame([(1, "a, b", "X"), (2, "slow, b", "Y"), (3, "broken, q", "X/Z"), (4, "zz", "W")],
                                ADDRESS_SCHEMA)
    work = TableStore(spark, tempfile.mkdtemp(prefix="service-"))
    got = {r["address_id"]: (r["place"], r["priority"]) for r in
           pipeline.resolve_with_service(dim, resolver, work).collect()}
    assert got == {1: ("b", 1), 2: ("b", 1), 3: ("X", 2), 4: (None, None)}
    calls = {r["place"]: r["calls"] for r in work.read("service_round_0000").collect()}
    assert calls == {"a, b": 2, "slow, b": 2, "broken, q": 1, "zz": 2}


def test_table_versions_never_overwrite(spark):
    import tempfile

    from regatlas.sources.tables import TableStore
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.read("t") is None
    first = store.replace("t", spark.range(3))
    # A folder left by a competing writer takes the next number; the write moves past it.
    spark.range(1).write.parquet(store.next_path("t"))
    second = store.replace("t", spark.range(5))
    assert first.count() == 3 and second.count() == 5 and store.read("t").count() == 5
    assert store.latest_path("t").endswith("v000003")


def test_repeated_fault_records_count_once(spark):
    dim = spark.createDataFrame([(1, "a, b", "X")], ADDRESS_SCHEMA)
    places = spark.createDataFrame([("b", 1.0, 2.0)], "place string, latitude double, longitude double")
    faults = spark.createDataFrame([("a, b", 1, "timeout"), ("a, b", 1, "timeout")],
                                   "place string, attempt int, outcome string")
    row = geo.lookup_with_retries(dim, geo.candidates(dim), places, faults).collect()
    assert [(r["calls"], r["priority"]) for r in row] == [(3, 1)]


def test_appends_add_rows_without_rewriting(spark):
    import tempfile

    from regatlas.sources.tables import TableStore
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.append("t", spark.range(2))
    path = store.latest_path("t")
    grown = store.append("t", spark.range(2, 5))
    assert store.latest_path("t") == path
    assert sorted(r["id"] for r in grown.collect()) == [0, 1, 2, 3, 4]
