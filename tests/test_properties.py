"""Randomised checks against plain-Python brute force, and input validation.

Rows are generated for the tests and include odd values: nulls, case and space
variants of the home country, decomposed accents, repeated rows.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regatlas.functions.labels import DOMESTIC, FOREIGN
from regatlas.operators import marts
from regatlas.schema import EXPORT_SCHEMA
from regatlas.sources import registry
from regatlas.sources.registry import MissingColumnsError, to_working_names

COUNTRIES = ["Việt Nam", "VIỆT NAM", "Việt Nam ", "Viet Nam", "Việt Nam", "India", None]
NAMES = ["Alpha", "alpha", "Beta", "Gamma ", None]
DAYS = [dt.datetime(2025, 8, 31), dt.datetime(2025, 8, 31, 12), dt.datetime(2026, 2, 28),
        dt.datetime(2026, 2, 28, 12), dt.datetime(2019, 1, 1), dt.datetime(2030, 5, 5), None]

row = st.tuples(st.sampled_from(COUNTRIES), st.sampled_from(NAMES), st.sampled_from(DAYS), st.sampled_from(DAYS))


def build(spark, rows, partitions):
    records = []
    for country, name, issued, expires in rows:
        values = {c: None for c in EXPORT_SCHEMA.fieldNames()}
        values.update(sodangky="N", nuocdangky=country, tencongtysanxuat=name, ngaycapsodangky=issued,
                      ngayhethansodangky=expires, loaded_at=dt.datetime(2025, 1, 1))
        records.append(tuple(values[c] for c in EXPORT_SCHEMA.fieldNames()))
    return to_working_names(spark.createDataFrame(records, EXPORT_SCHEMA).repartition(partitions))


def origin(country):
    return DOMESTIC if country is not None and country.lower() == "việt nam" else FOREIGN


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=30), partitions=st.integers(1, 5))
def test_marts_match_brute_force(spark, rows, partitions):
    reg = build(spark, rows, partitions)
    as_of = dt.datetime(2025, 8, 31)
    horizon = dt.datetime(2026, 2, 28)
    per_year = Counter((issued.year, origin(c)) for c, _, issued, _ in rows if issued is not None)
    assert {(r[0], r[1]): r[2] for r in marts.registrations_per_year(reg).collect()} == dict(per_year)
    valid = sum(1 for *_, e in rows if e is not None and e > as_of)
    assert marts.valid_registrations(reg).collect()[0][0] == valid
    assert marts.expiring_registrations(reg).count() == sum(
        1 for *_, e in rows if e is not None and as_of < e <= horizon)
    counts = Counter((name, origin(c)) for c, name, _, _ in rows)
    expected = []
    for o in (DOMESTIC, FOREIGN):
        group = sorted(((n, k) for (n, oo), k in counts.items() if oo == o),
                       key=lambda item: (-item[1], item[0] is None, item[0] or ""))
        expected += [(n, o, k, i + 1) for i, (n, k) in enumerate(group[:10])]
    assert sorted(map(tuple, marts.top_manufacturers(reg).collect()), key=str) == sorted(expected, key=str)


def test_missing_required_columns_are_named(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    spark.createDataFrame([("x", 1)], "sodangky string, phanloaithuocenum int").write.parquet(
        f"{folder}/pharmaceutical_data.parquet")
    with pytest.raises(MissingColumnsError) as err:
        registry.load_registrations(spark, folder)
    named = set(str(err.value).split(": ", 1)[1].split(", "))
    assert named == {"ngaycapsodangky", "ngayhethansodangky", "nuocdangky", "tencongtysanxuat",
                     "diachisanxuat", "nuocsanxuat"}


# Address texts built from letters, commas and every kind of space the registry shows.
PIECES = ["a", "B", "Huế", ",", ", ", ",,", " ", "\t", "\xa0", "　", "\x1c", " ", "x y"]
address = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
country = st.one_of(st.none(), st.lists(st.sampled_from(["X", " ", "/", "Y", "\t", "Việt Nam"]), max_size=5).map("".join))


def python_candidates(text, nation):
    parts = [p.strip() for p in text.split(",") if p.strip()]
    out = [(i, ", ".join(parts[i:])) for i in range(len(parts))]
    if nation:
        first = nation.split("/")[0].strip()
        if first:
            out.append((len(parts), first))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(address, country), min_size=1, max_size=25))
def test_candidates_match_python_string_rules(spark, rows):
    from regatlas.operators import geocoding as geo
    from regatlas.schema import ADDRESS_SCHEMA
    dim = spark.createDataFrame([(i + 1, a, c if c is not None else "") for i, (a, c) in enumerate(rows)],
                                ADDRESS_SCHEMA)
    got = sorted((r["address_id"], r["priority"], r["place"]) for r in geo.candidates(dim).collect())
    expected = sorted((i + 1, p, place) for i, (a, c) in enumerate(rows)
                      for p, place in python_candidates(a, c if c is not None else ""))
    assert got == expected
