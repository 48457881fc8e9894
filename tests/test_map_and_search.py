"""Place search against brute force, the updated map against its rebuild, and what incremental counts read."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from regatlas.operators import locations, place_search
from regatlas.operators.place_search import most_similar_places
from regatlas.plans import entrypoints, pipeline
from regatlas.schema import ADDRESS_SCHEMA, GEOCODE_SCHEMA
from regatlas.sources import registry
from regatlas.sources.tables import TableStore


def _pieces(text: str) -> set[str]:
    plain = regex.sub(r"\p{M}", "", unicodedata.normalize("NFD", text.lower())).replace("đ", "d")
    return {f"  {w} "[i:i + 3] for w in regex.findall(r"[\p{L}\p{Nd}]+", plain) for i in range(len(w) + 1)}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_similar_places_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    gazetteer = {r.place: (r.latitude, r.longitude) for r in registry.read_table(spark, data_dir, registry.GAZETTEER).collect()}
    localities = registry.read_table(spark, data_dir, registry.LOCALITIES).collect()
    places = {r.place: (r.latitude, r.longitude) for r in localities} | gazetteer
    exact = set(gazetteer) | {r.place for r in localities if r.level != "country"}
    pieces = {place: _pieces(place) for place in places}
    want = set()
    suffixes: dict = {}
    for r in entrypoints.address_suffix_candidates(spark, data_dir).collect():
        suffixes.setdefault(r.address_id, set()).add(r.place)
    for r in registry.read_addresses(spark, data_dir).collect():
        own = _pieces(r.diachisanxuat)
        if own and not suffixes.get(r.id, set()) & exact:
            score, place = max(((len(own & p) / len(own | p), [-ord(c) for c in name] + [1], name) for name, p in pieces.items()))[::2]
            if score >= 0.6:
                want.add((r.id, r.diachisanxuat, place, score, *places[place]))
    got = entrypoints.match_places_by_similarity(spark, data_dir).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 0


def test_search_finds_altered_place_names(spark):
    # Place names made up for the test, then reordered, stripped of accents or misspelt.
    names = ["Phường Thạnh Xuân, Quận Đông Hải", "Industrial Estate North, Marsel", "Rue des Érables, Trévigny"]
    altered = ["quan dong hai phuong thanh xuan", "INDUSTRAL ESTATE, NORTH MARSEL", "Trevigny; rue des erables", "nothing alike", "", " , "]
    places = spark.createDataFrame([(n, float(i), 1.0) for i, n in enumerate(names)], "place string, latitude double, longitude double")
    found = most_similar_places(spark.createDataFrame([(i, a, "X") for i, a in enumerate(altered)], ADDRESS_SCHEMA), places)
    assert {r.address_id: r.place for r in found.collect()} == dict(enumerate(names))


def test_search_among_alike_places_makes_no_row_per_pair(spark, monkeypatch):
    monkeypatch.setattr(place_search, "ADDRESS_GROUP", 7)
    monkeypatch.setattr(place_search, "PLACE_GROUP", 5)
    # Names made up for the test; all share most of their pieces, and some are equally similar.
    names = [f"Lot {i}, Marsel Road, Torpal" for i in range(10, 40)]
    texts = [f"lot {i} MARSEL ROAD torpal x" for i in range(25, 60)]
    places = spark.createDataFrame([(n, float(i), 1.0) for i, n in enumerate(names)], "place string, latitude double, longitude double")
    found = most_similar_places(spark.createDataFrame([(i, a, "X") for i, a in enumerate(texts)], ADDRESS_SCHEMA), places)
    want = {}
    for i, text in enumerate(texts):
        own = _pieces(text)
        want[i] = min((-len(own & _pieces(n)) / len(own | _pieces(n)), n) for n in names)
    assert {r.address_id: (-r.similarity, r.place) for r in found.collect()} == want
    assert "[piece#" not in found._jdf.queryExecution().executedPlan().toString()


def test_updated_map_equals_its_rebuild(spark, sf_small, tmp_path):
    reg, old = registry.load_registrations(spark, sf_small), registry.read_geocodes(spark, sf_small)
    new = entrypoints.regeocode_all_addresses(spark, sf_small).where("address_id % 7 <> 0")  # some points go
    store = TableStore(spark, str(tmp_path))
    changes = pipeline.refresh_map(spark, reg, old, new, store)
    assert changes.where("new_latitude is null").count() and changes.where("old_latitude is null").count()
    whole = locations.production_locations(reg, new)
    assert Counter(store.read("production_locations").collect()) == Counter(whole.collect())
    assert pipeline.refresh_map(spark, reg, new, new, store).count() == 0
    none = pipeline.refresh_map(spark, reg, new, spark.createDataFrame([], GEOCODE_SCHEMA), store)
    assert none.where("new_latitude is not null").count() == 0 < none.count()


def test_incremental_counts_open_only_new_months(spark, sf_small, tmp_path):
    store, cutoff = TableStore(spark, str(tmp_path)), dt.datetime(2024, 3, 10)
    got = pipeline.yearly_counts_incremental(spark, sf_small, store, cutoff)
    whole = pipeline.marts.registrations_per_year(registry.load_registrations(spark, sf_small))
    assert Counter(got.collect()) == Counter(whole.collect())
    months = store.read("registrations_by_month")
    update = pipeline.loaded_since(months, cutoff)
    read = {r[0].split("load_month=")[1][:7] for r in update.select(F.col("_metadata.file_path")).distinct().collect()}
    assert read and min(read) >= "2024-03"
    plan = update._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_month" in plan and "2024-03" in plan.split("PartitionFilters: ")[1].split("]")[0]
