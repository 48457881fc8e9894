"""Queries without reference SQL, checked against brute force, exact laws or held-out accuracy."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regatlas.operators import addresses as addr
from regatlas.operators import approx, entities, ml
from regatlas.plans import entrypoints
from regatlas.sources import registry
from tests.oracle import duck

FOLDERS = ["sf_small", "odd_dir"]


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for node, key in links:
        by_key[key].append(node)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in comp.values() for n in ms}


@pytest.mark.parametrize("folder", FOLDERS)
def test_manufacturer_clusters_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    nodes = [r[0] for r in con.execute(
        "SELECT DISTINCT tencongtysanxuat FROM pharmaceutical_data WHERE tencongtysanxuat IS NOT NULL").fetchall()]
    rows = con.execute("SELECT tencongtysanxuat, diachisanxuat FROM pharmaceutical_data "
                       "WHERE tencongtysanxuat IS NOT NULL AND diachisanxuat IS NOT NULL").fetchall()
    links = set()
    for name, address in rows:
        key = address.lower().strip(" ")
        # Unicode White_Space is str.isspace() without the separators U+001C-U+001F.
        if any(not ((ch.isspace() and ch not in "\x1c\x1d\x1e\x1f") or ch == ",") for ch in key):
            links.add((name, key))
    # Python's lower() and Spark's lower() agree on these texts; keys only group rows.
    expected = _union_find(nodes, sorted(links))
    got = {r["manufacturer"]: (r["cluster"], r["cluster_size"])
           for r in entrypoints.manufacturer_clusters(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample_sizes_are_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reg = registry.load_registrations(spark, data_dir)
    sample = approx.sampled_registration_audit(reg)
    strata = (reg.where(F.col("category_code").isNotNull())
              .groupBy(F.when(F.lower("registrant_country") == "việt nam", "Trong nước")
                       .otherwise("Nước ngoài").alias("registrant_origin"), "category_code").count().collect())
    expected = {(r["registrant_origin"], r["category_code"]): math.ceil(r["count"] / 100) for r in strata}
    got = Counter((r["registrant_origin"], r["category_code"]) for r in sample.collect())
    assert dict(got) == expected


def test_stratified_sample_is_exact_for_a_hot_stratum(spark):
    df = spark.range(0, 20_000).select(F.when(F.col("id") < 19_000, "hot").otherwise("cold").alias("s"), "id")
    got = Counter(r["s"] for r in approx.stratified_sample(df, ["s"], 0.01, seed=3).collect())
    assert got == {"hot": 190, "cold": 10}


def test_stratified_sample_moves_no_stratum_to_one_task(spark, tmp_path):
    spark.range(0, 5_000).select((F.col("id") % 3).alias("s"), "id").write.parquet(f"{tmp_path}/rows")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent to every task
    try:
        sample = approx.stratified_sample(spark.read.parquet(f"{tmp_path}/rows"), ["s"], 0.01)
        assert sample.count() == 51
        # The bounds are joined to the rows three times: to count the band, for the sure rows and for the band.
        assert sample._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") >= 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_approximate_aggregates_within_tolerance(spark):
    data_dir = str(request_dir("sf0.01"))
    con = duck(data_dir)
    exact = dict(con.execute("SELECT year(ngaycapsodangky), count(DISTINCT tencongtysanxuat) FROM pharmaceutical_data "
                             "WHERE ngaycapsodangky IS NOT NULL AND tencongtysanxuat IS NOT NULL GROUP BY 1").fetchall())
    est = {r["year"]: r["manufacturers"] for r in entrypoints.approx_distinct_manufacturers_per_year(spark, data_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[y] - exact[y]) <= 0.1 * exact[y] for y in exact)

    days = defaultdict(list)
    for code, d in con.execute(
            "SELECT phanloaithuocenum, epoch_us(ngayhethansodangky - ngaycapsodangky) / 86400e6 FROM pharmaceutical_data "
            "WHERE phanloaithuocenum IS NOT NULL AND ngayhethansodangky >= ngaycapsodangky").fetchall():
        days[code].append(d)
    quant = {r["category_code"]: r for r in entrypoints.approx_validity_quantiles(spark, data_dir).collect()}
    for code, values in days.items():
        values.sort()
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            true = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(quant[code][col] - true) <= 0.02 * abs(true) + 1e-9


def test_top_ingredients_meet_the_error_bounds(spark, sf_small):
    exact = {r["ingredient"]: r["registrations"] for r in entrypoints.ingredient_frequency(spark, sf_small).collect()}
    n = registry.raw_registrations(spark, sf_small).where(F.col("hoatchat").isNotNull()).count()
    got = {r["ingredient"]: r["registrations"] for r in entrypoints.approx_top_ingredients(spark, sf_small).collect()}
    assert {i for i, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[i] >= 0.005 * n and abs(got[i] - exact[i]) <= 0.01 * exact[i] for i in got)


def request_dir(name):
    from tests.conftest import data_root
    return data_root() / name


def test_category_classifier_held_out_accuracy(spark):
    data_dir = str(request_dir("sf0.01"))
    out = entrypoints.category_classifier(spark, data_dir)
    rows = out.collect()
    recent = registry.raw_registrations(spark, data_dir).where(F.col("loaded_at") >= "2024-01-01").count()
    assert len(rows) == recent
    assert all(1 <= r["predicted_code"] <= 7 for r in rows)
    known = [r for r in rows if r["phanloaithuocenum"] is not None and 1 <= r["phanloaithuocenum"] <= 7]
    assert sum(r["predicted_code"] == r["phanloaithuocenum"] for r in known) >= 0.8 * len(known)


def test_new_address_ids_are_unique_above_existing_and_partition_free(spark, odd_dir):
    reg = registry.load_registrations(spark, odd_dir)
    dim = registry.read_addresses(spark, odd_dir)
    top = addr.max_id(dim)
    pairs = addr.unseen_pairs(addr.distinct_addresses(reg), dim)
    few = {(r["diachisanxuat"], r["nuocsanxuat"]): r["id"] for r in addr.assign_address_ids(pairs, top, 3).collect()}
    many = {(r["diachisanxuat"], r["nuocsanxuat"]): r["id"] for r in addr.assign_address_ids(pairs, top, 11).collect()}
    assert few == many
    assert sorted(few.values()) == list(range(top + 1, top + 1 + len(few)))
    assert len(few) == pairs.count()


def test_extracting_twice_adds_nothing(spark, odd_dir):
    reg = registry.load_registrations(spark, odd_dir)
    dim = registry.read_addresses(spark, odd_dir)
    once = addr.extend_dimension(reg, dim)
    once_rows = sorted(tuple(r) for r in once.collect())
    twice_rows = sorted(tuple(r) for r in addr.extend_dimension(reg, once).collect())
    assert once_rows == twice_rows
    before = {r["id"]: (r["diachisanxuat"], r["nuocsanxuat"]) for r in dim.collect()}
    after = {r[0]: (r[1], r[2]) for r in once_rows}
    assert all(after[i] == pair for i, pair in before.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_expiry_laws(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reg = registry.load_registrations(spark, data_dir)
    valid = entrypoints.valid_registrations(spark, data_dir).collect()[0][0]
    expired = entrypoints.expired_registrations(spark, data_dir).count()
    nulls = reg.where(F.col("expires_at").isNull()).count()
    assert valid + expired + nulls == reg.count()
    assert entrypoints.production_locations(spark, data_dir).count() == reg.where(
        F.col("site_address").isNotNull()).count()


def test_refresh_twice_changes_nothing(spark, sf_small):
    first = sorted(tuple(r) for r in entrypoints.refresh_registry(spark, sf_small).collect())
    second = sorted(tuple(r) for r in entrypoints.refresh_registry(spark, sf_small).collect())
    assert first == second
    assert [r[0] for r in first if r[0] in ("total_registrations", "valid_registrations")] and \
        all(r[1] == 1 for r in first if r[0] in ("total_registrations", "valid_registrations"))


def test_entity_matching_joins_spelling_variants(spark):
    # Invented company names for the test.
    names = ["Công ty TNHH Dược phẩm Hòa Bình", "CONG TY TNHH DUOC PHAM HOA BINH", "Duoc pham Hoa Binh Co., Ltd",
             "Công ty TNHH Dược phẩm Hoà Bình.", "Sunrise Pharmaceuticals Pvt. Ltd.", "Sunrise Pharmaceutical Pvt Ltd",
             "Blue River Laboratories GmbH", "Công ty Cổ phần Dược Minh Long"]
    reg = spark.createDataFrame([(n,) for n in names], "manufacturer string")
    got = {r["manufacturer"]: r["entity"] for r in entities.manufacturer_entity_matching(reg).collect()}
    assert len({got[n] for n in names[:4]}) == 1
    assert got[names[4]] == got[names[5]]
    assert len({got[names[0]], got[names[4]], got[names[6]], got[names[7]]}) == 4


def test_site_clusters_assign_every_site_to_its_nearest_centre(spark, sf_small):
    out = entrypoints.site_kmeans_clusters(spark, sf_small).collect()
    usable = duck(sf_small).execute("SELECT count(*) FROM geocoded_addresses "
                                    "WHERE isfinite(latitude) AND isfinite(longitude)").fetchall()[0][0]
    assert len(out) == usable
    centres = {r["cluster"]: (r["center_latitude"], r["center_longitude"]) for r in out}

    def vec(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)

    for r in out[:200]:
        p = vec(r["latitude"], r["longitude"])
        dots = {c: sum(x * y for x, y in zip(p, vec(*ll))) for c, ll in centres.items()}
        assert dots[r["cluster"]] >= max(dots.values()) - 1e-6


def test_volume_forecast_beats_flat_history_on_held_out_year(spark):
    data_dir = str(request_dir("sf0.1"))
    monthly = ml.monthly_issue_counts(registry.load_registrations(spark, data_dir))
    last = monthly.agg(F.max("month")).first()[0]
    cut = F.add_months(F.lit(last), -12)
    train = monthly.where(F.col("month") <= cut)
    held = {(r["registrant_origin"], r["month"]): r["registrations"] for r in monthly.where(F.col("month") > cut).collect()}
    fc = {(r["registrant_origin"], r["forecast_month"]): r["forecast"] for r in ml.volume_forecast(train).collect()}
    assert set(fc) == set(held)
    flat = {o: v for o, v in train.where(F.col("month") > F.add_months(cut, -12)).groupBy("registrant_origin")
            .agg(F.avg("registrations")).collect()}
    err = sum(abs(fc[k] - v) for k, v in held.items())
    flat_err = sum(abs(flat[k[0]] - v) for k, v in held.items())
    assert err <= flat_err


def test_nearest_locality_does_not_depend_on_the_grid(spark, sf_small):
    from regatlas.operators import geo_checks
    geocodes = registry.read_geocodes(spark, sf_small)
    localities = registry.read_table(spark, sf_small, registry.LOCALITIES)
    found = [{r["address_id"]: (r["place"], round(r["distance_km"], 6))
              for r in geo_checks.nearest_locality(geocodes, localities, cells=cells).collect()}
             for cells in (geo_checks.GRID_CELLS, (360,))]  # the single cell compares all with all
    assert found[0] == found[1] and found[0]


def test_refresh_after_a_stop_converges(spark, sf_small):
    import tempfile

    from regatlas.plans import pipeline
    from regatlas.sources.tables import TableStore
    fresh = TableStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    expected = sorted(map(tuple, pipeline.refresh_registry(spark, sf_small, fresh).collect()))
    # A run that stopped after writing the dimension, then a full rerun.
    stopped = TableStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    pipeline.extract_addresses(registry.load_registrations(spark, sf_small),
                               registry.read_addresses(spark, sf_small), stopped)
    resumed = sorted(map(tuple, pipeline.refresh_registry(spark, sf_small, stopped).collect()))
    assert resumed == expected
    ids = stopped.read(registry.ADDRESSES).groupBy("id").count().where("count > 1").count()
    assert ids == 0


def test_geocode_conflicts_blocks_give_the_same_distances(spark, odd_dir):
    from regatlas.operators import geo_checks
    geocodes = registry.read_geocodes(spark, odd_dir)
    whole = {r["address_key"]: (r["rows"], r["points"], round(r["max_km"], 6))
             for r in geo_checks.geocode_conflicts(geocodes).collect()}
    split = {r["address_key"]: (r["rows"], r["points"], round(r["max_km"], 6))
             for r in geo_checks.geocode_conflicts(geocodes, block=1).collect()}
    assert whole and whole == split


def test_components_of_a_long_chain(spark):
    from regatlas.operators.graph import connected_components
    # A chain n0 - n1 - ... - n199 linked through keys k0..k198, node names in scrambled order.
    names = [f"n{(i * 37) % 200:03d}" for i in range(200)]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    links = spark.createDataFrame([(names[i], f"k{i}") for i in range(199)] +
                                  [(names[i + 1], f"k{i}") for i in range(199)], "node string, key string")
    labels = {r["node"]: r["component"] for r in connected_components(nodes, links).collect()}
    assert set(labels.values()) == {min(names)}


def test_geocode_rounds_resume_after_a_stop_and_start_anew_when_done(spark, sf_small):
    import tempfile

    from regatlas.operators import geocoding as geo
    from regatlas.plans import pipeline
    from regatlas.sources.tables import TableStore
    addresses = registry.read_addresses(spark, sf_small)
    places = geo.place_index(*registry.read_places(spark, sf_small))

    class Stopping(TableStore):
        written: list[str] = []
        stop_at = "round_0002"

        def replace(self, name, df, attempts=3):
            if self.stop_at and name.endswith(self.stop_at):
                raise InterruptedError(name)
            self.written.append(name)
            return super().replace(name, df, attempts)

    work = Stopping(spark, tempfile.mkdtemp(prefix="rounds-"))
    with pytest.raises(InterruptedError):
        pipeline.geocode_rounds(addresses, places, work)
    work.stop_at = None
    first = sorted(map(tuple, pipeline.geocode_rounds(addresses, places, work).collect()))
    assert len(set(work.written)) == len(work.written)  # finished rounds were not looked up again
    fewer = sorted(map(tuple, pipeline.geocode_rounds(addresses, places.limit(0), work).collect()))
    assert sum(r[2] for r in first) > 0 == sum(r[2] for r in fewer)


def test_entity_matching_agrees_with_clerks(spark):
    """Judged name pairs: no different companies are joined, and most spellings of one company are."""
    pairs = spark.read.parquet(str(request_dir("sf0.01")) + "/manufacturer_name_pairs.parquet").where("same_company is not null")
    names = pairs.selectExpr("name_a as manufacturer").union(pairs.selectExpr("name_b"))
    entity = {r["manufacturer"]: r["entity"] for r in entities.manufacturer_entity_matching(names).collect()}
    judged = [(r["same_company"], entity[r["name_a"]] == entity[r["name_b"]]) for r in pairs.collect()]
    joined = [same for same, found in judged if found]
    assert sum(joined) >= 0.98 * len(joined)
    assert sum(joined) >= 0.8 * sum(same for same, _ in judged)
    # Names made up for the test: swapped letters and decomposed accents match, word order and added words don't.
    made = ["Hetero", "Hetreo", "Phước Mỹ", unicodedata.normalize("NFD", "Phước Mỹ"), "Phước Mỹ Long", "Thuận Long", "Long Thuận"]
    frame = spark.createDataFrame([(n,) for n in made], "manufacturer string")
    got = {r["manufacturer"]: r["entity"] for r in entities.manufacturer_entity_matching(frame).collect()}
    assert got["Hetero"] == got["Hetreo"] and len(set(got.values())) == 5
