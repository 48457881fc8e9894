"""Jobs on a catalog database, with a reporting date and a caller's geocoding service."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regatlas.__main__ import jobs as listed_jobs
from regatlas.__main__ import main
from regatlas.plans import entrypoints, pipeline
from regatlas.sources import connectors, registry


@pytest.fixture(scope="module")
def catalog(spark, sf_small):
    """A catalog database with the first forty records of the export and no stored addresses."""
    spark.sql("CREATE DATABASE registry_copy")
    registry.raw_registrations(spark, sf_small).orderBy("sodangky", "loaded_at").limit(40).write.saveAsTable(
        "registry_copy.pharmaceutical_data")
    return "table:registry_copy"


def test_refresh_on_a_catalog_with_a_date_and_a_service(spark, catalog):
    def silent(place):
        return None

    def knows_all(place):
        return 10.5, 106.25

    day = dt.date(2020, 1, 1)
    first = dict(map(tuple, entrypoints.refresh_registry(
        spark, catalog, day, dt.datetime(2025, 1, 1), silent).collect()))
    assert first["geocoded_addresses"] == 0 < first["manufacturing_addresses"]
    # Places without an answer are asked again on a later day, and not on the same one.
    same = dict(map(tuple, entrypoints.refresh_registry(
        spark, catalog, day, dt.datetime(2025, 1, 1, 9), knows_all).collect()))
    later = dict(map(tuple, entrypoints.refresh_registry(
        spark, catalog, day, dt.datetime(2025, 1, 2), knows_all).collect()))
    assert same["geocoded_addresses"] == 0
    assert later["geocoded_addresses"] == later["manufacturing_addresses"] == first["manufacturing_addresses"]
    expected = registry.read_table(spark, catalog, registry.REGISTRATIONS).where(
        F.col("ngayhethansodangky") > F.lit("2020-01-01").cast("timestamp_ntz")).count()
    stored = entrypoints.store_for(spark, catalog, "refresh").read("valid_registrations")
    assert stored.first()[0] == expected
    assert entrypoints.valid_registrations(spark, catalog, day).first()[0] == expected


def test_catalog_target_can_be_replaced(spark, catalog):
    for rows in (5, 3):
        connectors.write_target(spark.range(rows), "table:registry_copy.numbers")
        assert spark.table("registry_copy.numbers").count() == rows
    # A plain table, as another tool left it, keeps its name and gets the new rows.
    spark.range(7).write.saveAsTable("registry_copy.plain")
    connectors.write_target(spark.range(2), "table:registry_copy.plain")
    assert spark.table("registry_copy.plain").count() == 2
    # One with other columns is renamed, not deleted.
    connectors.write_target(spark.range(1).selectExpr("id as total"), "table:registry_copy.plain")
    assert spark.table("registry_copy.plain").columns == ["total"]
    kept = [t.name for t in spark.catalog.listTables("registry_copy") if t.name.startswith("plain_until_")]
    assert [spark.table(f"registry_copy.{name}").count() for name in kept] == [2]
    spark.sql("CREATE VIEW registry_copy.seen AS SELECT 1 AS id")
    connectors.write_target(spark.range(4), "table:registry_copy.seen")
    assert spark.table("registry_copy.seen").count() == 4
    with pytest.raises(Exception, match="no_such"):
        connectors.write_target(spark.range(1).selectExpr("assert_true(id < 0, 'no_such_rows')"), "table:registry_copy.numbers")
    assert spark.table("registry_copy.numbers").count() == 3


def test_marts_are_published_by_name(spark, catalog, monkeypatch):
    first = {r.table_name: r for r in pipeline.publish_catalog_marts(spark, "registry_copy", dt.date(2020, 1, 1)).collect()}
    second = {r.table_name: r for r in pipeline.publish_catalog_marts(spark, "registry_copy", dt.date(2025, 1, 1)).collect()}
    assert set(first) == set(pipeline.MART_NAMES)
    assert first["valid_registrations"].value > second["valid_registrations"].value
    assert first["expired_registrations"].row_count < second["expired_registrations"].row_count
    changed = {name for name in first if first[name] != second[name]}
    assert changed <= {"valid_registrations", "expired_registrations", "expiring_registrations"}
    assert second == {r.table_name: r for r in pipeline.publish_catalog_marts(spark, "registry_copy", dt.date(2025, 1, 1)).collect()}

    def broken(reg):
        return reg.selectExpr("assert_true(false, 'broken mart') AS total")

    monkeypatch.setattr(pipeline.marts, "total_registrations", broken)
    with pytest.raises(Exception, match="broken mart"):
        pipeline.publish_catalog_marts(spark, "registry_copy", dt.date(2020, 1, 1))
    assert spark.table("registry_copy.total_registrations").first()[0] == second["total_registrations"].value
    assert spark.table("registry_copy.valid_registrations").first()[0] == first["valid_registrations"].value


def test_command_line(catalog, spark, capsys):
    assert main(["valid_registrations", catalog, "--as-of", "1990-01-01", "--to", "table:registry_copy.valid"]) == 0
    dated = registry.read_table(spark, catalog, registry.REGISTRATIONS).where("ngayhethansodangky is not null").count()
    assert spark.table("registry_copy.valid").first()[0] == dated
    with pytest.raises(SystemExit):
        main(["total_registrations", catalog, "--as-of", "1990-01-01"])
    assert "takes no as_of" in capsys.readouterr().err
    assert "store_for" not in listed_jobs() and "refresh_registry" in listed_jobs()
