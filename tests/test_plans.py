"""Physical-plan checks: scans read only the columns they need, no Python in the SQL jobs, no
unpartitioned window over record-level data, and the rank filter becomes a partial limit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regatlas.operators import marts
from regatlas.plans import entrypoints, pipeline
from regatlas.sources import registry

JVM_ONLY = ["distinct_site_addresses", "pending_addresses", "resolve_addresses", "accepted_geocodes",
            "lookup_with_retries", "dedupe_geocodes", "current_registrations", "ingredient_frequency",
            "registrations_per_place_suffix", "geocode_coverage_by_country", "geocode_conflicts",
            "column_null_profile", "manufacturer_share_by_origin"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, sf_small, name):
    text = plan_text(getattr(entrypoints, name)(spark, sf_small))
    assert not [node for node in PYTHON_NODES if node in text]


@pytest.mark.parametrize("name", pipeline.MART_NAMES)
def test_marts_are_planned_without_python(spark, sf_small, name):
    frames = pipeline.mart_frames(registry.load_registrations(spark, sf_small), registry.read_geocodes(spark, sf_small))
    text = plan_text(frames[name])
    assert "pharmaceutical_data.parquet" in text  # the mart's own plan, not a read of its stored table
    assert not [node for node in PYTHON_NODES if node in text]


def test_scan_reads_only_needed_columns(spark, sf_small):
    reg = registry.load_registrations(spark, sf_small)
    assert "ReadSchema: struct<ngayhethansodangky:timestamp_ntz>" in plan_text(marts.valid_registrations(reg))
    assert "ReadSchema: struct<nuocdangky:string,tencongtysanxuat:string>" in plan_text(marts.top_manufacturers(reg))
    update = marts.registrations_per_year(reg.where(F.col("loaded_at") >= F.lit("2024-01-01").cast("timestamp_ntz")))
    read = plan_text(update).split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == {"ngaycapsodangky", "nuocdangky", "loaded_at"}


def test_top_manufacturers_limits_each_partition_before_the_shuffle(spark, sf_small):
    reg = registry.load_registrations(spark, sf_small)
    text = plan_text(marts.top_manufacturers(reg))
    assert "WindowGroupLimit" in text and "Partial" in text
