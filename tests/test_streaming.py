"""Streaming jobs on landing folders built by the tests: restarts, batch sizes, exactly-once.

All records are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from regatlas.schema import ADDRESS_SCHEMA, EXPORT_SCHEMA
from regatlas.sources.tables import TableStore
from regatlas.streaming import jobs


def record(no, issued, loaded, country="Việt Nam", address="Lot 1, Huế", site="Việt Nam", name="A", expires=None):
    values = {c: None for c in EXPORT_SCHEMA.fieldNames()}
    values.update(sodangky=no, ngaycapsodangky=issued and dt.datetime.fromisoformat(issued),
                  ngayhethansodangky=expires and dt.datetime.fromisoformat(expires),
                  nuocdangky=country, tencongtysanxuat=name, diachisanxuat=address, nuocsanxuat=site,
                  loaded_at=dt.datetime.fromisoformat(loaded))
    return tuple(values[c] for c in EXPORT_SCHEMA.fieldNames())


def land(spark, landing, index, rows):
    spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival_{index:04d}")


ARRIVALS = [
    [record("R1", "2020-01-10", "2020-02-01 10:00:00"), record("R2", "2020-01-20", "2020-02-01 10:00:00"),
     record(None, "2019-05-01", "2020-02-02 00:00:00")],
    [record("R1", "2020-01-10", "2020-03-01 00:00:00", name="B"),  # a reload of R1: not emitted again
     record("R3", "2019-11-01", "2020-03-01 00:00:00", country="France", address="x, Pune", site="India"),
     record("R4", "2020-02-20", "2020-03-01 00:00:00")],
    [record("R5", "2019-12-01", "2020-04-01 00:00:00", address="Lot 1, Huế"),
     record("R6", None, "2020-04-02 00:00:00", address="y, Pune", site="India")],
]


def test_restart_resumes_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, store = f"{work}/landing", TableStore(spark, f"{work}/tables")
    land(spark, landing, 0, ARRIVALS[0])
    first = jobs.registrations_per_year_stream(jobs.registration_stream(spark, landing), store, f"{work}/cp")
    assert {tuple(r) for r in first.collect()} == {(2020, "Trong nước", 2), (2019, "Trong nước", 1)}
    land(spark, landing, 1, ARRIVALS[1])
    land(spark, landing, 2, ARRIVALS[2])
    again = jobs.registrations_per_year_stream(jobs.registration_stream(spark, landing), store, f"{work}/cp")
    assert {tuple(r) for r in again.collect()} == {
        (2020, "Trong nước", 4), (2019, "Trong nước", 2), (2019, "Nước ngoài", 1)}


def test_dedupe_keeps_first_arrival_across_batches_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    land(spark, landing, 0, ARRIVALS[0])
    jobs.dedupe_registrations_stream(jobs.registration_stream(spark, landing), f"{work}/out", f"{work}/cp")
    land(spark, landing, 1, ARRIVALS[1])
    out = jobs.dedupe_registrations_stream(jobs.registration_stream(spark, landing), f"{work}/out", f"{work}/cp")
    got = sorted((r["sodangky"] or "-", r["tencongtysanxuat"]) for r in out.collect())
    assert got == [("-", "A"), ("R1", "A"), ("R2", "A"), ("R3", "A"), ("R4", "A")]


def test_new_addresses_added_once_with_fresh_ids(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    for i, rows in enumerate(ARRIVALS):
        land(spark, landing, i, rows)
    start = spark.createDataFrame([(7, "Lot 1, Huế", "Việt Nam")], ADDRESS_SCHEMA)
    out = jobs.new_addresses_stream(jobs.registration_stream(spark, landing), start, f"{work}/out", f"{work}/cp")
    rows = {(r["diachisanxuat"], r["nuocsanxuat"]): r["id"] for r in out.collect()}
    assert rows[("Lot 1, Huế", "Việt Nam")] == 7
    assert set(rows) == {("Lot 1, Huế", "Việt Nam"), ("x, Pune", "India"), ("y, Pune", "India")}
    assert sorted(rows.values())[1:] == [8, 9]


def _daily(spark, batches, files_per_batch):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    for i, rows in enumerate(batches):
        land(spark, landing, i, rows)
    daily, late = jobs.daily_issue_counts_stream(
        jobs.registration_stream(spark, landing, files_per_batch), f"{work}/out", f"{work}/cp")
    return {(r["issue_day"], r["on_time"], r["late"]) for r in daily.collect()}, late.count()


def test_daily_counts_do_not_depend_on_batch_size(spark):
    one_by_one = _daily(spark, ARRIVALS, 1)
    all_at_once = _daily(spark, ARRIVALS, 10)
    assert one_by_one == all_at_once
    counts, late = one_by_one
    d = dt.date
    assert counts == {(d(2020, 1, 10), 2, 0), (d(2020, 1, 20), 1, 0), (d(2019, 5, 1), 0, 1),
                      (d(2019, 11, 1), 0, 1), (d(2020, 2, 20), 1, 0), (d(2019, 12, 1), 0, 1)}
    assert late == 3


def test_expiry_status_stream_tags_every_record(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    land(spark, landing, 0, [record("E1", "2020-01-01", "2021-01-01 00:00:00", expires="2025-08-31 00:00:00"),
                             record("E2", "2020-01-01", "2021-01-01 00:00:00", expires="2025-08-31 12:00:00"),
                             record("E3", "2020-01-01", "2021-01-01 00:00:00", expires="2026-02-28 12:00:00"),
                             record("E4", "2020-01-01", "2021-01-01 00:00:00")])
    out = jobs.expiry_status_stream(jobs.registration_stream(spark, landing), f"{work}/out", f"{work}/cp")
    assert {r["registration_no"]: r["status"] for r in out.collect()} == {
        "E1": "expired", "E2": "expiring", "E3": "valid", "E4": "unknown"}
    out = jobs.expiry_status_stream(jobs.registration_stream(spark, landing), f"{work}/out", f"{work}/cp")
    assert out.where(F.col("registration_no") == "E1").count() == 1
