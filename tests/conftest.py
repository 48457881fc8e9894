"""Shared fixtures: one local Spark session with its own warehouse, and the test-data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from regatlas.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="regatlas-test-")
    session = build_session("local[4]", "regatlas-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.regatlas.warehouse": f"{scratch}/warehouse",
        "spark.sql.warehouse.dir": f"{scratch}/spark-warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")
