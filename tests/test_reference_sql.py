"""Every query that has reference SQL returns the same multiset of rows as DuckDB, on the
small scale and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from regatlas.plans import entrypoints
from tests.oracle import assert_matches_sql, reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job = getattr(entrypoints, name)
    assert_matches_sql(job(spark, data_dir), SQL[name], data_dir)
