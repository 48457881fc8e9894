"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

import regatlas

SQL_ROOT = Path(regatlas.__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_ROOT.rglob("*.sql"))}


def duck(data_dir: str):
    con = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, digits)
    return value


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 6) -> None:
    res = duck(data_dir).execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = as_multiset(res.fetchall(), digits)
    got = as_multiset(df.collect(), digits)
    assert df.columns == expected_cols
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
