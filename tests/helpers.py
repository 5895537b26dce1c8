"""Comparison helpers for the tests."""

from __future__ import annotations

import collections
import decimal
import math

import duckdb

from tests.conftest import TABLES


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def as_bag(rows) -> collections.Counter:
    """Rows as a multiset, numbers normalized for comparison."""
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same_rows(got, expected, label: str = "") -> None:
    g, e = as_bag(got), as_bag(expected)
    if g != e:
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(expected)} expected; "
            f"only got {list((g - e).items())[:3]}; only expected {list((e - g).items())[:3]}"
        )
