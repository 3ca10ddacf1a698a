"""Comparison of a DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import DataFrame

TABLES = ["push_events", "people", "person_updates", "categories", "article_lines", "person_json", "person_lines"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> None:
    """Same column names and the same multiset of rows as the SQL."""
    cols, expected = duckdb_rows(folder, sql)
    assert list(df.columns) == cols
    got = normalized_rows(df.collect())
    want = normalized_rows(expected)
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        pytest.fail(f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")
