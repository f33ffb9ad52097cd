"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "traffic_raw", "report_responses", "sitemaps", "site_pages",
    "pages_raw", "vectors", "questions", "markdown_files",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, str):
        return _norm(value.tolist())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if value is pd.NaT:
        return None
    return value


def _key(row: tuple) -> str:
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> None:
    got_raw = [tuple(_norm(v) for v in r) for r in df.collect()]
    want_raw = [tuple(_norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()]
    assert len(got_raw) == len(want_raw), (len(got_raw), len(want_raw))
    if ordered:
        for g, w in zip(got_raw, want_raw):
            assert _close(g, w), (g, w)
    got, want = sorted(got_raw, key=_key), sorted(want_raw, key=_key)
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
