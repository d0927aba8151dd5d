"""Comparison of Spark results with DuckDB rows over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

PROVIDER_TABLES = ["provider_score", "accommodation", "provider_accommodation", "registry_raw", "api_responses",
                   "health_provider", "specialties", "certification", "price_params",
                   "provider_specialties", "provider_certification", "health_provider_services", "service_evaluation",
                   "task_events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROVIDER_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_df, duck_rows, columns, key=None):
    """Compare a Spark result with DuckDB rows as multisets, doubles to 1e-9 relative."""
    got = rows_of(spark_df, columns)
    want = [tuple(_fix(x) for x in r) for r in duck_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def sort_key(r):
        return tuple((x is None, str(_norm(x))) for x in r)

    if key is not None:
        idx = [columns.index(k) for k in key]
        got_map = {tuple(r[i] for i in idx): r for r in got}
        assert len(got_map) == len(got), "duplicate keys in the result"
        for w in want:
            k = tuple(w[i] for i in idx)
            assert k in got_map, f"missing key {k}"
            g = got_map[k]
            assert all(_close(a, b) for a, b in zip(g, w)), f"row {k}: got {g}, want {w}"
        return
    got_s, want_s = sorted(got, key=sort_key), sorted(want, key=sort_key)
    for g, w in zip(got_s, want_s):
        assert all(_close(a, b) for a, b in zip(g, w)), f"got {g}, want {w}"


def _fix(x):
    if isinstance(x, decimal.Decimal):
        return float(x)
    if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
        return x.replace(tzinfo=None)
    return x
