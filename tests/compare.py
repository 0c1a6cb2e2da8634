"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["trade_log", "trade_ticks", "feed_frames", "metric_entries", "clock_probes", "feed_polls", "documents"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return v.tolist()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[cols].astype(object).itertuples(index=False)]


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(got, cols)}
    e = {tuple(r[cols.index(k)] for k in key): r for r in rows_of(expected, cols)}
    assert len(g) == len(got), "duplicate keys in result"
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]} ({len(missing)}/{len(extra)})"
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c, a, b in zip(cols, gr, er):
            if not _close(a, b, rel, abs_tol):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
    return len(g)
