"""Compare a Spark DataFrame with the result of DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = [
    "ad_group_mapping", "campaign_snapshots", "bid_changes", "ad_group_stats", "conversion_lag_stats",
    "asset_stats", "asset_catalog", "ad_snapshots", "skan_postbacks", "skan_schema",
    "geo_target_constant", "conversion_actions", "asset_conversion_stats", "account_links",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_file(module_file: str, name: str) -> str:
    return (Path(module_file).parent / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-6,
                max_mismatch: int = 0, columns: list[str] | None = None):
    """Same rows (as multisets) and same columns; floats compared with tolerance."""
    cols = columns or spark_df.columns
    got = rows_of_spark(spark_df.select(*cols))
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert names == list(spark_df.columns) or set(cols) <= set(names), (names, spark_df.columns)
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in want_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel, abs_)]
    assert len(bad) <= max_mismatch, f"{len(bad)} mismatches, first: {bad[:3]}"
    return got
