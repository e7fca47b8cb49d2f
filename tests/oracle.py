"""Compare a Spark result with a DuckDB query over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("image_files", "image_archives", "image_features")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if v is None or (not isinstance(v, (list, tuple, str)) and pd.isna(v)):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, columns) -> list:
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()),
        key=lambda t: repr(t),
    )


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, got.columns), rows(want, want.columns)
    assert len(g) == len(w), (len(g), len(w))
    assert g == w
