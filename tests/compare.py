"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("feature_rows", "query_rows", "target_rows", "multi_rows", "xy_points", "binary_points", "csv_lines",
          "dataset_specs", "saved_models", "net_params", "param_grid")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _same(a, b, rtol, atol) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b)) or (b is pd.NA)
    if isinstance(a, (list, tuple, np.ndarray)):
        if b is None or len(a) != len(b):
            return False
        return all(_same(x, y, rtol, atol) for x, y in zip(list(a), list(b)))
    if isinstance(a, float) or isinstance(b, float):
        if b is None:
            return False
        if math.isinf(a) or math.isinf(float(b)):
            return a == float(b)
        return math.isclose(a, float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def assert_matches(spark_df, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9, atol: float = 1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    expected = expected[cols].copy()
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for frame in (got, expected):
        for c in cols:
            if isinstance(frame[c].dtype, pd.DatetimeTZDtype):
                frame[c] = frame[c].dt.tz_convert("UTC").dt.tz_localize(None)
    got = got.sort_values(key).reset_index(drop=True)
    expected = expected.sort_values(key).reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c], expected[c])):
            a = a.tolist() if isinstance(a, np.ndarray) else a
            b = b.tolist() if isinstance(b, np.ndarray) else b
            a = None if a is pd.NA else a
            b = None if b is pd.NA else b
            if isinstance(a, (np.integer,)):
                a = int(a)
            if isinstance(b, (np.integer,)):
                b = int(b)
            if isinstance(a, np.floating):
                a = float(a)
            if isinstance(b, np.floating):
                b = float(b)
            if not _same(a, b, rtol, atol):
                bad.append((c, i, a, b))
                break
    assert not bad, f"mismatches: {bad[:5]}"
