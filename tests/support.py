"""Helpers the tests share: a local session, DuckDB views of the tables, row comparison."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd

TABLES = ["policy_years", "panel_deliveries", "segment_labels", "holdout_keys", "model_results"]


def local_session():
    from pyspark.sql import SparkSession

    # Python workers import the library too: put the repository root on their path.
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([root] + paths)

    scratch = tempfile.mkdtemp(prefix="churnscope-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def optimized_plan(df) -> str:
    """What is still to be done when ``df`` is read."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
        else:
            df[c] = df[c].astype("float64").round(6)
    return df.sort_values(list(df.columns), na_position="last").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6) -> None:
    """Equal as multisets of rows; numbers compared with a relative tolerance."""
    assert sorted(got.columns) == sorted(expected.columns)
    cols = list(got.columns)
    a, b = _norm(got[cols]), _norm(expected[cols])
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype == object or y.dtype == object:
            same = (x == y) | (x.isna() & y.isna())
        else:
            same = np.isclose(x, y, rtol=rtol, atol=1e-6, equal_nan=True)
        assert bool(np.all(same)), f"column {c}: {a[~same].head(3).to_dict('records')} vs {b[~same].head(3).to_dict('records')}"
