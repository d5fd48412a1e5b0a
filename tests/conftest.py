"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["shop_behavior", "access_log", "app_marketing", "ad_clicks",
          "login_events", "order_events", "receipts", "feed_lines", "app_behavior"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR/sf<scale>)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


def odd_dir() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    session = (SparkSession.builder.master("local[8]")
               .appName("tidemark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per event table of ``base``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Sort rows by every column and reset the index for comparison."""
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object and out[c].map(
                lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else v)
    keys = list(out.columns)
    out = out.sort_values(keys, na_position="first", key=lambda s: s.astype(str))
    return out.reset_index(drop=True)


def assert_same(spark_df, duck_df: pd.DataFrame, float_tol: float = 1e-9) -> None:
    """Assert a Spark DataFrame and a DuckDB result hold the same rows."""
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (left.columns, duck_df.columns)
    left, right = normalise(left), normalise(duck_df)
    assert len(left) == len(right), (len(left), len(right))
    for c in left.columns:
        a, b = left[c], right[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            assert (pd.isna(a).values == pd.isna(b).values).all(), (c, "null on one side only")
            diff = (a.astype(float) - b.astype(float)).abs().fillna(0)
            assert (diff <= float_tol * (1 + b.astype(float).abs().fillna(0))).all(), c
        elif pd.api.types.is_datetime64_any_dtype(a):
            same = (a.values == b.values) | (pd.isna(a).values & pd.isna(b).values)
            assert same.all(), (c, [(x, y) for x, y, ok in zip(a, b, same) if not ok][:5])
        else:
            av = [None if pd.isna(v) else (int(v) if isinstance(v, float) else v) for v in a]
            bv = [None if pd.isna(v) else (int(v) if isinstance(v, float) else v) for v in b]
            bad = [(i, x, y) for i, (x, y) in enumerate(zip(av, bv)) if str(x) != str(y)]
            assert not bad, (c, bad[:5])
