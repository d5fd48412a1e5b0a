"""Helpers shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import trim_ws
from tidemark.session import configure
from tidemark.sources.tables import read_table


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Configure the session and read one event table with its schema."""
    configure(spark)
    return read_table(spark, base, name)


def page_view_rows(behavior: DataFrame) -> DataFrame:
    """Rows whose behaviour, trimmed, is exactly 'pv' (case-sensitive)."""
    return behavior.where(trim_ws("behavior") == F.lit("pv"))


def ts_of(col: str) -> F.Column:
    """Epoch seconds column as a UTC timestamp."""
    return F.timestamp_seconds(F.col(col))
