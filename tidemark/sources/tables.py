"""Declared schemas of the event tables and a reader that enforces them.

Reading with an explicit schema (instead of inferring it) fixes column types
across files and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    # Shop behaviour log: one row per user action on an item.
    "shop_behavior": _schema(
        ("user_id", LongType()), ("item_id", LongType()),
        ("category_id", IntegerType()), ("behavior", StringType()),
        ("epoch_s", LongType())),
    # Behaviour log of the phone app, in numbered delivery batches.
    "app_behavior": _schema(
        ("arrival_id", LongType()), ("batch_no", LongType()),
        ("user_id", LongType()), ("item_id", LongType()),
        ("category_id", IntegerType()), ("behavior", StringType()),
        ("epoch_s", LongType())),
    # Web server access log, one raw line per request.
    "access_log": _schema(("line_id", LongType()), ("line", StringType())),
    # App promotion events; time in milliseconds.
    "app_marketing": _schema(
        ("user_id", StringType()), ("behavior", StringType()),
        ("channel", StringType()), ("epoch_ms", LongType())),
    # Ad click log.
    "ad_clicks": _schema(
        ("user_id", LongType()), ("ad_id", LongType()),
        ("province", StringType()), ("city", StringType()),
        ("epoch_s", LongType())),
    # Login attempts.
    "login_events": _schema(
        ("user_id", LongType()), ("ip", StringType()),
        ("event_type", StringType()), ("epoch_s", LongType())),
    # Order lifecycle events (create, pay, modify).
    "order_events": _schema(
        ("order_id", LongType()), ("event_type", StringType()),
        ("tx_id", StringType()), ("epoch_s", LongType())),
    # Payment provider receipts.
    "receipts": _schema(
        ("tx_id", StringType()), ("pay_channel", StringType()),
        ("epoch_s", LongType())),
    # Raw comma-separated feed lines tagged with the feed they belong to.
    "feed_lines": _schema(
        ("line_id", LongType()), ("feed", StringType()), ("line", StringType())),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
