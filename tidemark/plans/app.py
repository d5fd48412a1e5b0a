"""The phone app's behaviour log, merged from its delivery batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import trim_ws
from tidemark.functions.timecols import day_of, epoch_ts
from tidemark.plans.common import load
from tidemark.plans.sql_common import day as day_sql
from tidemark.plans.sql_common import trim as trim_sql
from tidemark.plans.sql_common import ts as ts_sql
from tidemark.session import new_job_dir
from tidemark.streaming.keyed_table import KeyedTable

EVENT = ["user_id", "item_id", "category_id", "behavior", "ts", "event_date"]
DELIVERIES_PER_MERGE = 6


def event_table(spark: SparkSession, path: str) -> KeyedTable:
    """The event table stored under ``path``, with a part for each UTC day."""
    return KeyedTable(spark, path, EVENT, {"arrival_id": "min"}, part=F.unix_date("event_date"))


def merge_deliveries(table: KeyedTable, rows: DataFrame, merge_id: int) -> bool:
    """Merge delivered rows; those that deliver an event again change nothing.

    An event keeps its smallest arrival position, so deliveries may be merged
    in any order, several at once, and more than once.
    """
    return table.merge(rows.select(
        "user_id", "item_id", "category_id", trim_ws("behavior").alias("behavior"), epoch_ts("epoch_s").alias("ts"),
        day_of("epoch_s").alias("event_date"), "arrival_id"), merge_id)


def app_behavior_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the deliveries, a day's worth at a time, into one table of events."""
    rows = load(spark, base, "app_behavior")
    table = event_table(spark, new_job_dir(spark, "app_behavior_merge"))
    turn = F.floor((F.col("batch_no") - 1) / DELIVERIES_PER_MERGE)
    for merge_id, in rows.select(turn).distinct().orderBy(turn).collect():
        merge_deliveries(table, rows.where(turn == merge_id), merge_id)
    return table.read().select("arrival_id", *EVENT)


# --- reference SQL ------------------------------------------------------------

APP_BEHAVIOR_MERGE_SQL = f"""
SELECT min(arrival_id) AS arrival_id, user_id, item_id, category_id, {trim_sql('behavior')} AS behavior,
       {ts_sql('epoch_s')} AS ts, {day_sql()} AS event_date
FROM app_behavior GROUP BY ALL
"""
