"""App promotion analyses: event counts per sliding window and per day.

Input is ``app_marketing`` (``user_id, behavior, channel, epoch_ms``), with
times in milliseconds.  Uninstalls are excluded from the windowed counts by
an exact, case-sensitive match on the trimmed behaviour, so a null or a
lower-case ``uninstall`` still counts.  Windows are 1 hour long and slide
every 10 seconds, so every row falls in 360 windows; the pane/change-point
plan in ``operators.windows`` keeps that from multiplying the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import trim_ws
from tidemark.functions.timecols import day_of, epoch_ms_ts
from tidemark.operators.windows import sliding_sums
from tidemark.plans.common import load
from tidemark.plans.sql_common import trim as trim_sql
from tidemark.plans.sql_common import ts_ms as ts_ms_sql

WINDOW_MS = 3_600_000
SLIDE_MS = 10_000
EXCLUDED_BEHAVIOR = "UNINSTALL"


def counted_rows(marketing: DataFrame) -> DataFrame:
    """Rows other than uninstalls, with trimmed channel and behaviour."""
    behavior = trim_ws("behavior")
    return marketing.where(behavior.isNull() | (behavior != F.lit(EXCLUDED_BEHAVIOR))) \
        .select(trim_ws("channel").alias("channel"), behavior.alias("behavior"),
                "epoch_ms")


def windowed_counts(rows: DataFrame, keys: list[str],
                    size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Rows per key in each sliding window with its start and end."""
    counts = sliding_sums(rows, "epoch_ms", size_ms, slide_ms, keys,
                          {"events": F.lit(1).cast("bigint")})
    return counts.select(epoch_ms_ts("window_start_n").alias("window_start"),
                         epoch_ms_ts("window_end_n").alias("window_end"),
                         *keys, "events")


def marketing_total(spark: SparkSession, base: str) -> DataFrame:
    """Events other than uninstalls per 1-hour window sliding every 10 s."""
    return windowed_counts(counted_rows(load(spark, base, "app_marketing")), [])


def marketing_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """The same count per channel and behaviour."""
    return windowed_counts(counted_rows(load(spark, base, "app_marketing")),
                           ["channel", "behavior"])


def marketing_by_channel_daily(spark: SparkSession, base: str) -> DataFrame:
    """All events (uninstalls included) per UTC day, channel and behaviour."""
    rows = load(spark, base, "app_marketing")
    return rows.groupBy(day_of("epoch_ms", "ms").alias("day"),
                        trim_ws("channel").alias("channel"),
                        trim_ws("behavior").alias("behavior")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


# --- reference SQL ------------------------------------------------------------

_B = trim_sql("behavior")
_CH = trim_sql("channel")
_COUNTED = f"({_B} IS NULL OR {_B} <> 'UNINSTALL')"
_WINS = f"""
  SELECT {_CH} AS channel, {_B} AS behavior,
         (floor(epoch_ms / 10000.0) + j) * 10000 AS end_ms
  FROM app_marketing CROSS JOIN range(1, 361) t(j) WHERE {_COUNTED}
"""

MARKETING_TOTAL_SQL = f"""
WITH wins AS ({_WINS})
SELECT {ts_ms_sql('end_ms - 3600000')} AS window_start, {ts_ms_sql('end_ms')} AS window_end,
       count(*) AS events
FROM wins GROUP BY end_ms
"""

MARKETING_BY_CHANNEL_SQL = f"""
WITH wins AS ({_WINS})
SELECT {ts_ms_sql('end_ms - 3600000')} AS window_start, {ts_ms_sql('end_ms')} AS window_end,
       channel, behavior, count(*) AS events
FROM wins GROUP BY end_ms, channel, behavior
"""

MARKETING_BY_CHANNEL_DAILY_SQL = f"""
SELECT CAST({ts_ms_sql('epoch_ms')} AS DATE) AS day, {_CH} AS channel, {_B} AS behavior,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM app_marketing GROUP BY 1, 2, 3
"""


# --- install funnel --------------------------------------------------------------

FUNNEL_STEPS = ["CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"]


def channel_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and trimmed channel: distinct users at each promotion step
    (exact, case-sensitive CLICK, DOWNLOAD, INSTALL, UNINSTALL)."""
    rows = load(spark, base, "app_marketing")
    step = trim_ws("behavior")
    users = [F.count_distinct(F.when(step == F.lit(s), F.col("user_id")))
             .alias(f"{s.lower()}_users") for s in FUNNEL_STEPS]
    return rows.groupBy(day_of("epoch_ms", "ms").alias("day"),
                        trim_ws("channel").alias("channel")).agg(*users)


CHANNEL_FUNNEL_DAILY_SQL = f"""
SELECT CAST({ts_ms_sql('epoch_ms')} AS DATE) AS day, {_CH} AS channel,
       count(DISTINCT user_id) FILTER (WHERE {_B} = 'CLICK') AS click_users,
       count(DISTINCT user_id) FILTER (WHERE {_B} = 'DOWNLOAD') AS download_users,
       count(DISTINCT user_id) FILTER (WHERE {_B} = 'INSTALL') AS install_users,
       count(DISTINCT user_id) FILTER (WHERE {_B} = 'UNINSTALL') AS uninstall_users
FROM app_marketing GROUP BY 1, 2
"""
