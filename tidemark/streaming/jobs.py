"""Streaming analyses: each reads its table as a stream in arrival order.

A job stops when it has processed everything available and returns the result
so far, open windows included.  Run again with the same job folder, it goes on
with what has arrived since.  Arrival order is the stored order of the table's
files (oldest file first), or ``line_id`` for logs that carry one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import poly_hash
from tidemark.functions.text import trim_ws
from tidemark.operators.ranking import top_n
from tidemark.plans.marketing import EXCLUDED_BEHAVIOR
from tidemark.sources.access_log import parse_access_log
from tidemark.streaming.arrival import arrival_stream
from tidemark.streaming.job import Batch, StreamJob
from tidemark.streaming.windowed import Merged, Windows, newest_reports

HOUR = 3600


def windowed_stream(job: StreamJob, source: DataFrame, windows: Windows,
                    prepare: Callable[[DataFrame], DataFrame] | None = None,
                    keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Reports of ``windows`` over ``source``: closed windows as they were
    reported, then those still open.

    All rows that ``prepare`` returns move event time on; those that ``keep``
    returns are counted.
    """
    def step(batch: Batch) -> None:
        rows = batch.arrived(prepare(batch.input) if prepare else batch.input, windows.time_col)
        windows.step(batch, keep(rows) if keep else rows)

    now = job.run(source, step)
    reports = job.emitted("out")
    reports = newest_reports(reports).drop("batch") if windows.revise else reports.drop("batch")
    return reports.unionByName(windows.still_open(now).select(reports.columns))


# --- shop behaviour -----------------------------------------------------------

def _views(rows: DataFrame) -> DataFrame:
    return rows.where(trim_ws("behavior") == F.lit("pv"))


def _behavior_stream(spark: SparkSession, base: str, name: str, windows: Windows, job_dir: str | None,
                     files_per_batch: int | None, keep: Callable[[DataFrame], DataFrame] = _views) -> DataFrame:
    source = arrival_stream(spark, base, "shop_behavior", files_per_batch)
    return windowed_stream(StreamJob(spark, name, job_dir), source, windows, keep=keep)


def page_views_stream(spark: SparkSession, base: str, job_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Page views per UTC hour; a view counts if it arrived before the hour closed."""
    windows = Windows([], HOUR, HOUR, count="views", finish=lambda w: w.select("window_end", "views"))
    return _behavior_stream(spark, base, "page_views_stream", windows, job_dir, files_per_batch)


def _visitors(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_end").agg(F.count(F.lit(1)).alias("visitors"))


def unique_visitors_stream(spark: SparkSession, base: str, job_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Distinct viewing users per UTC hour, each hour reported once it closes."""
    windows = Windows(["user_id"], HOUR, HOUR, finish=_visitors)
    return _behavior_stream(spark, base, "unique_visitors_stream", windows, job_dir, files_per_batch)


def unique_visitors_approx_stream(spark: SparkSession, base: str,
                                  job_dir: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Approximate hourly visitors from one sketch of 16 KB per batch and hour."""
    windows = Merged([], HOUR, HOUR, build={"sketch": F.hll_sketch_agg("user_id", 14)},
                     merge={"visitors_estimate": F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")},
                     finish=lambda w: w.select("window_end", "visitors_estimate"))
    return _behavior_stream(spark, base, "unique_visitors_approx_stream", windows, job_dir, files_per_batch)


def unique_visitors_bitmap_stream(spark: SparkSession, base: str,
                                  job_dir: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Hourly count of distinct hash positions, reported as it grows.

    What is kept is one bitmap per hour and 32,768 positions; every batch
    reports the hours that it changed.
    """
    def positions(rows: DataFrame) -> DataFrame:
        rows = _views(rows).withColumn("_place", poly_hash("user_id") + F.lit(1))
        return rows.withColumn("chunk", F.bitmap_bucket_number("_place"))

    def counts(windows: DataFrame) -> DataFrame:
        return windows.groupBy("window_end").agg(F.sum(F.bitmap_count("bits")).cast("bigint").alias("visitors"))

    windows = Merged(["chunk"], HOUR, HOUR, finish=counts, revise=True, delay=None,
                     build={"bits": F.bitmap_construct_agg(F.bitmap_bit_position("_place"))},
                     merge={"bits": F.bitmap_or_agg("bits")})
    return _behavior_stream(spark, base, "unique_visitors_bitmap_stream", windows, job_dir, files_per_batch, positions)


def unique_visitors_running_stream(spark: SparkSession, base: str,
                                   job_dir: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Running distinct visitors per hour, reported again by every batch that
    has views in the hour; returns every report with the batch that made it."""
    windows = Windows(["user_id"], HOUR, HOUR, finish=_visitors, revise=True, delay=None)
    job = StreamJob(spark, "unique_visitors_running_stream", job_dir)
    windowed_stream(job, arrival_stream(spark, base, "shop_behavior", files_per_batch), windows, keep=_views)
    return job.emitted("out").select("window_end", F.col("batch").alias("report_batch"), "visitors")


def item_leaderboard(counts: DataFrame) -> DataFrame:
    """The three most viewed items of each window, ties to the smaller id."""
    ranked = top_n(counts, ["window_end"], [F.col("views").desc(), F.col("item_id").asc()], 3)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "views")


def hot_items_stream(spark: SparkSession, base: str, job_dir: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Top 3 viewed items per 1-hour window sliding 5 minutes, counting a view
    in a window only if it arrived before the window closed."""
    windows = Windows(["item_id"], HOUR, 300, count="views", finish=item_leaderboard)
    return _behavior_stream(spark, base, "hot_items_stream", windows, job_dir, files_per_batch,
                            lambda rows: _views(rows).where("item_id is not null"))


# --- app marketing ---------------------------------------------------------------

def _marketing(spark: SparkSession, base: str, name: str, keys: list[str],
               job_dir: str | None, files_per_batch: int | None) -> DataFrame:
    def keep(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("behavior", trim_ws("behavior")).withColumn("channel", trim_ws("channel"))
        return rows.where(F.col("behavior").isNull() | (F.col("behavior") != F.lit(EXCLUDED_BEHAVIOR)))

    windows = Windows(keys, 3_600_000, 10_000, "epoch_ms", unit=1000, count="events")
    source = arrival_stream(spark, base, "app_marketing", files_per_batch)
    return windowed_stream(StreamJob(spark, name, job_dir), source, windows, keep=keep)


def marketing_total_stream(spark: SparkSession, base: str, job_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Events other than uninstalls per 1-hour window sliding 10 s, streamed."""
    return _marketing(spark, base, "marketing_total_stream", [], job_dir, files_per_batch)


def marketing_by_channel_stream(spark: SparkSession, base: str,
                                job_dir: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """The same per channel and behaviour."""
    return _marketing(spark, base, "marketing_by_channel_stream", ["channel", "behavior"],
                      job_dir, files_per_batch)


# --- access log --------------------------------------------------------------------

def hot_urls_stream(spark: SparkSession, base: str, job_dir: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Top 5 URLs per 10-minute window sliding 5 s, with 1 s delay.

    A line counts in a window if it arrived less than 61 s (the delay plus
    60 s lateness) after the window end was passed by the largest earlier
    request time.  A late line yields a revised ranking of its whole windows;
    the result keeps the newest ranking of each window.
    """
    def requests(batch: DataFrame) -> DataFrame:
        valid = parse_access_log(batch.select("line_id", "line"))
        return valid.select("url", F.unix_seconds("ts").alias("epoch_s"),
                            F.lit("").alias("_src"), F.col("line_id").alias("_pos"))

    def leaderboard(counts: DataFrame) -> DataFrame:
        ranked = top_n(counts, ["window_end"], [F.col("views").desc(), F.col("url").asc()], 5)
        return ranked.select("window_end", F.col("rank").cast("int"), "url", "views")

    windows = Windows(["url"], 600, 5, count="views", finish=leaderboard, revise=True, delay=1, lateness=61)
    source = arrival_stream(spark, base, "access_log", files_per_batch)
    return windowed_stream(StreamJob(spark, "hot_urls_stream", job_dir), source, windows, prepare=requests)


# --- reference SQL ------------------------------------------------------------
# These statements read the tables with an arrival position column
# ``file_row_number`` (DuckDB's ``read_parquet(..., file_row_number = true)``)
# and state each stream's final result with the per-row watermark ``m``.

_PV_SQL = "trim(behavior, ' ' || chr(9) || chr(10) || chr(13)) = 'pv'"
_ARRIVAL_MAX = ("max({t}) OVER (ORDER BY {pos} ROWS BETWEEN UNBOUNDED PRECEDING "
                "AND 1 PRECEDING) AS m")

_BEHAVIOR_M = f"""
  SELECT *, {_ARRIVAL_MAX.format(t='epoch_s', pos='file_row_number')} FROM shop_behavior
"""

PAGE_VIEWS_STREAM_SQL = f"""
WITH r AS ({_BEHAVIOR_M})
SELECT make_timestamp(CAST((floor(epoch_s / 3600.0) + 1) * 3600 AS BIGINT) * 1000000)
         AS window_end, count(*) AS views
FROM r WHERE {_PV_SQL} AND (m IS NULL OR m < (floor(epoch_s / 3600.0) + 1) * 3600)
GROUP BY 1
"""

UNIQUE_VISITORS_STREAM_SQL = f"""
WITH r AS ({_BEHAVIOR_M})
SELECT make_timestamp(CAST((floor(epoch_s / 3600.0) + 1) * 3600 AS BIGINT) * 1000000)
         AS window_end, count(DISTINCT user_id) AS visitors
FROM r WHERE {_PV_SQL} AND (m IS NULL OR m < (floor(epoch_s / 3600.0) + 1) * 3600)
GROUP BY 1
"""

UNIQUE_VISITORS_BITMAP_STREAM_SQL = f"""
WITH r AS ({_BEHAVIOR_M}),
v AS (
  SELECT DISTINCT make_timestamp(CAST((floor(epoch_s / 3600.0) + 1) * 3600 AS BIGINT) * 1000000)
           AS window_end, CAST(user_id AS VARCHAR) AS u
  FROM r WHERE {_PV_SQL} AND (m IS NULL OR m < (floor(epoch_s / 3600.0) + 1) * 3600)
)
SELECT window_end,
       count(DISTINCT list_reduce(list_prepend(CAST(0 AS BIGINT),
             list_transform(string_split(u, ''), lambda c: CAST(ascii(c) AS BIGINT))),
             lambda acc, c: (acc * 61 + c) % 536870912)) AS visitors
FROM v GROUP BY 1
"""

HOT_ITEMS_STREAM_SQL = f"""
WITH r AS ({_BEHAVIOR_M}),
w AS (
  SELECT item_id, (floor(epoch_s / 300.0) + j) * 300 AS end_s, m
  FROM r CROSS JOIN range(1, 13) t(j) WHERE {_PV_SQL} AND item_id IS NOT NULL
),
c AS (SELECT end_s, item_id, count(*) AS views FROM w
      WHERE m IS NULL OR m < end_s GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, item_id) AS rnk
      FROM c)
SELECT make_timestamp(CAST(end_s AS BIGINT) * 1000000) AS window_end,
       CAST(rnk AS INTEGER) AS rank, item_id, views
FROM k WHERE rnk <= 3
"""


def _marketing_stream_sql(keys: str) -> str:
    ws = "' ' || chr(9) || chr(10) || chr(13)"
    sel = f", trim(channel, {ws}) AS channel, trim(behavior, {ws}) AS behavior" if keys else ""
    group = ", channel, behavior" if keys else ""
    return f"""
WITH r AS (
  SELECT *, {_ARRIVAL_MAX.format(t='epoch_ms', pos='file_row_number')} FROM app_marketing
),
w AS (
  SELECT (floor(epoch_ms / 10000.0) + j) * 10000 AS end_ms, m{sel}
  FROM r CROSS JOIN range(1, 361) t(j)
  WHERE trim(behavior, {ws}) IS NULL OR trim(behavior, {ws}) <> 'UNINSTALL'
)
SELECT make_timestamp(CAST(end_ms - 3600000 AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(end_ms AS BIGINT) * 1000) AS window_end{group}, count(*) AS events
FROM w WHERE m IS NULL OR m < end_ms GROUP BY end_ms{group}
"""


MARKETING_TOTAL_STREAM_SQL = _marketing_stream_sql("")

MARKETING_BY_CHANNEL_STREAM_SQL = _marketing_stream_sql("channel, behavior")


def _hot_urls_stream_sql() -> str:
    from tidemark.plans.traffic import REQUESTS_SQL
    return f"""
WITH q AS ({REQUESTS_SQL}),
r AS (SELECT url, epoch(ts) AS t,
             max(epoch(ts)) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING
                                  AND 1 PRECEDING) AS m FROM q),
w AS (SELECT url, (floor(t / 5.0) + j) * 5 AS end_s, m FROM r CROSS JOIN range(1, 121) x(j)),
c AS (SELECT end_s, url, count(*) AS views FROM w
      WHERE m IS NULL OR m < end_s + 61 GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, url) AS rnk FROM c)
SELECT make_timestamp(CAST(end_s AS BIGINT) * 1000000) AS window_end,
       CAST(rnk AS INTEGER) AS rank, url, views
FROM k WHERE rnk <= 5
"""


HOT_URLS_STREAM_SQL = _hot_urls_stream_sql()
