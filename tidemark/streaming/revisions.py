"""Item leaderboards of a log that comes in numbered deliveries.

A window is ranked when event time passes its end, and ranked again by every
delivery that brings late views for it, however late they are.  One
micro-batch may hold several deliveries; each reports as if it came alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import trim_ws
from tidemark.operators.ranking import top_n
from tidemark.streaming.arrival import arrival_stream
from tidemark.streaming.job import FIRST, LAST, Batch, Progress, StreamJob

SIZE_S, SLIDE_S, TOP = 3600, 300, 3
PANES = SIZE_S // SLIDE_S
DELIVERY = "delivery"


def _by_window(panes: DataFrame) -> DataFrame:
    """Views per window end (in slides), item and delivery."""
    ends = F.explode(F.sequence(F.col("_t") + 1, F.col("_t") + PANES)).alias("end")
    return panes.select("item_id", "batch_no", "batch", "n", ends).groupBy(
        "end", "item_id", "batch_no", "batch").agg(F.sum("n").alias("n"))


def _ranked(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """The leaderboard of each report over all deliveries up to its own."""
    views = counts.join(reports, "end").where("batch_no <= report").groupBy("report", "end", "item_id").agg(
        F.sum("n").alias("views"))
    top = top_n(views, ["report", "end"], [F.col("views").desc(), F.col("item_id").asc()], TOP)
    return top.select(F.col("report").alias("batch_no"), F.timestamp_seconds(F.col("end") * SLIDE_S).alias("window_end"),
                      F.col("rank").cast("int"), "item_id", "views")


def _closing_delivery(reached: list[tuple[int, int]]) -> Column:
    """The first delivery that passed the window end ``end``, null while it is open."""
    passed = F.array(*[F.struct(F.lit(no).alias("no"), F.lit(t // SLIDE_S).alias("end")) for no, t in reached])
    return F.get(F.filter(passed, lambda d: d["end"] >= F.col("end")), 0)["no"]


def _rank_deliveries(batch: Batch) -> None:
    deliveries = batch.input.groupBy("batch_no").agg(F.max("epoch_s").alias("t")).orderBy("batch_no").collect()
    reached = [(FIRST, batch.reached())]  # windows closed before this batch
    for no, t in deliveries:
        reached.append((no, max(t, reached[-1][1])))
        batch.newest[""], batch.newest[DELIVERY] = reached[-1][1], max(no, batch.reached(DELIVERY))
    views = batch.input.where((trim_ws("behavior") == "pv") & F.col("item_id").isNotNull())
    pane = F.floor(F.col("epoch_s") / SLIDE_S).alias("_t")
    new = batch.log("views", views.groupBy("item_id", "batch_no", pane).agg(F.count("*").alias("n")))
    closed = reached[0][1] // SLIDE_S
    first = min(new.agg(F.min("_t")).first()[0] or LAST, closed) + 1 - PANES
    counts = _by_window(batch.rows("views", first))
    ends = counts.select("end").distinct().withColumn("closing", _closing_delivery(reached))
    counts = counts.join(ends.where("closing is not null"), "end")
    fresh = (F.col("batch") == batch.batch) | (F.col("closing") > F.lit(FIRST))
    reports = counts.where(fresh).select("end", F.when(
        F.col("batch") == batch.batch, F.greatest("batch_no", "closing")).otherwise(F.col("closing")).alias("report"))
    batch.emit("out", _ranked(counts, reports.distinct()))


def _still_open(known: Progress) -> DataFrame:
    """Windows that event time has not passed, as the last delivery leaves them."""
    closed = known.reached() // SLIDE_S
    rows = known.rows("views", closed + 1 - PANES)
    counts = _by_window(known.rows("views").limit(0) if rows is None else rows).where(F.col("end") > F.lit(closed))
    return _ranked(counts, counts.select("end").distinct().withColumn("report", F.lit(known.reached(DELIVERY))))


def hot_items_stream_revisions(spark: SparkSession, base: str, job_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Top 3 items per 1-hour window sliding 5 minutes, in every version that a
    delivery of the app's behaviour log reported.  A delivery comes in one file."""
    job = StreamJob(spark, "hot_items_stream_revisions", job_dir)
    now = job.run(arrival_stream(spark, base, "app_behavior", files_per_batch), _rank_deliveries)
    return job.emitted("out").drop("batch").unionByName(_still_open(now))


# --- reference SQL ------------------------------------------------------------

HOT_ITEMS_STREAM_REVISIONS_SQL = """
WITH reached AS (
  SELECT batch_no, max(max(epoch_s)) OVER (ORDER BY batch_no) AS t FROM app_behavior GROUP BY batch_no
),
views AS (
  SELECT (floor(epoch_s / 300.0) + j) * 300 AS end_s, item_id, batch_no, count(*) AS n
  FROM app_behavior CROSS JOIN range(1, 13) w(j)
  WHERE trim(behavior, ' ' || chr(9) || chr(10) || chr(13)) = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL
),
closing AS (
  SELECT end_s, coalesce(min(batch_no), (SELECT max(batch_no) FROM reached)) AS closed
  FROM (SELECT DISTINCT end_s FROM views) LEFT JOIN reached ON t >= end_s GROUP BY end_s
),
reports AS (SELECT DISTINCT end_s, greatest(batch_no, closed) AS report FROM views JOIN closing USING (end_s)),
counted AS (
  SELECT report, end_s, item_id, CAST(sum(n) AS BIGINT) AS views
  FROM reports JOIN views USING (end_s) WHERE batch_no <= report GROUP BY ALL
)
SELECT report AS batch_no, make_timestamp(CAST(end_s AS BIGINT) * 1000000) AS window_end,
       CAST(row_number() OVER w AS INTEGER) AS rank, item_id, views
FROM counted
WINDOW w AS (PARTITION BY report, end_s ORDER BY views DESC, item_id)
QUALIFY row_number() OVER w <= 3
"""
