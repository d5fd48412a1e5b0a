"""Streaming window jobs: final results, restart from checkpoints."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.streaming import jobs, revisions
from tests.conftest import TABLES, assert_same, data_dir, odd_dir


def arrival_duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB views of the tables with their stored row position."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{base}/{t}.parquet', file_row_number = true)")
    return con


CASES = [
    ("page_views_stream", "PAGE_VIEWS_STREAM_SQL"),
    ("unique_visitors_stream", "UNIQUE_VISITORS_STREAM_SQL"),
    ("unique_visitors_bitmap_stream", "UNIQUE_VISITORS_BITMAP_STREAM_SQL"),
    ("hot_items_stream", "HOT_ITEMS_STREAM_SQL"),
    ("marketing_total_stream", "MARKETING_TOTAL_STREAM_SQL"),
    ("marketing_by_channel_stream", "MARKETING_BY_CHANNEL_STREAM_SQL"),
    ("hot_urls_stream", "HOT_URLS_STREAM_SQL"),
]


@pytest.mark.parametrize("base", [data_dir("0.001"), odd_dir()], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_final_result(spark, base, name, sql):
    expected = arrival_duck(base).execute(getattr(jobs, sql)).df()
    assert_same(getattr(jobs, name)(spark, base), expected)


def test_approx_stream_within_bounds(spark):
    base = data_dir("0.001")
    exact = arrival_duck(base).execute(jobs.UNIQUE_VISITORS_STREAM_SQL).df()
    got = jobs.unique_visitors_approx_stream(spark, base).toPandas()
    merged = exact.merge(got, on="window_end", how="outer")
    assert len(merged) == len(exact) == len(got)
    for _, r in merged.iterrows():
        assert abs(r["visitors_estimate"] - r["visitors"]) <= max(0.05 * r["visitors"], 2)


def _split(spark, base: str, table: str, parts: int, folder: str) -> None:
    """Copy a table into ``parts`` files in arrival order (named in order)."""
    df = spark.read.parquet(f"{base}/{table}.parquet").select(
        "*", F.col("_metadata.row_index").alias("_i"))
    n = df.count()
    step = n // parts + 1
    for p in range(parts):
        (df.where((F.col("_i") >= p * step) & (F.col("_i") < (p + 1) * step)).drop("_i")
         .coalesce(1).write.parquet(f"{folder}/_{table}-part{p}"))
        src = [f for f in os.listdir(f"{folder}/_{table}-part{p}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_{table}-part{p}/{src}", f"{folder}/{table}-{p:03d}.parquet")


class Feed:
    """A folder that the parts of a table arrive in, one at a time."""

    def __init__(self, spark, tmp_path, base: str, tables: list[str], parts: int):
        self.path, self.inbox = tmp_path / "feed", tmp_path / "inbox"
        self.path.mkdir()
        self.inbox.mkdir()
        for table in tables:
            _split(spark, base, table, parts, str(self.inbox))
        self.tables = tables

    def arrive(self, part: int) -> None:
        for table in self.tables:
            os.rename(self.inbox / f"{table}-{part:03d}.parquet", self.path / f"{table}-{part:03d}.parquet")


def test_resume_after_stop_gives_same_result(spark, tmp_path):
    base, job_dir = data_dir("0.001"), str(tmp_path / "job")
    feed = Feed(spark, tmp_path, base, ["shop_behavior"], 3)
    expected = arrival_duck(base).execute(jobs.HOT_ITEMS_STREAM_SQL).df()
    # the first run sees two files, then stops; the third file arrives later
    feed.arrive(0)
    feed.arrive(1)
    jobs.hot_items_stream(spark, str(feed.path), job_dir=job_dir, files_per_batch=1)
    feed.arrive(2)
    assert_same(jobs.hot_items_stream(spark, str(feed.path), job_dir=job_dir, files_per_batch=1), expected)
    # running the finished job once more changes nothing
    assert_same(jobs.hot_items_stream(spark, str(feed.path), job_dir=job_dir), expected)


def test_url_rankings_are_revised_and_only_newest_kept(spark, tmp_path):
    base, job_dir = data_dir("0.01"), str(tmp_path / "job")
    feed = Feed(spark, tmp_path, base, ["access_log"], 3)
    for part in range(3):
        feed.arrive(part)
        got = jobs.hot_urls_stream(spark, str(feed.path), job_dir=job_dir)
    assert_same(got, arrival_duck(base).execute(jobs.HOT_URLS_STREAM_SQL).df())
    assert got.groupBy("window_end", "rank").count().where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("base", [data_dir("0.001"), odd_dir()], ids=["sf0.001", "odd"])
def test_leaderboard_revisions(spark, base):
    expected = arrival_duck(base).execute(revisions.HOT_ITEMS_STREAM_REVISIONS_SQL).df()
    assert_same(revisions.hot_items_stream_revisions(spark, base), expected)


def test_deliveries_added_later_report_as_if_read_at_once(spark, tmp_path):
    base, job_dir, feed = data_dir("0.001"), str(tmp_path / "job"), tmp_path / "feed"
    feed.mkdir()
    for part, (first, last) in enumerate([(1, 11), (12, 13), (14, 42)]):
        duckdb.sql(f"COPY (FROM '{base}/app_behavior.parquet' WHERE batch_no BETWEEN {first} AND {last}) "
                   f"TO '{feed}/app_behavior-{part}.parquet'")
        got = revisions.hot_items_stream_revisions(spark, str(feed), job_dir)
    assert_same(got, arrival_duck(base).execute(revisions.HOT_ITEMS_STREAM_REVISIONS_SQL).df())


def test_late_line_revises_the_rankings_of_its_windows(spark, tmp_path):
    # made-up requests; the third comes 30 s after the end of the window up to 00:10:00
    feed, job_dir = tmp_path / "feed", str(tmp_path / "job")
    feed.mkdir()
    for part, requests in enumerate([[("00:00:00", "/a"), ("00:10:30", "/b")], [("00:09:50", "/a"), ("00:12:00", "/b")], [("00:01:00", "/a")]]):
        lines = [(10 * part + i, f"10.0.0.1 - - 02/03/2026:{t} +0000 GET {url}") for i, (t, url) in enumerate(requests)]
        pd.DataFrame(lines, columns=["line_id", "line"]).to_parquet(feed / f"access_log-{part}.parquet")
        got = jobs.hot_urls_stream(spark, str(feed), job_dir=job_dir)
    at = "window_end = timestamp'2026-03-02 00:10:00'"
    reports = spark.read.parquet(f"{job_dir}/out").where(at).orderBy("batch").collect()
    # the last line is too late for this window, which is therefore not reported again
    assert [(r.batch, r.rank, r.url, r.views) for r in reports] == [(0, 1, "/a", 1), (1, 1, "/a", 2)]
    assert [r.views for r in got.where(at).collect()] == [2]


def test_windows_are_reported_once_in_the_batch_that_closes_them(spark, tmp_path):
    base, job_dir = data_dir("0.001"), str(tmp_path / "job")
    feed = Feed(spark, tmp_path, base, ["shop_behavior"], 3)
    reached = 0
    for part in range(3):
        feed.arrive(part)
        jobs.hot_items_stream(spark, str(feed.path), job_dir=job_dir)
        before, reached = reached, max(reached, spark.read.parquet(
            str(feed.path / f"shop_behavior-{part:03d}.parquet")).agg(F.max("epoch_s")).first()[0])
        ends = spark.read.parquet(f"{job_dir}/out/batch={part}").select(F.unix_seconds("window_end")).distinct()
        ends = sorted(r[0] for r in ends.collect())
        # every window that event time has passed since the last batch, and no other
        assert before < ends[0] and reached - 300 < ends[-1] <= reached
    assert not os.path.exists(f"{job_dir}/out/batch=3")
