"""Load folders of text log files into typed tables, each file once.

A folder holds one folder of text files per feed.  Lines are parsed once per
batch and go to the table of their feed or, with a reason, to a quarantine
table.  Which files are loaded is part of the job's progress, so a later run
loads only new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import DAY_S
from tidemark.sources.feed_lines import FEEDS, typed_feed
from tidemark.sources.text_logs import classify_log_lines, stream_lines
from tidemark.streaming.job import Batch, StreamJob

REJECTED = "rejected"
# Epoch seconds of the first and last day with a four-digit year.
DATED = (-62_135_596_800, 253_402_300_799)


def load_log_folders(spark: SparkSession, folder: str, job_dir: str | None = None,
                     files_per_batch: int | None = None) -> StreamJob:
    """Load what is new in ``folder/<feed>/`` and return the job with its tables.

    ``job.emitted(feed)`` is the typed table of a feed, and
    ``job.emitted("rejected")`` has ``feed, line, reason`` of all other lines.
    """
    job = StreamJob(spark, "load_log_folders", job_dir)

    def step(batch: Batch) -> None:
        feed = F.element_at(F.split("file", "/"), -2)
        lines = classify_log_lines(batch.input, feed).persist()
        try:
            valid = lines.where("reason is null")
            for name in FEEDS:
                batch.emit(name, typed_feed(valid, name).drop("line_id"))
            batch.emit(REJECTED, lines.where("reason is not null").select("feed", "line", "reason"))
        finally:
            lines.unpersist()

    job.run(stream_lines(spark, f"{folder.rstrip('/')}/*/", files_per_batch), step)
    return job


def lines_loaded(job: StreamJob) -> DataFrame:
    """``feed, status, day, lines``: loaded lines by UTC day, and rejected ones."""
    second = F.when(F.col("epoch_s").between(*DATED), F.col("epoch_s"))
    day = F.date_from_unix_date(F.floor(second / DAY_S).cast("int"))
    counts = [job.emitted(feed).groupBy(day.alias("day")).agg(F.count("*").alias("lines")).select(
        F.lit(feed).alias("feed"), F.lit("loaded").alias("status"), "day", "lines") for feed in FEEDS]
    bad = job.emitted(REJECTED).groupBy("feed").agg(F.count("*").alias("lines"))
    result = bad.select("feed", F.lit(REJECTED).alias("status"), F.lit(None).cast("date").alias("day"), "lines")
    for part in counts:
        result = result.unionByName(part)
    return result
