"""Raw text log files: one record per line, as files or as a stream.

Only a line feed ends a line.  The lines of headerless comma-separated logs
are parsed with the feed rules of ``sources.feed_lines``.  Each line keeps the
file it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.feed_lines import classify_feed_lines, typed_feed

LINE_END = "\n"
BYTE_ORDER_MARK = "﻿"


def _lines(files: DataFrame) -> DataFrame:
    # Byte-order marks are left where files with one were joined.
    line = F.regexp_replace("value", f"^{BYTE_ORDER_MARK}+", "")
    return files.select(F.col("_metadata.file_path").alias("file"), line.alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: ``file, line``."""
    return _lines(spark.read.text(path, lineSep=LINE_END))


def stream_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of ``file, line``."""
    reader = spark.readStream.option("lineSep", LINE_END)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _lines(reader.text(path))


def classify_log_lines(lines: DataFrame, feed: str | F.Column) -> DataFrame:
    """Add the typed columns and a ``reason`` (null for a valid line) to log lines."""
    feed = F.lit(feed) if isinstance(feed, str) else feed
    return classify_feed_lines(lines.select(F.lit(None).cast("bigint").alias("line_id"), feed.alias("feed"), "line"))


def parse_log(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines with a reason) of one feed's lines."""
    classified = classify_log_lines(lines, feed)
    good = typed_feed(classified.where(F.col("reason").isNull()), feed).drop("line_id")
    bad = classified.where(F.col("reason").isNotNull()).select("line", "reason")
    return good, bad
