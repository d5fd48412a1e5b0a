"""Ingest behaviour log lines from a message topic into a typed table.

Each micro-batch of messages is parsed with the behaviour-feed rules; valid
rows are appended to the behaviour table and invalid messages, with a
reason, to a quarantine table.  Both writes are committed once per batch id
and progress is kept in the checkpoint, so a stopped job resumes without
losing or repeating a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import configure
from tidemark.sources.feed_lines import FEEDS, classify_feed_lines
from tidemark.streaming.files import write_once

BEHAVIOR_COLUMNS = [c for c, _ in FEEDS["behavior"]]


def typed_behavior_messages(batch: DataFrame) -> DataFrame:
    """Classify behaviour messages: typed columns plus ``reason``."""
    lines = batch.select(F.lit(None).cast("bigint").alias("line_id"),
                         F.lit("behavior").alias("feed"), F.col("value").alias("line"))
    return classify_feed_lines(lines)


def ingest_behavior_topic(messages: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Process every message available now, then stop (resumable).

    ``messages`` is a stream with a ``value`` column, such as
    :func:`tidemark.sources.topic.read_stream` returns.
    """
    configure(messages.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = typed_behavior_messages(batch).persist()
        try:
            good = classified.where(F.col("reason").isNull()).select(
                *BEHAVIOR_COLUMNS, F.timestamp_seconds("epoch_s").alias("ts"))
            bad = classified.where(F.col("reason").isNotNull()).select(
                F.col("line").alias("value"), "reason")
            write_once(good, table, f"batch={batch_id}")
            write_once(bad, quarantine, f"batch={batch_id}")
        finally:
            classified.unpersist()

    query = (messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def behavior_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested behaviour table."""
    return spark.read.parquet(table).select(*BEHAVIOR_COLUMNS, "ts")
