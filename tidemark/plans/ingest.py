"""Ingestion of raw comma-separated feed lines into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.common import load
from tidemark.sources.feed_lines import FEEDS, OUTPUT_COLUMNS, classify_feed_lines
from tidemark.sources.feed_lines import feed_line_rejects as rejects_of
from tidemark.sources.feed_lines import parse_feed_lines, typed_feed
from tidemark.sources.topic import as_messages


def ingest_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Valid feed lines as typed rows (fields of other feeds null)."""
    return parse_feed_lines(load(spark, base, "feed_lines"))


def feed_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines that fail parsing, with a reason."""
    return rejects_of(load(spark, base, "feed_lines"))


def write_feed_tables(lines: DataFrame, path: str) -> None:
    """Write one typed table per feed plus a quarantine table of bad lines.

    The lines are classified once and persisted, so the six outputs do not
    re-read and re-parse the input.
    """
    classified = classify_feed_lines(lines).persist()
    try:
        valid = parse_feed_lines_from(classified)
        for feed in FEEDS:
            typed_feed(valid, feed).write.mode("overwrite").parquet(f"{path}/{feed}")
        (classified.where("reason is not null")
         .select("line_id", "feed", "line", "reason")
         .write.mode("overwrite").parquet(f"{path}/rejects"))
    finally:
        classified.unpersist()


def parse_feed_lines_from(classified: DataFrame) -> DataFrame:
    """Valid rows of an already classified line table."""
    return (classified.where("reason is null")
            .select("line_id", "feed", *[c for c, _ in OUTPUT_COLUMNS]))


# --- reference SQL ------------------------------------------------------------

def _feed_sql() -> str:
    ws = " || ".join(f"chr({code})" for code in range(1, 33))
    checks, values = [], {c: [] for c, _ in OUTPUT_COLUMNS}
    for feed, layout in FEEDS.items():
        conds = [f"len(f) = {len(layout)}"]
        for i, (col, kind) in enumerate(layout, start=1):
            if kind in ("long", "int"):
                sql_type = "BIGINT" if kind == "long" else "INTEGER"
                conds.append(f"regexp_full_match(f[{i}], '-?[0-9]+') "
                             f"AND TRY_CAST(f[{i}] AS {sql_type}) IS NOT NULL")
                values[col].append(f"WHEN '{feed}' THEN TRY_CAST(f[{i}] AS {sql_type})")
            else:
                if kind == "text":
                    conds.append(f"f[{i}] <> ''")
                values[col].append(f"WHEN '{feed}' THEN f[{i}]")
        checks.append(f"(feed = '{feed}' AND {' AND '.join('(' + c + ')' for c in conds)})")
    cols = ",\n       ".join(
        f"CAST(CASE feed {' '.join(v)} END AS {'INTEGER' if t == 'int' else ('BIGINT' if t == 'bigint' else 'VARCHAR')}) AS {c}"
        for (c, t), v in ((ct, values[ct[0]]) for ct in OUTPUT_COLUMNS))
    return f"""
WITH s AS (
  SELECT line_id, feed, line,
         list_transform(string_split(trim(line, {ws}), ','), lambda x: trim(x, {ws})) AS f
  FROM feed_lines
), v AS (
  SELECT *, ({' OR '.join(checks)}) AS ok FROM s
)
SELECT line_id, feed,
       {cols}
FROM v WHERE ok
"""


INGEST_FEED_LINES_SQL = _feed_sql()


# --- publishing raw lines ------------------------------------------------------------

def feed_line_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every feed line, unchanged, as a message for :func:`tidemark.sources.topic.publish`."""
    return as_messages(load(spark, base, "feed_lines"), "line")


PUBLISH_FEED_LINES_SQL = "SELECT line AS value FROM feed_lines"
