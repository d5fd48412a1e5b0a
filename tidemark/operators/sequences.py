"""Event sequences per key in event-time order.

Sequence rules only look a bounded time back (``within``), so a key's
timeline is cut into fixed time buckets and each bucket also receives the
last ``within`` seconds of the bucket before it as context.  Each bucket is
then a contiguous slice of the key's timeline, so ``lag`` inside it is the
true lag whenever the lagged event can still matter.  A busy key is split
across as many tasks as it has buckets instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to


def bucket_with_context(df: DataFrame, time_col: str, bucket_s: int,
                        lookback_s: int) -> DataFrame:
    """Assign ``_bucket`` and add, flagged ``_context``, copies of the rows in
    the last ``lookback_s`` seconds of each bucket into the next bucket.

    One pass: each row explodes into itself and, near the end of its bucket,
    its context copy.
    """
    start = floor_to(time_col, bucket_s)
    in_tail = F.col(time_col) >= start + F.lit(bucket_s - lookback_s)
    copies = F.when(in_tail, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False)))
    return (df.withColumn("_context", F.explode(copies))
            .withColumn("_bucket", start + F.when(F.col("_context"), F.lit(bucket_s))
                        .otherwise(F.lit(0))))


def runs_of_hits(df: DataFrame, keys: Sequence[str], time_col: str, hit: Column,
                 order: Sequence[Column], n: int, within: int,
                 bucket_s: int = 3600) -> DataFrame:
    """Every ``n`` strictly consecutive events of a key that are all hits and
    span less than ``within`` (last time minus first time).

    Returns the input columns of the last event plus ``_first_time`` (time of
    the first event of the run).  Runs overlap: ``n + 1`` quick hits give two.
    """
    keys = list(keys)
    marked = bucket_with_context(df.withColumn("_hit", hit), time_col, bucket_s,
                                 within)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    prior_hits = [F.lag("_hit", i).over(w) for i in range(1, n)]
    first_time = F.lag(time_col, n - 1).over(w)
    flagged = marked.select(
        "*", F.coalesce(F.array(*prior_hits) if prior_hits else F.array(F.lit(True)),
                        F.array()).alias("_prior"),
        first_time.alias("_first_time"))
    all_hits = F.forall("_prior", lambda x: F.coalesce(x, F.lit(False)))
    found = flagged.where(
        ~F.col("_context") & F.col("_hit") & all_hits
        & F.col("_first_time").isNotNull()
        & (F.col(time_col) - F.col("_first_time") < F.lit(within)))
    return found.drop("_hit", "_prior", "_bucket", "_context")


def next_match_within(starts: DataFrame, ends: DataFrame, keys: Sequence[str],
                      time_col: str, within: int) -> DataFrame:
    """For every start row, the earliest end of the same key at or after it
    and less than ``within`` later (``_end_time``, null if none).

    Ends are bucketed by ``within`` and copied into the previous bucket, then
    joined to the starts of the same key and bucket; only the minimum per
    distinct start survives, and start rows are re-expanded by multiplicity.
    Work per key and bucket is bounded by the events in ``2 * within``.
    """
    keys = list(keys)
    s = (starts.groupBy(*keys, time_col).agg(F.count(F.lit(1)).alias("_copies"))
         .withColumn("_bucket", floor_to(time_col, within)))
    e = ends.select(*keys, F.col(time_col).alias("_end_time")).distinct()
    e = e.withColumn("_b0", floor_to("_end_time", within))
    e = e.select(*keys, "_end_time",
                 F.explode(F.array(F.col("_b0"), F.col("_b0") - F.lit(within)))
                 .alias("_bucket"))
    cond = [s[k] == e[k] for k in keys] + [
        s["_bucket"] == e["_bucket"], e["_end_time"] >= s[time_col],
        e["_end_time"] < s[time_col] + F.lit(within)]
    matched = (s.join(e, cond, "left")
               .groupBy(*[s[k] for k in keys], s[time_col], s["_copies"])
               .agg(F.min("_end_time").alias("_end_time")))
    return matched.select(
        *keys, time_col, "_end_time",
        F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int")))
        .alias("_one")).drop("_one")
