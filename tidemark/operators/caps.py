"""Per-key quotas: keep the first N events of a key per period, drop the rest.

The scalable plan never sorts a whole group:

1. count events per (key, period) with a map-side combined aggregate;
2. groups at or under the cap keep every event (an anti join against the
   small table of over-cap groups, which adaptive execution broadcasts);
3. only over-cap groups are ranked, and the filtered ``row_number`` becomes
   a ``WindowGroupLimit`` that keeps at most ``cap + 1`` rows per group in
   every map task before the shuffle.

So a fraud burst of millions of clicks on one (user, ad) ships at most
``cap + 1`` rows per task.  Rows with equal sort keys are interchangeable,
so which copy of a repeated row is kept does not change any result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to
from tidemark.sources.sinks import written


def with_period(df: DataFrame, time_col: str, period_s: int | None,
                name: str = "_period") -> DataFrame:
    """Add the period bucket (start second), or 0 when the quota never resets."""
    value = floor_to(time_col, period_s) if period_s else F.lit(0).cast("bigint")
    return df.withColumn(name, value)


def group_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Events per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"))


def over_cap_groups(df: DataFrame, keys: Sequence[str], cap: int) -> DataFrame:
    """Groups with more than ``cap`` events and their event counts."""
    return group_counts(df, keys).where(F.col("clicks") > cap)


def first_events_of_capped(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                           cap: int, over: DataFrame | None = None) -> DataFrame:
    """The first ``cap + 1`` events of every over-cap group, with ``_seq``."""
    keys = list(keys)
    over = over if over is not None else over_cap_groups(df, keys, cap)
    capped = df.join(over.select(*keys), keys, "left_semi")
    w = Window.partitionBy(*keys).orderBy(*order)
    return (capped.withColumn("_seq", F.row_number().over(w))
            .where(F.col("_seq") <= cap + 1))


def apply_cap(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
              cap: int) -> DataFrame:
    """Events that pass the quota: all of a group's events up to ``cap``."""
    keys = list(keys)
    over = over_cap_groups(df, keys, cap)
    under = df.join(over.select(*keys), keys, "left_anti")
    firsts = (first_events_of_capped(df, keys, order, cap, over)
              .where(F.col("_seq") <= cap).drop("_seq"))
    return under.unionByName(firsts)


def first_over_cap(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   cap: int) -> DataFrame:
    """The event that first exceeds the quota (the ``cap + 1``-th) per group."""
    return (first_events_of_capped(df, keys, order, cap)
            .where(F.col("_seq") == cap + 1).drop("_seq"))


def cap_once(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cap: int,
             path: str) -> tuple[DataFrame, DataFrame]:
    """What :func:`apply_cap` and :func:`first_over_cap` return, from one ranking.

    The first events of over-cap groups are written to ``path`` and feed both.
    """
    firsts = written(first_events_of_capped(df, keys, order, cap), path)
    over = firsts.where(F.col("_seq") == cap + 1)
    under = df.join(over.select(*keys), list(keys), "left_anti")
    kept = under.unionByName(firsts.where(F.col("_seq") <= cap).drop("_seq"))
    return kept, over.drop("_seq")
