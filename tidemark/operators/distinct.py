"""Distinct counting: exact, bitmap-of-hash-positions, running and sketched."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bitmap_distinct(df: DataFrame, group: Sequence[str], position: str) -> DataFrame:
    """Number of distinct non-negative ``position`` values per group.

    Positions are packed into Spark's fixed-size bitmap chunks (32,768 bits
    each): one aggregate per group and chunk ORs the bits, then the set bits
    are counted and summed over chunks.  Memory per group is bounded by the
    position range, never by the number of rows, and the partial aggregate
    runs map side.  The bitmap functions are 1-based, hence ``+ 1``.
    """
    pos1 = F.col(position) + F.lit(1)
    chunks = df.groupBy(*group, F.bitmap_bucket_number(pos1).alias("_chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(pos1)).alias("_bits"))
    return chunks.groupBy(*group).agg(
        F.sum(F.bitmap_count("_bits")).cast("bigint").alias("distinct"))


def running_distinct(df: DataFrame, group: Sequence[str], time_col: str,
                     entity: str, out: str = "running") -> DataFrame:
    """For every row, the distinct ``entity`` values of its group seen at or
    before its time.

    Each entity is counted once, at the first time it appears in the group.
    New entities are counted per (group, time), a running sum over the
    group's times gives the distinct count at each time, and that table is
    joined back to the rows.  The per-time table has at most one row per
    distinct time of a group, so the window sort never sees raw rows and a
    busy group costs no more than a quiet one.
    """
    group = list(group)
    firsts = df.groupBy(*group, entity).agg(F.min(time_col).alias(time_col))
    new_at = firsts.groupBy(*group, time_col).agg(F.count(F.lit(1)).alias("_new"))
    running = new_at.select(
        *group, time_col,
        F.sum("_new").over(Window.partitionBy(*group).orderBy(time_col)
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_known"))
    times = df.select(*group, time_col).distinct()
    per_time = (times.join(running, [*group, time_col], "left")
                .select(*group, time_col, "_known"))
    per_time = per_time.select(
        *group, time_col,
        F.last("_known", ignorenulls=True).over(
            Window.partitionBy(*group).orderBy(time_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(out))
    return df.join(per_time, [*group, time_col], "inner")
