"""Reconciliation of two event sides that share an id.

Two forms:

* ``interval_pairs``: every left/right pair with the same id and
  ``|gap| <= tolerance``, plus the rows of either side with no partner.  Both
  sides are first collapsed to distinct shapes with a multiplicity, then
  joined on (id, time bucket of width ``tolerance``) with the probe side
  copied into the neighbouring buckets, so a busy id is spread over its
  time buckets and no pair outside the tolerance is ever produced.
* ``one_to_one``: per id, both sides in time order; adjacent rows of
  opposite sides within tolerance are marked, and in each run of
  consecutive marks the 1st, 3rd, 5th ... mark pairs its two rows.  Every
  input row ends up in exactly one output row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to


def _collapse(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def _with_bucket(df: DataFrame, time_col: str, width: int, spread: bool) -> DataFrame:
    b = floor_to(time_col, width)
    if not spread:
        return df.withColumn("_bucket", b)
    return df.withColumn("_bucket", F.explode(F.array(b - F.lit(width), b,
                                                      b + F.lit(width))))


def _repeat(df: DataFrame, times: Column) -> DataFrame:
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times.cast("int")))) \
        .drop("_copy")


def interval_pairs(left: DataFrame, right: DataFrame, key: str, lt: str, rt: str,
                   tolerance: int, left_cols: Sequence[str],
                   right_cols: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(pairs, left rows without partner, right rows without partner).

    ``left_cols``/``right_cols`` are the other columns carried per side
    (column names must differ between the sides).  Repeated rows give
    repeated pairs and repeated leftovers.
    """
    width = max(int(tolerance), 1)
    lc = _collapse(left, [key, lt, *left_cols]).withColumnRenamed("_n", "_nl")
    rc = _collapse(right, [key, rt, *right_cols]).withColumnRenamed("_n", "_nr")
    near = (lambda a, b: F.abs(b[rt] - a[lt]) <= F.lit(tolerance))

    l_own = _with_bucket(lc, lt, width, False)
    r_spread = _with_bucket(rc, rt, width, True).withColumnRenamed(key, "_rkey")
    cond = [l_own[key] == r_spread["_rkey"], l_own["_bucket"] == r_spread["_bucket"],
            near(l_own, r_spread)]
    pairs = (l_own.join(r_spread, cond, "inner")
             .select(key, lt, *left_cols, rt, *right_cols,
                     (F.col("_nl") * F.col("_nr")).alias("_n")))
    pairs = _repeat(pairs, F.col("_n")).drop("_n")

    left_alone = l_own.join(r_spread, cond, "left_anti")
    left_alone = _repeat(left_alone, F.col("_nl")).select(key, lt, *left_cols)

    r_own = _with_bucket(rc, rt, width, False)
    l_spread = _with_bucket(lc, lt, width, True).withColumnRenamed(key, "_lkey")
    cond_r = [r_own[key] == l_spread["_lkey"], r_own["_bucket"] == l_spread["_bucket"],
              near(l_spread, r_own)]
    right_alone = r_own.join(l_spread, cond_r, "left_anti")
    right_alone = _repeat(right_alone, F.col("_nr")).select(key, rt, *right_cols)
    return pairs, left_alone, right_alone


def one_to_one(left: DataFrame, right: DataFrame, key: str, lt: str, rt: str,
               tolerance: int | None, left_cols: Sequence[str],
               right_cols: Sequence[str], tie_order: Sequence[Column],
               bucket_s: int = 3600) -> DataFrame:
    """Greedy one-to-one pairing of adjacent opposite rows per id.

    Returns one row per matched pair (``_status`` = 'matched') and per
    leftover row ('left' or 'right'), with the absent side's columns null.
    ``tie_order`` breaks ties after time and side (left first); without a
    ``tolerance`` adjacent rows may be any time apart.

    An id is sorted in buckets of time only.  One summary per bucket (its last
    row, and how long the run of marks at its end is) is scanned per id and
    tells the next bucket which row and which run it continues.
    """
    lcols, rcols = [lt, *left_cols], [rt, *right_cols]
    both = (left.select(key, F.col(lt).alias("_t"), F.lit(0).alias("_side"),
                        *lcols, *[F.lit(None).cast(right.schema[c].dataType).alias(c)
                                  for c in rcols])
            .unionByName(right.select(
                key, F.col(rt).alias("_t"), F.lit(1).alias("_side"),
                *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols],
                *rcols)))
    bucket = [key, "_bucket"]
    rows = both.withColumn("_bucket", floor_to("_t", bucket_s))
    rows = rows.withColumn("_r", F.row_number().over(
        Window.partitionBy(*bucket).orderBy("_t", "_side", *tie_order)))
    whole = F.struct("_bucket", "_r", "_t", "_side", *lcols, *rcols)
    inside = Window.partitionBy(*bucket).orderBy("_r")
    rows = rows.withColumn("_prev", F.lag(whole).over(inside))

    def follows(row: Column, prev: Column) -> Column:
        near = F.lit(True) if tolerance is None else row["_t"] - prev["_t"] <= F.lit(tolerance)
        return F.coalesce((row["_side"] != prev["_side"]) & near, F.lit(False))

    # One row per id and bucket: what it passes on, and what it takes over.
    mark = follows(whole, F.col("_prev"))
    ends = rows.groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(whole, "_r").alias("_first"), F.max_by(whole, "_r").alias("_last"),
        F.max(F.when(~mark & (F.col("_r") > 1), F.col("_r"))).alias("_plain"))
    buckets = Window.partitionBy(key).orderBy("_bucket")
    ends = ends.withColumn("_before", F.lag("_last").over(buckets))
    breaks = F.when(~follows(F.col("_first"), F.col("_before")), F.lit(1))
    ends = ends.withColumn("_plain", F.coalesce("_plain", breaks)).withColumn("_rows", F.sum("_n").over(
        buckets.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Rows of the id up to its last break before this bucket.
    last_break = F.last(F.col("_rows") - F.col("_n") + F.col("_plain"), ignorenulls=True).over(
        buckets.rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select(*bucket, "_before", (F.col("_rows") - F.col("_n") - last_break).alias("_carry"))

    rows = rows.join(ends, bucket, "left").withColumn("_prev", F.coalesce("_prev", "_before")).withColumn("_mark", mark)
    plain = F.max(F.when(~F.col("_mark"), F.col("_r"))).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    place = F.coalesce(F.col("_r") - plain, F.col("_r") + F.coalesce("_carry", F.lit(0)))
    rows = rows.withColumn("_take", F.col("_mark") & (place % 2 == 1))
    is_left, taken = F.col("_side") == 0, rows.where("_take")
    pairs = taken.select(key, F.lit("matched").alias("_status"), *[
        F.when(is_left if c in lcols else ~is_left, F.col(c)).otherwise(F.col("_prev")[c]).alias(c)
        for c in [*lcols, *rcols]])
    used = taken.select(key, "_prev._bucket", "_prev._r").union(taken.select(*bucket, "_r"))
    alone = rows.join(used, [*bucket, "_r"], "left_anti").select(
        key, F.when(is_left, F.lit("left")).otherwise(F.lit("right")).alias("_status"), *lcols, *rcols)
    return pairs.unionByName(alone)
