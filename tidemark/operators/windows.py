"""Event-time window aggregation over epoch numbers.

Windows are ``[start, start + size)`` with starts on multiples of ``slide``
(epoch aligned), as Spark's ``window`` function defines them.  A sliding
window of ``size = k * slide`` is the sum of ``k`` consecutive panes of
length ``slide``, so rows are first reduced to one partial aggregate per key
and pane (a map-side combined aggregation), and only those partials are
spread over windows.  That keeps the expensive part proportional to the
number of non-empty panes instead of ``rows * k``.

Two ways to spread panes over windows:

* ``expand``: each pane adds itself to its ``k`` windows, then a second
  aggregation sums them.  Cheap when ``k`` is small (hourly windows sliding
  every 5 minutes give k = 12).  The panes of a key around a stretch of ``k``
  windows meet in one task before they are spread, and tasks grow in number
  with the rows, so neither a task's memory nor what is shuffled grows ``k``
  times.
* ``change points``: a window's total only changes where a pane enters
  (``end = pane + 1``) or leaves (``end = pane + k + 1``).  Each pane emits
  those two deltas, a running sum per key gives the total on each stretch
  between change points, and each stretch is expanded to its window ends.
  Work is linear in panes plus output rows, independent of ``k``; used for
  fine slides (k = 120, 360, 720).  Rows per key are bounded by the time
  span over the slide, not by the data volume, so a hot key costs no more
  than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to
from tidemark.session import new_job_dir
from tidemark.sources.sinks import written

EXPAND_LIMIT = 16
CHUNK_SLIDES = 4096
ROWS_PER_TASK = 100_000  # before they are spread over windows


def tumbling(df: DataFrame, time_col: str, size: int, keys: Sequence[str],
             aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start_n`` and
    ``window_end_n`` in the unit of ``time_col``."""
    start = floor_to(time_col, size)
    return (df.groupBy(start.alias("window_start_n"), *keys).agg(*aggs)
            .withColumn("window_end_n", F.col("window_start_n") + F.lit(size)))


def sliding_sums(df: DataFrame, time_col: str, size: int, slide: int,
                 keys: Sequence[str], measures: dict[str, Column],
                 method: str | None = None) -> DataFrame:
    """Sum additive measures per key over sliding windows.

    ``measures`` maps an output name to a per-row numeric column; a count is
    ``F.lit(1)``.  The first measure must be positive on every row (it
    decides which windows exist).  Returns ``window_start_n``,
    ``window_end_n`` (in the unit of ``time_col``), the keys and the measures,
    one row per window and key with at least one row.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    k = size // slide
    keys = list(keys)
    names = list(measures)
    pane = F.floor(F.col(time_col) / F.lit(slide)).cast("bigint")
    panes = df.groupBy(*keys, pane.alias("_pane")).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()])
    method = method or ("expand" if k <= EXPAND_LIMIT else "change_points")
    if method == "expand":
        # Stretch p has the windows that end after pane p * k, up to pane (p + 1) * k.
        block = F.floor(F.col("_pane") / k)
        panes = panes.withColumn("_stretch", F.explode(F.array(block, block + 1))).where(
            F.col("_pane") > (F.col("_stretch") - 1) * k)
        panes = panes.repartition(df.count() // ROWS_PER_TASK + 1, *keys, "_stretch")
        first = F.greatest(F.col("_pane"), F.col("_stretch") * k) + 1
        last = F.least(F.col("_pane") + k, (F.col("_stretch") + 1) * k)
        ends = panes.select(*keys, *names, "_stretch", F.explode(F.sequence(first, last)).alias("_end"))
        out = ends.groupBy(*keys, "_stretch", "_end").agg(*[F.sum(n).alias(n) for n in names])
    else:
        out = _change_points(panes, keys, names, k)
    end = F.col("_end") * F.lit(slide)
    return out.select(
        (end - F.lit(size)).alias("window_start_n"), end.alias("window_end_n"),
        *keys, *names)


def windows_from_panes(panes: DataFrame, keys: list[str], names: list[str],
                       size: int, slide: int) -> DataFrame:
    """Sliding-window sums from pane partials ``(keys, _pane, [_enter], names)``.

    ``_enter`` (default ``_pane + 1``) is the first window end, in slides, a
    partial counts in; it is later than the pane's own first window when its
    rows arrived after some of their windows had closed.
    """
    k = size // slide
    if k <= EXPAND_LIMIT:
        first = F.col("_enter") if "_enter" in panes.columns else F.col("_pane") + 1
        ends = panes.select(*keys, *names, F.explode(F.sequence(first, F.col("_pane") + k)).alias("_end"))
        out = ends.groupBy(*keys, "_end").agg(*[F.sum(n).alias(n) for n in names])
    else:
        out = _change_points(panes, list(keys), list(names), k)
    end = F.col("_end") * F.lit(slide)
    return out.select((end - F.lit(size)).alias("window_start_n"),
                      end.alias("window_end_n"), *keys, *names)


def leading_windows(df: DataFrame, time_col: str, size: int, slide: int, key: str, n: int,
                    count: str = "n") -> DataFrame:
    """Counts per ``key`` and sliding window, for keys that may be among the
    ``n`` most frequent of a window; returns what :func:`windows_from_panes` does.

    Windows are taken in stretches of ``size``.  A key's rows around a stretch
    bound its count in each window there from above.  The ``n`` keys with the
    highest bounds are counted first, and the least they reach in any window
    rules out all keys whose bound is lower, before their windows are expanded.
    """
    k = size // slide
    panes = df.groupBy(key, F.floor(F.col(time_col) / F.lit(slide)).cast("bigint").alias("_pane")).agg(
        F.count(F.lit(1)).alias(count))
    block = F.floor(F.col("_pane") / k)
    # Stretch p has the windows that end after pane p * k, up to pane (p + 1) * k.
    panes = panes.withColumn("_stretch", F.explode(F.array(block, block + 1)))
    panes = panes.withColumn("_enter", F.greatest(F.col("_pane") + 1, F.col("_stretch") * k + 1)).withColumn(
        "_pane", F.least(F.col("_pane"), F.col("_stretch") * k)).where(F.col("_enter") <= F.col("_pane") + k)
    panes = written(panes, new_job_dir(df.sparkSession, "panes"))  # read several times
    bounds = panes.groupBy("_stretch", key).agg(F.sum(count).alias("_bound"))
    order = Window.partitionBy("_stretch").orderBy(F.col("_bound").desc(), key)
    leaders = bounds.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n)
    led = windows_from_panes(panes.join(leaders.select("_stretch", key), ["_stretch", key]), ["_stretch", key], [count], size, slide)
    led = led.groupBy("_stretch", "window_end_n").agg(F.count(F.lit(1)).alias("_keys"), F.min(count).alias("_least"))
    least = led.where(F.col("_keys") == n).groupBy("_stretch").agg(
        F.count(F.lit(1)).alias("_full"), F.min("_least").alias("_least")).where(F.col("_full") == k)
    chosen = bounds.join(least, "_stretch", "left").where(F.col("_least").isNull() | (F.col("_bound") >= F.col("_least")))
    return windows_from_panes(panes.join(chosen.select("_stretch", key), ["_stretch", key]), [key], [count], size, slide)


def _change_points(panes: DataFrame, keys: list[str], names: list[str],
                   k: int) -> DataFrame:
    first = F.col("_enter") if "_enter" in panes.columns else F.col("_pane") + 1
    # Both change points of a pane come out of one pass over the partials.
    points = F.explode(F.array(
        F.struct(first.alias("_at"), *[F.col(n).alias(n) for n in names]),
        F.struct((F.col("_pane") + k + 1).alias("_at"),
                 *[(-F.col(n)).alias(n) for n in names])))
    deltas = (panes.select(*keys, points.alias("_p"))
              .select(*keys, "_p._at", *[f"_p.{n}" for n in names])
              .groupBy(*keys, "_at").agg(*[F.sum(n).alias(n) for n in names]))
    # Scan the change points of each key in chunks of CHUNK_SLIDES slides: a
    # small table of chunk totals gives each chunk the running sum it starts
    # from, so no key (nor the whole table, when there are no keys) has to
    # be sorted in one task.
    d = deltas.withColumn("_chunk", F.floor(F.col("_at") / F.lit(CHUNK_SLIDES)))
    chunks = d.groupBy(*keys, "_chunk").agg(
        F.min("_at").alias("_first"), *[F.sum(n).alias(f"_tot_{n}") for n in names])
    over_chunks = (Window.partitionBy(*keys) if keys else Window.partitionBy()) \
        .orderBy("_chunk")
    chunks = chunks.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
        F.col("_chunk").alias("_c"),
        F.lead("_first").over(over_chunks).alias("_next_first"),
        *[F.sum(f"_tot_{n}").over(over_chunks.rowsBetween(Window.unboundedPreceding, -1))
          .alias(f"_carry_{n}") for n in names])
    cond = [d[k].eqNullSafe(chunks[f"_key_{i}"]) for i, k in enumerate(keys)] + [
        d["_chunk"] == chunks["_c"]]
    joined = d.join(chunks, cond)
    inside = Window.partitionBy(*keys, "_chunk").orderBy("_at")
    running = joined.select(
        *keys, "_at",
        F.coalesce(F.lead("_at").over(inside), F.col("_next_first")).alias("_next"),
        *[(F.coalesce(F.col(f"_carry_{n}"), F.lit(0))
           + F.sum(n).over(inside.rowsBetween(Window.unboundedPreceding,
                                              Window.currentRow))).alias(n)
          for n in names])
    return (running.where(F.col(names[0]) > 0)
            .select(*keys, *names,
                    F.explode(F.sequence(F.col("_at"), F.col("_next") - 1)).alias("_end")))
