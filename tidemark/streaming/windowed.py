"""Windowed counts of a stream, reported as windows close.

A row counts in a window only if it arrived before the window was over, that
is, while the largest event time of all rows before it was still below the
window's end (plus an allowance for late rows).  Rows are counted by pane (one
slide long) and by the first window they still count in.  Those counts are
logged, and a batch computes the windows that it closes from the log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import windows_from_panes
from tidemark.streaming.job import FIRST, LAST, Batch, Progress

PARTIALS = "partials"


@dataclass
class Windows:
    """Sliding counts by key; times in the unit of ``time_col`` (1 or 1000 per second).

    ``finish`` turns ``window_start, window_end``, keys and ``count`` into the
    results to report.  With ``revise``, a window is reported again whenever a
    late row changes it.  ``delay`` is how long after its end a window is
    first reported (None: at once, while it still grows), and ``lateness`` how
    long rows may still join it (None: for ever).
    """

    keys: Sequence[str]
    size: int
    slide: int
    time_col: str = "epoch_s"
    unit: int = 1
    count: str = "n"
    finish: Callable[[DataFrame], DataFrame] | None = None
    revise: bool = False
    delay: int | None = 0
    lateness: int | None = 0

    def closed(self, reached: int, wait: int | None) -> int:
        """The last window end, in slides, that event time has passed by ``wait``."""
        return LAST if wait is None else (reached - wait) // self.slide

    def partials(self, rows: DataFrame) -> DataFrame:
        """Counts by key, pane ``_t`` and first window ``_enter``, from rows with ``_m``."""
        pane = F.floor(F.col(self.time_col) / F.lit(self.slide))
        enter = pane + 1
        if self.lateness is not None:
            seen = F.floor((F.col("_m") - F.lit(self.lateness)) / F.lit(self.slide)) + 1
            enter = F.greatest(enter, seen)  # the first row has seen nothing: null is left out
        rows = rows.select(*self.keys, pane.alias("_t"), enter.alias("_enter"))
        return rows.where(F.col("_enter") <= F.col("_t") + self.size // self.slide).groupBy(
            *self.keys, "_t", "_enter").agg(F.count(F.lit(1)).alias("n"))

    def totals(self, known: Progress, first: int, last: int) -> DataFrame:
        """Windows whose end, in slides, lies between ``first`` and ``last``."""
        k = self.size // self.slide
        rows = known.rows(PARTIALS, max(FIRST, first - k), last)
        if rows is None:
            rows = known.rows(PARTIALS).limit(0)
        clipped = rows.select(
            *self.keys, F.greatest("_enter", F.lit(first)).alias("_enter"),
            (F.least(F.col("_t") + k, F.lit(last)) - k).alias("_pane"), F.col("n").alias(self.count))
        out = windows_from_panes(clipped.where(F.col("_enter") <= F.col("_pane") + k), list(self.keys),
                                 [self.count], self.size, self.slide)
        ts = F.timestamp_millis if self.unit == 1000 else F.timestamp_seconds
        return out.select(ts("window_start_n").alias("window_start"), ts("window_end_n").alias("window_end"),
                          *self.keys, self.count, (F.col("window_end_n") / self.slide).cast("bigint").alias("_end"))

    def finished(self, windows: DataFrame) -> DataFrame:
        windows = windows.drop("_end")
        return self.finish(windows) if self.finish else windows

    def step(self, batch: Batch, rows: DataFrame) -> None:
        """Log the counts of ``rows`` and report the windows that are due."""
        k = self.size // self.slide
        new = batch.log(PARTIALS, self.partials(rows))
        before, now = self.closed(batch.before.reached(), self.delay), self.closed(batch.reached(), self.delay)
        first, due = before + 1, F.col("_end") > F.lit(before)
        if self.revise:
            low = new.agg(F.min("_enter")).first()[0]
            first = min(first, LAST if low is None else low)
            changed = new.where(F.col("_enter") <= F.lit(before)).select(F.explode(F.sequence(
                F.col("_enter"), F.least(F.col("_t") + k, F.lit(before)))).alias("_end")).distinct()
            windows = self.totals(batch, first, now)
            windows = windows.join(changed.withColumn("_again", F.lit(True)), "_end", "left").where(
                due | F.col("_again")).drop("_again")
        else:
            windows = self.totals(batch, first, now)
        batch.emit("out", self.finished(windows))
        if self.lateness is not None:
            batch.forget(PARTIALS, min(now, self.closed(batch.reached(), self.lateness)) - k)

    def still_open(self, known: Progress) -> DataFrame:
        """What the windows that event time has not passed hold so far."""
        return self.finished(self.totals(known, self.closed(known.reached(), self.delay) + 1, LAST))


@dataclass
class Merged(Windows):
    """Tumbling windows over partial results that merge, such as sketches.

    ``build`` makes them from rows and ``merge`` joins those of one window and
    key, each by output name.
    """

    build: dict[str, Column] = field(default_factory=dict)
    merge: dict[str, Column] = field(default_factory=dict)

    def partials(self, rows: DataFrame) -> DataFrame:
        pane = F.floor(F.col(self.time_col) / F.lit(self.slide))
        rows = rows.withColumn("_t", pane).where(
            F.col("_m").isNull() | (F.col("_m") < (F.col("_t") + 1) * self.slide))
        return rows.groupBy(*self.keys, "_t").agg(
            (F.max("_t") + 1).alias("_enter"), *[c.alias(n) for n, c in self.build.items()])

    def totals(self, known: Progress, first: int, last: int) -> DataFrame:
        rows = known.rows(PARTIALS, max(FIRST, first - 1), last - 1)
        if rows is None:
            rows = known.rows(PARTIALS).limit(0)
        merged = rows.groupBy(*self.keys, "_t").agg(*[c.alias(n) for n, c in self.merge.items()])
        return merged.select(
            F.timestamp_seconds(F.col("_t") * self.slide).alias("window_start"),
            F.timestamp_seconds((F.col("_t") + 1) * self.slide).alias("window_end"),
            *self.keys, *self.merge, (F.col("_t") + 1).alias("_end"))


def newest_reports(reports: DataFrame, window: str = "window_end") -> DataFrame:
    """Each window's results from the newest batch that reported it."""
    newest = reports.groupBy(window).agg(F.max("batch").alias("batch"))
    return reports.join(newest, [window, "batch"])
