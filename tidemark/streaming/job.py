"""Streaming jobs that continue where they stopped.

A job is one streaming query.  What a batch leaves for later ones are logs:
rows written once, in a folder of their own, with the span of their times.  A
later batch reads the spans it needs and no more, so work depends on how much
is still open and not on the history.  After all its writes a batch commits
its progress; a batch that is interrupted before runs again and writes only
what is missing.  Nothing marks an end of input: results that are still open
are computed from the logs when they are asked for, and stay open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import configure, new_job_dir
from tidemark.streaming.arrival import with_prior_max
from tidemark.streaming.files import exists, names_in, read_note, write_note, write_once

# Before and after every event time.
FIRST, LAST = -(1 << 61), 1 << 61


class Progress:
    """What a job knows after a batch: times it has reached, and its logs."""

    def __init__(self, job: StreamJob, batch: int, note: dict | None):
        note = note or {"newest": {}, "logs": {}}
        self.job, self.batch = job, batch
        self.newest: dict[str, int] = note["newest"]
        self.logs: dict[str, list[list[int]]] = note["logs"]

    def reached(self, source: str = "") -> int:
        """The largest event time so far, of one input if there are several."""
        return self.newest.get(source, FIRST)

    def rows(self, name: str, first: int = FIRST, last: int = LAST) -> DataFrame | None:
        """Logged rows with ``_t`` from ``first`` to ``last``, and the ``batch`` of each."""
        base = f"{self.job.dir}/{name}"
        parts = [f"{base}/batch={b}" for b, low, high in self.logs.get(name, []) if low <= last and high >= first]
        if not parts:
            return None
        rows = self.job.spark.read.option("basePath", base).parquet(*parts)
        return rows.where((F.col("_t") >= F.lit(first)) & (F.col("_t") <= F.lit(last)))


class Batch(Progress):
    """One micro-batch: its rows, what is known before it, and what it writes."""

    def __init__(self, job: StreamJob, rows: DataFrame, batch: int):
        self.before = job.progress(batch - 1)
        super().__init__(job, batch, {"newest": dict(self.before.newest),
                                      "logs": {n: list(p) for n, p in self.before.logs.items()}})
        self.input = rows

    def reach(self, rows: DataFrame, time_col: str, source: str = "") -> None:
        """Move event time on to the largest ``time_col`` of ``rows``."""
        top = rows.agg(F.max(time_col)).first()[0]
        if top is not None:
            self.newest[source] = max(top, self.reached(source))

    def arrived(self, rows: DataFrame, time_col: str) -> DataFrame:
        """``rows`` with ``_m``: the largest event time of all that came before each."""
        self.reach(rows, time_col)
        return with_prior_max(rows, time_col, self.before.newest.get(""))

    def log(self, name: str, rows: DataFrame) -> DataFrame:
        """Keep ``rows`` (with their time in ``_t``) for later batches; read them back."""
        write_once(rows, f"{self.job.dir}/{name}", f"batch={self.batch}")
        kept = self.job.spark.read.parquet(f"{self.job.dir}/{name}/batch={self.batch}")
        low, high = kept.agg(F.min("_t"), F.max("_t")).first()
        parts = self.logs.setdefault(name, [])
        if low is not None or not parts:  # an empty first part says what the columns are
            parts.append([self.batch, low or 0, high or 0])
        return kept

    def forget(self, name: str, before: int) -> None:
        """Leave out from now on those parts of a log that end before a time."""
        parts = self.logs[name]
        self.logs[name] = [p for p in parts[:-1] if p[2] >= before] + parts[-1:]

    def emit(self, name: str, rows: DataFrame) -> None:
        """Write results once; every branch of results has its own name."""
        write_once(rows, f"{self.job.dir}/{name}", f"batch={self.batch}")


class StreamJob:
    """A streaming analysis and the folder that holds all of its state."""

    def __init__(self, spark: SparkSession, name: str, job_dir: str | None = None):
        self.spark = configure(spark)
        self.dir = job_dir or new_job_dir(spark, name)

    def progress(self, batch: int) -> Progress:
        """What is known after ``batch``."""
        return Progress(self, batch, read_note(self.spark, f"{self.dir}/progress/{batch}") if batch >= 0 else None)

    def run(self, source: DataFrame, step: Callable[[Batch], Callable[[], object] | None]) -> Progress:
        """Process everything available in ``source``, then stop.

        ``step`` handles one batch.  It may return a function that updates
        tables which the step itself reads; that runs after all other writes.
        Returns what is known at the end.
        """
        def process(rows: DataFrame, batch_id: int) -> None:
            if exists(self.spark, f"{self.dir}/progress/{batch_id}"):
                return
            batch = Batch(self, rows, batch_id)
            update = step(batch)
            if update:
                update()
            write_note(self.spark, f"{self.dir}/progress/{batch_id}", {"newest": batch.newest, "logs": batch.logs})

        query = (source.writeStream.foreachBatch(process)
                 .option("checkpointLocation", f"{self.dir}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        return self.now()

    def now(self) -> Progress:
        """What is known after the newest batch."""
        done = [int(n) for n in names_in(self.spark, f"{self.dir}/progress") if n.isdigit()]
        return self.progress(max(done, default=-1))

    def emitted(self, name: str) -> DataFrame:
        """All results written to ``name`` so far, with their ``batch``."""
        return self.spark.read.parquet(f"{self.dir}/{name}")
