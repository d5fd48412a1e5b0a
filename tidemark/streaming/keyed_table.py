"""A keyed table merged batch by batch, exactly once per batch id.

The table is split into parts by an expression over its keys, such as their
day.  A merge reads and rewrites only the parts that its batch touches; the
others stay where an earlier merge wrote them.  Each merge is committed with
one rename, together with the list of where each part lies and of the batches
merged so far.  A batch merged before is skipped, and batches may come in any
order.  Replaced parts stay in place as the table's history.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.files import names_in, read_note, write_once

_COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


def _with_batch(spans: list[list[int]], batch: int) -> list[list[int]]:
    """Spans of merged batch ids with ``batch`` added; ids in a row share one."""
    out: list[list[int]] = []
    for first, last in sorted([*spans, [batch, batch]]):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


class KeyedTable:
    """Table keyed by ``keys`` with a combine rule (sum, min or max) per column.

    ``part`` gives the number of the part that a row's keys belong to; without
    it the table has one part.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 combine: dict[str, str], part: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.combine = dict(combine)
        self.part = F.lit(0) if part is None else F.coalesce(part.cast("bigint"), F.lit(-1))

    def _newest(self) -> tuple[int, dict]:
        versions = [int(n[2:]) for n in names_in(self.spark, self.path) if n.startswith("v=")]
        if not versions:
            return 0, {"parts": {}, "batches": []}
        return max(versions), read_note(self.spark, f"{self.path}/v={max(versions)}")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Numbers of the parts that ``rows`` belong to."""
        return [r[0] for r in rows.select(self.part.cast("bigint")).distinct().collect()]

    def read(self, parts: Iterable[int] | None = None) -> DataFrame | None:
        """The merged rows (of the given parts), or None if there are none."""
        lies = self._newest()[1]["parts"]
        wanted = lies if parts is None else [str(p) for p in parts if str(p) in lies]
        paths = [f"{self.path}/v={lies[p]}/_part={p}" for p in wanted]
        return self.spark.read.parquet(*paths) if paths else None

    def combined(self, batch: DataFrame, parts: Iterable[int]) -> DataFrame:
        """The rows of ``parts`` with those of ``batch`` merged into them."""
        rows = batch.select(*self.keys, *self.combine)
        current = self.read(parts)
        if current is not None:
            rows = current.select(rows.columns).unionByName(rows)
        return rows.groupBy(*self.keys).agg(*[
            _COMBINE[rule](c).alias(c) for c, rule in self.combine.items()])

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge ``batch``; False if a batch with this id was merged before."""
        version, state = self._newest()
        if any(first <= batch_id <= last for first, last in state["batches"]):
            return False
        parts = self.parts_of(batch)
        note = {"parts": state["parts"] | {str(p): version + 1 for p in parts},
                "batches": _with_batch(state["batches"], batch_id)}
        merged = self.combined(batch, parts).withColumn("_part", self.part.cast("bigint"))
        return write_once(merged, self.path, f"v={version + 1}", by="_part", note=note)
