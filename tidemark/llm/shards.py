"""Deal documents into shards of equal size, keeping equal texts together.

Best-fit decreasing: groups of equal texts, largest first, each go to the
shard with the least room that still holds them.  Shards wait in a balanced
tree ordered by room, so finding one takes logarithmic time.  Small groups
are bundled by hash first, so that the number of things to place is bounded
whatever the corpus holds.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidemark.llm.storage import named, stored


class RoomTree:
    """Bins by free room; every level of the tree halves the range of rooms."""

    def __init__(self, most: int):
        self.depth = most.bit_length()
        self.bins: dict[int, list[int]] = {}
        self.count: dict[tuple[int, int], int] = {}

    def _change(self, room: int, by: int) -> None:
        for level in range(self.depth + 1):
            node = (level, room >> level)
            self.count[node] = self.count.get(node, 0) + by

    def add(self, room: int, name: int) -> None:
        self.bins.setdefault(room, []).append(name)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(room, bin)`` with the least room of at least ``size``."""
        room, level = size, 0
        while not self.count.get((level, room)):
            # Nothing here: go to the next node on the right, as high as possible.
            room += 1
            while room and room % 2 == 0 and level < self.depth:
                room, level = room // 2, level + 1
            if room > (1 << (self.depth - level)):
                return None
        while level:
            room, level = room * 2, level - 1
            if not self.count.get((level, room)):
                room += 1
        self._change(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(sizes: list[int], capacity: int, most_bins: int | None = None) -> list[int] | None:
    """Bin of each size (given in falling order), or None if ``most_bins`` don't do.

    A size over ``capacity`` gets a bin of its own.
    """
    tree, placed, n = RoomTree(capacity), [], 0
    for size in sizes:
        found = tree.take(size) if size <= capacity else None
        if found is None:
            if n == most_bins:
                return None
            found, n = (max(capacity, size), n), n + 1
        tree.add(found[0] - size, found[1])
        placed.append(found[1])
    return placed


def even_bins(sizes: list[int], n_bins: int) -> list[int]:
    """Best-fit decreasing with about the smallest capacity for which ``n_bins`` do.

    A size above the mean of the bins still free gets one of its own, so it
    doesn't raise the capacity of the others.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(n_bins - 1, len(sizes)) and sizes[alone] * (n_bins - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    sizes, n_bins = sizes[alone:], n_bins - alone
    least = max(-(-rest // n_bins), max(sizes, default=0))
    slack = 0
    while (placed := best_fit_decreasing(sizes, least + slack, n_bins)) is None:
        slack = max(8, 2 * slack)
    return [*range(alone), *(alone + b for b in placed)]


def shards_of_capacity(groups: DataFrame, capacity: int, groups_per_task: int) -> DataFrame:
    """``same, shard`` of groups ``same, size``: as few shards of ``capacity`` as each task can do with."""
    groups = stored(groups, "shard-groups")
    tasks = groups.count() // groups_per_task + 1

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("same", "ascending")])
        own = pa.array(best_fit_decreasing(table["size"].to_pylist(), capacity), pa.int32())
        return pa.table({"same": table["same"], "task": table["task"], "own": own})

    placed = stored(groups.withColumn("task", F.pmod(F.xxhash64("same"), F.lit(tasks)).cast("int")).groupBy("task").applyInArrow(
        place, "same string, task int, own int"), "placed-groups")
    used = placed.groupBy("task").agg((F.max("own") + 1).alias("used"))
    first = used.select("task", (F.sum("used").over(W.orderBy("task")) - F.col("used")).alias("first"))
    return placed.join(first, "task").select("same", (F.col("first") + F.col("own")).cast("int").alias("shard"))


def assign_shards(docs: DataFrame, n_shards: int | None = None, capacity: int | None = None,
                  extra_bytes: int = 8, most_items: int = 10_000) -> DataFrame:
    """Each document's shard and its place there.

    Give ``n_shards`` for that many shards of nearly equal bytes, or
    ``capacity`` for as few shards of that many bytes as possible.  ``docs``
    has ``doc_id`` and ``text``; null texts count as empty and stay with empty
    ones.  Returns ``doc_id, size, text_crc32, shard, slot``, with slots from 0
    without gaps.

    For ``n_shards``, groups over one part in ``most_items`` of the corpus are
    placed one by one and the rest in at most ``most_items`` bundles, so at
    most twice that many sizes come to the driver and go out by broadcast.  For
    ``capacity``, every group is placed by itself, in tasks of about
    ``most_items`` groups; each task may leave one shard partly filled.  Only a
    group larger than the capacity exceeds it, in a shard of its own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(named(
        docs, (F.octet_length(text) + extra_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("same")), "shard-sizes")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count("*").alias("rows")).first()
    if not n_shards:
        placed = shards_of_capacity(rows.groupBy("same").agg(F.sum("size").alias("size")), capacity, most_items)
        rows = rows.join(placed, "same").select("doc_id", "size", "text_crc32", "shard")
        return number_rows(rows, "shard", ["doc_id", "text_crc32"], total.rows)
    unit = total.bytes // most_items
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("same"), F.lit(most_items)))
    items = (rows.groupBy("same").agg(F.sum("size").alias("size"))
             .groupBy(F.when(F.col("size") > unit, F.col("same")).otherwise(bundle).alias("item"))
             .agg(F.sum("size").alias("size")).collect())
    items.sort(key=lambda r: (-r.size, r.item))
    bins = even_bins([r.size for r in items], n_shards)
    placed = F.broadcast(docs.sparkSession.createDataFrame(
        [(r.item, b) for r, b in zip(items, bins)], "item string, shard int"))
    rows = (rows.join(placed.withColumnRenamed("shard", "own"), F.col("same") == F.col("item"), "left").drop("item")
            .join(placed, bundle == F.col("item"), "left")
            .select("doc_id", "size", "text_crc32", F.coalesce("own", "shard").alias("shard")))
    return number_rows(rows, "shard", ["doc_id", "text_crc32"], total.rows)


def number_rows(rows: DataFrame, key: str, order: list[str], n_rows: int, part: int = 50_000) -> DataFrame:
    """Add ``slot``, 0, 1, 2, ... within each ``key``, without one task for a whole key.

    Each key is cut into parts by hash; parts are numbered on their own, and
    start where the parts before them end.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(n_rows // part + 1)))
    before = rows.groupBy(key, "_part").count().select(key, "_part", (F.sum("count").over(
        W.partitionBy(key).orderBy("_part")) - F.col("count")).alias("_before"))
    numbered = rows.withColumn("_at", F.row_number().over(W.partitionBy(key, "_part").orderBy(*order)) - 1)
    return numbered.join(before, [key, "_part"]).withColumn(
        "slot", F.col("_before") + F.col("_at")).drop("_part", "_before", "_at")
