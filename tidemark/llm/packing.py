"""Pack tokenised documents into sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest piece that still
fits; then its shortest piece gives way to two others that together fill the
gap better.  Only documents longer than a sequence are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import named
from tidemark.llm.tokens import token_ids, tokenizer

PIECES = "doc_id long, piece int, start long, length long, token_ids binary, part long"
PACKED = "doc_id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long"


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` (1 to ``capacity``) by bin, in their order there."""
    waiting: dict[int, list[int]] = {}
    for i in range(len(lengths) - 1, -1, -1):
        waiting.setdefault(lengths[i], []).append(i)
    # Bit n is set while a piece of length n waits, so the longest that fits
    # is the highest bit under a mask.
    present = sum(1 << n for n in waiting)

    def longest(most: int) -> int:
        return (present & ((1 << (most + 1)) - 1)).bit_length() - 1 if most > 0 else -1

    def take(n: int) -> int:
        nonlocal present
        i = waiting[n].pop()
        if not waiting[n]:
            present ^= 1 << n
        return i

    def best_pair(room: int) -> tuple[int, int]:
        best, first = (0, 0), longest(room - 1)
        while 2 * first >= room or first > 0 and 2 * first > sum(best):
            second = longest(min(room - first, first))
            if second == first and len(waiting[first]) < 2:
                second = longest(first - 1)
            if second > 0 and first + second > sum(best):
                best = first, second
                if first + second == room:
                    break
            first = longest(first - 1)
        return best

    bins = []
    while present:
        own, gap = [], capacity
        while (n := longest(gap)) > 0:
            own.append(take(n))
            gap -= n
        if gap and present and len(own) > 1:
            last = lengths[own[-1]]  # taken longest first, so this is the shortest
            pair = best_pair(gap + last)
            if sum(pair) > last:
                shortest = own.pop()
                own += [take(n) for n in pair]
                waiting.setdefault(last, []).append(shortest)
                present |= 1 << last
        bins.append(own)
    return bins


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of ``n`` tokens; only the first may be short."""
    first = n % capacity or min(n, capacity)
    starts = [0, *range(first, n, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n])]


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: int = 1024,
                   docs_per_part: int = 4000) -> DataFrame:
    """Pieces of all documents with their token ids and their place in a sequence.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); ``definition`` is the
    text of a byte-level tokenizer's JSON file.  Every document ends with
    ``end_id``.  Returns ``doc_id, piece, start, length, token_ids,
    sequence_id, offset``; ``token_ids`` are little-endian unsigned 32-bit
    numbers.  Documents are dealt by hash into parts of about
    ``docs_per_part``, each packed on its own: that costs at most one part-full
    sequence a part, and no task ever holds more than a part.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    docs = named(docs, "text")
    n_parts = docs.count() // docs_per_part + 1

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer(shared.value), np.array([end_id], "<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                some = batch.slice(at, 256)
                for doc_id, text, part in zip(*(some[c].to_pylist() for c in ("doc_id", "text", "part"))):
                    ids = np.concatenate([token_ids(encoder, text), end])
                    rows += [(doc_id, k, start, n, ids[start:start + n].tobytes(), part)
                             for k, (start, n) in enumerate(cut(len(ids), capacity))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "token_ids", "part"])

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths, part = table["length"].to_pylist(), table["part"][0].as_py()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, own in enumerate(best_two_fit(lengths, capacity)):
            at = 0
            for i in own:
                sequence[i], offset[i] = number * n_parts + part, at
                at += lengths[i]
        return table.drop_columns("part").append_column("sequence_id", pa.array(sequence)) \
                    .append_column("offset", pa.array(offset))

    parts = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(n_parts)))
    return parts.mapInArrow(pieces, PIECES).groupBy("part").applyInArrow(pack, PACKED)
