"""Remove lines that many documents share, such as menus and notices.

Every line is told by a 128-bit digest of its key.  Digests meet by hash at
two Bloom filters, one of lines seen once and one of lines seen twice; only
lines that both know are suspected repeats, and only those are counted
exactly.  A filter that is too full suspects more lines and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import named, stored
from tidemark.llm.words import mix

BLANKS = b" \t\n\v\f\r"
FILTER_PLACES = 1 << 24


def line_digest(line: bytes, shortest: int) -> bytes | None:
    """Digest of a line without outer white space and case, None if it is short."""
    key = line.strip(BLANKS).lower()
    # A code point has at most four bytes.
    if len(key) < shortest or len(key) < 4 * shortest and len(key.decode()) < shortest:
        return None
    return blake2b(key, digest_size=16).digest()


def suspected_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks that are at least for the third time among all rows (``mark, n``) so far.

    May return others that share their places in the filters, and misses none.
    """
    once, twice = np.zeros(FILTER_PLACES, bool), np.zeros(FILTER_PLACES, bool)
    for batch in batches:
        mark, own = np.unique(batch["mark"].to_numpy(), return_inverse=True)
        n = np.bincount(own, batch["n"].to_numpy(), len(mark))
        places = mix(mark.view(np.uint64))
        a, b = places % np.uint64(FILTER_PLACES), places >> np.uint64(40)
        n += (once[a] & once[b]).astype(int) + (twice[a] & twice[b])
        once[a] = once[b] = True
        again = n >= 2
        twice[a[again]] = twice[b[again]] = True
        yield pa.RecordBatch.from_arrays([pa.array(mark[n >= 3])], ["mark"])


def remove_repeated_lines(docs: DataFrame, shortest: int = 20, least_docs: int = 3,
                          lines_per_filter: int = 2_000_000) -> DataFrame:
    """Drop lines found in at least ``least_docs`` documents, but for the last of these.

    ``docs`` has ``doc_id`` and ``text``; null and empty texts are one empty
    line.  Lines are compared without outer white space and without the case
    of A to Z, and stay if they then have under ``shortest`` code points.  The
    document with the largest ``doc_id`` keeps its lines.  Rows that share a
    ``doc_id`` count as one document, and each of them loses its repeated
    lines; rows without one are left out.  Returns ``doc_id, n_lines,
    n_dropped, kept`` for each row, where ``kept`` is the remaining text.
    """
    if least_docs < 3:
        raise ValueError("the filters tell lines of three or more documents")
    docs = named(docs, "text")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                keys = {line_digest(line, shortest) for line in (text.as_py() or b"").split(b"\n")} - {None}
                joined = b"".join(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc_id, len(keys)), pa.array(np.frombuffer(joined, "<i8")[::2]),
                     pa.array(list(keys), pa.binary())], ["doc_id", "mark", "key"])

    def sightings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A line that very many documents share leaves each batch as one row.
        for batch in batches:
            mark, n = np.unique(batch["mark"].to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(mark), pa.array(n)], ["mark", "n"])

    lines = stored(docs.mapInArrow(digests, "doc_id long, mark long, key binary"), "line-digests")
    filters = lines.count() // lines_per_filter + 1
    suspects = (lines.select("mark").mapInArrow(sightings, "mark long, n long").repartition(filters, "mark")
                .mapInArrow(suspected_repeats, "mark long").distinct())
    repeats = stored(lines.join(suspects, "mark", "left_semi").select("doc_id", "key"), "suspected-lines")
    found = repeats.groupBy("key").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("last"))
    # Stored, so that the join deals its sides out anew and can split a line that very many documents share.
    found = stored(found.filter(F.col("docs") >= least_docs), "repeated-lines")
    dropped = (repeats.join(found, "key").filter("doc_id < last")
               .groupBy("doc_id").agg(F.collect_set("key").alias("dropped")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, kept = [], [], []
            for text, gone in zip(batch["text"].cast(pa.binary()), batch["dropped"]):
                lines = (text.as_py() or b"").split(b"\n")
                before.append(len(lines))
                if gone.is_valid:
                    keys = set(gone.as_py())
                    lines = [line for line in lines if line_digest(line, shortest) not in keys]
                after.append(len(lines))
                kept.append(b"\n".join(lines))
            n = pa.array(before, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], n, pa.array(np.subtract(before, after).astype(np.int64)),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "kept"])

    return docs.join(dropped, "doc_id", "left").select("doc_id", "text", "dropped").mapInArrow(
        cut, "doc_id long, n_lines long, n_dropped long, kept string")
