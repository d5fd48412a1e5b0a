"""Find every window of symbols that also occurs earlier in a corpus.

Texts are cut into ranges of windows that share an anchor, and equal ranges
meet by hash: all but the first repeat as a whole.  Only where different
ranges have the same anchor, at the edges of copied passages, are the symbols
themselves sent to where that anchor is indexed, and each window is looked up
there.  What travels is a few bytes for each of many windows, and no task
holds more than its share of anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.anchors import window_ranges
from tidemark.llm.storage import named, stored
from tidemark.llm.words import _BYTE, find_words, slices, text_bytes

PLACES = 256  # a range's first window and its number of windows share one number


class Alphabet(NamedTuple):
    """What the symbols of a text are, and how long windows and anchors are."""

    words: bool   # words, else bytes
    window: int
    gram: int
    within: bool  # whether an earlier place in the same text counts

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols to send, their 64-bit hashes, and the bounds of each text."""
        data, bounds = text_bytes(texts)
        if not self.words:
            return data, _BYTE[data], bounds
        found = find_words(data, bounds)
        return found.hash, found.hash, found.first


class Pieces(NamedTuple):
    """Parts of texts in order of text and place; part ``i`` ends before ``bounds[i + 1]``."""

    symbols: np.ndarray
    bounds: np.ndarray
    doc: np.ndarray


def _table(schema: str, *columns: np.ndarray) -> pa.Table:
    return pa.table([pa.array(c) for c in columns], [part.split()[0] for part in schema.split(", ")])


def _known(order: np.ndarray, key: np.ndarray, doc: np.ndarray, within: bool) -> np.ndarray:
    """Which rows have an equal ``key`` earlier; ``order`` sorts by key, doc and place."""
    key, own = key[order], doc[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(key))))
    known = np.empty(len(key), bool)
    known[order] = np.arange(len(key)) > starts[group] if within else own > own[starts][group]
    return known


RANGES = "part long, anchor long, content long, doc_id long, place long, known boolean"
MARKS = "doc_id long, place long, anchor long"


def repeated_windows(docs: DataFrame, alphabet: Alphabet,
                     look_up: Callable[[Pieces, Alphabet], np.ndarray],
                     ranges_per_part: int = 400_000, pieces_per_part: int = 12_000) -> DataFrame:
    """``doc_id, place``: ranges of windows that start earlier in the corpus too.

    ``place // PLACES`` is the first window and ``place % PLACES`` their
    number.  Earlier means in a text with a smaller ``doc_id`` or, if the
    alphabet says so, further ahead in the same text.  ``look_up`` gets pieces
    that share anchors and says of each window in them whether it is repeated.
    """
    window, gram = alphabet.window, alphabet.gram
    docs = named(docs, "text")
    symbols = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if alphabet.words:
        symbols //= 6
    parts = int(symbols * 2 / (window - gram + 2)) // ranges_per_part + 1

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for some in slices(batch, "text"):
                _, hashes, bounds = alphabet.read(some["text"])
                r = window_ranges(hashes, bounds, window, gram)
                doc = some["doc_id"].to_numpy(zero_copy_only=False)[r.row]
                found.append((r.anchor >> np.uint64(20), r.content, doc, r.first * PLACES + r.n))
            anchor, content, doc, place = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 4
            # Repeats within this batch are settled here, so that a text with
            # very many copies sends one row for each batch onwards.
            known = _known(np.lexsort((place, doc, content)), content, doc, alphabet.within)
            part = np.where(known, content % np.uint64(parts), anchor % np.uint64(parts)).astype(np.int64)
            yield from _table(RANGES, part, anchor.astype(np.int64), content.view(np.int64), doc, place,
                              known).to_batches()

    def meet(table: pa.Table) -> pa.Table:
        anchor, content, doc, place, known = (table[c].to_numpy() for c in (
            "anchor", "content", "doc_id", "place", "known"))
        done, rest = known, np.flatnonzero(~known)
        anchor, content = anchor[rest], content[rest]
        order = np.lexsort((place[rest], doc[rest], content, anchor))
        again = _known(order, content, doc[rest], alphabet.within)
        # An anchor with a single content has nothing else to compare it with.
        a, c = anchor[order], content[order]
        starts = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else np.empty(0, np.int64)
        mixed = np.zeros(len(a), bool)
        if len(a):
            varied = np.maximum.reduceat(c, starts) != np.minimum.reduceat(c, starts)
            mixed[order] = np.repeat(varied, np.diff(np.append(starts, len(a))))
        open_, settled = rest[mixed & ~again], np.append(np.flatnonzero(done), rest[again])
        rows = np.append(settled, open_)
        return _table(MARKS, doc[rows], place[rows], np.append(np.full(len(settled), -1), anchor[mixed & ~again]))

    marks = stored(docs.mapInArrow(ranges, RANGES).groupBy("part").applyInArrow(meet, MARKS), "repeated-ranges")
    unsettled = marks.filter("anchor >= 0")
    parts2 = unsettled.count() // pieces_per_part + 1
    wanted = unsettled.groupBy("doc_id").agg(
        F.collect_list("place").alias("places"), F.collect_list("anchor").alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                own, _, bounds = alphabet.read(some["text"])
                counts = np.diff(some["places"].offsets.to_numpy())
                place = some["places"].flatten().to_numpy()
                row = np.repeat(np.arange(some.num_rows), counts)
                first = bounds[row] + place // PLACES
                last = first + place % PLACES + window - 1
                raw, width = own.tobytes(), own.itemsize
                data = [raw[a * width:b * width] for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some["anchors"].flatten().to_numpy() % parts2),
                     pa.array(some["doc_id"].to_numpy()[row]), pa.array(place), pa.array(data, pa.binary())],
                    ["part", "doc_id", "place", "data"])

    def resolve(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        doc, place = table["doc_id"].to_numpy(), table["place"].to_numpy()
        kind = np.uint64 if alphabet.words else np.uint8
        joined = np.frombuffer(b"".join(table["data"].to_pylist()), kind)
        n = place % PLACES
        repeated = look_up(Pieces(joined, np.append(0, np.cumsum(n + window - 1)), doc), alphabet)
        # One row for each run of repeated windows within a piece.
        starts = np.append(0, np.cumsum(n))
        edge = np.zeros(len(repeated) + 1, bool)
        edge[starts] = True
        opens, closes = repeated.copy(), repeated.copy()
        opens[1:] &= ~repeated[:-1] | edge[1:-1]
        closes[:-1] &= ~repeated[1:] | edge[1:-1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        piece = np.searchsorted(starts, first, "right") - 1
        at = place[piece] // PLACES + first - starts[piece]
        return _table("doc_id long, place long", doc[piece], at * PLACES + last - first + 1)

    pieces = docs.join(wanted, "doc_id").select("doc_id", "text", "places", "anchors").mapInArrow(
        cut, "part long, doc_id long, place long, data binary")
    resolved = pieces.groupBy("part").applyInArrow(resolve, "doc_id long, place long")
    return marks.filter("anchor < 0").select("doc_id", "place").unionByName(resolved)


def covered_symbols(places: np.ndarray, n: int, window: int) -> np.ndarray:
    """Which of a text's ``n`` symbols lie in one of the windows at ``places``."""
    change = np.zeros(n + 1, np.int64)
    first = places // PLACES
    np.add.at(change, first, 1)
    np.add.at(change, first + places % PLACES + window - 1, -1)
    return np.cumsum(change)[:n] > 0
