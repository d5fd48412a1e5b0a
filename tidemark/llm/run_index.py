"""Remove long byte strings that occur earlier, with a run-length index.

The index is the Burrows-Wheeler transform of a block of text, kept as runs of
equal bytes: repetitive text has few.  Documents are streamed through it
backwards; each step maps their place in the sorted order of suffixes to that
of the suffix one byte longer.  A sample for each set of suffixes that agree
for a whole window says where the first of them lies, so the place alone
tells whether a window occurred before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.repeats import Alphabet, Pieces, covered_symbols, repeated_windows
from tidemark.llm.storage import named


def _ranks(keys: np.ndarray, alone: np.ndarray | None = None) -> np.ndarray:
    """Rank of each key among the different ones; ``alone`` never shares its rank."""
    order = np.argsort(keys, kind="stable")
    k = keys[order]
    new = np.append(False, k[1:] != k[:-1])
    if alone is not None:
        new |= alone[order]
        new[0] = False
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


class RunIndex:
    """Run-length index of pieces of text, each closed by an end mark of its own."""

    FIRST = 7  # symbols of nine bits that fit a number

    def __init__(self, pieces: Pieces, window: int):
        lengths = np.diff(pieces.bounds)
        self.lengths, n = lengths, len(pieces.symbols) + len(lengths)
        self.ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(n + max(window, 512), np.int64)  # 0 marks an end
        inside = np.ones(n, bool)
        inside[self.ends] = False
        text[:n][inside] = pieces.symbols.astype(np.int64) + 1
        key, going = np.zeros(n, np.int64), np.ones(n, bool)
        for j in range(self.FIRST):
            key = key << 9 | np.where(going, text[j:n + j], 0)
            going &= text[j:n + j] != 0
        ranks, known = _ranks(key, ~going), self.FIRST
        same = None
        while True:
            if same is None and 2 * known >= window:
                same = ranks * n + np.append(ranks[window - known:], np.zeros(window - known, np.int64))
            if known > lengths.max(initial=0):
                break
            ranks = _ranks(ranks * n + np.append(ranks[known:], np.zeros(min(known, n), np.int64))[:n])
            known *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[ranks] = np.arange(n)
        before = text[suffixes - 1]
        self.run_start = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        run_byte = before[self.run_start]
        run_length = np.diff(np.append(self.run_start, n))
        # Suffixes that begin with the runs' bytes follow each other in the
        # order of the bytes, then of the runs.
        by_byte = np.argsort(run_byte, kind="stable")
        self.run_target = np.empty(len(run_byte), np.int64)
        self.run_target[by_byte] = np.cumsum(run_length[by_byte]) - run_length[by_byte]
        agree = same[suffixes]
        self.set_start = np.flatnonzero(np.append(True, agree[1:] != agree[:-1]))
        self.set_first = np.minimum.reduceat(suffixes, self.set_start)

    def repeated(self, window: int) -> np.ndarray:
        """For each window of each indexed piece, in order: does it occur earlier?"""
        counts = self.lengths - window + 1
        starts = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), bool)
        by_length = np.argsort(-self.lengths, kind="stable")
        lengths = self.lengths[by_length]
        place = by_length.copy()  # end marks come first in the order, by piece
        for step in range(1, int(lengths[0]) + 1):
            n = int(np.searchsorted(-lengths, -step, "right"))
            place = place[:n]
            run = np.searchsorted(self.run_start, place, "right") - 1
            place = self.run_target[run] + place - self.run_start[run]
            if step >= window:
                own = by_length[:n]
                first = self.set_first[np.searchsorted(self.set_start, place, "right") - 1]
                out[starts[own] + self.lengths[own] - step] = first < self.ends[own] - step
        return out


def occurs_earlier(pieces: Pieces, alphabet: Alphabet) -> np.ndarray:
    """Whether each window of the pieces occurs in them before."""
    return RunIndex(pieces, alphabet.window).repeated(alphabet.window) if len(pieces.doc) else np.empty(0, bool)


def remove_repeated_bytes(docs: DataFrame, window: int = 100, as_text: bool = False) -> DataFrame:
    """Cut out every byte that lies in a ``window``-byte string that starts earlier.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); order is by ``doc_id``
    and place, and strings are judged on the given texts.  Returns ``doc_id,
    n_bytes, n_removed, n_spans, kept`` with one row per row of ``docs``;
    ``kept`` is binary, as a cut can part the bytes of a character; with
    ``as_text`` it is a string without such parts.
    """
    alphabet = Alphabet(words=False, window=window, gram=max(4, window // 3), within=True)
    places = repeated_windows(docs, alphabet, occurs_earlier)
    places = places.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch["text"], batch["places"]):
                data = (text.as_py() or "").encode()
                if not own.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                gone = covered_symbols(own.values.to_numpy(), len(data), window)
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            *counts, kept = zip(*rows) if rows else [()] * 4
            if as_text:
                kept = [data.decode(errors="ignore") for data in kept]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(kept, pa.string() if as_text else pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return named(docs, "text").join(places, "doc_id", "left").mapInArrow(
        cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
