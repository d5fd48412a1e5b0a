"""Remove passages that copy earlier documents, found by relative parsing.

Each document is read as a row of factors copied from reference blocks, which
hold what earlier documents say around one set of anchors.  A factor begins at
a window that the reference knows and grows as long as the next one is known
too; windows across the ends of factors are looked up themselves.  Factors of
at least one window are duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.anchors import run_hashes
from tidemark.llm.repeats import Alphabet, Pieces, covered_symbols, repeated_windows
from tidemark.llm.storage import named
from tidemark.llm.words import IS_SPACE, find_words, mix, slices, text_bytes


def parse_factors(pieces: Pieces, alphabet: Alphabet) -> np.ndarray:
    """Which windows of the pieces belong to factors copied from earlier documents."""
    window = alphabet.window
    if not len(pieces.doc):
        return np.empty(0, bool)
    counts = np.diff(pieces.bounds) - window + 1
    starts = np.repeat(pieces.bounds[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    keys = mix(run_hashes(pieces.symbols, window))[starts]
    doc = np.repeat(pieces.doc, counts)
    # The reference: each known window with the first document that has it.
    _, first, own = np.unique(keys, return_index=True, return_inverse=True)
    return doc[first][own] < doc


def remove_copied_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut out every word in a ``window``-word sequence that an earlier document has.

    ``docs`` has ``doc_id`` and ``text`` (null: no words); earlier means a
    smaller ``doc_id``, and windows are judged on the given texts.  Returns
    ``doc_id, n_words, n_removed, kept`` with one row per row of ``docs``;
    ``kept`` has the other words joined by single spaces.
    """
    alphabet = Alphabet(words=True, window=window, gram=max(1, window * 2 // 5), within=False)
    places = repeated_windows(docs, alphabet, parse_factors)
    places = places.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                data, bounds = text_bytes(some["text"])
                words = find_words(data, bounds)
                gone = np.zeros(len(words.row), bool)
                for i, own in enumerate(some["places"]):
                    if own.is_valid:
                        a, b = words.first[i], words.first[i + 1]
                        gone[a:b] = covered_symbols(own.values.to_numpy(), b - a, window)
                # Keep the bytes of kept words and one space behind each.
                spaced = np.where(np.isin(words.end, bounds), words.end, words.end + 1)
                change = np.zeros(len(data) + 1, np.int8)
                np.add.at(change, words.start[~gone], 1)
                np.add.at(change, spaced[~gone], -1)
                inside = np.cumsum(change, dtype=np.int8)[:len(data)] > 0
                text = np.where(IS_SPACE[data], np.uint8(0x20), data)
                kept = [text[a:b][inside[a:b]].tobytes().rstrip(b" ").decode() for a, b in zip(bounds[:-1], bounds[1:])]
                removed = np.bincount(words.row[gone], minlength=some.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(np.diff(words.first)), pa.array(removed), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return named(docs, "text").join(places, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
