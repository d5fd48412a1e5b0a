"""Find documents that contain benchmark passages, also reworded ones.

Benchmark passages span a latent space: the leading right singular vectors of
their TF-IDF matrix, found by randomised subspace iteration over partitions.
Every stretch of every document is projected there and compared with all
passages by cosine.  Pairs that look alike are then checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.near_duplicates import COUNTER_SHIFT, COUNTERS, rarities, word_frequencies
from tidemark.llm.storage import named
from tidemark.llm.words import Words, find_words, slices, text_bytes

#: White space for all ASCII that is neither letter nor digit.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

STRETCH, STEP = 32, 16
LEAKS = "doc_id long, item_id long, cosine double, share double, answer_share double"


class Passages(NamedTuple):
    """Benchmark passages, ready for search."""

    ids: list[int]
    words: list[list[int]]  # hashes of each passage's words
    vocabulary: np.ndarray  # sorted hashes of all their words
    space: np.ndarray       # vocabulary x dimensions
    vectors: np.ndarray     # passages x dimensions, of length 1


def latent_space(passages: DataFrame, vocabulary: np.ndarray, rarity: np.ndarray, dimensions: int,
                 rounds: int = 3) -> np.ndarray:
    """Orthonormal basis near the leading right singular vectors of the TF-IDF matrix.

    In each round every partition multiplies its rows ``a`` with the basis
    ``Q`` and adds up ``a' (a Q)``; one matrix of the basis' size comes back
    from each.
    """
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(vocabulary), dimensions)))[0]
    for _ in range(rounds):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                data, bounds = text_bytes(batch["text"])
                words = find_words(PLAIN[data], bounds)
                column = np.searchsorted(vocabulary, words.hash)
                weight = rarity[(words.hash >> COUNTER_SHIFT).astype(np.int64)]
                for a, b in zip(words.first[:-1], words.first[1:]):
                    total_row = weight[a:b] @ basis[column[a:b]]
                    np.add.at(total, column[a:b], np.outer(weight[a:b], total_row))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

        parts = passages.select("text").mapInArrow(multiply, "part binary").toLocalIterator()
        basis = np.linalg.qr(sum(np.frombuffer(r.part).reshape(basis.shape) for r in parts))[0]
    return basis


def common_subsequence(passage: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, 64 and more passage words at a step."""
    masks: dict[int, int] = {}
    for i, w in enumerate(passage):
        masks[w] = masks.get(w, 0) | 1 << i
    full = (1 << len(passage)) - 1
    row = full
    for w in words:
        hit = row & masks.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(passage) - row.bit_count()


def _search(words: Words, rarity: np.ndarray, known: np.ndarray, passages: Passages,
            least_cosine: float) -> Iterator[tuple[int, int, float, int, int]]:
    """Text, passage, cosine and word range of the best stretch for each likely pair."""
    counter = (words.hash >> COUNTER_SHIFT).astype(np.int64)
    weight = rarity[counter]
    column = np.full(len(words.hash), -1)
    maybe = np.flatnonzero(known[counter])
    at = np.minimum(np.searchsorted(passages.vocabulary, words.hash[maybe]), len(passages.vocabulary) - 1)
    hit = passages.vocabulary[at] == words.hash[maybe]
    column[maybe[hit]] = at[hit]
    counts = np.diff(words.first)
    n = np.where(counts > 0, np.maximum(0, -(-(counts - STRETCH) // STEP)) + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    start = words.first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * STEP
    end = np.minimum(start + STRETCH, words.first[row + 1])
    energy = np.append(0, np.cumsum(weight ** 2))
    own = np.append(0, np.cumsum(np.where(column >= 0, weight ** 2, 0)))
    total = energy[end] - energy[start]
    # What lies outside the passages' vocabulary can only lower the cosine.
    likely = np.flatnonzero(own[end] - own[start] >= least_cosine ** 2 * total)
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for some in np.array_split(likely, len(likely) // 2000 + 1):
        vectors = np.zeros((len(some), passages.space.shape[1]), np.float32)
        for k, (a, b) in enumerate(zip(start[some], end[some])):
            own_columns = column[a:b]
            inside = own_columns >= 0
            vectors[k] = weight[a:b][inside].astype(np.float32) @ passages.space[own_columns[inside]]
        cosines = vectors @ passages.vectors.T / np.sqrt(total[some])[:, None]
        for k, item in zip(*np.nonzero(cosines >= least_cosine)):
            key, cosine = (int(row[some[k]]), int(item)), float(cosines[k, item])
            if cosine > best.get(key, (0.0,))[0]:
                best[key] = cosine, int(start[some[k]]), int(end[some[k]])
    for (text, item), (cosine, a, b) in best.items():
        yield text, item, cosine, a, b


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.45, least_share: float = 0.75,
                       least_share_with_answer: float = 0.5, answer_words: int = 5,
                       passages_at_once: int = 256) -> DataFrame:
    """``doc_id, item_id, cosine, share, answer_share`` of documents that hold a passage.

    ``share`` is the part of the passage's words found in the same order in
    the document around the likely place.  A pair counts from ``least_share``
    on, or from ``least_share_with_answer`` on if at least four fifths of the
    passage's last ``answer_words`` words, where the answer stands, are there
    too.  Documents without such a passage have no row.  Null and empty texts
    never match.  Passages are searched for in blocks of about
    ``passages_at_once``, so what is sent to every task is bounded; each block
    reads the documents once.  Its latent space has a dimension for every
    passage, so that none lies outside it.
    """
    spark = docs.sparkSession
    docs = named(docs, F.lower("text").alias("text"))
    rarity = rarities(word_frequencies(docs, PLAIN)).astype(np.float32)
    passages = benchmark.select("item_id", F.lower("text").alias("text")).filter("text is not null and item_id is not null")
    n_blocks = passages.count() // passages_at_once + 1
    found = spark.createDataFrame([], LEAKS)
    for block in range(n_blocks):
        own = passages.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        rows = own.orderBy("item_id", "text").collect()
        data, bounds = text_bytes(pa.array([r.text for r in rows], pa.string()))
        words = find_words(PLAIN[data], bounds)
        if not len(words.hash):
            continue
        vocabulary = np.unique(words.hash)
        space = latent_space(own, vocabulary, rarity, min(len(rows), len(vocabulary))).astype(np.float32)
        weight = rarity[(words.hash >> COUNTER_SHIFT).astype(np.int64)]
        column = np.searchsorted(vocabulary, words.hash)
        vectors = np.stack([weight[a:b] @ space[column[a:b]] for a, b in zip(words.first[:-1], words.first[1:])])
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        lists = [words.hash[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:])]
        shared = spark.sparkContext.broadcast((rarity, Passages([r.item_id for r in rows], lists, vocabulary, space, vectors)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            rarity, passages = shared.value
            known = np.zeros(COUNTERS, bool)
            known[(passages.vocabulary >> COUNTER_SHIFT).astype(np.int64)] = True
            for batch in batches:
                out = []
                for some in slices(batch, "text"):
                    data, bounds = text_bytes(some["text"])
                    words, ids = find_words(PLAIN[data], bounds), some["doc_id"]
                    for text, item, cosine, a, b in _search(words, rarity, known, passages, least_cosine):
                        passage = passages.words[item]
                        a = max(int(words.first[text]), a - len(passage))
                        around = words.hash[a:min(int(words.first[text + 1]), b + len(passage))].tolist()
                        share = common_subsequence(passage, around) / len(passage)
                        answer = passage[-answer_words:]
                        answered = common_subsequence(answer, around) / len(answer)
                        if share >= least_share or share >= least_share_with_answer and answered >= 0.8:
                            out.append((ids[text].as_py(), passages.ids[item], cosine, share, answered))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, (
                        pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()))],
                    ["doc_id", "item_id", "cosine", "share", "answer_share"])

        found = found.unionByName(docs.mapInArrow(search, LEAKS))
    return found
