"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts of one to three words.  A context is kept if it
predicts what follows it better than the next shorter one does, with each
occurrence left out of the counts in turn.  Each word is scored by the longest
kept context before it, whose distribution is smoothed by the next shorter one.

Every context seen at least twice can be a state, so the tree grows with the
corpus and lies in parts: all contexts that end in the same word meet in one.
Texts send each word with its context to that part, and get its score back.
Contexts that would overload a part are split by the word before them.

What follows such a frequent context is then spread over parts, as are the
occurrences of each word.  Every task knows the largest of these counts.  All
others are summed apart, by word, and sent to the parts that need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import named, stored
from tidemark.llm.words import find_words, mix, slices, text_bytes

END = np.uint64(0)      # the token that ends every text
LEVEL = 1 << 20         # ids of frequent words are below this; 0 means any other
DISCOUNT = 0.75
DEPTH = 3
ODD = np.uint64(0x9E3779B97F4A7C15)
TINY = 1e-30
# Frequent words are sent as their rank (0 is the end token), others as 31 bits
# of their hash with this bit set.
RARE = np.uint32(1 << 31)


@dataclass
class Top:
    """Frequent words and contexts, and the largest counts of what follows them.

    Frequent contexts are numbered from 1: first those of one word, then those of two.
    """

    n_tokens: int
    n_types: int
    words: pd.Index              # hashes of words with known counts
    counts: np.ndarray
    context_ids: np.ndarray      # number of each word as a context; 0 for those too rare
    hot: np.ndarray              # sorted pairs of words that are frequent contexts
    near: np.ndarray             # by context: the number of its last word,
    seen: np.ndarray             # how often it occurs,
    kinds: np.ndarray            # how many different words follow it,
    keeps: np.ndarray            # and whether it is a state
    pairs: np.ndarray            # sorted keys of context and next word,
    times: np.ndarray            # and how often they occur


def tokens(some: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts, each with an end token, and the texts' bounds."""
    words = find_words(*text_bytes(some["text"]), lower=True)
    bounds = words.first + np.arange(len(words.first))
    out = np.zeros(bounds[-1], np.uint64)
    out[np.arange(len(words.hash)) + words.row] = words.hash
    return out, bounds


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of wanted values in sorted keys, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def pick(values: np.ndarray, at: np.ndarray, found: np.ndarray, other: float = 0) -> np.ndarray:
    """Values at the places that ``find`` gave, and ``other`` where it found none."""
    return np.where(found, values[at], other) if len(values) else np.full(len(at), other)


def words_before(top: Top, hashes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words as they are sent, and those before each in its text, nearest first."""
    rank = top.words.get_indexer(hashes)
    word = np.where(rank >= 0, rank, (hashes >> np.uint64(33)).astype(np.int64) | int(RARE)).astype(np.uint32)
    before, inside = [], np.ones(len(word), bool)
    for back in range(1, DEPTH + 1):  # the end token of the text before stops the context
        own = np.append(np.zeros(back, np.uint32), word)[:len(word)]
        inside &= own != 0
        before.append(np.where(inside, own, np.uint32(0)))
    return word, before


def frequent_context(top: Top, before: list[np.ndarray]) -> np.ndarray:
    """Number of the longest frequent context before each word; 0 if there is none."""
    near, far = (np.where(w < RARE, top.context_ids[np.where(w < RARE, w, 0)], 0) for w in before[:2])
    at, found = find(top.hot, np.where((near > 0) & (far > 0), far * LEVEL + near, 0))
    return np.where(found, len(top.near) - len(top.hot) + at, near)


def by_length(top: Top, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The contexts of one and of two words that a frequent context stands for; 0 if there is none."""
    near = top.near[context]
    return near, np.where(context != near, context, 0)


def follower_ids(top: Top, word: np.ndarray) -> np.ndarray:
    """Number of each word in ``pairs``; 0 for those too rare."""
    return np.where(word == 0, LEVEL - 1, np.where(word < RARE, top.context_ids[np.where(word < RARE, word, 0)], 0))


def known_counts(top: Top, word: np.ndarray, context: np.ndarray) -> list[np.ndarray]:
    """How often each word occurs, also after one and after two words; -1 where not every task knows."""
    counts = [np.where(word < RARE, top.counts[np.where(word < RARE, word, 0)], -1)]
    for own in by_length(top, context):
        n, use = np.zeros(len(word), np.int64), np.flatnonzero(own)
        n[use] = pick(top.times, *find(top.pairs, own[use] * LEVEL + follower_ids(top, word[use])), -1)
        counts.append(n)
    return counts


def chance_of(top: Top, context: np.ndarray, counts: list[np.ndarray]) -> np.ndarray:
    """Chance of each word after a frequent context, given the three counts of ``known_counts``."""
    # One more count is shared evenly by all words and the unknown one.
    chance = (counts[0] + top.n_types / (top.n_types + 1)) / (top.n_tokens + top.n_types) if top.n_types else np.ones(len(context))
    for own, n in zip(by_length(top, context), counts[1:]):
        kinds = top.kinds[own]
        chance = np.where(top.keeps[own], (n + kinds * chance) / np.maximum(top.seen[own] + kinds, 1), chance)
    return chance


def _counted(batches: Iterator[pa.RecordBatch], keys_of: object) -> Iterator[pa.RecordBatch]:
    """Different keys of each batch with how often they occur."""
    for batch in batches:
        parts = [keys_of(some) for some in slices(batch, "text")]
        if parts:
            key, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])


def grow_top(docs: DataFrame, word_share: float, context_share: float, pair_share: float) -> Top:
    """Find the frequent words and contexts of ``docs``.

    All tokens are counted.  At most ``1 / word_share`` word counts and, for
    each context length, ``1 / pair_share`` counts of context and next word
    come to the driver.  ``count_rest`` sums all others.
    """
    docs = docs.select("text")
    vocabulary = stored(docs.mapInArrow(lambda b: _counted(b, lambda some: tokens(some)[0]), "key long, n long")
                        .groupBy("key").agg(F.sum("n").alias("n")), "vocabulary")
    n_tokens, n_types = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = vocabulary.filter((F.col("n") >= word_share * n_tokens) & (F.col("key") != int(END))).toArrow()
    ends = vocabulary.filter(F.col("key") == int(END)).select("n").first()
    words, counts = known["key"].to_numpy().view(np.uint64), known["n"].to_numpy()
    order = np.argsort(-counts, kind="stable")
    words, counts = np.append(np.array([END]), words[order]), np.append(ends[0] if ends else 0, counts[order])
    frequent = (counts >= context_share * n_tokens) & (words != END)
    none, seen = np.empty(0, np.int64), np.append(0, counts[frequent])
    top = Top(n_tokens, n_types, pd.Index(words), counts, np.where(frequent, np.cumsum(frequent), 0), none,
              np.arange(len(seen)), seen, np.zeros(len(seen)), np.zeros(len(seen), bool), none, none)
    for length in (1, 2):
        if len(top.near) == (1 if length == 1 else len(seen)):
            break
        shared = docs.sparkSession.sparkContext.broadcast(top)

        def sequences(some: pa.RecordBatch, least: int = 1 if length == 1 else len(seen), shared: object = shared) -> np.ndarray:
            top = shared.value
            word, before = words_before(top, tokens(some)[0])
            context, follower = frequent_context(top, before), follower_ids(top, word)
            return (context * LEVEL + follower)[(context >= least) & (follower > 0)]

        rows = (docs.mapInArrow(lambda b, f=sequences: _counted(b, f), "key long, n long").groupBy("key")
                .agg(F.sum("n").alias("n")).filter(F.col("n") >= pair_share * n_tokens).toArrow())
        order = np.argsort(rows["key"].to_numpy())
        pairs, times = rows["key"].to_numpy()[order], rows["n"].to_numpy()[order]
        top.pairs, top.times = np.append(top.pairs, pairs), np.append(top.times, times)
        if length == 1:
            often = (times >= context_share * n_tokens) & (pairs % LEVEL != LEVEL - 1)
            top.hot = pairs[often]
            top.near, top.seen = np.append(top.near, top.hot % LEVEL), np.append(top.seen, times[often])
            top.kinds, top.keeps = np.zeros(len(top.near)), np.zeros(len(top.near), bool)
    return top


COUNTS = [np.uint32, np.uint32, np.uint32, np.uint8, np.uint32, np.uint32, np.uint32]
SEND, AFTER_ONE, AFTER_TWO = 1, 2, 4


def count_rest(docs: DataFrame, top: Top, parts: int) -> DataFrame:
    """Sum the counts that not every task knows, and complete ``top`` with what they say of its contexts.

    Each row has many counts in ``COUNTS`` columns: word (as differences),
    frequent context before it, part that needs them, marks and the three
    counts, 0 where every task knows them.  ``SEND`` marks those that the part
    cannot tell by itself; the other marks stand once for each word and context.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(top)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = shared.value
        for batch in batches:
            for some in slices(batch, "text", 1 << 22):
                hashes, bounds = tokens(some)
                row = np.repeat(np.arange(some.num_rows), np.diff(bounds))
                word, before = words_before(top, hashes)
                context = frequent_context(top, before)
                alone, after_one, after_two = known_counts(top, word, context)
                use = np.flatnonzero((alone < 0) | (after_one < 0) | (after_two < 0))
                part = part_of(top, some["doc_id"].to_numpy()[row[use]], hashes[use - 1], [b[use] for b in before], context[use], parts)
                out = some["held_out"].to_numpy(zero_copy_only=False)[row[use]]
                # What is counted together meets: a rare word, or a frequent one after one or two words.
                after = np.where(after_one < 0, top.near[context], context)[use].astype(np.uint64)
                word, context = word[use], context[use]
                group = np.where(alone[use] < 0, hashes[use], longer(after, word)) % np.uint64(parts)
                order = np.argsort((word.astype(np.uint64) * np.uint64(len(top.near)) + context.astype(np.uint64)) * np.uint64(parts)
                                   + part.astype(np.uint64))
                order = order[by_number(group[order], parts)]
                group, word, context, part, out = (c[order] for c in (group, word, context, part, out))
                opens = np.flatnonzero(changes(group, word, context, part))
                if not len(opens):
                    continue
                n, held = np.add.reduceat(~out, opens, dtype=np.uint32), np.logical_or.reduceat(out, opens)
                group, word, context, part = (c[opens] for c in (group, word, context, part))
                ends = np.searchsorted(group, np.arange(parts + 1))
                rows = [(i, b - a, packed(np.diff(word[a:b], prepend=np.uint32(0)), context[a:b].astype(np.uint32),
                                          part[a:b].astype(np.uint32), n[a:b], held[a:b]))
                        for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int32(), pa.binary()])],
                                                 ["part", "n", "counts"])

    def count(table: pa.Table) -> pa.Table:
        top = shared.value
        kinds = [np.uint32] * 4 + [bool]
        pieces = [unpacked(c.as_py(), *((k, n.as_py()) for k in kinds)) for n, c in zip(table["n"], table["counts"])]
        word, context, part, n, held = (np.concatenate(c) for c in zip(*([np.cumsum(p[0], dtype=np.uint32), *p[1:]] for p in pieces)))
        order = np.lexsort((part, context, top.near[context], word))
        word, context, part, n, held = (c[order] for c in (word, context, part, n, held))
        opens = np.flatnonzero(changes(word, context, part))
        n, held = np.add.reduceat(n, opens, dtype=np.int64), np.logical_or.reduceat(held, opens)
        word, context, part = word[opens], context[opens], part[opens]
        marks, counts = np.zeros(len(word), np.uint8), []
        near = top.near[context]
        for mark, known, opens in zip((0, AFTER_ONE, AFTER_TWO), known_counts(top, word, context),
                                      (changes(word), changes(word, near), changes(word, context))):
            total = np.where(known < 0, np.bincount(np.cumsum(opens) - 1, n)[np.cumsum(opens) - 1], 0).astype(np.uint32)
            marks[opens & (total > 0)] |= mark
            # Without an answer, a part takes a word for the only one in training, or for one never seen there.
            marks[(known < 0) & (((n > 0) & (total != 1)) | (held & (total > 0)))] |= SEND
            counts.append(total)
        data = packed(np.diff(word, prepend=np.uint32(0)), context, part, marks, *counts)
        return pa.table({"n": pa.array([len(word)], pa.int32()), "counts": pa.array([data], pa.binary())})

    counted = stored(docs.mapInArrow(ask, "part int, n int, counts binary").repartition(parts, "part")
                     .groupBy("part").applyInArrow(count, "n int, counts binary"), "word_counts")
    if len(top.near) == 1:
        return counted
    follower = top.pairs % LEVEL
    word = np.where(follower == LEVEL - 1, 0, np.append(0, np.flatnonzero(top.context_ids))[follower % (LEVEL - 1)]).astype(np.uint32)
    context = top.pairs // LEVEL
    marks = np.where(context == top.near[context], AFTER_ONE, AFTER_TWO)
    counts = known_counts(top, word, context)

    def summed(terms: object) -> np.ndarray:
        """Sums by context of what ``terms`` makes of all words that follow it."""
        shared = spark.sparkContext.broadcast(top)

        def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top = shared.value
            for batch in batches:
                for n, data in zip(batch["n"], batch["counts"]):
                    _, context, marks, counts = full_counts(top, n.as_py(), data.as_py())[:4]
                    sums = terms(top, context, marks, counts)
                    use = np.flatnonzero(sums.any(0))
                    yield pa.RecordBatch.from_arrays([pa.array(use), *map(pa.array, sums[:, use])], ["context", "a", "b"])

        rows = (counted.mapInArrow(of_rows, "context long, a double, b double").groupBy("context")
                .agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow())
        sums = terms(top, context, marks, counts)
        sums[:, rows["context"].to_numpy()] += np.stack([rows["a"].to_numpy(), rows["b"].to_numpy()])
        return sums

    top.kinds = summed(_kinds)[0]
    top.keeps = np.arange(len(top.near)) == top.near  # to learn what longer contexts add to those of one word
    top.keeps[0] = False
    kept, dropped = summed(_gains)
    one = top.keeps & (kept > 0)
    top.keeps = np.where(top.keeps, one, np.where(one[top.near], kept, dropped) > 0) & (top.seen > 1)
    return counted


def full_counts(top: Top, n: int, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Words, contexts, marks and all counts of a row of ``count_rest``; then parts and the counts as they are there."""
    word, context, part, marks, *counts = unpacked(data, *((k, n) for k in COUNTS))
    word = np.cumsum(word, dtype=np.uint32)
    return word, context, marks, [np.where(k < 0, c, k) for k, c in zip(known_counts(top, word, context), counts)], part, counts


def _kinds(top: Top, context: np.ndarray, marks: np.ndarray, counts: list[np.ndarray]) -> np.ndarray:
    """How many different words follow each context."""
    kinds = sum(np.bincount(own[marks & mark > 0], minlength=len(top.near))
                for mark, own in zip((AFTER_ONE, AFTER_TWO), by_length(top, context)))
    return np.stack([kinds, kinds]).astype(float)


def _gains(top: Top, context: np.ndarray, marks: np.ndarray, counts: list[np.ndarray]) -> np.ndarray:
    """What each context adds to the next shorter one, if that is a state and if it is none."""
    sums = np.zeros((2, len(top.near)))
    near, far = by_length(top, context)
    alone = chance_of(top, np.zeros_like(near), counts)
    for mark, own, n, above in ((AFTER_ONE, near, counts[1], (alone, alone)),
                                (AFTER_TWO, far, counts[2], (chance_of(top, near, counts), alone))):
        use = marks & mark > 0
        own, n = own[use], n[use]
        # The same without the place itself, which tells whether the context helps.
        others = top.kinds[own] - (n == 1)
        for i, chance in enumerate(above):
            without = (n - 1 + others * chance[use]) / np.maximum(top.seen[own] - 1 + others, 1)
            sums[i] += np.bincount(own, n * np.log(np.maximum(without, TINY) / chance[use]), len(top.near))
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Rows that differ from the one before."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    return out


def refine(context: np.ndarray, word: np.ndarray, chance: np.ndarray, train: np.ndarray) -> np.ndarray:
    """Chances of words after contexts one word longer.

    ``chance`` is each word's chance after the shorter context.  It stays where
    the longer one is no state.  Only places marked ``train`` are counted.
    """
    order = np.argsort(context)
    opens = changes(context[order])
    # Sorted by context, then by word.
    order = order[np.argsort(np.cumsum(opens).astype(np.uint64) << np.uint64(32) | word[order])]
    word, above, train = word[order], chance[order], train[order].astype(np.float64)
    differs = opens | changes(word)
    own, pair = np.cumsum(opens) - 1, np.cumsum(differs) - 1
    both = np.bincount(pair, train)
    kinds = np.bincount(own[differs], both > 0)[own]
    both, seen = both[pair], np.bincount(own, train)[own]
    found = (both + kinds * above) / np.maximum(seen + kinds, 1)
    # The same without the place itself, which tells whether the context helps.
    others = kinds - (both == 1)
    without = np.where(seen > 1, (both - 1 + others * above) / np.maximum(seen - 1 + others, 1), TINY)
    gain = np.bincount(own, np.where(train > 0, np.log(np.maximum(without, TINY) / above), 0))
    out = np.empty(len(order))
    out[order] = np.where((gain[own] > 0) & (seen > 1), found, above)
    return out


def longer(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of a context with one more word before it."""
    return mix(key * ODD + word)


def start_of(top: Top, context: np.ndarray) -> np.ndarray:
    """Length of the shortest context that is not frequent, given the longest that is."""
    near, far = by_length(top, context)
    return 1 + (near > 0) + (far > 0)


def context_key(before: list[np.ndarray], length: np.ndarray, rest: np.ndarray | int = 0) -> np.ndarray:
    """Key of the context of the given length before each word."""
    key = np.zeros(len(length), np.uint64) + np.uint64(rest)
    for i, word in enumerate(before):
        key = np.where(i < length, longer(key, word), key)
    return key


def by_number(part: np.ndarray, parts: int) -> np.ndarray:
    """Stable order by part."""
    return np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")


def part_of(top: Top, doc: np.ndarray, last: np.ndarray, before: list[np.ndarray], context: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word: the shortest context that is not frequent decides, or the text where there is none.

    ``last`` has the hash of the word before.
    """
    start = start_of(top, context)
    # Rare words are sent with half of their hash.  The other half keeps those apart that share it.
    key = context_key(before, start, np.where(before[0] < RARE, np.uint64(0), last))
    return np.where(np.choose(start - 1, before) != 0, key % np.uint64(parts),
                    (doc % parts).astype(np.uint64)).astype(np.int64)


SENT = "part int, n int, places binary, sums binary, counts binary"
SUMS = "doc_id long, held_out boolean, n long, known long, base double, score double"
TEXT_SUMS = np.dtype([("doc", np.int64), ("out", bool), ("n", np.int64), ("known", np.int64), ("base", float), ("score", float)])
TEXT_NAMES = [c.split()[0] for c in SUMS.split(", ")]


def packed(*columns: np.ndarray) -> bytes:
    """Columns in few bytes: the first, second and further bytes of a column's values are compressed apart."""
    planes = [c.view(np.uint8).reshape(len(c), -1)[:, i] for c in columns for i in range(c.itemsize)]
    data = [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in planes]
    return np.array([len(d) for d in data], np.uint32).tobytes() + b"".join(data)


def unpacked(data: bytes, *columns: tuple[type, int]) -> list[np.ndarray]:
    """The columns, given their types and lengths."""
    sizes = [n for kind, n in columns for _ in range(np.dtype(kind).itemsize)]
    ends = 4 * len(sizes) + np.append(0, np.cumsum(np.frombuffer(data, np.uint32, len(sizes)).astype(np.int64)))
    planes = iter([np.frombuffer(pa.decompress(data[a:b], n, "zstd", asbytes=True), np.uint8)
                   for a, b, n in zip(ends[:-1], ends[1:], sizes)])
    return [np.stack([next(planes) for _ in range(np.dtype(kind).itemsize)], 1).view(kind)[:, 0] for kind, _ in columns]


def score_texts(docs: DataFrame, held_out: Column, tokens_per_part: int = 2_000_000, least_parts: int = 64,
                places_at_once: int = 250_000, word_share: float = 1e-6, context_share: float = 1e-4, pair_share: float = 2e-6) -> DataFrame:
    """Log10 probability of every text, from a tree that never saw the held-out ones.

    ``docs`` has ``doc_id`` and ``text`` (null: empty).  Words that no training
    text has count as one unknown word.  Returns ``doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score``; ``base_score`` is that of
    single words with one added to every count.  Rows with the same ``doc_id``
    are scored together.

    Counts of words, and of what follows frequent contexts, are known to every
    task from the given shares of all tokens on; the others go to the parts
    that need them.  Contexts lie in parts of about ``tokens_per_part`` words,
    of which a task works on about ``places_at_once`` at a time.
    """
    docs = named(docs, "text", held_out.alias("held_out"))
    top = grow_top(docs.filter(~F.col("held_out")), word_share, context_share, pair_share)
    parts = max(least_parts, top.n_tokens // tokens_per_part)
    counted = count_rest(docs, top, parts)
    shared = docs.sparkSession.sparkContext.broadcast(top)

    def sent(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["part", "n", "places", "sums", "counts"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = shared.value
        for batch in batches:
            for some in slices(batch, "text", 1 << 22):
                hashes, bounds = tokens(some)
                row = np.repeat(np.arange(some.num_rows), np.diff(bounds))
                word, before = words_before(top, hashes)
                part = part_of(top, some["doc_id"].to_numpy()[row], np.roll(hashes, 1), before, frequent_context(top, before), parts)
                n_rows, count = some.num_rows, np.where(word < RARE, top.counts[np.where(word < RARE, word, 0)], 0)
                sums = np.zeros(n_rows, TEXT_SUMS)
                sums["doc"] = some["doc_id"].to_numpy()
                sums["out"] = out = some["held_out"].to_numpy(zero_copy_only=False)
                sums["n"] = np.diff(bounds)
                sums["known"] = np.bincount(row, count > 0, n_rows)
                sums["base"] = np.bincount(row, np.log10(count + 1), n_rows)
                order = by_number(part, parts)
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                rows = [(int(sums["doc"][0]) % parts, n_rows, None, sums.tobytes(), None)]
                for i in np.flatnonzero(np.diff(ends)).tolist():
                    own = order[ends[i]:ends[i + 1]]
                    rows.append((i, len(own), packed(word[own], *(b[own] for b in before),
                                                     np.diff(sums["doc"][row[own]], prepend=0), out[row[own]]), None, None))
                yield sent(rows)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, data in zip(batch["n"], batch["counts"]):
                word, context, part, marks, *counts = unpacked(data.as_py(), *((k, n.as_py()) for k in COUNTS))
                word, use = np.cumsum(word, dtype=np.uint32), np.flatnonzero(marks & SEND)
                order = use[by_number(part[use], parts)]
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                rows = []
                for i in np.flatnonzero(np.diff(ends)).tolist():
                    own = order[ends[i]:ends[i + 1]]
                    rows.append((i, len(own), None, None, packed(np.diff(word[own], prepend=np.uint32(0)), context[own],
                                                                 *(c[own] for c in counts))))
                if rows:
                    yield sent(rows)

    def score(table: pa.Table) -> pa.Table:
        top = shared.value
        n_places = pc.sum(pc.if_else(pc.is_valid(table["places"]), table["n"], 0)).as_py()
        pieces: list[list] = [[] for _ in range(n_places // places_at_once + 1)]
        texts, answers = [], [[np.empty(0, np.uint32)] * 5]
        for n, sums, counts in zip(*(table[c] for c in ("n", "sums", "counts"))):
            if sums.is_valid:
                texts.append(np.frombuffer(sums.as_py(), TEXT_SUMS))
            elif counts.is_valid:
                word, *others = unpacked(counts.as_py(), *[(np.uint32, n.as_py())] * 5)
                answers.append([np.cumsum(word, dtype=np.uint32), *others])
        word, context, *summed = (np.concatenate(c) for c in zip(*answers))
        asked = word.astype(np.uint64) << np.uint64(32) | context
        order = np.argsort(asked)
        asked, summed = asked[order], [c[order] for c in summed]
        for n, places in zip(table["n"], table["places"]):
            if not places.is_valid:
                continue
            kinds = [np.uint32] * (DEPTH + 1) + [np.int64, bool]
            word, *before, doc, out = unpacked(places.as_py(), *((k, n.as_py()) for k in kinds))
            doc, context = np.cumsum(doc), frequent_context(top, before)
            counts = known_counts(top, word, context)
            use = np.flatnonzero(np.min(counts, 0) < 0)
            at, found = find(asked, word[use].astype(np.uint64) << np.uint64(32) | context[use].astype(np.uint64))
            for c, total in zip(counts, summed):
                c[use] = np.where(c[use] < 0, pick(total, at, found, ~out[use]), c[use])
            chance, start = chance_of(top, context, counts), start_of(top, context)
            # Texts know the counts of frequent words already.
            count = np.where(word < RARE, 0, counts[0]).astype(np.uint32)
            # A piece has all places of its contexts, as a part does.
            key = context_key(before, start) // np.uint64(parts) % np.uint64(len(pieces))
            columns = (word, *before, doc, out, chance, start.astype(np.int8), count)
            order = by_number(key, len(pieces))
            ends = np.searchsorted(key[order], np.arange(len(pieces) + 1, dtype=np.uint64))
            for piece, a, b in zip(pieces, ends[:-1], ends[1:]):
                piece.append([c[order[a:b]] for c in columns])
        docs = np.unique(np.concatenate([t["doc"] for t in texts] + [c[DEPTH + 1] for piece in pieces for c in piece]))
        found = np.zeros(len(docs), TEXT_SUMS)
        found["doc"] = docs
        while pieces:
            if not (piece := pieces.pop()):
                continue
            word, *before, doc, out, chance, start, count = (np.concatenate(c) for c in zip(*piece))
            own, key = np.searchsorted(docs, doc), np.zeros(len(doc), np.uint64)
            for length, further in enumerate(before, 1):
                key = longer(key, further)
                use = np.flatnonzero((start <= length) & (further != 0))
                if len(use):
                    chance[use] = refine(key[use], word[use], chance[use], ~out[use])
            found["out"][own] = out
            found["known"] += np.bincount(own, count > 0, len(docs)).astype(np.int64)
            found["base"] += np.bincount(own, np.log10(count + 1.0), len(docs))
            found["score"] += np.bincount(own, np.log10(chance), len(docs))
        for sums in texts:
            own = np.searchsorted(docs, sums["doc"])
            found["out"][own] = sums["out"]
            for c in ("n", "known", "base"):
                np.add.at(found[c], own, sums[c])
        return pa.table([pa.array(np.ascontiguousarray(found[c])) for c in TEXT_SUMS.names], TEXT_NAMES)

    rows = docs.mapInArrow(send, SENT).union(counted.mapInArrow(answer, SENT))
    sums = rows.repartition(parts, "part").groupBy("part").applyInArrow(score, SUMS).groupBy("doc_id").agg(
        F.first("held_out").alias("held_out"), F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.sum("base").alias("base"), F.sum("score").alias("score"))
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(top.n_tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * float(np.log10(top.n_tokens + top.n_types + 1))).alias("base_score"),
                       "score")
