"""Find phrases whose words occur together more often than apart.

Rolling fingerprints of all word sequences are counted first, at eight bytes
each, shorter sequences before longer ones: a phrase is only as frequent as
the pairs in it.  The text of a sequence is cut out and shuffled only if its
fingerprint is frequent.  Those texts are what is counted in the end, so two
sequences with one fingerprint are never taken for each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import LOWER, _power_tables, find_words, mix, slices, text_bytes

# Phrases end at these characters; words are what spaces and tabs leave.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?\n\v\f\r"]] = True
SLICE_BYTES = 4 << 20
# Frequent fingerprints are marked in a table of fixed size (16 MB).  The more
# of it is marked, the less it rules out; it never rules out a frequent one.
MARK_BITS = 27
MOST_WORDS = 4


class Phrases:
    """Fingerprints of all word sequences of some texts, by length and language.

    ``prints(n)[i]`` is that of the ``n`` words from word ``i`` on, and
    ``within(n)[i]`` says whether they stand in one piece of text.  The empty
    sequence occurs once at each word, so that it counts the words.
    """

    def __init__(self, batch: pa.RecordBatch):
        read, hashes, rows, starts, ends, pieces = [], [], [], [], [], []
        row = at = piece = 0
        for some in slices(batch, "text"):
            data, bounds = text_bytes(some["text"])
            data = np.where(ENDS[data], np.uint8(0x0A), LOWER[data])
            words = find_words(data, bounds)
            breaks = (data == 0x0A).astype(np.int64)
            np.add.at(breaks, bounds[bounds < len(data)], 1)  # so does every text
            breaks = np.cumsum(breaks) + piece
            for part, values in zip((read, hashes, rows, starts, ends, pieces), (
                    data, words.hash, words.row + row, words.start + at, words.end + at, breaks[words.start])):
                part.append(values)
            row, at, piece = row + some.num_rows, at + len(data), breaks[-1] + 1 if len(breaks) else piece
        self.data, words, self.row, self.start, self.end, self.piece = map(
            np.concatenate, (read, hashes, rows, starts, ends, pieces))
        self.lang = batch["lang_key"].to_numpy().view(np.uint64)[self.row]
        forward, self.back = _power_tables(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * forward[:len(words)], out=self.sums[1:])

    def prints(self, n: int) -> np.ndarray:
        count = min(max(0, len(self.sums) - n), len(self.lang))
        rolled = (self.sums[n:n + count] - self.sums[:count]) * self.back[:count]
        return mix(rolled + mix(self.lang[:len(rolled)] + np.uint64(n)))

    def within(self, n: int) -> np.ndarray:
        if n < 2:
            return np.ones(len(self.piece), bool)
        return self.piece[n - 1:] == self.piece[:max(0, len(self.piece) - n + 1)]

    def text(self, first: int, n: int) -> str:
        """The words from ``first`` on, with one space between each two."""
        found = self.data[self.start[first]:self.end[first + n - 1]].tobytes() if n else b""
        return b" ".join(found.split()).decode()


def marked(prints: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which fingerprints may be frequent, by the table ``marks``."""
    place = prints >> np.uint64(64 - MARK_BITS)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def mark_table(frequent: DataFrame) -> np.ndarray:
    """A table of bits with one for each fingerprint in ``frequent``."""
    place = F.shiftrightunsigned("print", 64 - MARK_BITS) + 1
    blocks = frequent.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    for r in blocks:
        start = (r.block - 1) * len(r.bits)
        marks[start:start + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return marks


def frequent_prints(docs: DataFrame, lengths: range, least: int, candidates: Callable[[Phrases, int], np.ndarray],
                    parts: int) -> DataFrame:
    """``print``: fingerprints that occur at least ``least`` times in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text", SLICE_BYTES):
                phrases = Phrases(some)
                found = np.concatenate([phrases.prints(n)[candidates(phrases, n)] for n in lengths])
                prints, n = np.unique(found, return_counts=True)
                # Equal parts of the range of fingerprints, as packed arrays.
                edges = np.searchsorted(prints, np.array([(i << 64) // parts for i in range(parts)], np.uint64)).tolist()
                bounds = list(zip(edges, edges[1:] + [len(prints)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(parts), pa.int32()), pa.array([prints[a:b].tobytes() for a, b in bounds]),
                     pa.array([n[a:b].astype(np.uint32).tobytes() for a, b in bounds])], ["part", "prints", "n"])

    def add(table: pa.Table) -> pa.Table:
        prints = np.frombuffer(b"".join(table["prints"].to_pylist()), np.uint64)
        n = np.frombuffer(b"".join(table["n"].to_pylist()), np.uint32)
        order = np.argsort(prints)
        prints = prints[order]
        starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else np.empty(0, np.int64)
        total = np.add.reduceat(n[order], starts, dtype=np.int64) if len(prints) else starts
        return pa.table({"print": prints[starts[total >= least]].view(np.int64)})

    packed = docs.mapInArrow(count, "part int, prints binary, n binary")
    return packed.groupBy("part").applyInArrow(add, "print long")


def frequent_phrases(docs: DataFrame, least: int, bytes_per_part: int = 10_000_000) -> DataFrame:
    """``lang, phrase, words, f``: sequences of up to four words found ``least`` times.

    The empty phrase has the number of all words of its language.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).withColumn("lang_key", F.xxhash64("lang"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // bytes_per_part + 1

    short = stored(frequent_prints(docs, range(3), least, Phrases.within, parts), "frequent-pairs")
    pairs = mark_table(short)

    def of_frequent_pairs(phrases: Phrases, n: int) -> np.ndarray:
        pair = marked(phrases.prints(2), pairs)
        return reduce(np.logical_and, [pair[i:len(pair) - n + 2 + i] for i in range(n - 1)], phrases.within(n))

    long = stored(frequent_prints(docs, range(3, MOST_WORDS + 1), least, of_frequent_pairs, parts), "frequent-phrases")
    marks = mark_table(short.union(long))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text", SLICE_BYTES):
                phrases = Phrases(some)
                langs = some["lang"].to_pylist()
                for n in range(MOST_WORDS + 1):
                    prints = phrases.prints(n)
                    at = np.flatnonzero(marked(prints, marks) & phrases.within(n))
                    # Each fingerprint points to its first occurrence, whose text is cut out.
                    _, first, count = np.unique(prints[at], return_index=True, return_counts=True)
                    first = at[first].tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([langs[i] for i in phrases.row[first]], pa.string()),
                         pa.array([phrases.text(i, n) for i in first], pa.string()),
                         pa.array([n] * len(first), pa.int32()), pa.array(count)], ["lang", "phrase", "words", "f"])

    return (docs.mapInArrow(cut, "lang string, phrase string, words int, f long")
            .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).filter(F.col("f") >= least))


def exact(number: str | Column) -> Column:
    """A count as a decimal, whose products don't pass 64 bits."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(20,0)")


def words_between(first: str, last: str) -> Column:
    """The words of ``phrase`` from number ``first`` to ``last``, as text."""
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {last} - {first} + 1), ' ')")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, share: int = 80) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    ``docs`` has ``text`` and ``lang`` (null: ``und``).  Cutting a phrase in
    two scores its count against those of both parts; the worst cut counts.
    Phrases found under ``least`` times are left out, and so are those that
    mostly, to ``share`` per cent, stand inside one longer phrase.  Ties go to
    the more frequent phrase, then to the first in byte order.  Repeated rows
    count again; null and empty texts have no words.  Returns ``lang, rank,
    phrase, a, l, r, n, score``: counts of the phrase, of its parts, and of
    all words.
    """
    counted = stored(frequent_phrases(docs, least), "phrases")
    found = counted.filter("words > 1").withColumnRenamed("f", "a")
    parts = counted.select("lang", F.col("phrase").alias("part"), "f")
    inside = (found.filter("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
              .withColumn("first", F.explode(F.expr("sequence(1, words - size + 1)")))
              .groupBy("lang", words_between("first", "first + size - 1").alias("phrase")).agg(F.max("a").alias("longer")))
    kept = found.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * share)).drop("longer")
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = (cuts.withColumn("part", words_between("1", "k")).join(parts.withColumnRenamed("f", "l"), ["lang", "part"])
            .withColumn("part", words_between("k + 1", "words")).join(parts.withColumnRenamed("f", "r"), ["lang", "part"]))
    cuts = cuts.withColumn("twice", exact("a") * 2_000_000).withColumn("both", exact("l") + exact("r"))
    worst = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("twice div both").alias("score"), "k", "l", "r")).alias("cut"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = worst.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of each of many parts first, so that no task sorts a whole language.
    ranked = ranked.withColumn("bucket", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    for keys in (["lang", "bucket"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(
            F.col("rank") <= most)
    total = counted.filter("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
