"""Group the spellings of words that differ by one letter.

The words form two tries, one read forwards and one read backwards.  A node is
numbered by a hash of the letters that lead to it, so that no task needs to
see a whole trie.  Cutting a word in two gives a pair of nodes, and so does
skipping one letter.  Two words that share a pair differ by one letter, which
a join on two integers finds without comparing words with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import LOWER, Words, find_words, slices, text_bytes

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = True


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Runs of Latin letters up to U+00FF, hashed with A to Z in lower case."""
    inside = IS_LETTER[data]
    inside[1:] |= data[:-1] == 0xC3  # U+00C0 to U+00FF have two bytes, the first one C3
    return find_words(np.where(inside, LOWER[data], np.uint8(0x20)), bounds)


def count_words(docs: DataFrame, shortest: int = 5) -> DataFrame:
    """``word, n``: words of at least ``shortest`` letters and their occurrences.

    Words are runs of Latin letters up to U+00FF, with A to Z in lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_words = []
            for some in slices(batch, "text"):
                data, bounds = text_bytes(some["text"])
                found = letter_runs(data, bounds)
                _, first, n = np.unique(found.hash, return_index=True, return_counts=True)
                raw = LOWER[data].tobytes()
                words = [raw[a:b].decode() for a, b in zip(found.start[first].tolist(), found.end[first].tolist())]
                words = pa.array(words, pa.string())
                long = pc.greater_equal(pc.utf8_length(words), shortest)
                found_words.append(pa.table([words.filter(long), pa.array(n).filter(long)], ["word", "n"]))
            if found_words:
                counts = pa.concat_tables(found_words).group_by("word").aggregate([("n", "sum")])
                yield from counts.rename_columns(["word", "n"]).to_batches()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: each two words one letter apart, both ways round.

    A group of words that differ in one place has at most one word for each
    letter of the alphabet, so no group grows with the corpus.  The nodes are
    many times the words and are always sorted and merged: a plan that goes by
    the size of the words would send all nodes to the driver.
    """
    def nodes(skip: int) -> DataFrame:
        at = F.explode(F.sequence(F.lit(0), F.length("word") - skip)).alias("at")
        left, right = F.expr("substring(word, 1, at)"), F.expr(f"substring(word, at + {1 + skip})")
        # Skipping any letter of a row of equal ones leaves the same word: the first stands for all.
        first = (F.col("at") == 0) | (F.expr("substring(word, at, 1)") != F.expr("substring(word, at + 1, 1)"))
        return words.select("word", "n", at).select(
            "word", "n", F.xxhash64(left).alias("prefix"), F.xxhash64(right).alias("suffix"), first.alias("first"))

    skipped, other = nodes(1), ["prefix", "suffix", F.col("word").alias("other"), F.col("n").alias("other_n")]
    replaced = skipped.join(skipped.select(*other).hint("merge"), ["prefix", "suffix"]).filter("word != other")
    inserted = skipped.filter("first").join(nodes(0).select(*other).hint("merge"), ["prefix", "suffix"])
    columns = ["word", "n", "other", "other_n"]
    shorter = inserted.select("other", "other_n", "word", "n").toDF(*columns)
    return (replaced.select(*columns).union(inserted.select(*columns)).union(shorter)
            .filter(F.levenshtein("word", "other") == 1))


def spelling_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual form of every word of ``words`` (``word`` unique, and ``n``).

    A word's form is the most frequent word one letter apart, if that occurs at
    least ``ratio`` times as often (ties: the first in code point order); its
    root is where following forms ends.  Returns ``word, form, root, n,
    n_near, form_n``, with null forms where there is none.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    forms = stored(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    # Each step at least doubles n, so chains are short; each round doubles the steps taken.
    steps = math.log(max(forms.agg(F.max("n")).first()[0] or 1, 1), ratio) + 1
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = roots.toDF("root", "next")
        roots = stored(roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Forms and roots of all words that occur at least ``least`` times in ``docs``.

    ``docs`` has ``text``; null texts have no words, and repeated rows count
    again.  See :func:`count_words` for what a word is and
    :func:`spelling_forms` for the result.
    """
    return spelling_forms(stored(count_words(docs, shortest).filter(F.col("n") >= least), "word-counts"))
