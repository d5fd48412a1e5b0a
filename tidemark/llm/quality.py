"""Quality rules for documents, from repetition and from how unusual a text looks.

Besides fixed rules on length and repeated words, a document is compared with
the typical text of each language: the share of character classes and of the
most common words are two histograms, and their Jensen-Shannon distance to the
language's own histograms says how unlike normal prose the text is.  All of it
is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import named, stored

SPACES = " \t\n\x0b\x0c\r"

# Ten of the most common words of each language that references are learned for.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "with"],
    "de": ["der", "die", "und", "das", "ist", "in", "den", "von", "zu", "mit"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "que", "dans"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "las", "un"],
}
CHAR_CLASSES = ["lower", "upper", "digit", "punctuation", "symbol", "space"]


def text_measures(docs: DataFrame, common: dict[str, list[str]] = COMMON_WORDS) -> DataFrame:
    """Add counts of words, symbols and repetitions, and both histograms, to documents.

    Null texts count as empty.  ``n_repeat_words`` counts the words inside
    three-word windows that occur at least twice in the text; windows are
    compared by a 64-bit hash of their words.
    """
    vocabulary = sorted({w for words in common.values() for w in words})
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    df = docs.withColumns({
        "_text": text,
        "_words": F.when(trimmed == "", F.array().cast("array<string>"))
                   .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")),
        # What is left without lower-case letters and white space is short, so
        # the other classes are counted on it.
        "_rest": F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", ""),
        "_lines": F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(SPACES)) != ""),
    })

    def without(pattern: str) -> Column:
        return F.length("_rest") - F.length(F.regexp_replace("_rest", pattern, ""))

    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": without(r"[#*$%&|<>]+").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
        "_common_words": F.filter("_words", lambda w: w.isin(vocabulary)),
        "_upper": without(r"\p{Lu}+"), "_digit": without(r"\p{Nd}+"),
        "_punctuation": without(r"[\p{P}&&[^#*%&]]+"),
    })
    # Sorting windows with their places brings equal ones together.
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("_repeats", F.sort_array(F.filter(F.transform("_sorted", lambda s, i: F.when(
        (s.h == F.get("_sorted", i - 1).h) | (s.h == F.get("_sorted", i + 1).h), s.i)),
        lambda p: p.isNotNull())))
    covered = F.aggregate(
        F.transform("_repeats", lambda p, i: F.least(
            F.lit(3), F.coalesce(F.get("_repeats", i + 1) - p, F.lit(3)))),
        F.lit(0), lambda a, b: a + b)
    n_chars = F.length("_text")
    upper, digit, punctuation = F.col("_upper"), F.col("_digit"), F.col("_punctuation")
    lower = F.col("word_chars") - F.length("_rest")
    classes = [lower, upper, digit, punctuation,
               F.length("_rest") - upper - digit - punctuation, n_chars - F.col("word_chars")]
    words = F.array(*[(F.size("_common_words") - F.size(F.array_remove("_common_words", w))).cast("long")
                      for w in vocabulary])
    df = df.withColumns({
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "char_counts": F.array(*[c.cast("long") for c in classes]),
        "word_counts": F.concat(words, F.array(F.col("n_words") - F.size("_common_words"))),
    })
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def language_references(measured: DataFrame, languages: list[str]) -> list[tuple[list[int], list[int]]]:
    """Total histograms of each language, over all documents marked with it.

    One small row for each of the given languages comes to the driver.
    """
    n_words = len({w for words in COMMON_WORDS.values() for w in words}) + 1
    sums = [F.sum(F.get("char_counts", F.lit(i))) for i in range(len(CHAR_CLASSES))]
    sums += [F.sum(F.get("word_counts", F.lit(i))) for i in range(n_words)]
    rows = measured.filter(F.col("lang").isin(languages)).groupBy("lang").agg(F.array(*sums).alias("n")).collect()
    cut = len(CHAR_CLASSES)
    return [(r.n[:cut], r.n[cut:]) for r in sorted(rows) if sum(r.n[cut:])]


def js_distance(counts: Column, reference: list[int]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and a reference."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    shares = F.array(*[F.lit(x / sum(reference)) for x in reference])

    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    terms = F.zip_with(F.transform(counts, lambda c: c / total), shares,
                       lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.when(total > 0, F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b))))


def judge_quality(docs: DataFrame, most_distance: float = 0.25, least_words: int = 50,
                  least_words_compared: int = 100, most_repeated: float = 0.5) -> DataFrame:
    """Every document's measures, distance and verdict ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than the share
    ``most_repeated`` of them repeated.  Others are kept if ``distance`` to
    the nearest language is at most ``most_distance``.  It is the mean of the
    distances of both histograms; below ``least_words_compared`` words, where
    the common words say too little, that of the character classes alone.
    Without any reference (no document in a known language) only the fixed
    rules hold.  ``docs`` has ``doc_id``, ``text`` (null: empty) and ``lang``;
    the result has a row for each, without the text.
    """
    measured = stored(text_measures(named(docs, "text", "lang")).drop("text"), "text-measures")
    references = language_references(measured, list(COMMON_WORDS))
    none = F.lit(None).cast("double")
    chars = [js_distance(F.col("char_counts"), r[0]) for r in references]
    words = [js_distance(F.col("word_counts"), r[1]) for r in references]
    base_failed = (F.col("n_words") < least_words) | (
        F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    distances = [F.when(F.col("n_words") < least_words_compared, c).otherwise((c + w) / 2)
                 for c, w in zip(chars, words)]
    judged = measured.withColumns({"base_failed": base_failed,
                                   "distance": F.array_min(F.array(none, *distances))})
    return judged.withColumn("kept", ~F.col("base_failed")
                             & (F.coalesce("distance", F.lit(0.0)) <= most_distance))
