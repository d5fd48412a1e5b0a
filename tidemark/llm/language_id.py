"""Predict the language of texts with sparse multinomial logistic regression.

Features are TF-IDF weights of character n-grams, hashed to a fixed number of
columns.  Their document frequencies come from every training document; the
weights are learned by follow-the-regularised-leader with elastic-net
penalties on a sample of bounded size, and a temperature found on the part of
the sample not learned from makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import named

BITS = 15
ANY_LETTER = regex.compile(r"\p{L}")


def ngram_columns(text: str) -> np.ndarray:
    """Columns of all 1-, 2- and 3-character sequences of the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    out, h = [], np.zeros(len(chars), np.uint32)
    for n in range(3):
        h = (h[:len(chars) - n] + chars[n:] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        out.append((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS))
    return np.concatenate(out)


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Columns that occur in a text, and how often."""
    counts = np.bincount(ngram_columns(text), minlength=1 << BITS)
    columns = np.flatnonzero(counts)
    return columns, counts[columns]


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # columns x languages
    temperature: float = 1.0

    def features(self, columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf[columns]
        return x / max(np.linalg.norm(x), 1e-12)

    def probabilities(self, columns: np.ndarray, x: np.ndarray) -> np.ndarray:
        scores = x @ self.weights[columns] / self.temperature
        p = np.exp(scores - scores.max())
        return p / p.sum()


def fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: list[str], idf: np.ndarray, alpha: float = 0.5,
        l1: float = 0.01, l2: float = 0.1, epochs: int = 3) -> Model:
    """Learn from four samples of five; the rest sets the temperature."""
    languages = sorted(set(labels))
    z = np.zeros((len(idf), len(languages)))
    n = np.zeros_like(z)
    model = Model(languages, idf, z)
    rows = [(columns, model.features(columns, counts), languages.index(y))
            for (columns, counts), y in zip(samples, labels)]

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / alpha + l2), 0)

    for _ in range(epochs):
        for i, (columns, x, y) in enumerate(rows):
            if i % 5 == 4:
                continue
            old_n = n[columns]
            w = weights(z[columns], old_n)
            scores = x @ w
            p = np.exp(scores - scores.max())
            p /= p.sum()
            p[y] -= 1
            gradient = x[:, None] * p
            new_n = old_n + gradient ** 2
            z[columns] += gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / alpha * w
            n[columns] = new_n
    model.weights = weights(z, n).astype(np.float32)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(max(model.probabilities(c, x)[y], 1e-12)) for c, x, y in rows[4::5])

    model.temperature = float(min(np.geomspace(0.05, 20, 40), key=loss)) if len(rows) >= 5 else 1.0
    return model


def learn(docs: DataFrame, most_samples: int = 4000) -> Model | None:
    """Fit a model to ``text`` and ``lang`` of ``docs``; None if no row has both.

    Document frequencies cover all rows.  About ``most_samples`` rows, chosen
    by a hash of ``doc_id``, are sent to the driver as counts of columns.
    """
    docs = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    docs = named(docs, "text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found += np.bincount(ngram_columns(text.as_py()), minlength=1 << BITS) > 0
                rows += 1
        columns = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(columns, -1)), pa.array(np.append(found[columns], rows))],
                                         ["col", "docs"])

    frequency = {r.col: r.docs for r in docs.select("text").mapInArrow(frequencies, "col long, docs long")
                 .groupBy("col").agg(F.sum("docs").alias("docs")).collect()}
    n_docs = frequency.pop(-1, 0)
    if not n_docs:
        return None
    idf = np.zeros(1 << BITS)
    idf[list(frequency)] = np.log((1 + n_docs) / (1 + np.array(list(frequency.values())))) + 0.1

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counted(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], *(
                pa.array([x[k].astype("<i4").tobytes() for x in found], pa.binary()) for k in (0, 1))],
                ["doc_id", "lang", "cols", "counts"])

    parts = max(1, n_docs // most_samples)
    rows = docs.filter(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(parts)) == 0).mapInArrow(
        samples, "doc_id long, lang string, cols binary, counts binary").collect()
    rows.sort(key=lambda r: (hash((r.doc_id, 7)), r.doc_id))
    if not rows:
        return None
    return fit([(np.frombuffer(r.cols, "<i4"), np.frombuffer(r.counts, "<i4")) for r in rows],
               [r.lang for r in rows], idf)


def predict_language(docs: DataFrame, training: Column, most_samples: int = 4000) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, learned where ``training`` holds.

    ``lang_pred`` is a language of the training rows, or ``und`` with score 0
    for a null text, one without letters, and if there was nothing to learn from.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs.filter(training), most_samples))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            languages, scores = [], []
            for text in batch["text"]:
                text = text.as_py()
                if m is None or not text or not ANY_LETTER.search(text):
                    languages.append("und")
                    scores.append(0.0)
                    continue
                columns, counts = counted(text)
                p = m.probabilities(columns, m.features(columns, counts))
                languages.append(m.languages[int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return named(docs, "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
