"""Repeated lines, phrases and spellings of small made-up texts, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import collocations as phrases_module
from tidemark.llm.collocations import collocations
from tidemark.llm.line_repeats import remove_repeated_lines
from tidemark.llm.spelling import group_spellings

SCHEMA = "doc_id long, text string, lang string, mark long, key string, n long"


def made_up_texts() -> list[str | None]:
    """Invented lines from few words, with notices that many texts share."""
    rng = random.Random(5)
    words = ["kalo", "Kalos", "mirén", "tuvor", "tuvar", "ni", "the", "of", "dralo", "dralon", "Éclat", "x1"]
    notices = ["All rights reserved by nobody", "  ALL rights reserved by nobody\t", "Read more about this…………", "short line",
               "ééééééééééééééééééé", "éééééééééééééééééééé"]

    def line() -> str:
        mark = rng.choice(["", ", ", "  ", ". ", "\t"])
        return mark.join(" ".join(rng.choices(words, weights=range(12, 0, -1), k=rng.randint(1, 9))) for _ in range(3))

    texts: list[str | None] = []
    for _ in range(120):
        lines = [line() for _ in range(rng.randint(1, 8))] + rng.choices(notices, k=rng.randint(0, 3))
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    return texts + [None, "", "\n\n", texts[0], texts[0], " \t ", "kalo " * 3000, "a" * 5000, "\r\n".join(notices)]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = {7 * i: t for i, t in enumerate(made_up_texts())}
    rows = [(i, t, [None, "aa", "bb"][i % 3], 1, "k", 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4), texts


def line_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def test_repeated_lines_stay_in_the_last_document_only(corpus):
    docs, texts = corpus
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[line_key(line)].add(i)
    got = {r.doc_id: r for r in remove_repeated_lines(docs, lines_per_filter=200).collect()}
    assert got.keys() == texts.keys()
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [line for line in lines
                if len(line_key(line)) < 20 or len(holders[line_key(line)]) < 3 or max(holders[line_key(line)]) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept) == (len(lines), len(lines) - len(kept), "\n".join(kept)), i
    assert sum(r.n_dropped for r in got.values()) > 50


def test_rows_with_one_id_count_as_one_document(spark):
    notice = "a notice that is long enough"
    docs = spark.createDataFrame([(1, notice), (1, notice), (2, f"{notice}\nb"), (None, notice)], "doc_id long, text string")
    assert {r.n_dropped for r in remove_repeated_lines(docs).collect()} == {0}
    docs = docs.union(spark.createDataFrame([(3, notice)], docs.schema))
    assert sorted((r.doc_id, r.kept) for r in remove_repeated_lines(docs).collect()) == [(1, ""), (1, ""), (2, "b"), (3, notice)]


def expected_phrases(texts: list[tuple[str, str | None]], least: int, most: int) -> list[tuple]:
    f = defaultdict(Counter)
    total = Counter()
    for lang, text in texts:
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                f[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, count in f.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = {p[i:j] for p, b in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * b >= 80 * count[p[i:j]]}
        ranked = []
        for p, a in found.items():
            if p not in longer:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most])]
    return sorted(rows)


@pytest.mark.parametrize("most, slice_bytes", [(2000, 8 << 20), (7, 300)])
def test_phrases_match_brute_force(corpus, monkeypatch, most, slice_bytes):
    docs, texts = corpus
    monkeypatch.setattr(phrases_module, "SLICE_BYTES", slice_bytes)
    want = expected_phrases([(["und", "aa", "bb"][i % 3], t) for i, t in texts.items()], 5, most)
    got = collocations(docs, least=5, most=most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == want and len(want) > 20


def test_counts_whose_product_passes_64_bits(spark):
    row = spark.range(1).selectExpr("6000000000000 a", "7000000000001 b").select(
        phrases_module.exact("a") * 2_000_000, phrases_module.exact("b")).toDF("x", "y")
    assert row.selectExpr("x div y").first()[0] == 6_000_000_000_000 * 2_000_000 // 7_000_000_000_001


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spellings_match_brute_force(spark):
    # Invented words with random misspellings, the more frequent the shorter.
    rng = random.Random(2)
    roots = ["".join(rng.choices("abcéñ", k=rng.randint(5, 7))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "Àaaaa"]
    words = []
    for w in roots:
        for _ in range(rng.randint(1, 60)):
            at, kind = rng.randrange(len(w)), rng.random()
            words.append(w if kind < 0.6 else w[:at] + rng.choice(["", "a", "é", "bb"]) + w[at + (kind < 0.9):])
    rng.shuffle(words)
    texts = [" 1".join(words[i::40]) for i in range(40)] + [None, "", "日本語 A", "z" * 4000, "Ĝaaaa"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    count = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in count if one_apart(w, v)] for w in count}
    form = {}
    for w in count:
        best = min(near[w], key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 2 * count[w] else None
    got = {r.word: r for r in group_spellings(docs).collect()}
    assert got.keys() == count.keys() and sum(f is not None for f in form.values()) > 10
    for w, r in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert tuple(r) == (w, form[w], root, count[w], len(near[w]), count.get(form[w])), w


@pytest.mark.parametrize("job", [remove_repeated_lines, collocations, group_spellings])
def test_empty_table_gives_empty_result(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
