"""Corpus operators on small made-up documents, against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import tokens
from tidemark.llm.contamination import common_subsequence, find_contamination
from tidemark.llm.host_reputation import Rule, filter_urls
from tidemark.llm.language_id import predict_language
from tidemark.llm.near_duplicates import (
    group_near_duplicates, rarities, similarity, weighted_shingles, word_frequencies)
from tidemark.llm.packing import best_two_fit, pack_documents
from tidemark.llm.quality import judge_quality
from tidemark.llm.queries import tokenizer_definition
from tidemark.llm.relative_parse import remove_copied_passages
from tidemark.llm.run_index import remove_repeated_bytes
from tidemark.llm.shards import assign_shards, best_fit_decreasing, even_bins
from tidemark.llm.suffix_tree import score_texts
from tidemark.llm.words import find_words, text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns named like ones the operators make themselves.
SCHEMA = "doc_id long, text string, lang string, part int, places string, kept string, n int"


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, shared passages, repeats and odd texts."""
    rng = random.Random(3)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "vor", "ni", "ü", "dra"]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(400)] + ["the", "of", "and"] * 30

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    passage = prose(60)
    texts: list[str | None] = [prose(rng.randint(1, 300)) for _ in range(40)]
    texts += [f"{prose(40)}\n{passage}\t{prose(30)}" for _ in range(6)]
    texts += [texts[3]] * 4 + [texts[5][:-20] + "end", f"{passage} {passage}"]
    texts += [None, "", " \n\t ", "x", "aé" * 5000, "a b c " * 400, "...\n...\n12 34", "日本語 文 " * 30, prose(6000)]
    return texts


@pytest.fixture(scope="module")
def corpus(spark):
    texts = made_up_texts()
    rows = [(3 * i, t, None if i % 9 == 0 else "en", 1, "p", "k", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), {3 * i: t for i, t in enumerate(texts)}


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_bytes_match_brute_force(corpus):
    docs, texts = corpus
    got, seen = by_id(remove_repeated_bytes(docs)), set()
    assert got.keys() == texts.keys()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(data), gone.sum(), kept), i


def test_copied_passages_match_brute_force(corpus):
    docs, texts = corpus
    got, first = by_id(remove_copied_passages(docs)), {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = [False] * len(words)
        for p in range(len(words) - 12):
            if first.setdefault(tuple(words[p:p + 13]), i) < i:
                gone[p:p + 13] = [True] * 13
        assert got[i].kept == " ".join(w for w, g in zip(words, gone) if not g), i
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone))


def test_quality_measures_match_brute_force(corpus):
    docs, texts = corpus
    got = by_id(judge_quality(docs))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        count = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if count[tuple(words[j:j + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines))), i
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)


def test_near_duplicates_are_grouped(corpus):
    docs, texts = corpus
    got = by_id(group_near_duplicates(docs))
    copies = [i for i in texts if texts[i] == texts[9]]
    assert len(copies) == 5 and {got[i].group_id for i in copies} == {9}
    edited = next(i for i, t in texts.items() if t and t.endswith("end") and t[:50] == texts[15][:50])
    assert got[edited].group_id == got[15].group_id
    assert got[0].group_id == 0 and got[3].group_id == 3


def test_large_groups_connect_as_by_brute_force(spark):
    # Copies of one invented text with up to 35 of its 200 words changed.
    rng = random.Random(8)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(200)]
    texts = []
    for _ in range(150):
        a, n = rng.randint(0, 150), rng.randint(1, 35)
        texts.append(" ".join([*base[:a], *rng.choices(base, k=n), *base[a + n:]]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = rarities(word_frequencies(docs))
    row, key, weight = weighted_shingles(find_words(*text_bytes(pa.array(texts))), rarity)
    sets = [(key[row == i], weight[row == i]) for i in range(len(texts))]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and similarity(sets[i], sets[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 3 < len(set(group)) < 100
    for size in (7, 1500):
        got = by_id(group_near_duplicates(docs, members_per_block=size))
        differ = sum(got[i].group_id != g for i, g in enumerate(group))
        assert differ <= 2, (size, differ)  # bands miss a pair at 0.8 now and then
        assert all(group[r.group_id] == group[i] for i, r in got.items())


def test_sequences_hold_every_token_once(corpus):
    docs, texts = corpus
    rows = pack_documents(docs, tokenizer_definition(), end_id=2).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    back, used = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        back[r.doc_id] = back.get(r.doc_id, b"") + bytes(r.token_ids)
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(back[i], "<u4").tolist() == ids, i
    for own in used.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 1024


@pytest.mark.parametrize("space", [" ", "\n", " \t", "\u3000"])
@pytest.mark.parametrize("after", ["", "word", "!", "<s>"])
def test_long_white_space_keeps_its_ids(monkeypatch, space, after):
    encoder = tokens.tokenizer(tokenizer_definition())
    after = next(iter(encoder.special_tokens_set), "") if after == "<s>" else after
    text = f"begin{space * 301}{after} end{space * 150}"
    want = tokens.token_ids(encoder, text).tolist()
    monkeypatch.setattr(tokens, "LONG_SPACE", re.compile(tokens.LONG_SPACE.pattern.replace("20000", "100")))
    assert tokens.token_ids(encoder, text).tolist() == want
    monkeypatch.undo()
    assert len(tokens.token_ids(encoder, f"a{space * 1_000_000}{after}")) > 1


def test_two_pieces_replace_one_that_fills_the_gap_worse():
    assert [sorted(b) for b in best_two_fit([6, 3, 2, 2], 10)] == [[0, 2, 3], [1]]


def test_shards_are_even_and_keep_copies_together(corpus):
    docs, texts = corpus
    got = by_id(assign_shards(docs, n_shards=3))
    assert len({got[i].shard for i in texts if texts[i] == texts[9]}) == 1
    for shard in range(3):
        slots = sorted(r.slot for r in got.values() if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert best_fit_decreasing([7, 6, 4, 3], 10) == [0, 1, 1, 0]


@pytest.mark.parametrize("large", [[1 / 3], [0.1], [0.4, 0.3, 0.05]])
def test_large_groups_leave_the_other_shards_even(large):
    rng = random.Random(4)
    small = sorted((rng.randint(50, 150) for _ in range(5000)), reverse=True)
    groups = [int(sum(small) * share / (1 - sum(large))) for share in large]
    filled = Counter()
    for size, shard in zip(groups + small, even_bins(groups + small, 24)):
        filled[shard] += size
    others = sorted(filled.values())[:24 - len(groups)]
    assert len(filled) == 24 and others[-1] <= 1.02 * others[0]


def test_shards_keep_to_a_small_capacity(spark):
    rng = random.Random(5)
    texts = ["x" * rng.randint(0, 60) + str(i % 3000) for i in range(3000)] + ["same text"] * 12 + ["y" * 2000, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(assign_shards(docs, capacity=1000, most_items=700))
    filled = Counter()
    for r in got.values():
        filled[r.shard] += r.size
    assert len(got) == len(texts) and sorted(filled) == list(range(len(filled)))
    assert [n for n in filled.values() if n > 1000] == [2008]
    assert len(filled) <= sum(filled.values()) / 1000 * 1.01 + 6
    assert len({got[i].shard for i in range(3000, 3012)}) == 1


def test_language_is_learned_and_und_without_letters(spark):
    rng = random.Random(1)
    words = {"aa": ["kala", "mila", "tola"], "bb": ["zorg", "wurm", "kern"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(60) for lang in [["aa", "bb"][i % 2]]]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 !", "bb"), (92, "", None), (93, "½ ² ① Ⅳ", "aa")],
                                 "doc_id long, text string, lang string")
    got = by_id(predict_language(docs, F.col("doc_id") < 40))
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert {got[i].lang_pred for i in (90, 91, 92, 93)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())


def tree_score(texts: list[list], train: list[list], depth: int = 3) -> list[float]:
    """Log10 probabilities by a plain suffix tree; texts are lists of tokens that end with 0."""
    words = Counter(w for t in train for w in t)
    total, kinds = sum(words.values()), len(words)
    after: dict[tuple, Counter] = {}
    for t in train:
        for i in range(len(t)):
            for k in range(1, min(i, depth) + 1):
                after.setdefault(tuple(t[i - k:i]), Counter())[t[i]] += 1
    state: dict[tuple, bool] = {}

    def chance(context: tuple, word: object) -> float:
        if not context:
            return (words[word] + kinds / (kinds + 1)) / (total + kinds)
        above = chance(context[1:], word)
        if not is_state(context):
            return above
        own = after[context]
        return (own[word] + len(own) * above) / (sum(own.values()) + len(own))

    def is_state(context: tuple) -> bool:
        if context not in state:
            own, gain = after.get(context, Counter()), 0.0
            for word, n in own.items():
                above, others = chance(context[1:], word), len(own) - (n == 1)
                if sum(own.values()) > 1:
                    gain += n * np.log((n - 1 + others * above) / (sum(own.values()) - 1 + others) / above)
            state[context] = gain > 0
        return state[context]

    return [sum(np.log10(chance(tuple(t[max(0, i - depth):i]), t[i])) for i in range(len(t))) for t in texts]


def test_scores_of_text_and_base(corpus):
    docs, texts = corpus
    split = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), 0] for i, t in texts.items()}
    train = [t for i, t in split.items() if i % 7 != 2]
    count = Counter(w for t in train for w in t)
    total = sum(count.values())
    want = tree_score(list(split.values()), train)
    for shares in ((0, 1.1), (1.1, 1.1), (0.002, 1.1), (0, 0.01), (0.002, 0.004, 0.001), (0.001, 0.002, 1.1)):
        # Whatever share of the counts every task knows, the scores are those of all counts.
        got = by_id(score_texts(docs, F.col("doc_id") % 7 == 2, 5000, 3, 1500, *shares))
        assert got.keys() == texts.keys()
        for (i, words), score in zip(split.items(), want):
            base = sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
            assert (got[i].n_tokens, got[i].train_tokens) == (len(words), total)
            assert got[i].n_known == sum(count[w] > 0 for w in words)
            assert got[i].base_score == pytest.approx(base)
            assert got[i].score == pytest.approx(score, rel=1e-5, abs=1e-4), (i, shares)


def test_reworded_benchmark_passages_are_found(spark, corpus):
    docs, texts = corpus
    item = " ".join(f"question{i} of the" for i in range(12))
    reworded = item.replace("question3 ", "").replace("question7", "QUERY7")
    leaks = spark.createDataFrame([(1001, f"{texts[6]} {reworded}. {texts[12]}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    got = find_contamination(docs.select("doc_id", "text").union(leaks), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(1001, 5)]
    assert common_subsequence([1, 2, 3, 4], [2, 9, 4, 1]) == 2


def test_copies_of_many_unlike_passages_are_all_found(spark):
    rng = random.Random(8)
    items = [" ".join(f"w{rng.randrange(20_000)}" for _ in range(38)) for _ in range(1100)]
    ids = range(len(items))
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": [f"before it {t} and after" for t in items]}))
    benchmark = spark.createDataFrame(pa.table({"item_id": ids, "text": items})).coalesce(1)
    got = {(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark).collect()}
    assert got == {(i, i) for i in range(len(items))}


def test_urls_follow_rules_then_reputation(spark):
    bad, good = "http://bad.site.org/", "http://ok.site.net/"
    rows = [(i, f"{bad if i < 40 else good}{i}") for i in range(80)]
    rows += [(100, None), (101, "no address"), (102, "http://A.Example.com/x?y#z"), (103, "ftp://bad.site.org")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    outcomes = pages.filter("page_id < 80").select("page_id", (F.col("page_id") < 40).alias("bad"))
    rules = [Rule("com", "/", "allow"), Rule("example.com", "/x", "block")]
    got = {r.page_id: r for r in filter_urls(pages, outcomes, rules).collect()}
    assert len(got) == 84 and got[103].verdict == got[0].verdict == "block" and got[50].verdict == "allow"
    assert (got[102].host, got[102].path, got[102].rule, got[102].verdict) == ("a.example.com", "/x", "example.com/x", "block")
    assert got[100].host == got[101].path == "" and got[100].rule is None


@pytest.mark.parametrize("job", [
    remove_repeated_bytes, remove_copied_passages, judge_quality, group_near_duplicates,
    lambda d: pack_documents(d, tokenizer_definition(), 2), lambda d: assign_shards(d, n_shards=3),
    lambda d: predict_language(d, F.lit(True)), lambda d: score_texts(d, F.lit(False)),
    lambda d: find_contamination(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_table_gives_empty_result(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
