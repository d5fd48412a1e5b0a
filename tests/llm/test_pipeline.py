"""Every stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from corpus_pipeline import (
    cut_repeated_passages, drop_benchmark_leaks, drop_low_quality, drop_near_duplicates, pack_sequences)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, part int"


def test_each_stage_takes_what_it_should(spark, tmp_path):
    rng = random.Random(6)
    words = ["the", "of", "and", "to", "in", "is", "that", "river", "stone", "garden", "letter", "window", "morning"]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) + rng.choice(["", "", "s", "ly", "er"]) for _ in range(n))

    question, shared = prose(40), prose(60)
    texts = [prose(200), prose(200), None, "", f"{prose(80)} {question} {prose(80)}", f"{prose(90)} {shared}", f"{shared} {prose(90)}"]
    texts.append(texts[0])
    # Columns named like those that the operators add.
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), "k", 1) for i, t in enumerate(texts)], SCHEMA)
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def left(stage) -> dict[int, str | None]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        return {r.doc_id: r.text for r in found.collect()}

    assert not {2, 3} & left(drop_low_quality).keys()
    assert left(drop_near_duplicates).keys() == {0, 1, 2, 4, 5, 6}
    cut = left(cut_repeated_passages)
    assert cut.keys() == set(range(8)) and cut[5] == texts[5] and cut[7] == "" and shared[5:-5] not in cut[6]
    assert left(drop_benchmark_leaks).keys() == {0, 1, 2, 3, 5, 6, 7}
    packed = pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(8))
