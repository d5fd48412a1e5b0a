"""Steps whose memory or disk must not grow many times faster than their input."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tidemark.llm.near_duplicates import likely_in
from tidemark.llm.spelling import near_words
from tidemark.operators import windows
from tidemark.sources.sinks import written


def test_letters_of_words_are_not_sent_to_the_driver(spark, tmp_path):
    spark.createDataFrame([("house", 5), ("hause", 3), ("houses", 4)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert {(r.word, r.other) for r in near.collect()} == {
        ("house", "hause"), ("hause", "house"), ("house", "houses"), ("houses", "house")}
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().toString()


def _shuffled(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(blocks.size()) if (name := blocks.apply(i).getName()).startswith("shuffle_")}


def test_written_tables_leave_no_shuffled_rows(spark, tmp_path):
    before = _shuffled(spark)
    table = written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), f"{tmp_path}/table")
    for _ in range(20):
        if not (left := _shuffled(spark) - before):
            break
        time.sleep(0.2)
    assert not left
    assert table.count() == 7


def test_windows_are_spread_over_tasks_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 10)
    rows = [(i % 3, 7 * i) for i in range(-50, 50)]
    got = windows.sliding_sums(spark.createDataFrame(rows, "k long, t long"), "t", 60, 5, ["k"], {"n": F.lit(1)})
    assert got.rdd.getNumPartitions() == 11
    expected = {(k, end): 0 for k, t in rows for end in range(t // 5 * 5 + 5, t // 5 * 5 + 65, 5)}
    for k, t in rows:
        for end in range(t // 5 * 5 + 5, t // 5 * 5 + 65, 5):
            expected[k, end] += 1
    assert {(r.k, r.window_end_n): r.n for r in got.collect()} == expected
    assert got.count() == len(expected)


def test_texts_without_a_partner_are_ruled_out_before_a_join(spark):
    ids = spark.range(-3000, 3000, 3)
    passed = {r.id for r in spark.range(-100_000, 100_000).filter(likely_in(ids)(F.col("id"))).collect()}
    assert passed >= set(range(-3000, 3000, 3))
    assert len(passed) < 2100
