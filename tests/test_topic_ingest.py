"""Topic ingest: resumes where it stopped, quarantines bad lines."""

from __future__ import annotations

from tidemark.streaming.topic_ingest import behavior_table, ingest_behavior_topic


def test_ingest_resumes(spark, tmp_path):
    root = str(tmp_path)
    # made-up behaviour lines, with a folder of files as the source of messages
    for lines in (["4,5,6,cart,200", "bad line"], ["7,8,9, buy ,300"], []):
        spark.createDataFrame([(line,) for line in lines], "value string").write.mode("append").parquet(f"{root}/topic")
        messages = spark.readStream.schema("value string").parquet(f"{root}/topic")
        ingest_behavior_topic(messages, f"{root}/table", f"{root}/quarantine", f"{root}/ckpt")
    got = sorted((r.user_id, r.behavior, r.epoch_s) for r in
                 behavior_table(spark, f"{root}/table").collect())
    assert got == [(4, "cart", 200), (7, "buy", 300)]
    bad = spark.read.parquet(f"{root}/quarantine").collect()
    assert [r.value for r in bad] == ["bad line"]
