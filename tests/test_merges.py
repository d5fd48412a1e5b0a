"""Batch-by-batch merges: any split gives the same table; a repeat is a no-op."""

from __future__ import annotations

import os

from tidemark.plans import ads, orders
from tests.conftest import assert_same, data_dir, duck, odd_dir


def test_order_status_merge_equals_status(spark):
    for base in (data_dir("0.001"), odd_dir()):
        expected = duck(base).execute(orders.ORDER_PAY_STATUS_SQL).df()
        assert_same(orders.order_status_merge(spark, base), expected)


def test_order_merge_any_split_and_repeat(spark, tmp_path):
    base = odd_dir()
    events = spark.read.parquet(f"{base}/order_events.parquet")
    table = orders.order_status_table(spark, str(tmp_path / "status"))
    parts = events.randomSplit([0.3, 0.3, 0.4], seed=7)
    for i, part in enumerate(parts):
        assert orders.merge_order_batch(table, part, i)
    assert not orders.merge_order_batch(table, parts[2], 2)
    expected = duck(base).execute(orders.ORDER_PAY_STATUS_SQL).df()
    assert_same(orders.status_table(table.read()), expected)


def test_blacklist_merge_counts_each_batch_once(spark, tmp_path):
    base = odd_dir()
    clicks = spark.read.parquet(f"{base}/ad_clicks.parquet")
    table = ads.blacklist_table(spark, str(tmp_path / "bl"))
    halves = clicks.randomSplit([0.5, 0.5], seed=3)
    ads.merge_click_batch(table, halves[0], 0)
    ads.merge_click_batch(table, halves[1], 1)
    assert not ads.merge_click_batch(table, halves[1], 1)
    expected = duck(base).execute(ads.FRAUD_BLACKLIST_SQL).df()
    assert_same(ads.blacklist(table), expected)
    assert_same(ads.fraud_blacklist_merge(spark, base), expected)
    warned = ads.ad_click_fraud_warnings(spark, base).select("user_id", "ad_id", "day")
    assert warned.exceptAll(ads.blacklist(table).select("user_id", "ad_id", "day")).count() == 0


def test_merge_rewrites_touched_parts_only_and_takes_batches_in_any_order(spark, tmp_path):
    columns = "user_id long, ad_id long, province string, city string, epoch_s long"
    table = ads.blacklist_table(spark, str(tmp_path / "bl"))
    days = {7: 0, 3: 0, 5: 86400}  # batch id -> time of its clicks, made up
    for batch, t in days.items():
        clicks = spark.createDataFrame([(1, 2, "a", "b", t)] * 30, columns)
        assert ads.merge_click_batch(table, clicks, batch) and not ads.merge_click_batch(table, clicks, batch)
    assert [r.clicks for r in table.read().orderBy("day").collect()] == [60, 30]
    assert [n for n in sorted(os.listdir(tmp_path / "bl" / "v=3")) if "part=" in n] == ["_part=1"]
