"""A stream run on part of its input and again on the rest loses no row."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.plans import orders, payments
from tidemark.streaming import jobs, stateful
from tests.conftest import assert_same, data_dir
from tests.test_streaming_windows import _split, arrival_duck

CASES = [
    (jobs.page_views_stream, ["shop_behavior"], jobs.PAGE_VIEWS_STREAM_SQL),
    (jobs.hot_items_stream, ["shop_behavior"], jobs.HOT_ITEMS_STREAM_SQL),
    (stateful.order_pay_timeouts_stream, ["order_events"], stateful.ORDER_PAY_TIMEOUTS_STREAM_SQL),
    (stateful.order_pay_status_stream, ["order_events"], orders.ORDER_PAY_STATUS_SQL),
    (stateful.ad_clicks_by_province_stream, ["ad_clicks"], stateful.AD_CLICKS_BY_PROVINCE_STREAM_SQL),
    (stateful.reconcile_payments_one_to_one_stream, ["order_events", "receipts"], payments.RECONCILE_PAYMENTS_SQL),
]


@pytest.mark.parametrize("stream,tables,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_second_run_continues_the_first(spark, tmp_path, stream, tables, sql):
    base, feed, later = data_dir("0.001"), tmp_path / "feed", tmp_path / "later"
    feed.mkdir()
    later.mkdir()
    for table in tables:
        _split(spark, base, table, 2, str(feed))
        os.rename(feed / f"{table}-001.parquet", later / f"{table}-001.parquet")
    job_dir = str(tmp_path / "job")
    assert stream(spark, str(feed), job_dir=job_dir).count() > 0
    for table in tables:
        os.rename(later / f"{table}-001.parquet", feed / f"{table}-001.parquet")
    assert_same(stream(spark, str(feed), job_dir=job_dir), arrival_duck(base).execute(sql).df())


def test_large_order_ids_survive_pairing(spark, tmp_path):
    order_id = 2**53 + 1  # not a whole number any more once it is a float
    pd.DataFrame({"order_id": [order_id], "event_type": ["pay"], "tx_id": ["abc"], "epoch_s": [1000]}).to_parquet(
        tmp_path / "order_events.parquet")
    pd.DataFrame({"tx_id": ["xyz"], "pay_channel": ["card"], "epoch_s": [1001]}).to_parquet(
        tmp_path / "receipts.parquet")
    got = stateful.reconcile_payments_one_to_one_stream(spark, str(tmp_path))
    assert [r.order_id for r in got.filter(F.col("status") == "unmatched_order").collect()] == [order_id]
