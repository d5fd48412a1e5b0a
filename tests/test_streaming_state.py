"""Stateful streaming jobs against the reference SQL of their final results."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tidemark.plans import orders, payments
from tidemark.streaming import job, stateful
from tests.conftest import assert_same, data_dir, odd_dir
from tests.test_streaming_windows import Feed, arrival_duck

CASES = [
    ("login_fail_alerts_stream", stateful.LOGIN_FAIL_ALERTS_STREAM_SQL),
    ("order_pay_timeouts_stream", stateful.ORDER_PAY_TIMEOUTS_STREAM_SQL),
    ("order_pay_status_stream", orders.ORDER_PAY_STATUS_SQL),
    ("ad_click_fraud_warnings_stream", stateful.AD_CLICK_FRAUD_WARNINGS_STREAM_SQL),
    ("ad_clicks_by_province_stream", stateful.AD_CLICKS_BY_PROVINCE_STREAM_SQL),
    ("reconcile_payments_stream", payments.RECONCILE_PAYMENTS_PAIRS_SQL),
    ("reconcile_payments_one_to_one_stream", payments.RECONCILE_PAYMENTS_SQL),
]


@pytest.mark.parametrize("base", [data_dir("0.001"), odd_dir()], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stateful_stream_final_result(spark, base, name, sql):
    expected = arrival_duck(base).execute(sql).df()
    assert_same(getattr(stateful, name)(spark, base), expected)


def test_fraud_warnings_once_across_restart(spark, tmp_path):
    base, job_dir = data_dir("0.01"), str(tmp_path / "job")
    feed = Feed(spark, tmp_path, base, ["ad_clicks"], 3)
    expected = arrival_duck(base).execute(stateful.AD_CLICK_FRAUD_WARNINGS_STREAM_SQL).df()
    feed.arrive(0)
    feed.arrive(1)
    stateful.ad_click_fraud_warnings_stream(spark, str(feed.path), job_dir, files_per_batch=1)
    feed.arrive(2)
    for _ in range(2):
        assert_same(stateful.ad_click_fraud_warnings_stream(spark, str(feed.path), job_dir, files_per_batch=1),
                    expected)


def _write(path, rows: list[tuple], columns: str) -> None:
    path.parent.mkdir(exist_ok=True)
    pd.DataFrame(rows, columns=columns.split()).to_parquet(path)


def test_clicks_weeks_late_continue_their_day(spark, tmp_path):
    columns, job_dir = "user_id ad_id province city epoch_s", str(tmp_path / "job")
    _write(tmp_path / "feed" / "ad_clicks-0.parquet", [(1, 2, "a", "b", 1000)] * 51 + [(1, 2, "a", "b", 30 * 86400)], columns)
    assert stateful.ad_click_fraud_warnings_stream(spark, str(tmp_path / "feed"), job_dir).count() == 1
    _write(tmp_path / "feed" / "ad_clicks-1.parquet", [(1, 2, "a", "b", 2000)] * 51, columns)
    assert stateful.ad_click_fraud_warnings_stream(spark, str(tmp_path / "feed"), job_dir).count() == 1
    # only the day that came in is written again
    assert len(os.listdir(f"{job_dir}/click_counts/v=1")) > len(os.listdir(f"{job_dir}/click_counts/v=2"))


def test_late_partner_replaces_unmatched_rows(spark, tmp_path):
    job_dir, orders, receipts = str(tmp_path / "job"), "order_id event_type tx_id epoch_s", "tx_id pay_channel epoch_s"
    later = 50 * 86400
    _write(tmp_path / "feed" / "order_events-0.parquet", [(1, "pay", "late", 1000), (2, "pay", "none", later)], orders)
    _write(tmp_path / "feed" / "receipts-0.parquet", [("other", "card", later)], receipts)

    def statuses(stream) -> list[tuple]:
        return sorted((r.tx_id, r.status) for r in stream(spark, str(tmp_path / "feed"), f"{job_dir}-{stream.__name__}").collect())

    streams = [stateful.reconcile_payments_stream, stateful.reconcile_payments_one_to_one_stream]
    for stream in streams:
        assert statuses(stream) == [
            ("late", "unmatched_order"), ("none", "unmatched_order"), ("other", "unmatched_receipt")]
    _write(tmp_path / "feed" / "receipts-1.parquet", [("late", "card", 1003)], receipts)
    for stream in streams:
        assert statuses(stream) == [("late", "matched"), ("none", "unmatched_order"), ("other", "unmatched_receipt")]
        changes = spark.read.parquet(f"{job_dir}-{stream.__name__}/changes").where("batch = 1").collect()
        assert sorted((r.status, r.change) for r in changes) == [("matched", 1), ("unmatched_order", -1)]


def test_order_timeout_is_reported_at_its_deadline_and_corrected(spark, tmp_path):
    columns, job_dir = "order_id event_type tx_id epoch_s", str(tmp_path / "job")

    def run(part: int, *rows: tuple) -> tuple[list, list]:
        _write(tmp_path / "feed" / f"order_events-{part}.parquet", [(*r[:2], "", r[2]) for r in rows], columns)
        table = stateful.order_pay_status_stream(spark, str(tmp_path / "feed"), job_dir).collect()
        changes = spark.read.parquet(f"{job_dir}/changes").where(f"batch = {part}").collect()
        return sorted((r.order_id, r.status) for r in table), sorted((r.order_id, r.p) for r in changes)

    assert run(0, (1, "create", 1000), (2, "create", 1500), (2, "pay", 1600)) == ([(1, "timeout"), (2, "paid")], [(2, 1600)])
    assert run(1, (3, "create", 1900)) == ([(1, "timeout"), (2, "paid"), (3, "timeout")], [(1, None)])
    assert run(2, (1, "pay", 2500)) == ([(1, "paid_late"), (2, "paid"), (3, "timeout")], [(1, 2500)])


def test_order_status_stream_resumes(spark, tmp_path):
    base, job_dir = data_dir("0.001"), str(tmp_path / "job")
    feed = Feed(spark, tmp_path, base, ["order_events"], 3)
    for part in range(3):
        feed.arrive(part)
        got = stateful.order_pay_status_stream(spark, str(feed.path), job_dir=job_dir)
    assert_same(got, arrival_duck(base).execute(orders.ORDER_PAY_STATUS_SQL).df())


def test_interrupted_batch_writes_only_what_is_missing(spark, tmp_path, monkeypatch):
    base, job_dir = data_dir("0.001"), str(tmp_path / "job")
    feed = Feed(spark, tmp_path, base, ["ad_clicks"], 2)
    feed.arrive(0)
    stateful.ad_clicks_by_province_stream(spark, str(feed.path), job_dir)
    feed.arrive(1)
    write = job.write_once

    def failing(df, folder, name, **options):
        if folder.endswith("/out"):
            raise RuntimeError("stopped between two writes")
        return write(df, folder, name, **options)

    monkeypatch.setattr(job, "write_once", failing)
    with pytest.raises(Exception, match="stopped between two writes"):
        stateful.ad_clicks_by_province_stream(spark, str(feed.path), job_dir)
    assert os.path.exists(f"{job_dir}/warnings/batch=1") and not os.path.exists(f"{job_dir}/out/batch=1")
    monkeypatch.setattr(job, "write_once", write)
    got = stateful.ad_clicks_by_province_stream(spark, str(feed.path), job_dir)
    duck = arrival_duck(base)
    assert_same(got, duck.execute(stateful.AD_CLICKS_BY_PROVINCE_STREAM_SQL).df())
    assert_same(spark.read.parquet(f"{job_dir}/warnings").drop("batch"),
                duck.execute(stateful.AD_CLICK_FRAUD_WARNINGS_STREAM_SQL).df())
