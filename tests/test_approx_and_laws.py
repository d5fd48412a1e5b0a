"""Approximate results against brute force, and the laws between tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.plans import orders, payments, shop
from tests.conftest import duck, odd_dir


def _rank_ok(values: np.ndarray, q: float, got: float, tol: float = 0.01) -> bool:
    """``got`` is a value whose rank is within ``tol * n`` of ``q * n``."""
    v = np.sort(values)
    n = len(v)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    return hi >= lo and (lo - tol * n - 1 <= q * n <= hi + tol * n + 1)


def test_latency_quantiles_against_brute_force(spark):
    base = odd_dir()
    status = duck(base).execute(orders.ORDER_PAY_STATUS_SQL).df()
    paid = status[status.status.isin(["paid", "paid_late"])].copy()
    paid["lat"] = (paid.pay_ts - paid.create_ts).dt.total_seconds()
    paid["day"] = paid.create_ts.dt.date
    got = orders.order_pay_latency_quantiles(spark, base).toPandas()
    assert len(got) == paid["day"].nunique()
    for _, r in got.iterrows():
        lat = paid.loc[paid.day == r.day, "lat"].to_numpy()
        assert r.orders == len(lat)
        assert abs(r.mean_s - lat.mean()) < 1e-6
        for col, q in orders.LATENCY_QUANTILES.items():
            assert _rank_ok(lat, q, r[col]), (r.day, col)


def test_gap_quantiles_against_brute_force(spark):
    base = odd_dir()
    con = duck(base)
    pairs = con.execute(f"""
        WITH o AS (SELECT trim(tx_id) AS tx, epoch_s AS t FROM order_events
                   WHERE trim(tx_id) IS NOT NULL AND trim(tx_id) <> ''),
             r AS (SELECT trim(tx_id) AS tx, trim(pay_channel) AS ch, epoch_s AS t FROM receipts)
        SELECT r.ch AS pay_channel, r.t - o.t AS gap FROM o JOIN r USING (tx)""").df()
    got = payments.receipt_gap_quantiles(spark, base).toPandas()
    assert len(got) == pairs.pay_channel.nunique(dropna=False)
    for _, r in got.iterrows():
        sel = pairs.pay_channel.isna() if r.pay_channel is None else pairs.pay_channel == r.pay_channel
        gaps = pairs.loc[sel, "gap"].to_numpy()
        assert r.pairs == len(gaps)
        for col, q in payments.GAP_QUANTILES.items():
            assert _rank_ok(gaps, q, r[col]), (r.pay_channel, col)


def test_hourly_laws(spark):
    base = odd_dir()
    pv = shop.page_views(spark, base)
    by_cat = shop.page_views_by_category_hourly(spark, base).groupBy("window_end").agg(
        F.sum("views").alias("s"))
    assert pv.join(by_cat, "window_end").where(F.col("s") != F.col("views")).count() == 0
    total = spark.read.parquet(f"{base}/shop_behavior.parquet").count()
    events = shop.behavior_counts_hourly(spark, base).agg(F.sum("events")).first()[0]
    assert events == total
    daily = shop.page_views_daily(spark, base)
    assert daily.where(F.col("visitors") > F.col("views")).count() == 0


def test_status_counts_sum_to_orders(spark):
    base = odd_dir()
    counts = orders.order_status_counts_daily(spark, base).agg(F.sum("orders")).first()[0]
    assert counts == orders.order_pay_status(spark, base).count()


def test_reconciliation_keeps_every_row_once(spark):
    base = odd_dir()
    con = duck(base)
    n_orders = con.execute("SELECT count(*) FROM order_events WHERE trim(tx_id) <> ''"
                           ).fetchall()[0][0]
    n_receipts = con.execute("SELECT count(*) FROM receipts").fetchall()[0][0]
    for fn in (payments.reconcile_payments, payments.reconcile_payments_unbounded):
        rows = fn(spark, base).groupBy("status").count().toPandas()
        c = dict(zip(rows.status, rows["count"]))
        assert 2 * c.get("matched", 0) + c.get("unmatched_order", 0) \
            + c.get("unmatched_receipt", 0) == n_orders + n_receipts
    bounded = payments.reconcile_payments(spark, base).where("status = 'matched'").count()
    unbounded = payments.reconcile_payments_unbounded(spark, base).where(
        "status = 'matched'").count()
    assert unbounded >= bounded
