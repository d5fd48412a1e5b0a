"""Hand-made inputs at the boundaries of each rule.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import ads, logins, orders, payments
from tidemark.sources.feed_lines import feed_line_rejects, parse_feed_lines

LOGIN = "user_id long, ip string, event_type string, epoch_s long"
ORDER = "order_id long, event_type string, tx_id string, epoch_s long"
RECEIPT = "tx_id string, pay_channel string, epoch_s long"
CLICK = "user_id long, ad_id long, province string, city string, epoch_s long"


def _utc(s: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)


def test_login_runs_overlap_and_break(spark):
    rows = [
        (1, "a", "fail", 100), (1, "a", "fail", 100), (1, "a", " fail", 101),
        (1, "a", "fail", 101),                      # four quick failures: two alerts
        (2, "b", "fail", 200), (2, "b", "fail", 201), (2, "b", "fail", 202),  # span 2 s
        (3, "c", "fail", 300), (3, "c", "success", 300), (3, "c", "fail", 300),
        (3, "c", "fail", 301),          # both failures sort before the success at 300
        (4, None, "fail", 999), (4, "x", "FAIL", 999), (4, "y", "fail", 999),
    ]
    df = spark.createDataFrame(rows, LOGIN)
    got = sorted((r.user_id, r.first_fail_ts, r.last_fail_ts)
                 for r in logins.fail_alerts_of(df).collect())
    assert got == [(1, _utc(100), _utc(101)), (1, _utc(100), _utc(101))]


def test_login_runs_across_bucket_boundary(spark):
    rows = [(5, "a", "fail", 3599), (5, "a", "fail", 3599), (5, "a", "fail", 3600),
            (6, "a", "fail", 7198), (6, "a", "success", 7199), (6, "a", "fail", 7200),
            (6, "a", "fail", 7200)]
    got = logins.fail_alerts_of(spark.createDataFrame(rows, LOGIN)).collect()
    assert [(r.user_id, r.first_fail_ts) for r in got] == [(5, _utc(3599))]


def test_pay_timeouts_boundaries(spark):
    rows = [(1, "create", "", 1000), (1, "pay", "t1", 1899),    # 899 s: paid
            (2, "create", "", 1000), (2, "pay", "t2", 1900),    # 900 s: timeout
            (3, "create", "", 1000), (3, "pay", "t3", 1000),    # same second: paid
            (4, "pay", "t4", 500),                              # no create: no row
            (5, "create", "", 10), (5, "create", "", 20), (5, "pay", "t5", 30),
            (6, "create ", "", 5), (6, "modify", "", 6)]
    out = orders.pay_timeouts_of(spark.createDataFrame(rows, ORDER))
    got = sorted((r.order_id, r.status, r.pay_ts) for r in out.collect())
    assert got == [(1, "paid", _utc(1899)), (2, "timeout", None), (3, "paid", _utc(1000)),
                   (5, "paid", _utc(30)), (5, "paid", _utc(30)), (6, "timeout", None)]


def test_five_way_status(spark):
    rows = [(1, "create", "", 0), (1, "pay", "a", 899),
            (2, "create", "", 0), (2, "pay", "b", 900),
            (3, "pay", "c", 5), (3, "create", "", 10),
            (4, "pay", "d", 7), (5, "create", "", 9), (6, "modify", "", 1),
            (7, "create", "", 100), (7, "create", "", 50), (7, "pay", "e", 949)]
    out = orders.status_table(orders.first_times(spark.createDataFrame(rows, ORDER)))
    got = dict((r.order_id, r.status) for r in out.collect())
    assert got == {1: "paid", 2: "paid_late", 3: "pay_before_create",
                   4: "pay_without_create", 5: "timeout", 7: "paid"}


def test_reconcile_pairs_tolerance_edges(spark):
    o = spark.createDataFrame([(1, "pay", "tx1", 100), (2, "pay", "tx2", 100),
                               (3, "pay", " tx3", 100), (4, "create", "", 100),
                               (5, "modify", None, 100)], ORDER)
    r = spark.createDataFrame([("tx1", "card", 105), ("tx2", "card", 106),
                               ("tx3", None, 95), ("tx9", "bank", 1)], RECEIPT)
    out = payments.reconcile_pairs_of(o, r).collect()
    got = sorted((x.tx_id, x.status) for x in out)
    assert got == [("tx1", "matched"), ("tx2", "unmatched_order"),
                   ("tx2", "unmatched_receipt"), ("tx3", "matched"),
                   ("tx9", "unmatched_receipt")]


def test_one_to_one_runs_keep_every_row_once(spark):
    # o r o r within 5 s of each other: marks 1, 2, 3 form one run -> pairs 1 and 3
    o = spark.createDataFrame([(1, "pay", "t", 0), (2, "pay", "t", 4)], ORDER)
    r = spark.createDataFrame([("t", "card", 2), ("t", "bank", 6), ("t", "bank", 20)],
                              RECEIPT)
    out = payments.reconcile_one_to_one(o, r, 5).collect()
    got = sorted((x.status, x.order_id, x.pay_channel, x.receipt_ts) for x in out
                 if x.status == "matched")
    assert got == [("matched", 1, "card", _utc(2)), ("matched", 2, "bank", _utc(6))]
    assert sorted(x.status for x in out) == ["matched", "matched", "unmatched_receipt"]


def test_cap_exactly_fifty_and_fifty_one(spark):
    rows = ([(1, 10, "p", "c", 1000 + i) for i in range(50)]
            + [(2, 10, "p", "c", 1000 + i) for i in range(51)]
            + [(2, 11, "q", "c", 1000)]                          # other ad unaffected
            + [(3, 10, "p", "c", 86400 - 30 + i) for i in range(60)])  # spans midnight
    df = spark.createDataFrame(rows, CLICK)
    warnings = ads.fraud_warnings(df).collect()
    assert [(w.user_id, w.ad_id, w.warn_ts) for w in warnings] == [(2, 10, _utc(1050))]
    kept = ads.kept_clicks(df)
    counts = dict((r.user_id, r["count"]) for r in kept.groupBy("user_id").count().collect())
    assert counts == {1: 50, 2: 51, 3: 60}
    single = ads.fraud_warnings(df, period_s=None).collect()
    assert sorted((w.user_id, w.warn_ts) for w in single) == [(2, _utc(1050)),
                                                             (3, _utc(86400 - 30 + 50))]


def test_feed_lines(spark):
    lines = [
        (1, "behavior", "1,2,3,pv,1772409600"),
        (2, "behavior", " 1 , 2 ,3, pv ,1772409600\r"),
        (3, "behavior", "1,2,3,pv"),
        (4, "behavior", "1,2,99999999999,pv,1772409600"),       # category beyond 32 bits
        (5, "order", "7,create,,1772409600"),                   # empty tx_id allowed
        (6, "order", "7,,x,1772409600"),
        (7, "receipt", "tx,card,1772409600.5"),
        (8, "ad_click", "﻿1,2,p,c,1772409600"),            # byte-order mark
        (9, "login", "1;10.0.0.1;fail;1772409600"),
        (10, "login", "-5,ip,fail,177240960"),                  # nine digits is valid
        (11, "receipt", "\"tx\",card,1"),
        (12, "receipt", "tx,card,+1"),
    ]
    df = spark.createDataFrame(lines, "line_id long, feed string, line string")
    good = {r.line_id: r for r in parse_feed_lines(df).collect()}
    assert sorted(good) == [1, 2, 5, 10, 11]
    assert good[2].behavior == "pv" and good[2].epoch_s == 1772409600
    assert good[5].tx_id == "" and good[10].user_id == -5
    assert good[11].tx_id == '"tx"'
    bad = {r.line_id for r in feed_line_rejects(df).collect()}
    assert bad == {3, 4, 6, 7, 8, 9, 12}


@pytest.mark.parametrize("n_files", [1, 3])
def test_partitioning_does_not_change_results(spark, n_files):
    rows = [(u, f"10.0.0.{u}", "fail" if i % 4 else "success", 1000 + i // 2)
            for u in range(5) for i in range(40)]
    df = spark.createDataFrame(rows, LOGIN)
    a = logins.fail_alerts_of(df)
    b = logins.fail_alerts_of(df.repartition(n_files * 3, "epoch_s"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_change_point_chunks_equal_expansion(spark):
    from tidemark.operators import windows as W
    rows = [(k if k < 3 else None, t) for k in range(4) for t in range(0, 90000, 7 + 13 * k)]
    df = spark.createDataFrame(rows, "k int, t long")
    a = W.sliding_sums(df, "t", 600, 5, ["k"], {"n": F.lit(1).cast("bigint")},
                       method="expand")
    b = W.sliding_sums(df, "t", 600, 5, ["k"], {"n": F.lit(1).cast("bigint")},
                       method="change_points")
    c = W.sliding_sums(df, "t", 600, 5, [], {"n": F.lit(1).cast("bigint")},
                       method="change_points")
    d = W.sliding_sums(df, "t", 600, 5, [], {"n": F.lit(1).cast("bigint")},
                       method="expand")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0
