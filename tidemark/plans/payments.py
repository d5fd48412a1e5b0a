"""Payment reconciliation between order events and provider receipts.

Order side: order events whose trimmed transaction id is non-empty, of any
type.  Receipt side: every receipt.  Ids are compared trimmed and
case-sensitively; times are epoch seconds.  Output rows carry ``tx_id,
status, order_id, event_type, order_ts, pay_channel, receipt_ts`` with the
absent side null, and status ``matched``, ``unmatched_order`` or
``unmatched_receipt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import trim_ws
from tidemark.functions.timecols import epoch_ts
from tidemark.operators.quantiles import histogram_quantiles
from tidemark.operators.reconcile import interval_pairs, one_to_one
from tidemark.plans.common import load
from tidemark.plans.sql_common import trim as trim_sql
from tidemark.plans.sql_common import ts as ts_sql

TOLERANCE_S = 5
OUTPUT = ["tx_id", "status", "order_id", "event_type", "order_ts", "pay_channel",
          "receipt_ts"]


def order_side(orders: DataFrame) -> DataFrame:
    """Order events with a transaction id: ``tx_id, order_id, event_type, o_t``."""
    tx = trim_ws("tx_id")
    return (orders.where(tx.isNotNull() & (tx != F.lit("")))
            .select(tx.alias("tx_id"), "order_id",
                    trim_ws("event_type").alias("event_type"),
                    F.col("epoch_s").alias("o_t")))


def receipt_side(receipts: DataFrame) -> DataFrame:
    """Receipts: ``tx_id, pay_channel, r_t``."""
    return receipts.select(trim_ws("tx_id").alias("tx_id"), "pay_channel",
                           F.col("epoch_s").alias("r_t"))


def _finish(df: DataFrame, status: F.Column) -> DataFrame:
    return df.select("tx_id", status.alias("status"), "order_id", "event_type",
                     epoch_ts("o_t").alias("order_ts"), "pay_channel",
                     epoch_ts("r_t").alias("receipt_ts"))


def _typed_null(name: str, kind: str) -> F.Column:
    return F.lit(None).cast(kind).alias(name)


def reconcile_one_to_one(orders: DataFrame, receipts: DataFrame,
                         tolerance_s: int | None) -> DataFrame:
    """One-to-one reconciliation (``None`` tolerance means unbounded)."""
    paired = one_to_one(
        order_side(orders), receipt_side(receipts), "tx_id", "o_t", "r_t",
        tolerance_s, ["order_id", "event_type"], ["pay_channel"],
        [F.col("order_id").asc_nulls_first(), F.col("event_type").asc_nulls_first(),
         F.col("pay_channel").asc_nulls_first()])
    status = (F.when(F.col("_status") == "left", F.lit("unmatched_order"))
              .when(F.col("_status") == "right", F.lit("unmatched_receipt"))
              .otherwise(F.lit("matched")))
    return _finish(paired, status)


def reconcile_payments(spark: SparkSession, base: str) -> DataFrame:
    """One-to-one pairing of payment events and receipts within 5 seconds."""
    return reconcile_one_to_one(load(spark, base, "order_events"),
                                load(spark, base, "receipts"), TOLERANCE_S)


def reconcile_payments_unbounded(spark: SparkSession, base: str) -> DataFrame:
    """One-to-one pairing by transaction id with no time limit."""
    return reconcile_one_to_one(load(spark, base, "order_events"),
                                load(spark, base, "receipts"), None)


def reconcile_pairs_of(orders: DataFrame, receipts: DataFrame,
                       tolerance_s: int = TOLERANCE_S) -> DataFrame:
    """All same-id pairs within the tolerance plus partnerless rows."""
    pairs, lone_orders, lone_receipts = interval_pairs(
        order_side(orders), receipt_side(receipts), "tx_id", "o_t", "r_t",
        tolerance_s, ["order_id", "event_type"], ["pay_channel"])
    matched = _finish(pairs, F.lit("matched"))
    lo = _finish(lone_orders.select("*", _typed_null("pay_channel", "string"),
                                    _typed_null("r_t", "bigint")),
                 F.lit("unmatched_order"))
    lr = _finish(lone_receipts.select("*", _typed_null("order_id", "bigint"),
                                      _typed_null("event_type", "string"),
                                      _typed_null("o_t", "bigint")),
                 F.lit("unmatched_receipt"))
    return matched.unionByName(lo).unionByName(lr)


def reconcile_payments_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every order-event/receipt pair within 5 s, plus partnerless rows."""
    return reconcile_pairs_of(load(spark, base, "order_events"),
                              load(spark, base, "receipts"))


def orders_without_receipt(spark: SparkSession, base: str) -> DataFrame:
    """Payment events whose transaction id appears in no receipt."""
    o = order_side(load(spark, base, "order_events"))
    r = receipt_side(load(spark, base, "receipts")).select("tx_id")
    return o.join(r, "tx_id", "left_anti").select(
        "order_id", "event_type", "tx_id", epoch_ts("o_t").alias("order_ts"))


def receipts_without_order(spark: SparkSession, base: str) -> DataFrame:
    """Receipts whose transaction id appears on no order event."""
    o = order_side(load(spark, base, "order_events")).select("tx_id")
    r = receipt_side(load(spark, base, "receipts"))
    return r.join(o, "tx_id", "left_anti").select(
        "tx_id", "pay_channel", epoch_ts("r_t").alias("receipt_ts"))


def receipt_match_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily matched pairs and unmatched rows of the 5-second reconciliation."""
    rows = reconcile_payments(spark, base)
    day = F.to_date(F.coalesce(F.col("order_ts"), F.col("receipt_ts")))
    return rows.groupBy(day.alias("day")).agg(
        F.count(F.when(F.col("status") == "matched", 1)).alias("matched"),
        F.count(F.when(F.col("status") == "unmatched_order", 1)).alias("unmatched_orders"),
        F.count(F.when(F.col("status") == "unmatched_receipt", 1))
        .alias("unmatched_receipts"))


# Receipt delay quantiles reported per pay channel.
GAP_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def receipt_gap_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles of receipt time minus order time over all same-id pairs.

    Both sides are collapsed to (id, time) counts before the join, so
    repeated rows multiply weights instead of rows, and the quantiles come
    from a (channel, gap) histogram.
    """
    o = order_side(load(spark, base, "order_events")).groupBy("tx_id", "o_t").agg(
        F.count(F.lit(1)).alias("_no"))
    r = (receipt_side(load(spark, base, "receipts"))
         .select("tx_id", trim_ws("pay_channel").alias("pay_channel"), "r_t")
         .groupBy("tx_id", "pay_channel", "r_t").agg(F.count(F.lit(1)).alias("_nr")))
    gaps = o.join(r, "tx_id").select(
        "pay_channel", (F.col("r_t") - F.col("o_t")).alias("gap"),
        (F.col("_no") * F.col("_nr")).alias("w"))
    hist = gaps.groupBy("pay_channel", "gap").agg(F.sum("w").alias("w"))
    qs = histogram_quantiles(hist, ["pay_channel"], "gap", "w", GAP_QUANTILES,
                             total="pairs")
    return qs.select("pay_channel", F.col("pairs").cast("bigint"), *GAP_QUANTILES)


# --- reference SQL ------------------------------------------------------------

_SIDES = f"""
o AS (
  SELECT {trim_sql('tx_id')} AS tx_id, order_id, {trim_sql('event_type')} AS event_type,
         epoch_s AS t
  FROM order_events WHERE {trim_sql('tx_id')} IS NOT NULL AND {trim_sql('tx_id')} <> ''
),
r AS (SELECT {trim_sql('tx_id')} AS tx_id, pay_channel, epoch_s AS t FROM receipts)
"""


def _one_to_one_sql(gap: str) -> str:
    return f"""
WITH {_SIDES},
u AS (
  SELECT tx_id, t, 0 AS side, order_id, event_type, CAST(NULL AS VARCHAR) AS pay_channel FROM o
  UNION ALL
  SELECT tx_id, t, 1, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), pay_channel FROM r
),
s AS (
  SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS ps, lag(t) OVER w AS pt,
         lag(order_id) OVER w AS p_oid, lag(event_type) OVER w AS p_et,
         lag(pay_channel) OVER w AS p_pc
  FROM u
  WINDOW w AS (PARTITION BY tx_id ORDER BY t, side, order_id NULLS FIRST,
               event_type NULLS FIRST, pay_channel NULLS FIRST)
),
m AS (SELECT *, coalesce(side <> ps AND {gap}, false) AS mark FROM s),
k AS (
  SELECT *, mark AND ((rn - max(CASE WHEN NOT mark THEN rn END)
                       OVER (PARTITION BY tx_id ORDER BY rn ROWS UNBOUNDED PRECEDING) - 1)
                      % 2 = 0) AS take
  FROM m
),
n AS (SELECT *, coalesce(lead(take) OVER (PARTITION BY tx_id ORDER BY rn), false) AS taken_next
      FROM k)
SELECT tx_id, 'matched' AS status,
       CASE WHEN side = 0 THEN order_id ELSE p_oid END AS order_id,
       CASE WHEN side = 0 THEN event_type ELSE p_et END AS event_type,
       {ts_sql('CASE WHEN side = 0 THEN t ELSE pt END')} AS order_ts,
       CASE WHEN side = 1 THEN pay_channel ELSE p_pc END AS pay_channel,
       {ts_sql('CASE WHEN side = 1 THEN t ELSE pt END')} AS receipt_ts
FROM n WHERE take
UNION ALL
SELECT tx_id, CASE WHEN side = 0 THEN 'unmatched_order' ELSE 'unmatched_receipt' END,
       order_id, event_type, CASE WHEN side = 0 THEN {ts_sql('t')} END, pay_channel,
       CASE WHEN side = 1 THEN {ts_sql('t')} END
FROM n WHERE NOT take AND NOT taken_next
"""


RECONCILE_PAYMENTS_SQL = _one_to_one_sql("t - pt <= 5")

RECONCILE_PAYMENTS_UNBOUNDED_SQL = _one_to_one_sql("true")

RECONCILE_PAYMENTS_PAIRS_SQL = f"""
WITH {_SIDES}
SELECT o.tx_id, 'matched' AS status, o.order_id, o.event_type, {ts_sql('o.t')} AS order_ts,
       r.pay_channel, {ts_sql('r.t')} AS receipt_ts
FROM o JOIN r ON o.tx_id = r.tx_id AND abs(r.t - o.t) <= 5
UNION ALL
SELECT o.tx_id, 'unmatched_order', o.order_id, o.event_type, {ts_sql('o.t')}, NULL, NULL
FROM o WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = o.tx_id AND abs(r.t - o.t) <= 5)
UNION ALL
SELECT r.tx_id, 'unmatched_receipt', NULL, NULL, NULL, r.pay_channel, {ts_sql('r.t')}
FROM r WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.tx_id = r.tx_id AND abs(r.t - o.t) <= 5)
"""

ORDERS_WITHOUT_RECEIPT_SQL = f"""
WITH {_SIDES}
SELECT order_id, event_type, tx_id, {ts_sql('t')} AS order_ts
FROM o WHERE tx_id NOT IN (SELECT tx_id FROM r WHERE tx_id IS NOT NULL)
"""

RECEIPTS_WITHOUT_ORDER_SQL = f"""
WITH {_SIDES}
SELECT tx_id, pay_channel, {ts_sql('t')} AS receipt_ts
FROM r WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.tx_id = r.tx_id)
"""

RECEIPT_MATCH_DAILY_SQL = f"""
WITH rows AS ({RECONCILE_PAYMENTS_SQL})
SELECT CAST(coalesce(order_ts, receipt_ts) AS DATE) AS day,
       count(*) FILTER (WHERE status = 'matched') AS matched,
       count(*) FILTER (WHERE status = 'unmatched_order') AS unmatched_orders,
       count(*) FILTER (WHERE status = 'unmatched_receipt') AS unmatched_receipts
FROM rows GROUP BY 1
"""
