"""Order payment analyses: timeouts, five-way status, daily counts, latency.

Input is ``order_events`` (``order_id, event_type, tx_id, epoch_s``).  Only
events whose trimmed type is exactly ``create`` or ``pay`` are used.  An
order's status comes from its earliest create ``c`` and earliest pay ``p``:

* ``paid``               c <= p < c + 15 min
* ``paid_late``          p >= c + 15 min
* ``pay_before_create``  p < c
* ``pay_without_create`` no create
* ``timeout``            no pay
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import trim_ws
from tidemark.functions.timecols import epoch_ts
from tidemark.operators.quantiles import histogram_quantiles
from tidemark.operators.sequences import next_match_within
from tidemark.plans.common import load
from tidemark.plans.sql_common import day as day_sql
from tidemark.plans.sql_common import trim as trim_sql
from tidemark.plans.sql_common import ts as ts_sql

PAY_WITHIN_S = 900


def lifecycle_events(orders: DataFrame) -> DataFrame:
    """Create and pay events with the trimmed type in ``kind``."""
    kind = trim_ws("event_type")
    return (orders.select("order_id", kind.alias("kind"), "epoch_s")
            .where(F.col("kind").isin("create", "pay")))


# --- timeouts (each create row against the next pay) ----------------------

def pay_timeouts_of(orders: DataFrame, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """For every create row, the first pay at or after it if under the limit."""
    events = lifecycle_events(orders)
    creates = events.where(F.col("kind") == "create").select("order_id", "epoch_s")
    pays = events.where(F.col("kind") == "pay").select("order_id", "epoch_s")
    matched = next_match_within(creates, pays, ["order_id"], "epoch_s", within_s)
    paid = F.col("_end_time").isNotNull()
    return matched.select(
        "order_id", F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        epoch_ts("epoch_s").alias("create_ts"), epoch_ts("_end_time").alias("pay_ts"),
        epoch_ts(F.col("epoch_s") + F.lit(within_s)).alias("deadline"))


def order_pay_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Every order creation as paid within 15 minutes or timed out."""
    return pay_timeouts_of(load(spark, base, "order_events"))


# --- five-way status --------------------------------------------------------

def status_expr(c: Column, p: Column, within_s: int = PAY_WITHIN_S) -> Column:
    """Status of an order from its earliest create and pay times (nullable)."""
    return (F.when(p.isNull(), F.lit("timeout"))
            .when(c.isNull(), F.lit("pay_without_create"))
            .when(p < c, F.lit("pay_before_create"))
            .when(p >= c + F.lit(within_s), F.lit("paid_late"))
            .otherwise(F.lit("paid")))


def first_times(orders: DataFrame) -> DataFrame:
    """Earliest create ``c`` and earliest pay ``p`` per order."""
    events = lifecycle_events(orders)
    return events.groupBy("order_id").agg(
        F.min(F.when(F.col("kind") == "create", F.col("epoch_s"))).alias("c"),
        F.min(F.when(F.col("kind") == "pay", F.col("epoch_s"))).alias("p"))


def status_table(firsts: DataFrame) -> DataFrame:
    """``order_id, status, create_ts, pay_ts`` from per-order first times."""
    return firsts.select("order_id", status_expr(F.col("c"), F.col("p")).alias("status"),
                         epoch_ts("c").alias("create_ts"), epoch_ts("p").alias("pay_ts"))


def order_pay_status(spark: SparkSession, base: str) -> DataFrame:
    """Five-way payment outcome of every order."""
    return status_table(first_times(load(spark, base, "order_events")))


def order_status_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Orders per payment outcome and UTC day (of create, else of pay)."""
    firsts = first_times(load(spark, base, "order_events"))
    day_s = F.coalesce(F.col("c"), F.col("p"))
    day = F.date_from_unix_date(F.floor(day_s / F.lit(86400)).cast("int"))
    return firsts.groupBy(day.alias("day"),
                          status_expr(F.col("c"), F.col("p")).alias("status")).agg(
        F.count(F.lit(1)).alias("orders"))


# Latency quantiles reported per day.
LATENCY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}


def order_pay_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Create-to-pay latency per UTC day of create for paid and late orders."""
    firsts = first_times(load(spark, base, "order_events"))
    paid = firsts.where(F.col("c").isNotNull() & F.col("p").isNotNull()
                        & (F.col("p") >= F.col("c")))
    lat = paid.select(
        F.date_from_unix_date(F.floor(F.col("c") / F.lit(86400)).cast("int")).alias("day"),
        (F.col("p") - F.col("c")).alias("latency"))
    hist = lat.groupBy("day", "latency").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("latency").alias("_sum"))
    qs = histogram_quantiles(hist, ["day"], "latency", "n", LATENCY_QUANTILES,
                             total="orders")
    means = hist.groupBy("day").agg((F.sum("_sum") / F.sum("n")).alias("mean_s"))
    return qs.join(means, "day").select("day", F.col("orders").cast("bigint"),
                                        "mean_s", *LATENCY_QUANTILES)


# --- reference SQL ------------------------------------------------------------

_EVENTS = f"""
  SELECT order_id, {trim_sql('event_type')} AS k, epoch_s FROM order_events
  WHERE {trim_sql('event_type')} IN ('create', 'pay')
"""

ORDER_PAY_TIMEOUTS_SQL = f"""
WITH e AS ({_EVENTS}),
c AS (SELECT order_id, epoch_s, row_number() OVER () AS rid FROM e WHERE k = 'create'),
p AS (SELECT order_id, epoch_s FROM e WHERE k = 'pay'),
m AS (
  SELECT c.rid, c.order_id, c.epoch_s AS c, min(p.epoch_s) AS p
  FROM c LEFT JOIN p ON p.order_id = c.order_id AND p.epoch_s >= c.epoch_s
  GROUP BY c.rid, c.order_id, c.epoch_s
)
SELECT order_id,
       CASE WHEN p IS NOT NULL AND p - c < 900 THEN 'paid' ELSE 'timeout' END AS status,
       {ts_sql('c')} AS create_ts,
       CASE WHEN p IS NOT NULL AND p - c < 900 THEN {ts_sql('p')} END AS pay_ts,
       {ts_sql('c + 900')} AS deadline
FROM m
"""

_FIRSTS = f"""
  SELECT order_id, min(epoch_s) FILTER (WHERE k = 'create') AS c,
         min(epoch_s) FILTER (WHERE k = 'pay') AS p
  FROM ({_EVENTS}) GROUP BY order_id
"""
_STATUS = """CASE WHEN p IS NULL THEN 'timeout'
            WHEN c IS NULL THEN 'pay_without_create'
            WHEN p < c THEN 'pay_before_create'
            WHEN p >= c + 900 THEN 'paid_late'
            ELSE 'paid' END"""

ORDER_PAY_STATUS_SQL = f"""
SELECT order_id, {_STATUS} AS status, {ts_sql('c')} AS create_ts, {ts_sql('p')} AS pay_ts
FROM ({_FIRSTS})
"""

ORDER_STATUS_COUNTS_DAILY_SQL = f"""
SELECT {day_sql('coalesce(c, p)')} AS day, {_STATUS} AS status, count(*) AS orders
FROM ({_FIRSTS}) GROUP BY 1, 2
"""


# --- status table merged batch by batch ----------------------------------------

REPLAY_BATCHES = 4
ORDERS_PER_PART = 10_000_000


def merge_order_batch(table, events: DataFrame, batch_id: int) -> bool:
    """Upsert one batch of order events into the status table.

    The table keeps the earliest create and pay per order, so the result does
    not depend on how the events were split, and a batch merged again under
    the same id is skipped.
    """
    return table.merge(first_times(events), batch_id)


def order_status_table(spark: SparkSession, path: str):
    """The order status table stored under ``path``, in ranges of order ids.

    Ids rise over time, so a batch mostly touches the newest ranges.
    """
    from tidemark.streaming.keyed_table import KeyedTable
    return KeyedTable(spark, path, ["order_id"], {"c": "min", "p": "min"},
                      part=F.floor(F.col("order_id") / ORDERS_PER_PART))


def arrival_batches(df: DataFrame, batches: int) -> list[DataFrame]:
    """Cut a stored table into ``batches`` consecutive slices of its rows."""
    pos = F.col("_metadata.row_index")
    n = df.count()
    step = max(1, -(-n // batches))
    return [df.where((pos >= i * step) & (pos < (i + 1) * step)) for i in range(batches)]


def order_status_merge(spark: SparkSession, base: str) -> DataFrame:
    """Replay the order log in arrival batches into the upserted status table."""
    from tidemark.session import new_job_dir
    table = order_status_table(spark, new_job_dir(spark, "order_status_merge"))
    for i, part in enumerate(arrival_batches(load(spark, base, "order_events"),
                                             REPLAY_BATCHES)):
        merge_order_batch(table, part, i)
    return status_table(table.read())
