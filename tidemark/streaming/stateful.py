"""Streaming analyses that follow users, orders and payments over time.

Every batch runs the same operators as the batch analyses, on its own rows and
on what is still open from earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import trim_ws
from tidemark.functions.timecols import DAY_S, floor_to
from tidemark.operators.sequences import next_match_within, runs_of_hits
from tidemark.plans.ads import DAILY_CAP, FRAUD_MESSAGE
from tidemark.plans.logins import ALERT_MESSAGE
from tidemark.plans.orders import PAY_WITHIN_S, first_times, lifecycle_events, order_status_table, status_table
from tidemark.plans.payments import (
    OUTPUT, TOLERANCE_S, order_side, receipt_side, reconcile_one_to_one, reconcile_pairs_of)
from tidemark.streaming.arrival import arrival_stream
from tidemark.streaming.job import FIRST, LAST, Batch, Progress, StreamJob
from tidemark.streaming.keyed_table import KeyedTable
from tidemark.streaming.windowed import Windows


def _ts(col: str) -> Column:
    return F.timestamp_seconds(F.col(col))


# --- logins ---------------------------------------------------------------------------

def login_fail_alerts_stream(spark: SparkSession, base: str, job_dir: str | None = None,
                             files_per_batch: int | None = None, delay_s: int = 3) -> DataFrame:
    """Repeated-failure alerts on the login log streamed with a 3 s delay.

    A row is dropped when its time is at least ``delay_s`` behind the largest
    earlier time.  No later row can come before times that are passed by the
    delay, so runs of failures that end there are final.
    """
    n, within = 3, 2

    def alerts(known: Progress, after: int, until: int) -> DataFrame:
        """Alerts whose last failure lies after one time and not after another."""
        rows = known.rows("logins", after - within + 1, until)
        if rows is None:
            rows = known.rows("logins").limit(0)
        order = [F.col("_t"), F.col("is_fail").desc(), F.col("ip").asc_nulls_first()]
        found = runs_of_hits(rows, ["user_id"], "_t", F.col("is_fail"), order, n, within)
        return found.where(F.col("_t") > F.lit(after)).select(
            "user_id", _ts("_first_time").alias("first_fail_ts"), _ts("_t").alias("last_fail_ts"),
            F.lit(ALERT_MESSAGE).alias("message"))

    def step(batch: Batch) -> None:
        rows = batch.arrived(batch.input, "epoch_s")
        rows = rows.where(F.col("_m").isNull() | (F.col("epoch_s") > F.col("_m") - delay_s))
        is_fail = F.coalesce(trim_ws("event_type") == "fail", F.lit(False))
        batch.log("logins", rows.select("user_id", "ip", is_fail.alias("is_fail"), F.col("epoch_s").alias("_t")))
        settled = batch.reached() - delay_s
        batch.emit("out", alerts(batch, batch.before.reached() - delay_s, settled))
        batch.forget("logins", settled - within + 1)

    job = StreamJob(spark, "login_fail_alerts_stream", job_dir)
    now = job.run(arrival_stream(spark, base, "login_events", files_per_batch), step)
    return job.emitted("out").drop("batch").unionByName(alerts(now, now.reached() - delay_s, LAST))


# --- orders -----------------------------------------------------------------------------

def order_pay_timeouts_stream(spark: SparkSession, base: str, job_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Paid-or-timed-out per create on the order log streamed in ascending
    event time; a row earlier than any earlier row is dropped.

    A payment is reported in the batch that brings it, and a timeout once
    event time passes the deadline.  Only creates that are neither stay open.
    """
    def result(creates: DataFrame) -> DataFrame:
        paid = F.col("_end_time").isNotNull()
        return creates.select(
            "order_id", F.when(paid, "paid").otherwise("timeout").alias("status"), _ts("_t").alias("create_ts"),
            _ts("_end_time").alias("pay_ts"), F.timestamp_seconds(F.col("_t") + PAY_WITHIN_S).alias("deadline"))

    def step(batch: Batch) -> None:
        rows = batch.arrived(batch.input, "epoch_s").where("_m is null or epoch_s >= _m")
        rows = lifecycle_events(rows).withColumnRenamed("epoch_s", "_t")
        batch.log("pays", rows.where("kind = 'pay'").select("order_id", "_t"))
        # Earlier payments can only meet creates of the same second now.
        before = batch.before.reached()
        pays = batch.rows("pays", before)
        pays = batch.rows("pays").limit(0) if pays is None else pays
        creates = rows.where("kind = 'create'").select("order_id", "_t")
        if batch.batch:
            waiting = spark.read.parquet(f"{job.dir}/open/batch={batch.batch - 1}")
            creates = creates.unionByName(waiting.select("order_id", "_t"))
        matched = next_match_within(creates, pays, ["order_id"], "_t", PAY_WITHIN_S)
        over = F.col("_end_time").isNotNull() | (F.col("_t") + PAY_WITHIN_S <= F.lit(batch.reached()))
        batch.emit("out", result(matched.where(over)))
        batch.emit("open", matched.where(~over))
        batch.forget("pays", batch.reached())

    job = StreamJob(spark, "order_pay_timeouts_stream", job_dir)
    now = job.run(arrival_stream(spark, base, "order_events", files_per_batch), step)
    waiting = spark.read.parquet(f"{job.dir}/open/batch={now.batch}")
    return job.emitted("out").drop("batch").unionByName(result(waiting))


def order_pay_status_stream(spark: SparkSession, base: str, job_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Order status as an upserted table: 'timeout' at the deadline, corrected
    when a payment arrives later; returns the table.

    The earliest create and payment of every order are kept by range of order
    ids, and a batch reads the ranges that it touches.  Orders without a
    payment wait in a table of their own until their deadline.  Every status
    that a batch sets is appended to the log of changes.
    """
    def step(batch: Batch) -> Callable[[], object]:
        batch.reach(batch.input, "epoch_s")
        new = first_times(batch.input)
        touched = orders.combined(new, orders.parts_of(new)).join(new.select("order_id"), "order_id", "left_semi")
        unpaid = touched.where("p is null").select("order_id", "c")
        if batch.batch:
            waiting = spark.read.parquet(f"{job.dir}/open/batch={batch.batch - 1}")
            unpaid = unpaid.unionByName(waiting.join(new, "order_id", "left_anti").select("order_id", "c"))
        over = F.col("c") + PAY_WITHIN_S <= F.lit(batch.reached())
        timeouts = unpaid.where(over).select("order_id", "c", F.lit(None).cast("bigint").alias("p"))
        batch.emit("changes", touched.where("p is not null").select("order_id", "c", "p").unionByName(timeouts))
        batch.emit("open", unpaid.where(~over))
        return lambda: orders.merge(new, batch.batch)

    job = StreamJob(spark, "order_pay_status_stream", job_dir)
    orders = order_status_table(spark, f"{job.dir}/orders")
    now = job.run(arrival_stream(spark, base, "order_events", files_per_batch), step)
    waiting = spark.read.parquet(f"{job.dir}/open/batch={now.batch}")
    return latest_status(job.emitted("changes"), waiting)


def latest_status(changes: DataFrame, waiting: DataFrame) -> DataFrame:
    """The status table: the newest change of each order, then those still waiting."""
    newest = changes.groupBy("order_id").agg(F.max_by(F.struct("c", "p"), "batch").alias("s"))
    known = newest.select("order_id", "s.c", "s.p").join(waiting, "order_id", "left_anti")
    return status_table(known.unionByName(waiting.select("order_id", "c", F.lit(None).cast("bigint").alias("p"))))


# --- ad clicks ------------------------------------------------------------------------------

def cap_clicks(clicks: DataFrame, counts: KeyedTable, cap: int = DAILY_CAP) -> tuple[DataFrame, DataFrame]:
    """Clicks within the first ``cap`` of their user, ad and UTC day in arrival
    order (``_kept``), with the one that raises a warning (``_warn``), and the
    counts of this batch.

    Earlier clicks are known from ``counts``, of which only the days in this
    batch are read.  Only groups that cross the cap now are ranked, under a
    group limit, so a burst ships at most ``cap + 1`` rows per task.
    """
    keys = ["user_id", "ad_id", "_day"]
    rows = clicks.withColumn("_day", floor_to("epoch_s", DAY_S))
    new = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"))
    known = counts.read(counts.parts_of(new))
    prior = (new.limit(0) if known is None else known).select(*keys, F.col("clicks").alias("_prior"))
    groups = new.join(prior, keys, "left").withColumn("_prior", F.coalesce("_prior", F.lit(0)))
    crosses = F.col("_prior") + F.col("clicks") > cap
    simple = rows.join(groups.where(~crosses).select(*keys), keys).select(
        "*", F.lit(True).alias("_kept"), F.lit(False).alias("_warn"))
    order = Window.partitionBy(*keys).orderBy("_src", "_pos")
    ranked = (rows.join(groups.where(crosses & (F.col("_prior") <= cap)).select(*keys, "_prior"), keys)
              .withColumn("_seq", F.row_number().over(order)).where(F.col("_seq") <= cap + 1)
              .withColumn("_seq", F.col("_seq") + F.col("_prior")))
    ranked = ranked.select("*", (F.col("_seq") <= cap).alias("_kept"), (F.col("_seq") == cap + 1).alias("_warn"))
    return simple.unionByName(ranked.drop("_seq", "_prior")).where("_kept or _warn"), new


def _click_stream(spark: SparkSession, base: str, name: str, job_dir: str | None,
                  files_per_batch: int | None, windows: Windows | None = None) -> tuple[StreamJob, Progress]:
    """One pass over the clicks that writes warnings and, if asked for, counts."""
    job = StreamJob(spark, name, job_dir)
    counts = KeyedTable(spark, f"{job.dir}/click_counts", ["user_id", "ad_id", "_day"], {"clicks": "sum"},
                        part=F.col("_day") / DAY_S)

    def step(batch: Batch) -> Callable[[], object]:
        clicks, new = cap_clicks(batch.arrived(batch.input, "epoch_s"), counts)
        batch.emit("warnings", clicks.where("_warn").select(
            "user_id", "ad_id", F.date_from_unix_date((F.col("_day") / DAY_S).cast("int")).alias("day"),
            _ts("epoch_s").alias("warn_ts"), F.lit(FRAUD_MESSAGE).alias("message")))
        if windows:
            windows.step(batch, clicks.where("_kept").withColumn("province", trim_ws("province")))
        return lambda: counts.merge(new, batch.batch)

    return job, job.run(arrival_stream(spark, base, "ad_clicks", files_per_batch), step)


def ad_clicks_by_province_stream(spark: SparkSession, base: str,
                                 job_dir: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Capped clicks per province in 1-hour windows sliding 5 s, streamed;
    the same pass writes the fraud warnings to a table beside it."""
    windows = Windows(["province"], 3600, 5, count="clicks",
                      finish=lambda w: w.select("window_end", "province", "clicks"))
    job, now = _click_stream(spark, base, "ad_clicks_by_province_stream", job_dir, files_per_batch, windows)
    return job.emitted("out").drop("batch").unionByName(windows.still_open(now))


def ad_click_fraud_warnings_stream(spark: SparkSession, base: str,
                                   job_dir: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """The first click over 50 per user, ad and UTC day in arrival order."""
    job, _ = _click_stream(spark, base, "ad_click_fraud_warnings_stream", job_dir, files_per_batch)
    return job.emitted("warnings").drop("batch")


# --- payments -------------------------------------------------------------------------------

ORDERS, RECEIPTS = "order_events", "receipts"
EVENT = ["tx_id", "order_id", "event_type", "pay_channel", "epoch_s", "_side"]


class Reconciliation:
    """Pairs and leftovers of two streams, kept right by a log of changes.

    ``pairing`` reconciles order events with receipts.  A batch runs it twice
    over the ids that it touches, without and with its own rows, and logs what
    differs: new results count 1 and withdrawn ones -1.  Results depend on
    rows at most ``tolerance_s`` apart, so only the times around the batch are
    read, as far as rows of the same id follow each other that closely.  Rows
    without a partner show once both streams have passed their wait.
    """

    def __init__(self, spark: SparkSession, pairing: Callable[[DataFrame, DataFrame, int], DataFrame],
                 tolerance_s: int, reach_back_s: int = 3600):
        self.spark, self.pairing = spark, pairing
        self.tolerance, self.reach_back = tolerance_s, reach_back_s

    def passed(self, known: Progress) -> int:
        """The time whose wait for partners is over on both sides."""
        return min(known.reached(ORDERS), known.reached(RECEIPTS)) - self.tolerance - 1

    def results(self, rows: DataFrame, passed: int) -> DataFrame:
        sides = [rows.where(F.col("_side") == side) for side in (ORDERS, RECEIPTS)]
        found = self.pairing(*sides, self.tolerance)
        time = F.unix_seconds(F.coalesce("order_ts", "receipt_ts"))
        return found.where((F.col("status") == "matched") | (time <= F.lit(passed)))

    def around(self, known: Progress, ids: DataFrame, first: int, last: int) -> DataFrame:
        """Rows of ``ids`` between two times, and those they follow or lead to."""
        def of_ids(low: int, high: int) -> DataFrame:
            rows = known.rows("events", low, high)
            rows = known.rows("events").limit(0) if rows is None else rows
            return rows.join(ids, F.col("tx_id").eqNullSafe(F.col("_id")), "left_semi")

        margin = self.reach_back
        while True:
            low, high = first - margin, last + margin
            edges = of_ids(low - self.tolerance, low + self.tolerance).union(
                of_ids(high - self.tolerance, high + self.tolerance))
            if edges.isEmpty():
                return of_ids(low, high)
            margin *= 4

    def step(self, batch: Batch) -> None:
        for side in (ORDERS, RECEIPTS):
            batch.reach(batch.input.where(F.col("_side") == side), "epoch_s", side)
        rows = batch.input.withColumn("tx_id", trim_ws("tx_id"))
        rows = rows.where((F.col("_side") == RECEIPTS) | (F.col("tx_id") != ""))
        touched = batch.log("events", rows.withColumn("_t", F.col("epoch_s"))).select("tx_id", "_t")
        before, now = self.passed(batch.before), self.passed(batch)
        ended = batch.rows("events", before + 1, now) if now > before else None
        if ended is not None:
            touched = touched.union(ended.select("tx_id", "_t"))
        low, high = touched.agg(F.min("_t"), F.max("_t")).first()
        rows = self.around(batch, touched.select(F.col("tx_id").alias("_id")).distinct(), low or 0, high or 0)
        after = self.results(rows, now).withColumn("change", F.lit(1))
        earlier = self.results(rows.where(F.col("batch") < batch.batch), before).withColumn("change", F.lit(-1))
        changes = after.unionByName(earlier).groupBy(*OUTPUT).agg(F.sum("change").alias("change"))
        batch.emit("changes", changes.where("change != 0"))

    def run(self, job: StreamJob, source: DataFrame) -> DataFrame:
        """All results so far: the changes added up, then rows that still wait."""
        now = job.run(source, self.step)
        passed = self.passed(now)
        net = job.emitted("changes").groupBy(*OUTPUT).agg(F.sum("change").cast("int").alias("n"))
        shown = net.where("n > 0").select(*OUTPUT, F.explode(F.sequence(F.lit(1), "n"))).drop("col")
        waiting = now.rows("events", passed + 1)
        if waiting is None:
            return shown
        ids = waiting.select(F.col("tx_id").alias("_id")).distinct()
        rows = self.around(now, ids, passed + 1, max(now.newest.values()))
        time = F.unix_seconds(F.coalesce("order_ts", "receipt_ts"))
        return shown.unionByName(self.results(rows, LAST).where((F.col("status") != "matched") & (time > passed)))


def _payment_stream(spark: SparkSession, base: str, name: str, job_dir: str | None, files_per_batch: int | None,
                    pairing: Callable[[DataFrame, DataFrame, int], DataFrame], tolerance_s: int) -> DataFrame:
    text, number = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    orders = arrival_stream(spark, base, ORDERS, files_per_batch).withColumns(
        {"pay_channel": text, "_side": F.lit(ORDERS)})
    receipts = arrival_stream(spark, base, RECEIPTS, files_per_batch).withColumns(
        {"order_id": number, "event_type": text, "_side": F.lit(RECEIPTS)})
    job = StreamJob(spark, name, job_dir)
    return Reconciliation(spark, pairing, tolerance_s).run(job, orders.select(*EVENT).union(receipts.select(*EVENT)))


def reconcile_payments_stream(spark: SparkSession, base: str, job_dir: str | None = None,
                              files_per_batch: int | None = None, tolerance_s: int = TOLERANCE_S) -> DataFrame:
    """Every pair of order event and receipt within 5 s on two streams, and the
    rows without a partner, which a late partner replaces."""
    return _payment_stream(spark, base, "reconcile_payments_stream", job_dir, files_per_batch,
                           reconcile_pairs_of, tolerance_s)


def reconcile_payments_one_to_one_stream(spark: SparkSession, base: str,
                                         job_dir: str | None = None,
                                         files_per_batch: int | None = None,
                                         tolerance_s: int = TOLERANCE_S) -> DataFrame:
    """One-to-one 5-second reconciliation on two streams; a late row replaces
    the results that it changes."""
    return _payment_stream(spark, base, "reconcile_payments_one_to_one_stream", job_dir, files_per_batch,
                           reconcile_one_to_one, tolerance_s)


# --- reference SQL ------------------------------------------------------------
# Over tables read with their stored row position ``file_row_number``.

def _arrival(table: str, t: str = "epoch_s") -> str:
    return (f"SELECT *, max({t}) OVER (ORDER BY file_row_number ROWS BETWEEN "
            f"UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM {table}")


def _login_stream_sql() -> str:
    from tidemark.plans.logins import LOGIN_FAIL_ALERTS_SQL
    kept = f"(SELECT * FROM ({_arrival('login_events')}) WHERE m IS NULL OR epoch_s > m - 3)"
    return LOGIN_FAIL_ALERTS_SQL.replace("FROM login_events", f"FROM {kept}")


def _timeouts_stream_sql() -> str:
    from tidemark.plans.orders import ORDER_PAY_TIMEOUTS_SQL
    kept = f"(SELECT * FROM ({_arrival('order_events')}) WHERE m IS NULL OR epoch_s >= m)"
    return ORDER_PAY_TIMEOUTS_SQL.replace("FROM order_events", f"FROM {kept}")


LOGIN_FAIL_ALERTS_STREAM_SQL = _login_stream_sql()

ORDER_PAY_TIMEOUTS_STREAM_SQL = _timeouts_stream_sql()

_CLICK_SEQ = f"""
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, floor(epoch_s / 86400.0)
                               ORDER BY file_row_number) AS seq
  FROM ({_arrival('ad_clicks')})
"""

AD_CLICK_FRAUD_WARNINGS_STREAM_SQL = f"""
SELECT user_id, ad_id, CAST(make_timestamp(CAST(floor(epoch_s / 86400.0) * 86400 AS BIGINT)
                                           * 1000000) AS DATE) AS day,
       make_timestamp(epoch_s * 1000000) AS warn_ts, '点击超过50次' AS message
FROM ({_CLICK_SEQ}) WHERE seq = 51
"""

AD_CLICKS_BY_PROVINCE_STREAM_SQL = f"""
WITH kept AS (SELECT * FROM ({_CLICK_SEQ}) WHERE seq <= 50),
w AS (
  SELECT trim(province, ' ' || chr(9) || chr(10) || chr(13)) AS province,
         (floor(epoch_s / 5.0) + j) * 5 AS end_s, m
  FROM kept CROSS JOIN range(1, 721) t(j)
)
SELECT make_timestamp(CAST(end_s AS BIGINT) * 1000000) AS window_end, province,
       count(*) AS clicks
FROM w WHERE m IS NULL OR m < end_s GROUP BY end_s, province
"""
