"""Login analyses: repeated-failure alerts and hourly failure counts.

Input is ``login_events`` (``user_id, ip, event_type, epoch_s``).  A failure
is an event whose trimmed type is exactly ``fail``.  Events of a user are
ordered by time, failures first at equal times, then by address (nulls
first); nine-digit (decades too early) times are taken as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import trim_ws
from tidemark.functions.timecols import HOUR_S, epoch_ts, window_end_ts
from tidemark.operators.sequences import runs_of_hits
from tidemark.plans.common import load
from tidemark.plans.sql_common import hour_end as hour_sql
from tidemark.plans.sql_common import trim as trim_sql
from tidemark.plans.sql_common import ts as ts_sql
from tidemark.session import new_job_dir
from tidemark.sources.sinks import written

FAILURES_IN_A_ROW = 3
WITHIN_S = 2
# Text attached to every repeated-failure alert.
ALERT_MESSAGE = "：该用户在该时间段内出现恶意登录！"

def event_order() -> list[F.Column]:
    """Order of a user's events: time, failures first, then address."""
    return [F.col("epoch_s").asc(), F.col("_is_fail").desc(),
            F.col("ip").asc_nulls_first()]


def is_failure() -> F.Column:
    return trim_ws("event_type") == F.lit("fail")


def fail_alerts_of(logins: DataFrame, n: int = FAILURES_IN_A_ROW,
                   within_s: int = WITHIN_S) -> DataFrame:
    """One row per run of ``n`` consecutive failures spanning < ``within_s``."""
    events = logins.select("user_id", "ip", "epoch_s",
                           F.coalesce(is_failure(), F.lit(False)).alias("_is_fail"))
    runs = runs_of_hits(events, ["user_id"], "epoch_s", F.col("_is_fail"),
                        event_order(), n, within_s)
    return runs.select("user_id", epoch_ts("_first_time").alias("first_fail_ts"),
                       epoch_ts("epoch_s").alias("last_fail_ts"),
                       F.lit(ALERT_MESSAGE).alias("message"))


def login_fail_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert on three consecutive failed logins by one user within 2 s."""
    return fail_alerts_of(load(spark, base, "login_events"))


def login_failures_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Failed and successful logins per UTC hour, with failing users and IPs."""
    rows = load(spark, base, "login_events")
    kind = trim_ws("event_type")
    fail = kind == F.lit("fail")
    return rows.groupBy(window_end_ts("epoch_s", HOUR_S).alias("window_end")).agg(
        F.count(F.when(fail, F.lit(1))).alias("fails"),
        F.count(F.when(kind == F.lit("success"), F.lit(1))).alias("successes"),
        F.count_distinct(F.when(fail, F.col("user_id"))).alias("failing_users"),
        F.count_distinct(F.when(fail, trim_ws("ip"))).alias("failing_ips"))


def takeovers_of(logins: DataFrame) -> DataFrame:
    """Successful logins after a run of failures, since the success before.

    Only successes and the last failures of runs are put in order per user.
    """
    events = logins.select("user_id", "ip", "epoch_s", F.coalesce(is_failure(), F.lit(False)).alias("_is_fail"))
    runs = runs_of_hits(events, ["user_id"], "epoch_s", F.col("_is_fail"), event_order(), FAILURES_IN_A_ROW, WITHIN_S)
    successes = logins.where(trim_ws("event_type") == "success").select(
        "user_id", "ip", "epoch_s", F.lit(False).alias("_is_fail"))
    known = F.row_number().over(Window.partitionBy("user_id", trim_ws("ip")).orderBy(
        "epoch_s", F.col("ip").asc_nulls_first())) > 1
    rows = runs.unionByName(successes.withColumn("known", known & F.col("ip").isNotNull()), allowMissingColumns=True)
    before = Window.partitionBy("user_id").orderBy(*event_order()).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_turn", F.count_if(~F.col("_is_fail")).over(before))
    run, success = F.col("_is_fail"), ~F.col("_is_fail")
    turns = rows.groupBy("user_id", "_turn").agg(
        F.max(F.when(success, F.col("epoch_s"))).alias("login"), F.count_if(run).alias("bursts"),
        F.min(F.when(run, F.col("_first_time"))).alias("first"), F.max(F.when(run, F.col("epoch_s"))).alias("last"),
        F.max(F.when(success, trim_ws("ip"))).alias("ip"), F.max(F.when(success, F.col("known"))).alias("known_address"))
    return turns.where("login is not null and bursts > 0").select(
        "user_id", epoch_ts("login").alias("login_ts"), "bursts", epoch_ts("first").alias("first_fail_ts"),
        epoch_ts("last").alias("last_fail_ts"), "ip", "known_address")


def account_takeover_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Write and return alerts on successful logins that ended a burst of failures."""
    return written(takeovers_of(load(spark, base, "login_events")), new_job_dir(spark, "account_takeover_alerts"))


# --- reference SQL ------------------------------------------------------------

LOGIN_FAIL_ALERTS_SQL = f"""
WITH e AS (
  SELECT user_id, ip, epoch_s, coalesce({trim_sql('event_type')} = 'fail', false) AS f
  FROM login_events
), l AS (
  SELECT *,
    lag(f, 1) OVER w AS f1, lag(f, 2) OVER w AS f2, lag(epoch_s, 2) OVER w AS t2
  FROM e
  WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, f DESC, ip NULLS FIRST)
)
SELECT user_id, {ts_sql('t2')} AS first_fail_ts, {ts_sql('epoch_s')} AS last_fail_ts,
       '：该用户在该时间段内出现恶意登录！' AS message
FROM l WHERE f AND f1 AND f2 AND epoch_s - t2 < 2
"""

LOGIN_FAILURES_HOURLY_SQL = f"""
SELECT {hour_sql()} AS window_end,
  count(*) FILTER (WHERE {trim_sql('event_type')} = 'fail') AS fails,
  count(*) FILTER (WHERE {trim_sql('event_type')} = 'success') AS successes,
  count(DISTINCT user_id) FILTER (WHERE {trim_sql('event_type')} = 'fail') AS failing_users,
  count(DISTINCT {trim_sql('ip')}) FILTER (WHERE {trim_sql('event_type')} = 'fail') AS failing_ips
FROM login_events GROUP BY 1
"""

ACCOUNT_TAKEOVER_ALERTS_SQL = f"""
WITH e AS (
  SELECT user_id, ip, epoch_s, {trim_sql('event_type')} AS kind, coalesce(kind = 'fail', false) AS f FROM login_events
), l AS (
  SELECT *, row_number() OVER w AS place, count(*) FILTER (WHERE kind = 'success') OVER w
           - CASE WHEN kind = 'success' THEN 1 ELSE 0 END AS turn,
         f AND lag(f, 1) OVER w AND lag(f, 2) OVER w AND epoch_s - lag(epoch_s, 2) OVER w < 2 AS burst,
         lag(epoch_s, 2) OVER w AS first_s
  FROM e
  WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, f DESC, ip NULLS FIRST ROWS UNBOUNDED PRECEDING)
), bursts AS (
  SELECT user_id, turn, count(*) AS bursts, min(first_s) AS first_s, max(epoch_s) AS last_s
  FROM l WHERE burst GROUP BY user_id, turn
)
SELECT s.user_id, {ts_sql('s.epoch_s')} AS login_ts, bursts, {ts_sql('b.first_s')} AS first_fail_ts,
       {ts_sql('last_s')} AS last_fail_ts, {trim_sql('s.ip')} AS ip,
       EXISTS (SELECT 1 FROM l p WHERE p.user_id = s.user_id AND p.kind = 'success' AND p.place < s.place
               AND {trim_sql('p.ip')} = {trim_sql('s.ip')}) AS known_address
FROM l s JOIN bursts b ON s.user_id = b.user_id AND s.turn = b.turn AND s.kind = 'success'
"""
