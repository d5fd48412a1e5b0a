"""Ad click analyses behind a daily click-fraud cap.

Input is ``ad_clicks`` (``user_id, ad_id, province, city, epoch_s``).  Each
(user, ad) pair may count at most 50 clicks per UTC day; later clicks are
dropped and the first click over the cap raises one warning.  Clicks of a
pair are ordered by time, then province and city (raw text, nulls first).
Other ads of the same user are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import trim_ws
from tidemark.functions.timecols import DAY_S, HOUR_S, epoch_ts, window_end_ts
from tidemark.functions.timecols import day_of as day_of_s
from tidemark.operators.caps import (
    apply_cap, cap_once, first_over_cap, over_cap_groups, with_period)
from tidemark.operators.windows import sliding_sums
from tidemark.plans.common import load
from tidemark.plans.sql_common import day as day_sql
from tidemark.plans.sql_common import hour_end as hour_sql
from tidemark.plans.sql_common import trim as trim_sql
from tidemark.plans.sql_common import ts as ts_sql
from tidemark.session import new_job_dir

DAILY_CAP = 50
WINDOW_S = 3600
SLIDE_S = 5
# Warning text attached to every over-cap (user, ad, day).
FRAUD_MESSAGE = "点击超过50次"

PAIR = ["user_id", "ad_id"]


def click_order() -> list[F.Column]:
    """Order of a pair's clicks: time, then province and city, nulls first."""
    return [F.col("epoch_s").asc(), F.col("province").asc_nulls_first(),
            F.col("city").asc_nulls_first()]


def _with_day(clicks: DataFrame, period_s: int | None = DAY_S) -> DataFrame:
    return with_period(clicks, "epoch_s", period_s)


def kept_clicks(clicks: DataFrame, cap: int = DAILY_CAP,
                period_s: int | None = DAY_S) -> DataFrame:
    """Clicks that pass the per-pair cap of each period (``_period`` added)."""
    return apply_cap(_with_day(clicks, period_s), [*PAIR, "_period"], click_order(), cap)


def _as_warnings(first: DataFrame) -> DataFrame:
    return first.select(*PAIR, "_period", epoch_ts("epoch_s").alias("warn_ts"),
                        F.lit(FRAUD_MESSAGE).alias("message"))


def fraud_warnings(clicks: DataFrame, cap: int = DAILY_CAP,
                   period_s: int | None = DAY_S) -> DataFrame:
    """The first click over the cap per pair and period."""
    return _as_warnings(first_over_cap(_with_day(clicks, period_s), [*PAIR, "_period"], click_order(), cap))


def _day(col: str = "_period") -> F.Column:
    return F.date_from_unix_date((F.col(col) / F.lit(DAY_S)).cast("int"))


def write_click_tables(clicks: DataFrame, path: str, cap: int = DAILY_CAP) -> None:
    """Write capped clicks per province and window to ``path/counts``, and the
    fraud warnings to ``path/warnings``; the cap is applied once for both."""
    kept, first = cap_once(_with_day(clicks), [*PAIR, "_period"], click_order(), cap, f"{path}/over_cap")
    warnings = _as_warnings(first).select(*PAIR, _day().alias("day"), "warn_ts", "message")
    warnings.write.parquet(f"{path}/warnings")
    counts = sliding_sums(kept.select(trim_ws("province").alias("province"), "epoch_s"), "epoch_s",
                          WINDOW_S, SLIDE_S, ["province"], {"clicks": F.lit(1).cast("bigint")})
    counts = counts.select(epoch_ts("window_end_n").alias("window_end"), "province", "clicks")
    counts.write.parquet(f"{path}/counts")


def ad_clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Kept clicks per province in 1-hour windows sliding every 5 seconds; the
    same job writes the fraud warnings to a table of their own."""
    path = new_job_dir(spark, "ad_clicks_by_province")
    write_click_tables(load(spark, base, "ad_clicks"), path)
    return spark.read.parquet(f"{path}/counts")


def ad_click_fraud_warnings(spark: SparkSession, base: str) -> DataFrame:
    """One warning per user, ad and UTC day with more than 50 clicks."""
    warnings = fraud_warnings(load(spark, base, "ad_clicks"))
    return warnings.select(*PAIR, _day().alias("day"), "warn_ts", "message")


def ad_click_fraud_warnings_single_quota(spark: SparkSession, base: str) -> DataFrame:
    """Warnings when one quota of 50 clicks covers the whole input."""
    warnings = fraud_warnings(load(spark, base, "ad_clicks"), period_s=None)
    return warnings.select(*PAIR, "warn_ts", "message")


def blocked_clicks_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per over-cap user, ad and day: clicks seen, kept and dropped."""
    over = over_cap_groups(_with_day(load(spark, base, "ad_clicks")),
                           [*PAIR, "_period"], DAILY_CAP)
    return over.select(*PAIR, _day().alias("day"), "clicks",
                       F.lit(DAILY_CAP).cast("bigint").alias("kept"),
                       (F.col("clicks") - F.lit(DAILY_CAP)).alias("dropped"))


def ad_clicks_hourly_by_ad(spark: SparkSession, base: str) -> DataFrame:
    """Kept clicks and distinct clicking users per ad and UTC hour."""
    kept = kept_clicks(load(spark, base, "ad_clicks"))
    return kept.groupBy(window_end_ts("epoch_s", HOUR_S).alias("window_end"),
                        "ad_id").agg(F.count(F.lit(1)).alias("clicks"),
                                     F.count_distinct("user_id").alias("users"))


def ad_clicks_by_city_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Kept clicks per province, city and UTC hour."""
    kept = kept_clicks(load(spark, base, "ad_clicks"))
    return kept.groupBy(window_end_ts("epoch_s", HOUR_S).alias("window_end"),
                        trim_ws("province").alias("province"),
                        trim_ws("city").alias("city")).agg(
        F.count(F.lit(1)).alias("clicks"))


# --- reference SQL ------------------------------------------------------------

_RANKED_CLICKS = """
  SELECT *, floor(epoch_s / 86400.0) AS d,
         row_number() OVER (PARTITION BY user_id, ad_id, floor(epoch_s / 86400.0)
                            ORDER BY epoch_s, province NULLS FIRST, city NULLS FIRST) AS seq
  FROM ad_clicks
"""
_KEPT = f"SELECT * FROM ({_RANKED_CLICKS}) WHERE seq <= 50"

AD_CLICKS_BY_PROVINCE_SQL = f"""
WITH kept AS ({_KEPT}),
wins AS (
  SELECT {trim_sql('province')} AS province, (floor(epoch_s / 5.0) + j) * 5 AS end_s
  FROM kept CROSS JOIN range(1, 721) t(j)
)
SELECT {ts_sql('end_s')} AS window_end, province, count(*) AS clicks
FROM wins GROUP BY end_s, province
"""

AD_CLICK_FRAUD_WARNINGS_SQL = f"""
SELECT user_id, ad_id, CAST({ts_sql('d * 86400')} AS DATE) AS day,
       {ts_sql('epoch_s')} AS warn_ts, '点击超过50次' AS message
FROM ({_RANKED_CLICKS}) WHERE seq = 51
"""

AD_CLICK_FRAUD_WARNINGS_SINGLE_QUOTA_SQL = f"""
SELECT user_id, ad_id, {ts_sql('epoch_s')} AS warn_ts, '点击超过50次' AS message
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id
                               ORDER BY epoch_s, province NULLS FIRST, city NULLS FIRST) AS seq
  FROM ad_clicks
) WHERE seq = 51
"""

BLOCKED_CLICKS_DAILY_SQL = f"""
SELECT user_id, ad_id, {day_sql()} AS day, count(*) AS clicks,
       CAST(50 AS BIGINT) AS kept, count(*) - 50 AS dropped
FROM ad_clicks GROUP BY user_id, ad_id, 3 HAVING count(*) > 50
"""

AD_CLICKS_HOURLY_BY_AD_SQL = f"""
SELECT {hour_sql()} AS window_end, ad_id, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM ({_KEPT}) GROUP BY 1, 2
"""

AD_CLICKS_BY_CITY_HOURLY_SQL = f"""
SELECT {hour_sql()} AS window_end, {trim_sql('province')} AS province,
       {trim_sql('city')} AS city, count(*) AS clicks
FROM ({_KEPT}) GROUP BY 1, 2, 3
"""


# --- blacklist table merged batch by batch --------------------------------------

def blacklist_table(spark: SparkSession, path: str):
    """Clicks per user, ad and UTC day, merged batch by batch under ``path``."""
    from tidemark.streaming.keyed_table import KeyedTable
    return KeyedTable(spark, path, [*PAIR, "day"], {"clicks": "sum"}, part=F.unix_date("day"))


def merge_click_batch(table, clicks: DataFrame, batch_id: int) -> bool:
    """Add one batch of clicks to the per-(user, ad, day) counts.

    A batch id already merged is skipped, so a replayed batch counts once.
    """
    counts = clicks.groupBy(*PAIR, day_of_s("epoch_s").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"))
    return table.merge(counts, batch_id)


def blacklist(table) -> DataFrame:
    """The over-cap keys of a merged click table."""
    current = table.read()
    return current.where(F.col("clicks") > DAILY_CAP).select(*PAIR, "day", "clicks")


def fraud_blacklist_merge(spark: SparkSession, base: str) -> DataFrame:
    """Replay the click log in arrival batches into the blacklist table."""
    from tidemark.plans.orders import REPLAY_BATCHES, arrival_batches
    table = blacklist_table(spark, new_job_dir(spark, "fraud_blacklist_merge"))
    for i, part in enumerate(arrival_batches(load(spark, base, "ad_clicks"), REPLAY_BATCHES)):
        merge_click_batch(table, part, i)
    return blacklist(table)

FRAUD_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, {day_sql()} AS day, count(*) AS clicks
FROM ad_clicks GROUP BY user_id, ad_id, 3 HAVING count(*) > 50
"""
