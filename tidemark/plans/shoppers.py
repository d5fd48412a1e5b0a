"""Analyses of single shoppers: visits, retention, ad credit and profiles.

Inputs are ``shop_behavior`` and ``ad_clicks``, which share user ids.
Behaviours are compared trimmed and case-sensitively; repeated rows count
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import trim_ws
from tidemark.functions.timecols import DAY_S, day_of, epoch_ts, floor_to
from tidemark.operators.ranking import top_n
from tidemark.plans.common import load, page_view_rows
from tidemark.plans.sql_common import day as day_sql
from tidemark.plans.sql_common import trim as trim_sql
from tidemark.plans.sql_common import ts as ts_sql
from tidemark.session import new_job_dir
from tidemark.sources.sinks import written

SESSION_GAP_S = 1800
CREDIT_S = DAY_S


def _count_of(behavior: str) -> Column:
    return F.count_if(trim_ws("behavior") == behavior)


def sessions_of(behavior: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Visits: a user's rows with less than ``gap_s`` between each two neighbours.

    Rows of one user and one stretch of ``gap_s`` always belong together, so
    they are summed up first; only those sums are put in order per user.
    """
    rows = behavior.withColumn("_part", floor_to("epoch_s", gap_s))
    parts = rows.groupBy("user_id", "_part").agg(
        F.min("epoch_s").alias("_first"), F.max("epoch_s").alias("_last"), F.count("*").alias("events"),
        _count_of("pv").alias("views"), _count_of("cart").alias("carts"), _count_of("buy").alias("purchases"))
    w = Window.partitionBy("user_id").orderBy("_part")
    begins = F.coalesce(F.col("_first") - F.lag("_last").over(w) >= gap_s, F.lit(True))
    parts = parts.withColumn("_begin", F.when(begins, F.col("_first")))
    parts = parts.withColumn("_begin", F.last("_begin", ignorenulls=True).over(w))
    items = rows.where("item_id is not null").select("user_id", "_part", "item_id").distinct()
    items = items.join(parts.select("user_id", "_part", "_begin"), ["user_id", "_part"]).groupBy(
        "user_id", "_begin").agg(F.count_distinct("item_id").alias("items"))
    sums = [F.sum(c).alias(c) for c in ("events", "views", "carts", "purchases")]
    visits = parts.groupBy("user_id", "_begin").agg(F.max("_last").alias("_last"), *sums)
    return visits.join(items, ["user_id", "_begin"], "left").select(
        "user_id", epoch_ts("_begin").alias("session_start"), epoch_ts("_last").alias("session_end"),
        "events", "views", "carts", "purchases", F.coalesce("items", F.lit(0)).alias("items"))


def shop_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every shopper's visits, ended by 30 minutes without activity."""
    return sessions_of(load(spark, base, "shop_behavior"))


def visitor_retention_daily(spark: SparkSession, base: str) -> DataFrame:
    """How many users of each first day view pages again on each later day."""
    views = page_view_rows(load(spark, base, "shop_behavior"))
    days = views.select("user_id", day_of("epoch_s").alias("day")).distinct()
    # A user has one row per day here, so the window stays small.
    days = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(
        F.count("*").alias("users"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return counts.select("*", (F.col("users") / size).alias("share"))


def credited_purchases(clicks: DataFrame, behavior: DataFrame, within_s: int = CREDIT_S) -> DataFrame:
    """Purchases per user, ad and click time: each goes to the user's last click
    at most ``within_s`` before it (the smallest ad id within one second).

    A user's time is cut into stretches of ``within_s``.  The last click of a
    stretch is handed on to the next one, so each is searched on its own.
    """
    part = floor_to("_t", within_s)
    clicked = clicks.groupBy("user_id", F.col("epoch_s").alias("_t")).agg(F.min("ad_id").alias("ad_id"))
    clicked = clicked.select("user_id", "_t", part.alias("_part"), F.struct("_t", "ad_id").alias("click"))
    handed = clicked.groupBy("user_id", (F.col("_part") + within_s).alias("_part")).agg(
        F.max_by("click", "_t").alias("click")).withColumn("_t", F.col("_part"))
    bought = behavior.where(trim_ws("behavior") == "buy").groupBy("user_id", F.col("epoch_s").alias("_t")).agg(
        F.count("*").alias("purchases")).withColumn("_part", part)
    rows = (handed.withColumn("_order", F.lit(0)).unionByName(clicked.withColumn("_order", F.lit(1)))
            .unionByName(bought.withColumn("_order", F.lit(2)), allowMissingColumns=True))
    last = F.last("click", ignorenulls=True).over(
        Window.partitionBy("user_id", "_part").orderBy("_t", "_order"))
    rows = rows.withColumn("click", last).where((F.col("_order") == 2) & (F.col("_t") - F.col("click._t") <= within_s))
    return rows.select("user_id", "click.ad_id", F.col("click._t").alias("epoch_s"), "purchases")


def ad_purchase_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per ad and day, with the purchases that those clicks led to."""
    clicks = load(spark, base, "ad_clicks")
    credited = credited_purchases(clicks, load(spark, base, "shop_behavior"))
    key = ["ad_id", day_of("epoch_s").alias("day")]
    sales = credited.groupBy(*key).agg(F.sum("purchases").alias("purchases"), F.count_distinct("user_id").alias("buyers"))
    return clicks.groupBy(*key).agg(F.count("*").alias("clicks")).join(sales, ["ad_id", "day"], "left").fillna(
        0, ["purchases", "buyers"])


def profiles_of(behavior: DataFrame, clicks: DataFrame) -> DataFrame:
    """One row per user with activity, favourite category and home province."""
    nothing = F.lit(None).cast("string")
    rows = behavior.select("user_id", "epoch_s", trim_ws("behavior").alias("behavior"), "category_id",
                           nothing.alias("province"), F.lit(0).alias("click"))
    rows = rows.unionByName(clicks.select(
        "user_id", "epoch_s", nothing.alias("behavior"), F.lit(None).cast("int").alias("category_id"),
        trim_ws("province").alias("province"), F.lit(1).alias("click")))
    counts = [F.count_if(F.col("behavior") == b).alias(n) for b, n in (
        ("pv", "views"), ("cart", "carts"), ("fav", "favourites"), ("buy", "purchases"))]
    people = rows.groupBy("user_id").agg(
        epoch_ts(F.min("epoch_s")).alias("first_seen"), epoch_ts(F.max("epoch_s")).alias("last_seen"),
        F.count_distinct(day_of("epoch_s")).alias("active_days"), *counts, F.sum("click").alias("ad_clicks"))

    def favourite(column: str, out: str) -> DataFrame:
        """The user's most frequent value, ties to the smallest."""
        found = rows.where(F.col(column).isNotNull() & (F.col(column).cast("string") != "")).groupBy(
            "user_id", column).agg((-F.count("*")).alias("n"))
        return found.groupBy("user_id").agg(F.min(F.struct("n", column))[column].alias(out))

    return (people.join(favourite("category_id", "top_category"), "user_id", "left")
            .join(favourite("province", "province"), "user_id", "left")
            .select("user_id", "first_seen", "last_seen", "active_days", "views", "carts", "favourites", "purchases",
                    "top_category", "ad_clicks", "province"))


def shopper_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Write the table of shopper profiles and return it."""
    profiles = profiles_of(load(spark, base, "shop_behavior"), load(spark, base, "ad_clicks"))
    return written(profiles, new_job_dir(spark, "shopper_profiles"))


def bought_together_of(behavior: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` partners of each item with the most shared buyers.

    Each two items of a buyer are counted once, and only as counts do they
    leave the tasks that find them; both directions come from one count.
    """
    bought = behavior.where((trim_ws("behavior") == "buy") & F.col("item_id").isNotNull()).select(
        "user_id", "item_id").distinct()
    pairs = bought.join(bought.withColumnRenamed("item_id", "other_item_id"), "user_id").where("item_id < other_item_id")
    shared = pairs.groupBy("item_id", "other_item_id").agg(F.count("*").alias("buyers"))
    back = shared.select(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"), "buyers")
    ranked = top_n(shared.unionByName(back), ["item_id"], [F.col("buyers").desc(), F.col("other_item_id").asc()], n)
    return ranked.select("item_id", F.col("rank").cast("int"), "other_item_id", "buyers")


def items_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """For every purchased item, the ten that most of its buyers also bought."""
    return bought_together_of(load(spark, base, "shop_behavior"))


# --- reference SQL ------------------------------------------------------------

_KIND = trim_sql("behavior")

SHOP_SESSIONS_SQL = f"""
WITH gaps AS (
  SELECT *, {_KIND} AS kind, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS gap FROM shop_behavior
),
visits AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap >= 1800) OVER (
    PARTITION BY user_id ORDER BY epoch_s RANGE UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT user_id, {ts_sql('min(epoch_s)')} AS session_start, {ts_sql('max(epoch_s)')} AS session_end,
       count(*) AS events, count(*) FILTER (WHERE kind = 'pv') AS views, count(*) FILTER (WHERE kind = 'cart') AS carts,
       count(*) FILTER (WHERE kind = 'buy') AS purchases, count(DISTINCT item_id) AS items
FROM visits GROUP BY user_id, visit
"""

VISITOR_RETENTION_DAILY_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, {day_sql()} AS day FROM shop_behavior WHERE {_KIND} = 'pv'),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS users,
       count(*) / (SELECT count(*) FROM cohorts s WHERE s.cohort_day = c.cohort_day) AS share
FROM days JOIN cohorts c USING (user_id) GROUP BY cohort_day, day
"""

AD_PURCHASE_ATTRIBUTION_SQL = f"""
WITH clicks AS (SELECT user_id, epoch_s, min(ad_id) AS ad_id FROM ad_clicks GROUP BY ALL),
bought AS (SELECT user_id, epoch_s FROM shop_behavior WHERE {_KIND} = 'buy'),
credited AS (
  SELECT b.user_id, c.ad_id, {day_sql('c.epoch_s')} AS day
  FROM bought b ASOF JOIN clicks c ON b.user_id = c.user_id AND b.epoch_s >= c.epoch_s
  WHERE b.epoch_s - c.epoch_s <= 86400
),
sales AS (SELECT ad_id, day, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ALL)
SELECT ad_id, day, clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM (SELECT ad_id, {day_sql()} AS day, count(*) AS clicks FROM ad_clicks GROUP BY ALL) LEFT JOIN sales USING (ad_id, day)
"""

SHOPPER_PROFILES_SQL = f"""
WITH rows AS (
  SELECT user_id, epoch_s, {_KIND} AS kind, category_id, NULL AS province, 0 AS click FROM shop_behavior
  UNION ALL SELECT user_id, epoch_s, NULL, NULL, nullif({trim_sql('province')}, ''), 1 FROM ad_clicks
),
categories AS (
  SELECT user_id, category_id AS top_category FROM rows WHERE category_id IS NOT NULL GROUP BY user_id, category_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
),
provinces AS (
  SELECT user_id, province FROM rows WHERE province IS NOT NULL GROUP BY user_id, province
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, province) = 1
),
people AS (
  SELECT user_id, {ts_sql('min(epoch_s)')} AS first_seen, {ts_sql('max(epoch_s)')} AS last_seen,
         count(DISTINCT {day_sql()}) AS active_days, count(*) FILTER (WHERE kind = 'pv') AS views,
         count(*) FILTER (WHERE kind = 'cart') AS carts, count(*) FILTER (WHERE kind = 'fav') AS favourites,
         count(*) FILTER (WHERE kind = 'buy') AS purchases, CAST(sum(click) AS BIGINT) AS ad_clicks
  FROM rows GROUP BY user_id
)
SELECT user_id, first_seen, last_seen, active_days, views, carts, favourites, purchases, top_category, ad_clicks, province
FROM people LEFT JOIN categories USING (user_id) LEFT JOIN provinces USING (user_id)
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT user_id, item_id FROM shop_behavior WHERE {_KIND} = 'buy' AND item_id IS NOT NULL),
shared AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_item_id, buyers
FROM shared WINDOW w AS (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) QUALIFY row_number() OVER w <= 10
"""
