"""Shop behaviour analyses: item leaderboards, page views and visitors.

Input is the behaviour log (``user_id, item_id, category_id, behavior,
epoch_s``).  A page view is a row whose behaviour, trimmed, is exactly
``pv``; repeated rows count again.  Hours are tumbling UTC hours and
leaderboards use 1-hour windows sliding every 5 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import poly_hash
from tidemark.plans.sql_common import day as _day_sql
from tidemark.plans.sql_common import hour_end as _hour_sql
from tidemark.plans.sql_common import trim as _trim_sql
from tidemark.plans.sql_common import ts as _ts_sql
from tidemark.functions.text import trim_ws
from tidemark.functions.timecols import HOUR_S, day_of, epoch_ts, window_end_ts
from tidemark.operators.distinct import bitmap_distinct, running_distinct
from tidemark.operators.ranking import render_reports, top_n
from tidemark.operators.windows import sliding_sums
from tidemark.plans.common import load, page_view_rows

LEADERBOARD_SIZE_S = 3600
LEADERBOARD_SLIDE_S = 300
TOP_ITEMS = 3
# Report layout of the item leaderboard: header label, line labels, rule.
ITEM_REPORT_HEADER = "windowEnd时间："
ITEM_REPORT_RANK = "排行榜top"
ITEM_REPORT_ITEM = ": 热门商品ID="
ITEM_REPORT_VIEWS = " 浏览量计数="
ITEM_REPORT_RULE = "=" * 32
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


# --- leaderboards ---------------------------------------------------------

def sliding_key_counts(rows: DataFrame, keys: list[str], count_name: str,
                       size_s: int = LEADERBOARD_SIZE_S,
                       slide_s: int = LEADERBOARD_SLIDE_S) -> DataFrame:
    """Rows per key in each sliding window: ``window_end, *keys, count``."""
    counts = sliding_sums(rows, "epoch_s", size_s, slide_s, keys,
                          {count_name: F.lit(1).cast("bigint")})
    return counts.select(epoch_ts("window_end_n").alias("window_end"), *keys,
                         count_name)


def hot_items_of(behavior: DataFrame, n: int = TOP_ITEMS,
                 size_s: int = LEADERBOARD_SIZE_S,
                 slide_s: int = LEADERBOARD_SLIDE_S) -> DataFrame:
    """Top ``n`` viewed items per sliding window, views desc then item asc."""
    views = page_view_rows(behavior).where(F.col("item_id").isNotNull())
    counts = sliding_key_counts(views.select("item_id", "epoch_s"), ["item_id"],
                                "views", size_s, slide_s)
    ranked = top_n(counts, ["window_end"],
                   [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "views")


def hot_items(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 most viewed items in each 1-hour window sliding every 5 minutes."""
    return hot_items_of(load(spark, base, "shop_behavior"))


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    """The hot_items leaderboard of each window rendered as one text report."""
    ranked = hot_items_of(load(spark, base, "shop_behavior"))
    header = F.concat(F.lit(ITEM_REPORT_HEADER),
                      F.date_format("window_end", REPORT_TIME_FORMAT))
    line = F.concat(F.lit(ITEM_REPORT_RANK), F.col("rank").cast("string"),
                    F.lit(ITEM_REPORT_ITEM), F.col("item_id").cast("string"),
                    F.lit(ITEM_REPORT_VIEWS), F.col("views").cast("string"))
    return render_reports(ranked, "window_end", header, line, ITEM_REPORT_RULE)


def hot_categories(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 most viewed categories per 1-hour window sliding 5 minutes."""
    views = (page_view_rows(load(spark, base, "shop_behavior"))
             .where(F.col("category_id").isNotNull()))
    counts = sliding_key_counts(views.select("category_id", "epoch_s"),
                                ["category_id"], "views")
    ranked = top_n(counts, ["window_end"],
                   [F.col("views").desc(), F.col("category_id").asc()], TOP_ITEMS)
    return ranked.select("window_end", F.col("rank").cast("int"), "category_id", "views")


# Behaviour types ranked separately by hot_items_by_behavior.
BEHAVIOR_TYPES = ["pv", "cart", "fav", "buy"]


def hot_items_by_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 items per behaviour type (pv, cart, fav, buy) per sliding window."""
    rows = (load(spark, base, "shop_behavior")
            .select(trim_ws("behavior").alias("behavior"), "item_id", "epoch_s")
            .where(F.col("behavior").isin(*BEHAVIOR_TYPES)
                   & F.col("item_id").isNotNull()))
    counts = sliding_key_counts(rows, ["behavior", "item_id"], "events")
    ranked = top_n(counts, ["window_end", "behavior"],
                   [F.col("events").desc(), F.col("item_id").asc()], TOP_ITEMS)
    return ranked.select("window_end", "behavior", F.col("rank").cast("int"),
                         "item_id", "events")


def item_window_avg_of(behavior: DataFrame, truncate: bool = False) -> DataFrame:
    """Per item and sliding window: views and mean view time.

    ``truncate`` gives the integer quotient of the sum by the count instead
    of the true mean.
    """
    views = page_view_rows(behavior).where(F.col("item_id").isNotNull())
    sums = sliding_sums(views, "epoch_s", LEADERBOARD_SIZE_S, LEADERBOARD_SLIDE_S,
                        ["item_id"], {"views": F.lit(1).cast("bigint"),
                                      "_sum_s": F.col("epoch_s")})
    mean = (F.floor(F.col("_sum_s") / F.col("views")) if truncate
            else F.col("_sum_s") / F.col("views")).cast("double")
    return sums.select(epoch_ts("window_end_n").alias("window_end"), "item_id",
                       "views", mean.alias("avg_epoch_s"))


def item_window_avg_time(spark: SparkSession, base: str) -> DataFrame:
    """Per item and sliding window: view count and true mean view time."""
    return item_window_avg_of(load(spark, base, "shop_behavior"))


# --- hourly and daily counts ---------------------------------------------

def _hour_end() -> F.Column:
    return window_end_ts("epoch_s", HOUR_S).alias("window_end")


def page_views(spark: SparkSession, base: str) -> DataFrame:
    """Number of page views in each UTC hour."""
    views = page_view_rows(load(spark, base, "shop_behavior"))
    return views.groupBy(_hour_end()).agg(F.count(F.lit(1)).alias("views"))


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct users with a page view in each UTC hour."""
    views = page_view_rows(load(spark, base, "shop_behavior"))
    return views.groupBy(_hour_end()).agg(
        F.count_distinct("user_id").alias("visitors"))


def unique_visitors_bitmap(spark: SparkSession, base: str) -> DataFrame:
    """Hourly count of distinct 29-bit hash positions of viewing users."""
    views = page_view_rows(load(spark, base, "shop_behavior"))
    hashed = views.select(_hour_end(), poly_hash("user_id").alias("_h"))
    return (bitmap_distinct(hashed, ["window_end"], "_h")
            .withColumnRenamed("distinct", "visitors"))


def unique_visitors_running(spark: SparkSession, base: str) -> DataFrame:
    """For every page view, the distinct visitors of its hour up to its time."""
    views = page_view_rows(load(spark, base, "shop_behavior")).select(
        _hour_end(), "epoch_s", "user_id")
    out = running_distinct(views, ["window_end"], "epoch_s", "user_id", "visitors")
    return out.select("window_end", epoch_ts("epoch_s").alias("ts"), "user_id",
                      "visitors")


# Relative standard deviation asked of the HyperLogLog++ sketch.
APPROX_RSD = 0.01


def unique_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate hourly visitors from a HyperLogLog++ sketch per hour."""
    views = page_view_rows(load(spark, base, "shop_behavior"))
    return views.groupBy(_hour_end()).agg(
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double")
        .alias("visitors_estimate"))


def page_views_by_category_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Page views and distinct viewers per category (null a group) and hour."""
    views = page_view_rows(load(spark, base, "shop_behavior"))
    return views.groupBy(_hour_end(), "category_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors"))


def item_views_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Page views and distinct viewers per item and UTC hour."""
    views = (page_view_rows(load(spark, base, "shop_behavior"))
             .where(F.col("item_id").isNotNull()))
    return views.groupBy(_hour_end(), "item_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors"))


def page_views_daily(spark: SparkSession, base: str) -> DataFrame:
    """Page views and distinct viewing users per UTC day."""
    views = page_view_rows(load(spark, base, "shop_behavior"))
    return views.groupBy(day_of("epoch_s").alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors"))


def behavior_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct users per trimmed behaviour value and UTC hour."""
    rows = load(spark, base, "shop_behavior")
    return rows.groupBy(_hour_end(), trim_ws("behavior").alias("behavior")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def typed_behavior(behavior: DataFrame) -> DataFrame:
    """The behaviour log with trimmed behaviour, event timestamp and date."""
    return behavior.select(
        "user_id", "item_id", "category_id", trim_ws("behavior").alias("behavior"),
        epoch_ts("epoch_s").alias("ts"), day_of("epoch_s").alias("event_date"))


def shop_behavior_typed(spark: SparkSession, base: str) -> DataFrame:
    """Typed behaviour table with event timestamps and UTC dates."""
    return typed_behavior(load(spark, base, "shop_behavior"))


def write_typed_behavior(typed: DataFrame, path: str) -> None:
    """Write the typed behaviour table partitioned by ``event_date``.

    No repartition by date: a whole day in one task would be a straggler at
    scale; each task writes one file per date it holds instead.
    """
    typed.write.mode("overwrite").partitionBy("event_date").parquet(path)


# --- reference SQL ------------------------------------------------------------

_PV = f"{_trim_sql('behavior')} = 'pv'"


def _top_by_window_sql(key: str, where: str, n: int, count: str = "views",
                       extra_key: str = "") -> str:
    part = f", {extra_key}" if extra_key else ""
    return f"""
WITH rows AS (
  SELECT {extra_key + ', ' if extra_key else ''}{key}, epoch_s FROM shop_behavior WHERE {where}
), wins AS (
  SELECT {extra_key + ', ' if extra_key else ''}{key},
         (floor(epoch_s / 300.0) + j) * 300 AS end_s
  FROM rows CROSS JOIN range(1, 13) t(j)
), counts AS (
  SELECT end_s{part}, {key}, count(*) AS {count} FROM wins GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s{part}
                               ORDER BY {count} DESC, {key} ASC) AS rnk
  FROM counts
)
SELECT {_ts_sql('end_s')} AS window_end{part}, CAST(rnk AS INTEGER) AS rank,
       {key}, {count}
FROM ranked WHERE rnk <= {n}
"""


HOT_ITEMS_SQL = _top_by_window_sql("item_id", f"{_PV} AND item_id IS NOT NULL", 3)

HOT_CATEGORIES_SQL = _top_by_window_sql("category_id",
                                        f"{_PV} AND category_id IS NOT NULL", 3)

_HOT_BY_BEHAVIOR_BODY = _top_by_window_sql(
    "item_id", "b IN ('pv', 'cart', 'fav', 'buy') AND item_id IS NOT NULL", 3,
    count="events", extra_key="b")
HOT_ITEMS_BY_BEHAVIOR_SQL = f"""
SELECT window_end, b AS behavior, rank, item_id, events FROM (
{_HOT_BY_BEHAVIOR_BODY.replace('FROM shop_behavior',
    f"FROM (SELECT {_trim_sql('behavior')} AS b, item_id, epoch_s FROM shop_behavior)")}
)
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH top AS ({HOT_ITEMS_SQL})
SELECT window_end,
       'windowEnd时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('排行榜top' || rank || ': 热门商品ID=' || item_id || ' 浏览量计数=' || views,
                  chr(10) ORDER BY rank) || chr(10) || repeat('=', 32) AS report
FROM top GROUP BY window_end
"""

ITEM_WINDOW_AVG_TIME_SQL = f"""
WITH wins AS (
  SELECT item_id, epoch_s, (floor(epoch_s / 300.0) + j) * 300 AS end_s
  FROM shop_behavior CROSS JOIN range(1, 13) t(j)
  WHERE {_PV} AND item_id IS NOT NULL
)
SELECT {_ts_sql('end_s')} AS window_end, item_id, count(*) AS views,
       avg(epoch_s) AS avg_epoch_s
FROM wins GROUP BY end_s, item_id
"""

PAGE_VIEWS_SQL = f"""
SELECT {_hour_sql()} AS window_end, count(*) AS views
FROM shop_behavior WHERE {_PV} GROUP BY 1
"""

UNIQUE_VISITORS_SQL = f"""
SELECT {_hour_sql()} AS window_end, count(DISTINCT user_id) AS visitors
FROM shop_behavior WHERE {_PV} GROUP BY 1
"""

# Decimal text of the user id folded with h = (h * 61 + code) mod 2^29.
UNIQUE_VISITORS_BITMAP_SQL = f"""
WITH v AS (
  SELECT DISTINCT {_hour_sql()} AS window_end, CAST(user_id AS VARCHAR) AS u
  FROM shop_behavior WHERE {_PV}
), h AS (
  SELECT window_end,
         list_reduce(list_prepend(CAST(0 AS BIGINT),
                                  list_transform(string_split(u, ''), lambda c: CAST(ascii(c) AS BIGINT))),
                     lambda acc, c: (acc * 61 + c) % 536870912) AS pos
  FROM v
)
SELECT window_end, count(DISTINCT pos) AS visitors FROM h GROUP BY 1
"""

UNIQUE_VISITORS_RUNNING_SQL = f"""
WITH v AS (
  SELECT {_hour_sql()} AS window_end, epoch_s, user_id FROM shop_behavior WHERE {_PV}
), firsts AS (
  SELECT window_end, user_id, min(epoch_s) AS f FROM v GROUP BY 1, 2
)
SELECT v.window_end, {_ts_sql('v.epoch_s')} AS ts, v.user_id,
       (SELECT count(*) FROM firsts WHERE firsts.window_end = v.window_end
                                      AND firsts.f <= v.epoch_s) AS visitors
FROM v
"""

PAGE_VIEWS_BY_CATEGORY_HOURLY_SQL = f"""
SELECT {_hour_sql()} AS window_end, category_id, count(*) AS views,
       count(DISTINCT user_id) AS visitors
FROM shop_behavior WHERE {_PV} GROUP BY 1, 2
"""

ITEM_VIEWS_HOURLY_SQL = f"""
SELECT {_hour_sql()} AS window_end, item_id, count(*) AS views,
       count(DISTINCT user_id) AS visitors
FROM shop_behavior WHERE {_PV} AND item_id IS NOT NULL GROUP BY 1, 2
"""

PAGE_VIEWS_DAILY_SQL = f"""
SELECT {_day_sql()} AS day, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM shop_behavior WHERE {_PV} GROUP BY 1
"""

BEHAVIOR_COUNTS_HOURLY_SQL = f"""
SELECT {_hour_sql()} AS window_end, {_trim_sql('behavior')} AS behavior,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM shop_behavior GROUP BY 1, 2
"""

SHOP_BEHAVIOR_TYPED_SQL = f"""
SELECT user_id, item_id, category_id, {_trim_sql('behavior')} AS behavior,
       {_ts_sql('epoch_s')} AS ts, {_day_sql()} AS event_date
FROM shop_behavior
"""


# --- conversion -----------------------------------------------------------------

def item_conversion_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per item and UTC day: views, carts, favourites, purchases, distinct
    buyers and the purchase-to-view ratio (null without views).

    Behaviour values are trimmed and compared exactly; rows without an item
    are left out.  One map-side combined aggregation keyed by item and day.
    """
    rows = load(spark, base, "shop_behavior").where(F.col("item_id").isNotNull())
    kind = trim_ws("behavior")

    def n(value: str) -> F.Column:
        return F.count(F.when(kind == F.lit(value), F.lit(1)))

    counts = rows.groupBy("item_id", day_of("epoch_s").alias("day")).agg(
        n("pv").alias("views"), n("cart").alias("carts"), n("fav").alias("favs"),
        n("buy").alias("buys"),
        F.count_distinct(F.when(kind == F.lit("buy"), F.col("user_id"))).alias("buyers"))
    counts = counts.where((F.col("views") + F.col("carts") + F.col("favs")
                           + F.col("buys")) > 0)
    ratio = F.when(F.col("views") > 0, F.col("buys") / F.col("views"))
    return counts.select("day", "item_id", "views", "carts", "favs", "buys", "buyers",
                         ratio.alias("buy_rate"))


ITEM_CONVERSION_DAILY_SQL = f"""
WITH r AS (SELECT item_id, user_id, {_day_sql()} AS day, {_trim_sql('behavior')} AS b
           FROM shop_behavior WHERE item_id IS NOT NULL),
c AS (
  SELECT day, item_id, count(*) FILTER (WHERE b = 'pv') AS views,
         count(*) FILTER (WHERE b = 'cart') AS carts,
         count(*) FILTER (WHERE b = 'fav') AS favs,
         count(*) FILTER (WHERE b = 'buy') AS buys,
         count(DISTINCT user_id) FILTER (WHERE b = 'buy') AS buyers
  FROM r GROUP BY day, item_id
)
SELECT *, CASE WHEN views > 0 THEN buys / views END AS buy_rate FROM c
WHERE views + carts + favs + buys > 0
"""
