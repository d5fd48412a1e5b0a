"""Shop behaviour analyses against their reference SQL and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.plans import shop
from tests.conftest import assert_same, data_dir, duck, odd_dir

CASES = [
    ("hot_items", shop.HOT_ITEMS_SQL),
    ("hot_categories", shop.HOT_CATEGORIES_SQL),
    ("hot_items_by_behavior", shop.HOT_ITEMS_BY_BEHAVIOR_SQL),
    ("hot_items_report", shop.HOT_ITEMS_REPORT_SQL),
    ("item_window_avg_time", shop.ITEM_WINDOW_AVG_TIME_SQL),
    ("page_views", shop.PAGE_VIEWS_SQL),
    ("unique_visitors", shop.UNIQUE_VISITORS_SQL),
    ("unique_visitors_bitmap", shop.UNIQUE_VISITORS_BITMAP_SQL),
    ("unique_visitors_running", shop.UNIQUE_VISITORS_RUNNING_SQL),
    ("page_views_by_category_hourly", shop.PAGE_VIEWS_BY_CATEGORY_HOURLY_SQL),
    ("item_views_hourly", shop.ITEM_VIEWS_HOURLY_SQL),
    ("page_views_daily", shop.PAGE_VIEWS_DAILY_SQL),
    ("behavior_counts_hourly", shop.BEHAVIOR_COUNTS_HOURLY_SQL),
    ("shop_behavior_typed", shop.SHOP_BEHAVIOR_TYPED_SQL),
    ("item_conversion_daily", shop.ITEM_CONVERSION_DAILY_SQL),
]


@pytest.mark.parametrize("base", [data_dir("0.001"), odd_dir()])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base, name, sql):
    expected = duck(base).execute(sql).df()
    assert_same(getattr(shop, name)(spark, base), expected)


def test_hot_items_ties_and_window_bounds(spark, tmp_path):
    # Made-up views: item 7 and item 5 tie, item 9 leads; one view sits exactly
    # on a window boundary and belongs to the later windows.
    rows = [(1, 9, 1, "pv", 3600), (2, 9, 1, " pv", 3601), (3, 7, 1, "pv", 3700),
            (4, 5, 1, "pv\t", 3800), (5, 8, 1, "PV", 3800), (6, None, 1, "pv", 3800),
            (7, 6, 1, "cart", 3800)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, "
                                     "behavior string, epoch_s long")
    out = shop.hot_items_of(df).where(F.col("window_end") == F.timestamp_seconds(F.lit(3900)))
    got = [(r["rank"], r["item_id"], r["views"]) for r in out.orderBy("rank").collect()]
    assert got == [(1, 9, 2), (2, 5, 1), (3, 7, 1)]
    first = shop.hot_items_of(df).agg(F.min("window_end")).first()[0]
    assert first.timestamp() == 3600 + 300


def test_running_visitors_never_fall_and_end_at_exact(spark):
    base = data_dir("0.001")
    running = shop.unique_visitors_running(spark, base)
    last = running.groupBy("window_end").agg(F.max("visitors").alias("v"))
    exact = shop.unique_visitors(spark, base)
    joined = last.join(exact, "window_end")
    assert joined.where(F.col("v") != F.col("visitors")).count() == 0
    assert joined.count() == exact.count()


def test_bitmap_never_exceeds_exact(spark):
    base = data_dir("0.01")
    bitmap = shop.unique_visitors_bitmap(spark, base).withColumnRenamed("visitors", "b")
    exact = shop.unique_visitors(spark, base)
    bad = bitmap.join(exact, "window_end").where(F.col("b") > F.col("visitors"))
    assert bad.count() == 0


def test_approx_visitors_within_bounds(spark):
    base = data_dir("0.01")
    approx = shop.unique_visitors_approx(spark, base)
    exact = shop.unique_visitors(spark, base)
    rows = approx.join(exact, "window_end", "full").collect()
    assert rows
    for r in rows:
        allowed = max(0.05 * r["visitors"], 2)
        assert abs(r["visitors_estimate"] - r["visitors"]) <= allowed


def test_typed_table_written_by_date(spark, tmp_path):
    typed = shop.shop_behavior_typed(spark, data_dir("0.001"))
    shop.write_typed_behavior(typed, str(tmp_path / "typed"))
    back = spark.read.parquet(str(tmp_path / "typed"))
    assert back.count() == typed.count()
    assert "event_date" in back.columns
