"""Text log files in, result branches out."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans import ads, payments, shop
from tidemark.sources.sinks import write_branches
from tidemark.sources.text_logs import parse_log, read_lines
from tests.conftest import assert_same, duck, odd_dir


def test_text_log_files_parse_into_typed_rows(spark, tmp_path):
    # made-up behaviour log lines, one of them malformed
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part-0.csv").write_text(
        "700001,31,5,pv,1772409600\n"
        "700002,32,6,pv,1772409605\n"
        "700003,33,pv\n"
        " 700004,34,7, cart ,1772409610\r\n")
    good, bad = parse_log(read_lines(spark, str(tmp_path / "log")), "behavior")
    rows = sorted((r.user_id, r.behavior) for r in good.collect())
    assert rows == [(700001, "pv"), (700002, "pv"), (700004, "cart")]
    assert [r.line for r in bad.collect()] == ["700003,33,pv"]


def test_branches_are_written_per_status(spark, tmp_path):
    out = payments.reconcile_payments(spark, odd_dir())
    write_branches(out, str(tmp_path / "recon"))
    back = spark.read.parquet(str(tmp_path / "recon"))
    assert back.count() == out.count()
    matched = spark.read.parquet(str(tmp_path / "recon" / "status=matched"))
    assert matched.count() == out.where(F.col("status") == "matched").count()


def test_click_counts_and_warnings_come_from_one_pass(spark, tmp_path):
    clicks = spark.read.parquet(f"{odd_dir()}/ad_clicks.parquet")
    ads.write_click_tables(clicks, str(tmp_path / "clicks"))
    con = duck(odd_dir())
    assert_same(spark.read.parquet(str(tmp_path / "clicks" / "warnings")), con.execute(ads.AD_CLICK_FRAUD_WARNINGS_SQL).df())
    assert_same(spark.read.parquet(str(tmp_path / "clicks" / "counts")), con.execute(ads.AD_CLICKS_BY_PROVINCE_SQL).df())


def test_truncated_mean_option(spark):
    df = spark.createDataFrame([(1, 7, 1, "pv", 3600), (2, 7, 1, "pv", 3601)],
                               "user_id long, item_id long, category_id int, "
                               "behavior string, epoch_s long")
    true_mean = {r.window_end: r.avg_epoch_s for r in shop.item_window_avg_of(df).collect()}
    cut = {r.window_end: r.avg_epoch_s for r in shop.item_window_avg_of(df, True).collect()}
    assert set(true_mean.values()) == {3600.5} and set(cut.values()) == {3600.0}
