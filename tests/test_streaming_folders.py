"""Streams over tables that are stored as a folder of part files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tidemark.streaming import jobs, revisions, stateful
from tests.conftest import TABLES, assert_same, data_dir

PARTS = 12  # the tenth part comes after the second, though not by its name

STREAMS = [
    stateful.ad_click_fraud_warnings_stream,
    stateful.ad_clicks_by_province_stream,
    jobs.hot_items_stream,
    revisions.hot_items_stream_revisions,
    jobs.hot_urls_stream,
    stateful.login_fail_alerts_stream,
    jobs.marketing_by_channel_stream,
    jobs.marketing_total_stream,
    stateful.order_pay_status_stream,
    stateful.order_pay_timeouts_stream,
    jobs.page_views_stream,
    stateful.reconcile_payments_one_to_one_stream,
    stateful.reconcile_payments_stream,
    jobs.unique_visitors_approx_stream,
    jobs.unique_visitors_running_stream,
    jobs.unique_visitors_bitmap_stream,
    jobs.unique_visitors_stream,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> str:
    """The tables in folders of part files that were all written at the same time."""
    base = tmp_path_factory.mktemp("folders")
    for name in TABLES:
        table = pq.read_table(f"{data_dir('0.001')}/{name}.parquet")
        (base / f"{name}.parquet").mkdir()
        size = table.num_rows // PARTS + 1
        for part in range(PARTS):
            path = base / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(table.slice(part * size, size), path)
            os.utime(path, (1_700_000_000, 1_700_000_000))
    return str(base)


@pytest.mark.parametrize("stream", STREAMS, ids=[s.__name__ for s in STREAMS])
def test_parts_in_a_folder_are_read_like_one_file(spark, folders, stream):
    assert_same(stream(spark, folders), stream(spark, data_dir("0.001")).toPandas())
