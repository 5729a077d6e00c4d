"""Physical plans: filters reach the Parquet scans, scans read only the columns a job
uses, the small dimension is broadcast, and interval joins key on a time bucket."""

import contextlib
import io
import os

import pytest

from tidemark.plans import joins, profiles, shopping, windows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_union_filter_is_pushed_into_both_scans(spark, small):
    p = plan(windows.union_filter_orders(spark, small))
    assert p.count("PushedFilters: [IsNotNull(amount), GreaterThan(amount,2)]") == 2


def test_window_sum_reads_two_columns(spark, small):
    p = plan(windows.tumble_sum_5s(spark, small))
    assert "ReadSchema: struct<amount:int,event_time:timestamp>" in p


def test_static_enrichment_broadcasts_the_dimension(spark, small):
    p = plan(profiles.enrich_age_static(spark, small))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p


def test_interval_join_keys_on_time_bucket(spark, small):
    p = plan(joins.interval_join_5s(spark, small))
    assert "_jb" in p and "_rjb" in p


def test_sessions_do_not_start_from_the_order_feed_in_every_scan(spark, data_root):
    assert not any("web_orders" in f for f in shopping.shopping_sessions(spark, f"{data_root}/sf0.001").inputFiles())
