"""Hourly counts over both feeds."""

import os

from tests.compare import assert_same, duck
from tidemark.plans import windows


def test_tasks_grow_in_number_with_the_feeds(spark, data_root, monkeypatch):
    odd = os.path.join(data_root, "odd")
    monkeypatch.setattr(windows, "TASK_LINES", 100)
    counted = windows.combined_feeds_hourly(spark, odd)
    lines = sum(spark.read.parquet(f"{odd}/{t}.parquet").count() for t in ("web_orders", "store_orders"))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert f", {min(lines // 100, 200)})" in plan and plan.count("Exchange") == 2
    assert_same(counted.toPandas(), duck(odd).execute(windows.COMBINED_FEEDS_HOURLY_SQL).df())
