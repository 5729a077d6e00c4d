"""The bucketed scan used for hot keys must give the same rows as the plain window used
for other keys: every key is forced down each path in turn."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.operators.changelog import retract_changelog
from tidemark.operators.prefix import TIES, Running, running_aggregates
from tidemark.plans.highs import record_highs
from tidemark.sources.tables import read_orders

ALL_HOT, NONE_HOT = 0, 10**12


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def both(make):
    return make(ALL_HOT).toPandas(), make(NONE_HOT).toPandas()


def test_record_highs_paths_agree(spark, odd):
    w = read_orders(spark, odd, "web")
    hot, cold = both(lambda h: record_highs(w, "user_id", hot_rows=h))
    assert len(cold) > 0
    assert_same(hot, cold)


def test_changelog_paths_agree(spark, odd):
    w = read_orders(spark, odd, "web")
    hot, cold = both(lambda h: retract_changelog(w, ["user_id", "product"], "amount", ["arrival_time", "order_id"], hot_rows=h))
    assert_same(hot, cold)


@pytest.mark.parametrize("frame", ["before", "through", "ties"])
def test_narrow_buckets_agree_with_plain_window(spark, odd, frame):
    from tidemark.operators.prefix import Running, running_aggregates

    w = read_orders(spark, odd, "web")
    order = ["event_time"] if frame == "ties" else ["arrival_time", "order_id"]
    aggs = [Running("m", "max", F.col("amount")), Running("s", "sum", F.col("amount").cast("long"))]

    def make(hot, rows):
        out = running_aggregates(w, ["user_id"], order, 3_600_000_000, aggs, frame, hot_rows=hot, bucket_rows=rows)
        return out.select("order_id", "m", "s").distinct() if frame != "through" else out.select("order_id", "m")

    # one row per bucket on average: the bucketed path with as many buckets as it can get
    assert_same(make(ALL_HOT, 1).toPandas(), make(NONE_HOT, 1).toPandas())


@pytest.mark.parametrize("frame", ["before", "ties"])
def test_keyless_scan_with_split_buckets(spark, odd, frame):
    """No key at all, buckets sized to hold two rows and split again where they hold more:
    the same as one window over everything (a constant key, never treated as hot)."""
    from tidemark.operators.prefix import Running, running_aggregates

    w = read_orders(spark, odd, "web").withColumn("_all", F.lit(1))
    order = ["event_time"] if frame == "ties" else ["arrival_time", "order_id"]
    aggs = [Running("m", "max", F.col("event_time")), Running("s", "sum", F.col("amount").cast("long"))]
    split = running_aggregates(w, [], order, 3_600_000_000, aggs, frame, bucket_rows=2)
    whole = running_aggregates(w, ["_all"], order, 3_600_000_000, aggs, frame, hot_rows=NONE_HOT)
    assert_same(split.select("order_id", "m", "s").distinct().toPandas(), whole.select("order_id", "m", "s").distinct().toPandas())


def test_a_crowded_instant_is_reduced_before_the_scan(spark):
    rows = spark.range(20_000).selectExpr("id % 2 k", "timestamp_seconds(if(id < 19000, 500, id % 1000)) t", "id v")
    make = lambda hot: running_aggregates(rows, ["k"], ["t"], 10**8, [Running("top", "max", F.col("v")), Running("n", "sum", F.lit(1))], TIES, hot, None)
    hot = make(ALL_HOT)
    assert_same(hot.toPandas(), make(NONE_HOT).toPandas())
    # no window of the plan sorts the rows themselves, only one row per key and instant
    per_instant = rows.select("k", "t").distinct().count()
    hot.write.format("noop").mode("overwrite").save()
    plan = hot._jdf.queryExecution().optimizedPlan().toString()
    assert per_instant < 1100 and all("Aggregate" in part for part in plan.split("Window")[1:])
