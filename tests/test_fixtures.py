"""Golden cases: the small inline inputs of the original example jobs and the results
they imply, run through the operators.  Times are offsets from T0."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import rows
from tidemark.operators.changelog import retract_changelog
from tidemark.plans.highs import record_highs
from tidemark.plans.joins import interval_join_tumble
from tidemark.plans.windows import cascaded_levels, distinct_products, tumble_sum, union_filter

T0 = dt.datetime(2019, 6, 8, 10, 0, 0)
ORDER = "user_id long, product string, amount int"
TIMED = "user_id long, product string, amount int, event_time timestamp"


def at(seconds=0, minutes=0):
    return T0 + dt.timedelta(seconds=seconds, minutes=minutes)


USERS = [(1, "andy", 10), (2, "bobby", 15), (3, "catty", 20)]
TICKS = [(1, "beer", 1, at(0))] + [(1, "diaper", 1, at(s)) for s in range(1, 6)] + [(3, "rubber", 1, at(6))]


def test_union_and_filter(spark):
    a = spark.createDataFrame([(1, "beer", 3), (1, "diaper", 4), (3, "rubber", 2)], ORDER).withColumn("feed", F.lit("a"))
    b = spark.createDataFrame([(2, "pen", 3), (2, "rubber", 3), (4, "beer", 1)], ORDER).withColumn("feed", F.lit("b"))
    a = a.withColumn("order_id", F.monotonically_increasing_id())
    b = b.withColumn("order_id", F.monotonically_increasing_id())
    got = union_filter(a.unionByName(b), 2).select("user_id", "product", "amount")
    assert rows(got) == [(1, "beer", 3), (1, "diaper", 4), (2, "pen", 3), (2, "rubber", 3)]


def test_changelog_with_retractions(spark):
    data = [(1, "beer", 3), (1, "beer", 3), (1, "apple", 3), (2, "apple", 4), (2, "beer", 2)]
    df = spark.createDataFrame(
        [(u, p, a, at(i), i) for i, (u, p, a) in enumerate(data)],
        "user_id long, product string, amount int, arrival_time timestamp, order_id long",
    )
    got = retract_changelog(df, ["user_id", "product"], "amount", ["arrival_time", "order_id"])
    assert rows(got) == rows(
        spark.createDataFrame(
            [
                (1, "beer", 1, True, 3),
                (1, "beer", 1, False, 3),
                (1, "beer", 2, True, 6),
                (1, "apple", 1, True, 3),
                (2, "apple", 1, True, 4),
                (2, "beer", 1, True, 2),
            ],
            "user_id long, product string, version long, is_add boolean, total long",
        )
    )


def test_changelog_zero_first_row_and_unchanged_totals(spark):
    data = [(0, 0), (5, 1), (0, 2), (0, 2), (None, 3), (2, 4)]
    df = spark.createDataFrame(
        [(7, "x", a, at(t), i) for i, (a, t) in enumerate(data)],
        "user_id long, product string, amount int, arrival_time timestamp, order_id long",
    )
    got = retract_changelog(df, ["user_id", "product"], "amount", ["arrival_time", "order_id"])
    assert rows(got.select("version", "is_add", "total")) == sorted(
        [(1, True, 0), (1, False, 0), (2, True, 5), (2, False, 5), (3, True, 7)], key=lambda t: tuple(str(x) for x in t)
    )


def test_tumbling_sum(spark):
    df = spark.createDataFrame(TICKS, TIMED)
    assert rows(tumble_sum(df, "5 seconds")) == [(at(0), 5), (at(5), 2)]


def test_record_highs_keep_ties_in_time(spark):
    data = [(1, "beer", 1), (1, "apple", 2), (2, "beer", 3), (2, "apple", 4), (3, "beer", 5), (3, "apple", 6)]
    df = spark.createDataFrame([(u, p, a, at(0)) for u, p, a in data], TIMED)
    got = record_highs(df, "user_id").select("user_id", "product", "amount")
    assert rows(got) == [(1, "apple", 2), (2, "apple", 4), (3, "apple", 6)]


def test_record_highs_across_times_and_nulls(spark):
    data = [(1, 5, 0), (1, None, 1), (1, 3, 2), (1, 5, 3), (1, 7, 3), (None, 2, 0), (None, 2, 9)]
    df = spark.createDataFrame([(u, "p", a, at(t)) for u, a, t in data], TIMED)
    got = record_highs(df, "user_id").select("user_id", "amount", "event_time")
    assert rows(got) == rows(
        spark.createDataFrame([(1, 5, at(0)), (1, 7, at(3)), (None, 2, at(0)), (None, 2, at(9))], "user_id long, amount int, event_time timestamp")
    )


def test_equi_join(spark):
    o = spark.createDataFrame([(1, "beer", 3), (1, "diaper", 4), (3, "rubber", 2)], ORDER)
    u = spark.createDataFrame(USERS, "user_id long, name string, age int")
    got = o.join(u, "user_id").select("user_id", "product", "amount", "name", "age")
    assert rows(got) == [(1, "beer", 3, "andy", 10), (1, "diaper", 4, "andy", 10), (3, "rubber", 2, "catty", 20)]


def _interval_inputs(spark):
    o = spark.createDataFrame([(1, "beer", 3, at(0)), (1, "diaper", 4, at(10)), (3, "rubber", 2, at(20))], TIMED)
    u = spark.createDataFrame(
        [(1, "andy", 10, at(0)), (2, "bobby", 15, at(10)), (3, "catty", 20, at(10))],
        "user_id long, name string, age int, ut timestamp",
    )
    return o, u


def test_interval_join_then_window(spark, tmp_path):
    o = spark.createDataFrame([(i, u, p, a, t, t) for i, (u, p, a, t) in enumerate(TICKS)],
                              "order_id long, user_id long, product string, amount int, event_time timestamp, arrival_time timestamp")
    u = spark.createDataFrame(
        [(1, "a", "andy", 10, at(0), 1), (2, "b", "bobby", 15, at(1), 2), (3, "c", "catty", 20, at(2), 3)],
        "user_id long, handle string, display_name string, age int, version_time timestamp, change_seq long",
    )
    d = str(tmp_path)
    o.write.parquet(f"{d}/web_orders.parquet")
    u.write.parquet(f"{d}/user_versions.parquet")
    got = interval_join_tumble(spark, d)
    assert rows(got) == [(at(0), at(0), 5), (at(5), at(5), 2)]


def _cycle(n, product_at):
    names = ["abby", "bobby", "catty"]
    return [(names[i % 3], product_at(i), 1, at(minutes=i)) for i in range(n)]


def test_distinct_count_per_window(spark):
    df = spark.createDataFrame(_cycle(10, lambda i: "beer" if i in (2, 4) else "apple"),
                               "user_id string, product string, amount int, event_time timestamp")
    got = distinct_products(df, "5 minutes").select("window_start", "user_id", "distinct_products", "total")
    assert rows(got) == sorted(
        [(at(), "abby", 1, 2), (at(), "bobby", 2, 2), (at(), "catty", 1, 1),
         (at(minutes=5), "abby", 1, 2), (at(minutes=5), "bobby", 1, 1), (at(minutes=5), "catty", 1, 2)],
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def test_cascaded_windows(spark):
    df = spark.createDataFrame(_cycle(12, lambda i: "apple" if i in (0, 3, 6) else "beer"),
                               "user_id string, product string, amount int, event_time timestamp")
    fine, coarse = cascaded_levels(df, target="beer")
    assert rows(fine.select("window_start", "user_id", "target_rows", "total")) == sorted(
        [(at(), "abby", 0, 2), (at(), "bobby", 2, 2), (at(), "catty", 1, 1),
         (at(minutes=5), "abby", 1, 2), (at(minutes=5), "bobby", 1, 1), (at(minutes=5), "catty", 2, 2),
         (at(minutes=10), "bobby", 1, 1), (at(minutes=10), "catty", 1, 1)],
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )
    assert rows(fine.select((F.unix_micros("window_end") - F.unix_micros("row_time")).alias("d")).distinct()) == [(1000,)]
    assert rows(coarse.select("window_start", "user_id", "target_rows", "total")) == sorted(
        [(at(), "abby", 1, 4), (at(), "bobby", 3, 3), (at(), "catty", 3, 3),
         (at(minutes=10), "bobby", 1, 1), (at(minutes=10), "catty", 1, 1)],
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )
