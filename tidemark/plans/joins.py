"""Joins of web order lines to the profile change log: unbounded equi-joins, interval
joins, and windows over interval-join results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefns import duration_micros, tumble_start
from tidemark.operators.joins import interval_join, spread_join
from tidemark.sources.tables import read_orders, read_user_versions

ORDER_COLS = ["order_id", "user_id", "product", "amount"]
VERSION_COLS = ["display_name", "age", "change_seq"]


def _user_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    o = read_orders(spark, data_dir, "web").select(*ORDER_COLS)
    v = read_user_versions(spark, data_dir).select("user_id", *VERSION_COLS)
    return spread_join(o, v, "user_id", how).select(*ORDER_COLS, *VERSION_COLS)


def order_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web line with every profile row of its user (inner; copies multiply)."""
    return _user_join(spark, data_dir, "inner")


def order_user_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``order_user_join``, keeping lines with no profile row once, with nulls."""
    return _user_join(spark, data_dir, "left")


ORDER_USER_JOIN_SQL = """
SELECT o.order_id, o.user_id, o.product, o.amount, v.display_name, v.age, v.change_seq
FROM web_orders o JOIN user_versions v ON o.user_id = v.user_id
"""

ORDER_USER_LEFT_JOIN_SQL = ORDER_USER_JOIN_SQL.replace(" JOIN ", " LEFT JOIN ")

INTERVAL_COLS = ["order_id", "user_id", "product", "amount", "event_time", "display_name", "age", "version_time", "change_seq"]


def order_version_pairs(spark: SparkSession, data_dir: str, within: str, how: str) -> DataFrame:
    o = read_orders(spark, data_dir, "web").select("order_id", "user_id", "product", "amount", "event_time")
    v = read_user_versions(spark, data_dir).select("user_id", "display_name", "age", "version_time", "change_seq")
    return interval_join(o, v, ["user_id"], "event_time", "version_time", within, within, how=how).select(*INTERVAL_COLS)


def interval_join_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web lines paired with their user's profile changes within 5 s either way (inner)."""
    return order_version_pairs(spark, data_dir, "5 seconds", "inner")


def interval_join_left_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``interval_join_5s``, keeping unmatched lines once with nulls."""
    return order_version_pairs(spark, data_dir, "5 seconds", "left")


INTERVAL_JOIN_5S_SQL = """
SELECT o.order_id, o.user_id, o.product, o.amount, o.event_time, v.display_name, v.age, v.version_time, v.change_seq
FROM web_orders o JOIN user_versions v
  ON o.user_id = v.user_id
 AND epoch_us(o.event_time) BETWEEN epoch_us(v.version_time) - 5000000 AND epoch_us(v.version_time) + 5000000
"""

INTERVAL_JOIN_LEFT_5S_SQL = INTERVAL_JOIN_5S_SQL.replace(" JOIN ", " LEFT JOIN ")


def _checkout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web lines reduced to one row per (user, event time): lines of one checkout share
    both, so the joins below see far fewer rows and the result is unchanged."""
    o = read_orders(spark, data_dir, "web")
    return o.groupBy("user_id", "event_time").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("long").alias("amount")
    )


def interval_join_tumble(spark: SparkSession, data_dir: str, within: str = "50 seconds", window: str = "5 seconds") -> DataFrame:
    """After the inner interval join of lines to profile changes, the first order time and
    the amount per window; a line matching n changes counts n times."""
    c = _checkout_totals(spark, data_dir).where(F.col("user_id").isNotNull())
    v = read_user_versions(spark, data_dir).select("user_id", "version_time")
    pairs = interval_join(c, v, ["user_id"], "event_time", "version_time", within, within, how="inner")
    return pairs.groupBy(tumble_start("event_time", window).alias("window_start")).agg(
        F.min("event_time").alias("first_event_time"), F.sum("amount").cast("long").alias("total")
    )


def interval_join_tumble_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """``interval_join_tumble`` with a 50-second join and 5-second windows."""
    return interval_join_tumble(spark, data_dir)


INTERVAL_JOIN_TUMBLE_5S_SQL = """
SELECT make_timestamp(epoch_us(o.event_time) - epoch_us(o.event_time) % 5000000) AS window_start,
       min(o.event_time) AS first_event_time, CAST(sum(o.amount) AS BIGINT) AS total
FROM web_orders o JOIN user_versions v
  ON o.user_id = v.user_id
 AND epoch_us(o.event_time) BETWEEN epoch_us(v.version_time) - 50000000 AND epoch_us(v.version_time) + 50000000
GROUP BY 1
"""


def left_interval_join_tumble(spark: SparkSession, data_dir: str, within: str = "50 seconds", window: str = "5 seconds") -> DataFrame:
    """After the left interval join, the amount per window; unmatched lines count once."""
    c = _checkout_totals(spark, data_dir)
    v = read_user_versions(spark, data_dir).select("user_id", "version_time")
    pairs = interval_join(c, v, ["user_id"], "event_time", "version_time", within, within, how="left")
    size = duration_micros(window)
    return pairs.groupBy(tumble_start("event_time", window).alias("window_start")).agg(
        F.sum("amount").cast("long").alias("total")
    ).select("window_start", F.timestamp_micros(F.unix_micros("window_start") + F.lit(size)).alias("window_end"), "total")


def left_interval_join_tumble_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """``left_interval_join_tumble`` with a 50-second join and 5-second windows."""
    return left_interval_join_tumble(spark, data_dir)


LEFT_INTERVAL_JOIN_TUMBLE_5S_SQL = """
SELECT make_timestamp(epoch_us(o.event_time) - epoch_us(o.event_time) % 5000000) AS window_start,
       make_timestamp(epoch_us(o.event_time) - epoch_us(o.event_time) % 5000000 + 5000000) AS window_end,
       CAST(sum(o.amount) AS BIGINT) AS total
FROM web_orders o LEFT JOIN user_versions v
  ON o.user_id = v.user_id
 AND epoch_us(o.event_time) BETWEEN epoch_us(v.version_time) - 50000000 AND epoch_us(v.version_time) + 50000000
GROUP BY 1, 2
"""


def version_checkout_matches(spark: SparkSession, data_dir: str, within: str = "50 seconds") -> DataFrame:
    """Per distinct profile change: order lines of its user within 50 s of it, and their amount.

    Lines are first reduced per checkout; the changes are copied into the time buckets
    they touch, the matches are summed per change, and every change is kept (0 lines when
    nothing matched) by a final join on the change.
    """
    c = _checkout_totals(spark, data_dir).where(F.col("user_id").isNotNull())
    versions = read_user_versions(spark, data_dir).select("change_seq", "user_id", "version_time").dropDuplicates(["change_seq"])
    v = versions.withColumnRenamed("change_seq", "_cs")
    pairs = interval_join(c, v, ["user_id"], "event_time", "version_time", within, within, how="inner")
    per_change = pairs.groupBy("_cs").agg(F.sum("lines").alias("_lines"), F.sum("amount").alias("_total"))
    out = versions.join(per_change, versions["change_seq"] == per_change["_cs"], "left")
    return out.select(
        "change_seq",
        "user_id",
        "version_time",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.col("_total").cast("long").alias("total"),
    )


VERSION_CHECKOUT_MATCHES_SQL = """
WITH v AS (SELECT DISTINCT change_seq, user_id, version_time FROM user_versions)
SELECT v.change_seq, v.user_id, v.version_time, count(o.order_id) AS lines, CAST(sum(o.amount) AS BIGINT) AS total
FROM v LEFT JOIN web_orders o
  ON o.user_id = v.user_id
 AND epoch_us(o.event_time) BETWEEN epoch_us(v.version_time) - 50000000 AND epoch_us(v.version_time) + 50000000
GROUP BY 1, 2, 3
"""
