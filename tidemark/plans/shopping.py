"""What shoppers do: sessions of order lines, and the best-selling products of each hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timefns import tumble_start
from tidemark.operators.prefix import BEFORE, Running, running_aggregates
from tidemark.sources.tables import order_feeds, read_orders, stored

SESSION_GAP_MINUTES = 30
BEST_SELLERS = 10
DAY = 86_400_000_000


def shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web shopper's lines, split where more than ``SESSION_GAP_MINUTES`` pass without one.

    Copies of a line count once.  A session begins at a line without an earlier one in reach, and
    every later line belongs to the latest beginning before it; both are running maxima, so a
    shopper with very many lines is spread over tasks.  Each scan reads its input several times, so
    that is stored first.
    """
    lines = read_orders(spark, data_dir, "web").where("user_id is not null").groupBy("order_id").agg(*[F.first(c).alias(c) for c in ("user_id", "product", "amount", "event_time")])
    lines = stored(lines, "shopping_sessions")
    order = ["event_time", "order_id"]
    spaced = stored(running_aggregates(lines, ["user_id"], order, DAY, [Running("before", "max", F.col("event_time"))], BEFORE), "shopping_sessions")
    gap = F.unix_micros("event_time") - F.unix_micros("before")
    begins = F.when(F.col("before").isNull() | (gap > SESSION_GAP_MINUTES * 60_000_000), F.col("event_time"))
    opened = running_aggregates(spaced.withColumn("begins", begins), ["user_id"], order, DAY, [Running("session_start", "max", F.col("begins"))])
    return opened.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count("*").alias("lines"),
        F.count_distinct("product").alias("distinct_products"),
        F.sum("amount").cast("long").alias("total"),
    )


SHOPPING_SESSIONS_SQL = """
WITH lines AS (SELECT DISTINCT order_id, user_id, product, amount, event_time FROM web_orders WHERE user_id IS NOT NULL),
marked AS (SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000, true) AS opens
           FROM lines WINDOW w AS (PARTITION BY user_id ORDER BY event_time, order_id)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time, order_id) AS session FROM marked)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS lines,
       count(DISTINCT product) AS distinct_products, CAST(sum(amount) AS BIGINT) AS total
FROM numbered GROUP BY user_id, session
"""


def best_sellers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``BEST_SELLERS`` products of every hour by amount over both feeds, copies counted once."""
    lines = order_feeds(spark, data_dir).where("product is not null and amount is not null")
    once = lines.groupBy("feed", "order_id").agg(*[F.first(c).alias(c) for c in ("product", "amount", "event_time")])
    sold = once.groupBy(tumble_start("event_time", "1 hour").alias("window_start"), "product").agg(F.sum("amount").cast("long").alias("total"), F.count("*").alias("lines"))
    place = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("total"), "product"))
    return sold.withColumn("position", place).where(F.col("position") <= BEST_SELLERS).select("window_start", "position", "product", "total", "lines")


BEST_SELLERS_HOURLY_SQL = """
WITH lines AS (
  SELECT DISTINCT 'web' AS feed, order_id, product, amount, event_time FROM web_orders WHERE product IS NOT NULL AND amount IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'store' AS feed, order_id, product, amount, event_time FROM store_orders WHERE product IS NOT NULL AND amount IS NOT NULL),
sold AS (SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, product, CAST(sum(amount) AS BIGINT) AS total, count(*) AS lines FROM lines GROUP BY 1, 2)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY total DESC, product) AS INT) AS position, product, total, lines
FROM sold QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY total DESC, product) <= 10
"""
