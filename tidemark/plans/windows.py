"""Tumbling-window jobs over the order feeds: sums, distinct counts, cascades, rollups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefns import duration_micros, epoch_millis, from_epoch_millis, tumble_start, window_row_time
from tidemark.operators.tasks import task_count
from tidemark.session import fresh_folder
from tidemark.sources.tables import order_feeds, read_orders

TARGET_PRODUCT = "pale-ale-6pk"


def _end(start: str, size: str) -> F.Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(duration_micros(size)))


def tumble_sum(df: DataFrame, size: str, time: str = "event_time", value: str = "amount") -> DataFrame:
    """Total of ``value`` per epoch-aligned tumbling window; null when every value is null."""
    return df.groupBy(tumble_start(time, size).alias("window_start")).agg(F.sum(value).cast("long").alias("total"))


def tumble_sum_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total web order amount per 5-second event-time window."""
    return tumble_sum(read_orders(spark, data_dir, "web"), "5 seconds")


TUMBLE_SUM_5S_SQL = """
SELECT make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 5000000) AS window_start,
       CAST(sum(amount) AS BIGINT) AS total
FROM web_orders GROUP BY 1
"""


def union_filter(df: DataFrame, threshold: int) -> DataFrame:
    return df.where(F.col("amount") > F.lit(threshold)).select("feed", "order_id", "user_id", "product", "amount")


def union_filter_orders(spark: SparkSession, data_dir: str, threshold: int = 2) -> DataFrame:
    """Both feeds merged, copies kept, lines with amount above ``threshold``.

    The filter is written after the union; Catalyst pushes it into both Parquet scans.
    """
    return union_filter(order_feeds(spark, data_dir), threshold)


def union_filter_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``union_filter_orders`` to a table of its own and return that table."""
    path = fresh_folder(spark, "union_filter_orders")
    union_filter_orders(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


UNION_FILTER_ORDERS_SQL = """
SELECT 'web' AS feed, order_id, user_id, product, amount FROM web_orders WHERE amount > 2
UNION ALL
SELECT 'store' AS feed, order_id, user_id, product, amount FROM store_orders WHERE amount > 2
"""


TASK_LINES = 50_000  # lines that one task counts; more in very large feeds


def combined_feeds_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly lines, buyers and amount per feed, each redelivered line counted once.

    Copies share their event time and buyer, so they meet where the lines of one buyer and hour
    do, and one shuffle serves to drop them and to count buyers.  The number of its tasks follows
    from the number of lines.
    """
    f = order_feeds(spark, data_dir).select(
        "feed", "order_id", "user_id", "amount", tumble_start("event_time", "1 hour").alias("window_start")
    )
    buyer_hour = ["feed", "window_start", "user_id"]
    lines = f.repartition(task_count(f.count(), TASK_LINES), *buyer_hour).groupBy(*buyer_hour, "order_id").agg(F.first("amount").alias("amount"))
    per_buyer = lines.groupBy(*buyer_hour).agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("total"))
    return per_buyer.groupBy("feed", "window_start").agg(
        F.sum("lines").alias("lines"),
        F.count("user_id").alias("buyers"),
        F.sum("total").cast("long").alias("total"),
    )


COMBINED_FEEDS_HOURLY_SQL = """
WITH f AS (
  SELECT DISTINCT 'web' AS feed, * FROM web_orders
  UNION ALL SELECT DISTINCT 'store' AS feed, * FROM store_orders)
SELECT feed, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3600000000) AS window_start,
       count(DISTINCT order_id) AS lines, count(DISTINCT user_id) AS buyers, CAST(sum(amount) AS BIGINT) AS total
FROM f GROUP BY 1, 2
"""


def distinct_products(df: DataFrame, size: str) -> DataFrame:
    start = tumble_start("event_time", size)
    return df.groupBy(start.alias("window_start"), "user_id").agg(
        F.count_distinct("product").alias("distinct_products"), F.sum("amount").cast("long").alias("total")
    ).select("window_start", _end("window_start", size).alias("window_end"), "user_id", "distinct_products", "total")


def distinct_products_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products and amount per user and 5-minute window (null user is one group)."""
    return distinct_products(read_orders(spark, data_dir, "web"), "5 minutes")


# The same job in Spark SQL over a registered view; window() is epoch-aligned.
DISTINCT_PRODUCTS_SPARK_SQL = """
SELECT window.start AS window_start, window.end AS window_end, user_id,
       count(DISTINCT product) AS distinct_products, CAST(sum(amount) AS BIGINT) AS total
FROM {view}
GROUP BY window(event_time, '5 minutes'), user_id
"""


def distinct_products_5min_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distinct_products_5min`` written as SQL over a temp view of the web feed."""
    view = f"web_orders_{uuid.uuid4().hex[:8]}"
    read_orders(spark, data_dir, "web").createOrReplaceTempView(view)
    return spark.sql(DISTINCT_PRODUCTS_SPARK_SQL.format(view=view))


DISTINCT_PRODUCTS_5MIN_SQL = """
SELECT make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 300000000) AS window_start,
       make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 300000000 + 300000000) AS window_end,
       user_id, count(DISTINCT product) AS distinct_products, CAST(sum(amount) AS BIGINT) AS total
FROM web_orders GROUP BY 1, 2, 3
"""


def coarse_level(fine: DataFrame) -> DataFrame:
    """10-minute windows summed from 5-minute results through their row time."""
    coarse = fine.groupBy(tumble_start("row_time", "10 minutes").alias("window_start"), "user_id").agg(
        F.sum("target_rows").cast("long").alias("target_rows"), F.sum("total").cast("long").alias("total")
    )
    return coarse.select(
        F.lit(10).alias("window_minutes"),
        "window_start",
        _end("window_start", "10 minutes").alias("window_end"),
        "user_id",
        "target_rows",
        "total",
        F.lit(None).cast("timestamp").alias("row_time"),
    )


def cascaded_levels(df: DataFrame, target: str = TARGET_PRODUCT) -> tuple[DataFrame, DataFrame]:
    """Per user: target-product lines and amount in 5-minute windows, and the 10-minute
    windows computed from the 5-minute results through their row time (end - 1 ms)."""
    fine = df.groupBy(tumble_start("event_time", "5 minutes").alias("window_start"), "user_id").agg(
        F.count(F.when(F.col("product") == F.lit(target), 1)).alias("target_rows"),
        F.sum("amount").cast("long").alias("total"),
    )
    fine = fine.select(
        F.lit(5).alias("window_minutes"),
        "window_start",
        _end("window_start", "5 minutes").alias("window_end"),
        "user_id",
        "target_rows",
        "total",
        window_row_time(_end("window_start", "5 minutes")).alias("row_time"),
    )
    return fine, coarse_level(fine)


def cascaded_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both levels of ``cascaded_levels`` over the web feed, as one relation."""
    fine, coarse = cascaded_levels(read_orders(spark, data_dir, "web"))
    return fine.unionByName(coarse)


CASCADED_TARGET_COUNTS_SQL = """
WITH b AS (SELECT *, epoch_us(event_time) AS us FROM web_orders),
l5 AS (
  SELECT 5 AS window_minutes, make_timestamp(us - us % 300000000) AS window_start,
         make_timestamp(us - us % 300000000 + 300000000) AS window_end, user_id,
         count(*) FILTER (WHERE product = 'pale-ale-6pk') AS target_rows, CAST(sum(amount) AS BIGINT) AS total,
         make_timestamp(us - us % 300000000 + 300000000 - 1000) AS row_time
  FROM b GROUP BY 2, 3, 4, 7),
l10 AS (
  SELECT 10 AS window_minutes, make_timestamp(us - us % 600000000) AS window_start,
         make_timestamp(us - us % 600000000 + 600000000) AS window_end, user_id,
         count(*) FILTER (WHERE product = 'pale-ale-6pk') AS target_rows, CAST(sum(amount) AS BIGINT) AS total,
         CAST(NULL AS TIMESTAMP) AS row_time
  FROM b GROUP BY 2, 3, 4)
SELECT * FROM l5 UNION ALL SELECT * FROM l10
"""

ROLLUP_LEVELS = (5, 60, 1440)


def rollup_levels(df: DataFrame, levels: tuple[int, ...] = ROLLUP_LEVELS) -> list[DataFrame]:
    """Lines and amount per user at each level (minutes); each level is aggregated from the
    one below it, so only the first level reads the raw rows."""
    out = []
    first = levels[0]
    cur = df.groupBy(tumble_start("event_time", f"{first} minutes").alias("window_start"), "user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("long").alias("total")
    )
    out.append(cur.select(F.lit(first).alias("level_minutes"), "window_start", "user_id", "lines", "total"))
    for lvl in levels[1:]:
        cur = cur.groupBy(tumble_start("window_start", f"{lvl} minutes").alias("window_start"), "user_id").agg(
            F.sum("lines").cast("long").alias("lines"), F.sum("total").cast("long").alias("total")
        )
        out.append(cur.select(F.lit(lvl).alias("level_minutes"), "window_start", "user_id", "lines", "total"))
    return out


def multi_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 5-minute, hourly and daily lines and amount of the web feed, as one relation."""
    levels = rollup_levels(read_orders(spark, data_dir, "web"))
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out


MULTI_LEVEL_ROLLUP_SQL = """
WITH b AS (SELECT *, epoch_us(event_time) AS us FROM web_orders)
SELECT 5 AS level_minutes, make_timestamp(us - us % 300000000) AS window_start, user_id,
       count(*) AS lines, CAST(sum(amount) AS BIGINT) AS total FROM b GROUP BY 2, 3
UNION ALL
SELECT 60, make_timestamp(us - us % 3600000000), user_id, count(*), CAST(sum(amount) AS BIGINT) FROM b GROUP BY 2, 3
UNION ALL
SELECT 1440, make_timestamp(us - us % 86400000000), user_id, count(*), CAST(sum(amount) AS BIGINT) FROM b GROUP BY 2, 3
"""


def event_time_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time as epoch milliseconds (rounded down) and back to a timestamp."""
    w = read_orders(spark, data_dir, "web")
    ms = epoch_millis("event_time")
    return w.select("order_id", ms.alias("event_millis"), from_epoch_millis(ms).alias("event_time_ms"))


EVENT_TIME_MILLIS_SQL = """
SELECT order_id, epoch_us(event_time) // 1000 AS event_millis, make_timestamp(epoch_us(event_time) // 1000 * 1000) AS event_time_ms
FROM web_orders
"""


def ingest_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web order lines with the processing time at which they were read beside their event time.

    On a stream ``current_timestamp()`` is fixed per micro-batch; in a batch job it is one
    value for the whole query.
    """
    w = read_orders(spark, data_dir, "web")
    return w.select("order_id", "user_id", "product", "amount", "event_time", F.current_timestamp().alias("ingest_time"))


def user_product_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id", "product").agg(
        F.sum("amount").cast("long").alias("total"), F.count(F.lit(1)).alias("line_count")
    )


def user_product_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current total and line count per (user, product) over the whole web feed."""
    return user_product_totals(read_orders(spark, data_dir, "web"))


USER_PRODUCT_TOTALS_UPSERT_SQL = """
SELECT user_id, product, CAST(sum(amount) AS BIGINT) AS total, count(*) AS line_count
FROM web_orders GROUP BY 1, 2
"""
