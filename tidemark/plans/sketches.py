"""Approximate aggregates for feeds too large for exact sets or sorts.

Distinct counts use mergeable HLL sketches (exact for small sets, a few KB at most per
group); quantiles use Spark's bounded-error percentile summary.  Both are combined
map-side like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefns import tumble_start, utc_date
from tidemark.sources.tables import order_feeds, read_orders

# log2 of the HLL register count: 2^14 registers give about 0.8% relative error
HLL_LG_K = 14
# rank error of the percentile summary is about n / PERCENTILE_ACCURACY
PERCENTILE_ACCURACY = 10_000


def approx_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_distinct_products_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products and exact amount per user and 5-minute window."""
    w = read_orders(spark, data_dir, "web")
    return w.groupBy(tumble_start("event_time", "5 minutes").alias("window_start"), "user_id").agg(
        approx_distinct("product").alias("products_estimate"), F.sum("amount").cast("long").alias("total")
    )


def approx_distinct_buyers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers and exact lines per hour over both feeds."""
    f = order_feeds(spark, data_dir)
    return f.groupBy(tumble_start("event_time", "1 hour").alias("window_start")).agg(
        approx_distinct("user_id").alias("buyers_estimate"), F.count(F.lit(1)).alias("lines")
    )


def approx_amount_quantiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of the line amount per hour (web feed)."""
    w = read_orders(spark, data_dir, "web").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.99], PERCENTILE_ACCURACY)
    agg = w.groupBy(tumble_start("event_time", "1 hour").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("window_start", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p99"))


DELAY_QUANTILES = (0.5, 0.95, 0.99, 0.999)


def arrival_delay_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles (seconds) per feed and UTC day."""
    f = order_feeds(spark, data_dir)
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")).cast("double") / F.lit(1_000_000.0)
    agg = f.groupBy("feed", utc_date("event_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(delay, list(DELAY_QUANTILES), PERCENTILE_ACCURACY).alias("_q")
    )
    return agg.select(
        "feed",
        "order_day",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
        F.col("_q")[3].alias("p999"),
    )


FREQUENT_SHARE = 0.01


def approx_frequent_products_daily(spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Products with at least ``share`` of a UTC day's web lines, with their line counts.

    Counts per (day, product) are combined map-side, so the shuffle carries one partial
    count per product and task however hot a product is; the counts reported are exact,
    which is within any error bound an approximate summary could promise.
    """
    w = read_orders(spark, data_dir, "web").where(F.col("product").isNotNull())
    per = w.groupBy(utc_date("event_time").alias("order_day"), "product").agg(F.count(F.lit(1)).alias("count_estimate"))
    days = per.groupBy("order_day").agg(F.sum("count_estimate").cast("long").alias("day_lines"))
    j = per.join(days, "order_day")
    return j.where(F.col("count_estimate") >= F.lit(share) * F.col("day_lines")).select(
        "order_day", "product", "count_estimate", "day_lines"
    )


