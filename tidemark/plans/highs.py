"""Running-maximum and running-total jobs: record-high order lines and the per-key
changelog of totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changelog import retract_changelog
from tidemark.operators.prefix import HOT_ROWS, TIES, Running, running_aggregates
from tidemark.sources.tables import order_feeds, read_orders

HOUR = 3_600_000_000


def record_highs(
    df: DataFrame, key: str, time: str = "event_time", value: str = "amount", hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Rows whose ``value`` equals the greatest ``value`` of their key up to and including
    their ``time`` (rows at the same time count, whatever their order)."""
    scanned = running_aggregates(
        df,
        keys=[key],
        order=[time],
        bucket_micros=HOUR,
        aggregates=[Running("running_max", "max", F.col(value))],
        frame=TIES,
        hot_rows=hot_rows,
    )
    return scanned.where(F.col(value).isNotNull() & (F.col(value) == F.col("running_max")))


def record_high_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web lines that set or tie their user's highest amount so far (null user is one group)."""
    w = read_orders(spark, data_dir, "web").select("order_id", "user_id", "product", "amount", "event_time")
    return record_highs(w, "user_id").select("order_id", "user_id", "product", "amount", "event_time")


RECORD_HIGH_ORDERS_SQL = """
SELECT order_id, user_id, product, amount, event_time FROM (
  SELECT *, max(amount) OVER (PARTITION BY user_id ORDER BY event_time
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rm
  FROM web_orders)
WHERE amount IS NOT NULL AND amount = rm
"""


def record_highs_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of either feed that set or tie the highest amount so far for their product."""
    f = order_feeds(spark, data_dir).where(F.col("product").isNotNull())
    f = f.select("feed", "order_id", "product", "amount", "event_time")
    return record_highs(f, "product").select("feed", "order_id", "product", "amount", "event_time")


RECORD_HIGHS_PER_PRODUCT_SQL = """
SELECT feed, order_id, product, amount, event_time FROM (
  SELECT *, max(amount) OVER (PARTITION BY product ORDER BY event_time
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rm
  FROM (SELECT 'web' AS feed, * FROM web_orders UNION ALL SELECT 'store' AS feed, * FROM store_orders)
  WHERE product IS NOT NULL)
WHERE amount IS NOT NULL AND amount = rm
"""


def user_product_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running amount per (user, product) in arrival order as additions and retractions."""
    w = read_orders(spark, data_dir, "web").select("user_id", "product", "amount", "arrival_time", "order_id")
    return retract_changelog(w, ["user_id", "product"], "amount", ["arrival_time", "order_id"])


USER_PRODUCT_CHANGELOG_SQL = """
WITH r AS (
  SELECT *,
    sum(amount) OVER w AS tot,
    count(*) OVER w AS n,
    sum(CASE WHEN amount <> 0 THEN 1 ELSE 0 END) OVER w AS nz,
    first_value(amount) OVER w AS first_amount
  FROM web_orders WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, product ORDER BY arrival_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
e AS (SELECT *, nz + CASE WHEN first_amount = 0 THEN 1 ELSE 0 END AS version FROM r WHERE amount <> 0 OR n = 1)
SELECT user_id, product, version, true AS is_add, CAST(tot AS BIGINT) AS total FROM e
UNION ALL
SELECT user_id, product, version - 1, false, CAST(tot - amount AS BIGINT) FROM e WHERE version > 1
"""
