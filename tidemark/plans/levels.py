"""Multi-level window jobs that write every level to its own table and compute each
level by reading the table of the level below, as a chain of scheduled jobs would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefns import tumble_start
from tidemark.plans.windows import ROLLUP_LEVELS, cascaded_levels, coarse_level, rollup_levels
from tidemark.session import fresh_folder
from tidemark.sources.tables import order_feeds, read_orders


def write_cascade(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """5-minute target counts to ``folder/level5``; 10-minute ones, read from that table,
    to ``folder/level10``.  Returns both levels read back."""
    fine, _ = cascaded_levels(read_orders(spark, data_dir, "web"))
    fine.write.mode("overwrite").parquet(f"{folder}/level5")
    stored = spark.read.parquet(f"{folder}/level5")
    coarse = coarse_level(stored)
    coarse.write.mode("overwrite").parquet(f"{folder}/level10")
    return spark.read.parquet(f"{folder}/level5").unionByName(spark.read.parquet(f"{folder}/level10"))


def cascaded_target_counts_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cascaded_target_counts`` with each level written to its own table."""
    return write_cascade(spark, data_dir, fresh_folder(spark, "cascaded_target_counts"))


def write_rollup(spark: SparkSession, data_dir: str, folder: str, levels: tuple[int, ...] = ROLLUP_LEVELS) -> DataFrame:
    """Each level of the per-user rollup to ``folder/level<minutes>``, every level above
    the first aggregated from the stored table below it.  Returns all levels read back."""
    first = rollup_levels(read_orders(spark, data_dir, "web"), levels[:1])[0]
    first.write.mode("overwrite").parquet(f"{folder}/level{levels[0]}")
    out = spark.read.parquet(f"{folder}/level{levels[0]}")
    below = out
    for lvl in levels[1:]:
        cur = below.groupBy(tumble_start("window_start", f"{lvl} minutes").alias("window_start"), "user_id").agg(
            F.sum("lines").cast("long").alias("lines"), F.sum("total").cast("long").alias("total")
        ).select(F.lit(lvl).alias("level_minutes"), "window_start", "user_id", "lines", "total")
        cur.write.mode("overwrite").parquet(f"{folder}/level{lvl}")
        below = spark.read.parquet(f"{folder}/level{lvl}")
        out = out.unionByName(below)
    return out


def multi_level_rollup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """``multi_level_rollup`` with each level written to its own table."""
    return write_rollup(spark, data_dir, fresh_folder(spark, "multi_level_rollup"))


BUYER_LEVELS = (5, 60, 1440)


def write_buyer_levels(spark: SparkSession, lines: DataFrame, folder: str, levels: tuple[int, ...] = BUYER_LEVELS) -> DataFrame:
    """How many different buyers each product had, per window of every level.

    Counts cannot be added up, as a buyer may return, but sets of buyers can be merged: each level
    stores its different (window, product, buyer) and is built from those of the level below, which
    hold fewer rows than the lines each time.  They go to ``folder/buyers<minutes>`` and the counts to
    ``folder/level<minutes>``.  Returns the counts of all levels read back.
    """
    known = lines.where(F.col("user_id").isNotNull() & F.col("product").isNotNull())
    below, out = known.select(F.col("event_time").alias("window_start"), "product", "user_id"), None
    for level in levels:
        buyers = below.select(tumble_start("window_start", f"{level} minutes").alias("window_start"), "product", "user_id").distinct()
        buyers.write.mode("overwrite").parquet(f"{folder}/buyers{level}")
        below = spark.read.schema(buyers.schema).parquet(f"{folder}/buyers{level}")
        counts = below.groupBy("window_start", "product").agg(F.count("*").alias("buyers")).select(F.lit(level).alias("level_minutes"), "window_start", "product", "buyers")
        counts.write.mode("overwrite").parquet(f"{folder}/level{level}")
        stored = spark.read.schema(counts.schema).parquet(f"{folder}/level{level}")
        out = stored if out is None else out.unionByName(stored)
    return out


def distinct_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different buyers per product over both feeds, in 5 minutes, an hour and a day."""
    return write_buyer_levels(spark, order_feeds(spark, data_dir), fresh_folder(spark, "distinct_buyers_rollup"))


DISTINCT_BUYERS_ROLLUP_SQL = " UNION ALL ".join(
    f"""SELECT {minutes} AS level_minutes, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % {minutes * 60_000_000}) AS window_start,
       product, count(DISTINCT user_id) AS buyers
FROM (SELECT * FROM web_orders UNION ALL SELECT * FROM store_orders)
WHERE user_id IS NOT NULL AND product IS NOT NULL GROUP BY 2, 3"""
    for minutes in BUYER_LEVELS
)
