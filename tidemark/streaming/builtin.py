"""Operators that Spark streams run natively.

They take streaming DataFrames (``sources.streams.stream_table``) and return streaming
DataFrames for ``writeStream``.  State is kept by Spark's state store, bounded by the
watermarks where the operator allows it.  A finite input leaves the windows and outer
rows within the allowed delay of its last event unemitted; they appear once later input
moves the watermark on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefns import duration_micros, window_row_time
from tidemark.plans.windows import TARGET_PRODUCT, union_filter


def stream_union_filter(web: DataFrame, store: DataFrame, threshold: int = 2) -> DataFrame:
    """Both order streams merged (copies kept), lines with amount above ``threshold``."""
    merged = web.withColumn("feed", F.lit("web")).unionByName(store.withColumn("feed", F.lit("store")))
    return union_filter(merged, threshold)


SALTS = 16


def salted_join(orders: DataFrame, versions: DataFrame, condition: Column | None = None) -> DataFrame:
    """Inner join of orders to the versions of their user, a user's orders dealt over ``SALTS`` keys.

    Join state lies where its key hashes to, so a buyer with a tenth of all orders would fill one
    state partition.  Orders take one salt each; the far fewer versions are kept under every salt.
    """
    o = orders.withColumn("_salt", F.pmod("order_id", F.lit(SALTS)).cast("int"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    v = versions.withColumnRenamed("user_id", "_version_user").withColumn("_version_salt", salts)
    same = (o["user_id"] == v["_version_user"]) & (o["_salt"] == v["_version_salt"])
    return o.join(v, same if condition is None else same & condition).drop("_salt", "_version_salt", "_version_user")


def stream_user_join(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Every order line with every profile row of its user, whichever arrives first.

    Without watermarks Spark keeps both sides' join state for ever, as an unbounded join must.
    """
    j = salted_join(orders.select("order_id", "user_id", "product", "amount"), versions.select("user_id", "display_name", "age", "change_seq"))
    return j.select("order_id", "user_id", "product", "amount", "display_name", "age", "change_seq")


def stream_interval_join(
    orders: DataFrame, versions: DataFrame, within: str = "5 seconds", delay: str = "5 seconds", how: str = "inner"
) -> DataFrame:
    """Order lines with profile changes of their user within ``within`` either way.

    Both sides carry a watermark, so Spark drops join state once neither side can still
    match it; with ``how="left"`` an unmatched line is emitted with nulls when the
    watermark passes its bound.
    """
    d = duration_micros(within)
    o = orders.select("order_id", "user_id", "product", "amount", "event_time").withWatermark("event_time", delay)
    v = versions.select(
        F.col("user_id").alias("_vu"), "display_name", "age", "version_time", "change_seq"
    ).withWatermark("version_time", delay)
    cond = (
        (o["user_id"] == v["_vu"])
        & (o["event_time"] >= v["version_time"] - F.expr(f"INTERVAL {d} MICROSECONDS"))
        & (o["event_time"] <= v["version_time"] + F.expr(f"INTERVAL {d} MICROSECONDS"))
    )
    j = o.join(v, cond, "leftOuter" if how == "left" else "inner")
    return j.select("order_id", "user_id", "product", "amount", "event_time", "display_name", "age", "version_time", "change_seq")


def stream_interval_join_tumble(
    orders: DataFrame, versions: DataFrame, within: str = "50 seconds", window: str = "5 seconds", delay: str = "5 seconds"
) -> DataFrame:
    """The inner interval join fed into a tumbling window on the order's event time:
    first order time and amount per window, each window emitted once."""
    pairs = stream_interval_join(orders, versions, within, delay)
    return pairs.groupBy(F.window("event_time", window)).agg(
        F.min("event_time").alias("first_event_time"), F.sum("amount").cast("long").alias("total")
    ).select(F.col("window.start").alias("window_start"), "first_event_time", "total")


def stream_distinct_products(orders: DataFrame, size: str = "5 minutes", delay: str = "10 minutes") -> DataFrame:
    """Distinct products and amount per user and window on a stream.

    Streams reject exact ``count(DISTINCT)``, so each open window keeps the set of its
    products (bounded by the products of one user in one window) and counts it when the
    window closes.
    """
    w = orders.withWatermark("event_time", delay)
    return w.groupBy(F.window("event_time", size), "user_id").agg(
        F.size(F.collect_set("product")).cast("long").alias("distinct_products"), F.sum("amount").cast("long").alias("total")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "user_id", "distinct_products", "total")


def stream_cascade(orders: DataFrame, delay: str = "5 seconds", target: str = TARGET_PRODUCT) -> tuple[DataFrame, DataFrame]:
    """5-minute target counts per user, and 10-minute counts computed from them.

    The second aggregate groups the first one's rows by their window time, which Spark
    carries as an event-time column, so both stateful steps run in one append-mode
    stream.  Returned as two streams, to be written to two outputs.
    """
    w = orders.withWatermark("event_time", delay)
    fine = w.groupBy(F.window("event_time", "5 minutes"), "user_id").agg(
        F.count(F.when(F.col("product") == F.lit(target), 1)).alias("target_rows"), F.sum("amount").cast("long").alias("total")
    )
    fine_out = fine.select(
        F.lit(5).alias("window_minutes"), F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "user_id", "target_rows", "total", window_row_time("window.end").alias("row_time"),
    )
    coarse = fine.select(F.window_time("window").alias("_rt"), "user_id", "target_rows", "total").groupBy(
        F.window("_rt", "10 minutes"), "user_id"
    ).agg(F.sum("target_rows").cast("long").alias("target_rows"), F.sum("total").cast("long").alias("total"))
    coarse_out = coarse.select(
        F.lit(10).alias("window_minutes"), F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "user_id", "target_rows", "total", F.lit(None).cast("timestamp").alias("row_time"),
    )
    return fine_out, coarse_out


__all__ = [
    "salted_join",
    "stream_cascade",
    "stream_distinct_products",
    "stream_interval_join",
    "stream_interval_join_tumble",
    "stream_union_filter",
    "stream_user_join",
]
