"""Returned units matched to the purchases they came from, oldest first.

Per buyer and product, number the purchased units in order: every purchase holds a stretch of them.
Returns take units from the front, so each return takes a stretch as well, beginning where the one
before it ended.  It ends early if no unit bought so far is left.  How many returned units found
nothing is the greatest lead that returns ever had over purchases, so running sums and a running
maximum place every stretch, and none of a buyer's lines wait for each other.  Where stretches of
purchases and returns overlap, units are matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.prefix import BEFORE, TIES, Running, running_aggregates
from tidemark.sources.tables import order_feeds, stored

JOB = "returns"
KEY = ["user_id", "product"]
DAY, UNITS = 86_400_000_000, 10**9  # widest buckets of the scans, in microseconds and in units


def matched_returns(lines: DataFrame) -> DataFrame:
    """One row per return and purchase it takes units from, and one for units without a purchase.

    ``lines`` has ``feed``, ``order_id``, ``user_id``, ``product``, ``amount`` and ``event_time``; copies
    count once, lines with a null among the last four are left out.  At one instant purchases come
    before returns, then feeds by name, then lower ids.
    """
    used = lines.select("feed", "order_id", *KEY, "amount", "event_time").dropna().where("amount <> 0").distinct()
    returning = used.where("amount < 0").select(*KEY).distinct()
    units = F.abs(F.col("amount").cast("long"))
    used = stored(used.join(returning, KEY, "left_semi").withColumns({"back": F.col("amount") < 0, "units": units}), JOB)
    order = ["event_time", "back", "feed", "order_id"]
    summed = running_aggregates(used, KEY, order, DAY, [
        Running("bought", "sum", F.when(~F.col("back"), F.col("units")).otherwise(0)),
        Running("returned", "sum", F.when(F.col("back"), F.col("units")).otherwise(0)),
    ])
    lead = F.col("returned") - F.col("bought")
    placed = running_aggregates(stored(summed, JOB), KEY, order, DAY, [Running("led", "max", lead)], BEFORE)
    before = F.greatest(F.coalesce("led", F.lit(0)), F.lit(0))
    placed = stored(placed.withColumns({"missed": F.when(F.col("back"), F.greatest(lead - before, F.lit(0))), "missed_before": before}), JOB)

    first = F.when(F.col("back"), F.col("returned") - F.col("units") - F.col("missed_before")).otherwise(F.col("bought") - F.col("units"))
    stretches = placed.withColumn("start", first).withColumn("end", F.col("start") + F.col("units") - F.coalesce("missed", F.lit(0)))
    stretch = F.struct("start", "end", "feed", "order_id")
    points = stretches.where("end > start").select(*KEY, "back", "start", stretch.alias("own"), F.timestamp_micros("start").alias("at"))
    both = running_aggregates(points, KEY, ["at"], UNITS, [
        Running("purchase", "max", F.when(~F.col("back"), F.col("own"))),
        Running("return", "max", F.when(F.col("back"), F.col("own"))),
    ], TIES)
    # a match begins where the later of its two stretches does
    begins = F.col("back") | (F.col("return.start") < F.col("start"))
    taken = F.least("purchase.end", "return.end") - F.col("start")
    matches = both.where(begins & (taken > 0)).select(
        *KEY, F.col("return.feed").alias("return_feed"), F.col("return.order_id").alias("return_id"),
        F.col("purchase.feed").alias("purchase_feed"), F.col("purchase.order_id").alias("purchase_id"), taken.alias("units"))
    without = placed.where("missed > 0").select(
        *KEY, F.col("feed").alias("return_feed"), F.col("order_id").alias("return_id"),
        F.lit(None).cast("string").alias("purchase_feed"), F.lit(None).cast("long").alias("purchase_id"), F.col("missed").alias("units"))
    return matches.unionByName(without)


def returns_matched_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of both feeds with the purchases of either feed that they came from."""
    return matched_returns(order_feeds(spark, data_dir))
