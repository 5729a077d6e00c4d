"""Running totals over long orders without a long task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: list[str], bucket: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a group's rows up to and including this one.

    ``bucket`` cuts each group's order into pieces: it must not decrease along ``order``, and the
    order must be total.  Bucket sums are added up first, so a task sorts one bucket and never a
    whole group.  ``df`` is read twice and must give the same rows both times.
    """
    keys = [*group, "_bucket"]
    cut = df.withColumns({"_bucket": bucket, "_value": value.cast("long")})
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy(*keys).agg(F.sum("_value").alias("_sum")).withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = cut.alias("a").join(sums.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]).select("a.*", "b._before")
    return matched.withColumn(name, F.col("_before") + F.sum("_value").over(within)).drop("_bucket", "_value", "_before")
