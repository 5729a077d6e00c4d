"""Keyed tables maintained by merging slices of a feed (insert new keys, update others).

Merging a slice sums it up per key and merges the sums into a ``KeyedTable``, which rewrites only
the slots whose keys occur in the slice.  A slice merged before is skipped, so re-running a merge or
replaying a micro-batch changes nothing, and a stopped job resumes with the next slice.  The combine
step does not depend on slice order (sums, or "greatest version wins"), so the final table is the
same however the feed is sliced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.keyed_table import KeyedTable, by_hash
from tidemark.operators.temporal import VERSION_ORDER, version_struct

Step = Callable[[DataFrame], DataFrame]


class KeyedUpsert:
    def __init__(self, folder: str, summarize: Step, combine: Step, slot: Column):
        self.folder = folder.rstrip("/")
        self.summarize = summarize
        self.combine = combine
        self.slot = slot

    def _table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{self.folder}/table", self.combine, self.slot)

    def merge(self, slice_df: DataFrame, slice_id: int) -> bool:
        """Merge one slice; returns False when the slice was merged before."""
        return self._table(slice_df.sparkSession).merge(self.summarize(slice_df), slice_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def result(self, spark: SparkSession) -> DataFrame | None:
        return self._table(spark).read()


def totals_upsert(folder: str, keys: list[str], value: str, slot: Column | None = None) -> KeyedUpsert:
    """Per key: total of non-null ``value`` (null while all are null) and row count."""

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias("total"), F.count(F.lit(1)).alias("line_count"))

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("total").cast("long").alias("total"), F.sum("line_count").cast("long").alias("line_count"))

    return KeyedUpsert(folder, summarize, combine, by_hash(keys) if slot is None else slot)


def latest_version_upsert(folder: str, key: str, payload: list[str]) -> KeyedUpsert:
    """Per key: the version greatest by (version_time, change_seq); nulls stay null."""
    fields = [c for c in payload if c not in VERSION_ORDER]
    cols = [key, *fields, *VERSION_ORDER]

    def combine(df: DataFrame) -> DataFrame:
        best = df.groupBy(key).agg(F.max(version_struct(fields)).alias("_v"))
        return best.select(key, *[F.col(f"_v.{c}").alias(c) for c in fields], "_v.version_time", "_v.change_seq")

    return KeyedUpsert(folder, lambda df: combine(df.select(*cols)), combine, by_hash([key]))
