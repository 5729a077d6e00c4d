"""Hourly totals per feed that keep accepting late rows for a long disorder bound and
publish revised totals.

Each micro-batch judges its rows with the arrival-order rule per feed (seeded with the
greatest event time of earlier batches of that feed), appends the revised totals of the
windows it touched to an updates log, and upserts them into the keyed table of totals.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timefns import shift
from tidemark.operators.keyed_table import by_day
from tidemark.operators.lateness import mark_late
from tidemark.session import checkpoint_root
from tidemark.streaming.state import VersionedTable, write_slice
from tidemark.streaming.upserts import totals_upsert


class LateUpdatingTotals:
    def __init__(self, folder: str, window: str = "1 hour", delay: str = "72 hours", key: str = "feed"):
        self.folder = folder.rstrip("/")
        self.window = window
        self.delay = delay
        self.key = key
        self.table = totals_upsert(f"{self.folder}/totals", [key, "window_start"], "amount", by_day("window_start"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        maxima = VersionedTable(spark, f"{self.folder}/max")
        prev = maxima.read_latest(before=batch_id)
        judged = mark_late(batch, self.window, self.delay, keys=[self.key], bucket="1 hour")
        if prev is not None:
            judged = judged.join(F.broadcast(prev.withColumnRenamed("max_time", "_carried")), self.key, "left")
            judged = judged.withColumn("prior_max", F.greatest("prior_max", "_carried")).drop("_carried")
            judged = judged.withColumn("watermark", shift("prior_max", "-" + self.delay)).withColumn(
                "is_late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))
            )
        kept = judged.where(~F.col("is_late")).select(self.key, "window_start", "amount").persist(StorageLevel.MEMORY_AND_DISK)
        self.table.merge(kept, batch_id)
        touched = kept.select(self.key, "window_start").distinct()
        revised = self.table.result(spark).join(touched, [self.key, "window_start"], "left_semi")
        write_slice(revised, f"{self.folder}/updates", batch_id)
        bmax = batch.groupBy(self.key).agg(F.max("event_time").alias("max_time"))
        if prev is not None:
            bmax = bmax.unionByName(prev).groupBy(self.key).agg(F.max("max_time").alias("max_time"))
        maxima.commit(bmax, batch_id, batch_id)
        kept.unpersist()
        batch.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.result(spark)
