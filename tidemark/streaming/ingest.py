"""Continuous loading of the raw feeds.

Orders: each micro-batch is validated; lines without product or amount go to a
quarantine table; valid lines not loaded by an earlier micro-batch (checked against the
event-date partitions the batch touches) are appended to the clean table, partitioned by
event date.  Profile text: each micro-batch drops batch ids loaded earlier (a ledger of
loaded batches), parses the rest, and appends records and rejects.

Every write of micro-batch N goes to sub-partitions ``_batch=N`` and is compared only
with rows of earlier micro-batches, so a batch replayed after a failure rewrites exactly
its own rows: nothing is lost and nothing is added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timefns import utc_date
from tidemark.operators.records import classify_lines, split_lines
from tidemark.plans.ingest import is_valid_order, quarantine_reason
from tidemark.sources.tables import read_if_written
from tidemark.streaming.state import read_slices, write_slice

ORDER_COLUMNS = ["order_id", "user_id", "user_handle", "product", "amount", "event_time", "arrival_time"]


def _append_new(
    spark: SparkSession, df: DataFrame, path: str, keys: list[str], partition: str | None, batch_id: int
) -> None:
    """Write the rows of ``df`` whose ``keys`` no earlier micro-batch wrote to ``path``."""
    existing = read_if_written(spark, path)
    if existing is not None:
        seen = existing.where(F.col("_batch") < batch_id).select(*keys)
        if partition:
            touched = df.select(partition).distinct()
            seen = seen.join(F.broadcast(touched), partition, "left_semi")
        df = df.join(seen, keys, "left_anti")
    parts = [partition, "_batch"] if partition else ["_batch"]
    if partition:
        df = df.hint("rebalance", partition)
    (
        df.withColumn("_batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


class OrderIngest:
    """Clean table and quarantine for one order feed, fed by a file stream."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.clean = f"{self.folder}/clean"
        self.quarantine = f"{self.folder}/quarantine"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*ORDER_COLUMNS).distinct().persist()
        bad = rows.where(~is_valid_order()).withColumn("reason", quarantine_reason())
        good = rows.where(is_valid_order()).withColumn("event_date", utc_date("event_time"))
        _append_new(spark, bad, self.quarantine, ["order_id"], None, batch_id)
        _append_new(spark, good, self.clean, ["event_date", "order_id"], "event_date", batch_id)
        rows.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.clean).select(*ORDER_COLUMNS, "event_date")


class ProfileBatchIngest:
    """Records, rejects and a ledger of loaded batch ids, fed by a stream of text batches."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.records = f"{self.folder}/records"
        self.rejects = f"{self.folder}/rejects"
        self.loaded = f"{self.folder}/loaded"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["batch_id"])
        done = read_if_written(spark, self.loaded)
        if done is not None:
            earlier = done.where(F.col("_batch") < batch_id).select("batch_id")
            fresh = fresh.join(earlier, "batch_id", "left_anti")
        fresh = fresh.persist()
        lines = classify_lines(split_lines(fresh, keep=("batch_id",))).persist()
        records = lines.where(F.col("reason").isNull()).select("batch_id", "line_no", "user_id", "name", "age")
        rejects = lines.where(F.col("reason").isNotNull()).select("batch_id", "line_no", "line", "reason")
        write_slice(records, self.records, batch_id)
        write_slice(rejects, self.rejects, batch_id)
        write_slice(fresh.select("batch_id", "received_at"), self.loaded, batch_id)
        lines.unpersist()
        fresh.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_slices(spark, self.records)
