"""The running-total changelog on a stream read in arrival order.

Every key's total and last version lie in a keyed table.  A micro-batch continues the changelog from
them with the running aggregates of the batch job, which spread a key with very many lines over tasks,
appends it to the output, and then merges the new totals: only the slots of keys that occur in it are
rewritten.  The merge comes last, so a micro-batch repeated after a stop rewrites its own changes, or
is left out if its totals were merged already.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.changelog import retract_changelog
from tidemark.operators.keyed_table import KeyedTable, by_hash
from tidemark.sources.tables import read_if_written
from tidemark.streaming.state import read_slices, write_slice

KEYS = ["user_id", "product"]


class ChangelogStream:
    """Totals of ``amount`` per user and product, rows taken in the given order within a micro-batch."""

    SCHEMA = "user_id long, product string, version long, is_add boolean, total long"

    def __init__(self, folder: str, order: Sequence[str] = ("arrival_time", "order_id")):
        self.folder = folder.rstrip("/")
        self.output = f"{self.folder}/changelog"
        self.order = list(order)

    def _totals(self, spark: SparkSession) -> KeyedTable:
        def newest(df: DataFrame) -> DataFrame:
            return df.groupBy(*KEYS).agg(F.max_by("total", "version").alias("total"), F.max("version").alias("version"))

        return KeyedTable(spark, f"{self.folder}/totals", newest, by_hash(KEYS))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, totals = batch.sparkSession, self._totals(batch.sparkSession)
        if totals.merged(batch_id):
            return
        rows, held = batch.where("amount is not null").select(*KEYS, "amount", *self.order), totals.read()
        if held is not None:
            held = held.select(*[F.col(k).alias(f"_held_{k}") for k in KEYS], F.col("total").alias("_init_total"), F.lit(1).alias("_init_n"), F.col("version").alias("_init_version"))
            same = [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in KEYS]
            rows = rows.join(held, same, "left").drop(*[f"_held_{k}" for k in KEYS])
        write_slice(retract_changelog(rows, KEYS, "amount", self.order), self.output, batch_id)
        added = read_slices(spark, self.output, only=batch_id).where("is_add")
        totals.merge(added.groupBy(*KEYS).agg(F.max_by("total", "version").alias("total"), F.max("version").alias("version")), batch_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def result(self, spark: SparkSession) -> DataFrame:
        if read_if_written(spark, self.output) is None:
            return spark.createDataFrame([], self.SCHEMA)
        return read_slices(spark, self.output)
