"""Unbounded join of order lines and profile rows, both sides kept in tables.

Whichever of an order line and a profile row comes first has to wait for the other, for ever.  They
wait in stored tables and not in join state, so executors need no more memory the longer the job
runs.  A micro-batch joins its lines to all profile rows stored so far, its own included, and the
lines of earlier ones to the profile rows that it brings.  All writes are named by micro-batch, so
one that is repeated after a failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.joins import spread_join
from tidemark.plans.joins import ORDER_COLS, VERSION_COLS
from tidemark.streaming.held_joins import tag_sides
from tidemark.streaming.state import read_slices, write_slice


class UserJoin:
    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.orders, self.versions, self.pairs = (f"{self.folder}/{name}" for name in ("orders", "versions", "pairs"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_slice(batch.where("order.user_id is not null").select("order.*"), self.orders, batch_id)
        write_slice(batch.where("change.user_id is not null").select("change.*"), self.versions, batch_id)
        pairs = spread_join(read_slices(spark, self.orders, only=batch_id), read_slices(spark, self.versions), "user_id")
        new = read_slices(spark, self.versions, only=batch_id)
        if batch_id > 0 and not new.isEmpty():
            waiting = read_slices(spark, self.orders, before=batch_id).join(new.select("user_id").distinct(), "user_id", "left_semi")
            pairs = pairs.unionByName(spread_join(waiting, new, "user_id"))
        write_slice(pairs, self.pairs, batch_id)

    def start(self, orders: DataFrame, versions: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        both = tag_sides(orders.select(*ORDER_COLS), versions.select("user_id", *VERSION_COLS))
        w = both.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_slices(spark, self.pairs).select(*ORDER_COLS, *VERSION_COLS)
