"""Enrichment of a stream of orders from a profile dimension that keeps changing.

Orders and profile changes come as two streams and meet by login handle.  A table holds each handle's
versions: the one in effect when its last order arrived, and those that followed.  Older ones are
dropped, so a micro-batch reads what orders can still need, however old the change log is.
Orders never wait for the profile side: each takes the greatest version known that took effect by
its arrival, or age 0.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidemark.functions.timefns import duration_micros, shift
from tidemark.operators.temporal import as_of_join, version_intervals
from tidemark.sources.tables import read_if_written
from tidemark.streaming.held_joins import tag_sides
from tidemark.streaming.state import VersionedTable, read_slices, write_slice

ENRICHED = ["order_id", "user_handle", "product", "amount"]
SALTS = 2  # state entries of a handle, each with all versions and a part of the orders; raise it if one handle dominates
OUT_OF_ORDER = "7 days"  # by which orders of one handle may reach the job out of arrival order


class KnownVersions(StatefulProcessor):
    """Gives each order the version of its handle in effect when it arrived."""

    def __init__(self, out_of_order: str):
        self.slack = duration_micros(out_of_order)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getValueState("versions", "at array<bigint>, change_seq array<bigint>, age array<int>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timers) -> Iterator[Row]:
        rows = list(rows)
        held = self.held.get()
        changes = {(r["at"], r["change_seq"], r["age"]) for r in rows if r["change_seq"] is not None}
        versions = sorted({*zip(*held), *changes} if held else changes, key=lambda v: v[:2])
        orders = sorted((r for r in rows if r["change_seq"] is None), key=lambda r: r["at"])
        current = -1
        for row in orders:
            while current + 1 < len(versions) and versions[current + 1][0] <= row["at"]:
                current += 1
            _, seq, age = versions[current] if current >= 0 else (None, None, 0)
            yield Row(**{c: row[c] for c in ENRICHED}, age=age, known_version=seq)
        if orders:
            needed = [i for i, v in enumerate(versions) if v[0] <= orders[-1]["at"] - self.slack]
            versions = versions[needed[-1] if needed else 0 :]
        if changes or orders:
            self.held.update(tuple(list(c) for c in zip(*versions)) or ([], [], []))

    def close(self) -> None:
        pass


class ArrivalEnrichment:
    SCHEMA = "order_id long, user_handle string, product string, amount int, age int, known_version long"

    def __init__(self, folder: str, out_of_order: str = OUT_OF_ORDER):
        self.folder = folder.rstrip("/")
        self.output = f"{self.folder}/enriched"
        self.out_of_order = out_of_order

    def enriched(self, orders: DataFrame, versions: DataFrame) -> DataFrame:
        """The enriched orders as a streaming DataFrame, for jobs with further steps on the stream.

        Those without a handle need no state.  A state entry's orders of one micro-batch are in memory
        together, so micro-batches should be small; ``start`` has no such bound.  ``keyed_state.write_table``
        runs such a stream into a table.
        """
        salt = F.pmod("order_id", F.lit(SALTS)).cast("int").alias("salt")
        none = lambda kind: F.lit(None).cast(kind)
        asked = orders.where(F.col("user_handle").isNotNull()).select(
            *ENRICHED, salt, F.unix_micros("arrival_time").alias("at"), none("long").alias("change_seq"), none("int").alias("age"))
        changed = versions.select(
            none("long").alias("order_id"), F.col("handle").alias("user_handle"), none("string").alias("product"), none("int").alias("amount"),
            F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.unix_micros("version_time").alias("at"), "change_seq", "age")
        known = asked.unionByName(changed).groupBy("user_handle", "salt").transformWithState(KnownVersions(self.out_of_order), self.SCHEMA, "Append", "None")
        unnamed = orders.where(F.col("user_handle").isNull()).select(*ENRICHED, F.lit(0).alias("age"), none("long").alias("known_version"))
        return known.unionByName(unnamed)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Enrich a micro-batch's orders by all changes so far, its own included, and keep those still needed."""
        held = VersionedTable(batch.sparkSession, f"{self.folder}/versions")
        orders = batch.where(F.col("order").isNotNull()).select("order.*")
        versions = batch.where(F.col("change").isNotNull()).select("change.*")
        earlier = held.read_latest(before=batch_id)
        if earlier is not None:
            versions = versions.unionByName(earlier)
        known = as_of_join(orders, versions, "user_handle", "arrival_time", "handle", ["age"], how="left")
        age = F.when(F.col("_version").isNull(), 0).otherwise(F.col("_version.age")).alias("age")
        write_slice(known.select(*ENRICHED, age, F.col("_version.change_seq").alias("known_version")), self.output, batch_id)
        last = orders.groupBy(F.col("user_handle").alias("handle")).agg(F.max("arrival_time").alias("last"))
        spans = version_intervals(versions, "handle", ["change_seq", "age"]).join(last, "handle", "left")
        replaced = F.coalesce(F.col("valid_to") <= shift("last", f"-{self.out_of_order}"), F.lit(False))
        held.commit(spans.where(~replaced).select("handle", F.col("valid_from").alias("version_time"), "change_seq", "age"), batch_id, batch_id)

    def start(self, orders: DataFrame, versions: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        both = tag_sides(orders.select(*ENRICHED, "arrival_time"), versions.select("handle", "version_time", "change_seq", "age"))
        w = both.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def result(self, spark: SparkSession) -> DataFrame:
        written = read_if_written(spark, f"{self.output}_schema")
        return spark.createDataFrame([], self.SCHEMA) if written is None else read_slices(spark, self.output)
