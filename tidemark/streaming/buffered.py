"""Stream jobs that hold rows until a watermark says their answer is final.

``BufferedAsOfJoin``: facts wait until the version stream's watermark (greatest version
time seen, minus the allowed delay) reaches their time; then each gets the version
current at its time from all versions landed so far, and is emitted once.  Results are
never revised.

``StreamRecordHighs``: rows wait until the event-time watermark passes their time, so
that every row with the same time has been seen; ready rows are judged against their
key's greatest amount so far (kept in state) and the running maximum among the ready
rows, ties in time included.

Both keep their state in versioned tables keyed by micro-batch id; ``flush`` finishes a
finite input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timefns import shift
from tidemark.operators.prefix import TIES, Running, running_aggregates
from tidemark.operators.temporal import as_of_join
from tidemark.sources.tables import USER_VERSION_SCHEMA
from tidemark.streaming.state import VersionedTable, read_slices, write_slice

HOUR = 3_600_000_000
FLUSH_SLICE = -1


def _scalar(df: DataFrame | None, column: str):
    """The single value of ``column`` in a one-row state table, or None."""
    if df is None:
        return None
    row = df.first()
    return None if row is None else row[column]


def _max_micros(df: DataFrame, column: str) -> int | None:
    """Greatest ``column`` as epoch microseconds: carried through the driver as a number,
    so no local time zone ever touches it."""
    return df.agg(F.max(F.unix_micros(F.col(column))).alias("m")).first()["m"]


def _watermark(top_micros: int, delay: str) -> F.Column:
    return shift(F.timestamp_micros(F.lit(top_micros)), "-" + delay)


class BufferedAsOfJoin:
    """Temporal join of a fact stream to a version stream, facts held until the versions
    have passed their time.  Feed it ``tag_sides(facts, versions)``."""

    def __init__(self, folder: str, fact_key: str, fact_time: str, version_key: str, payload: Sequence[str],
                 delay: str = "5 seconds", how: str = "inner", version_schema: T.StructType = USER_VERSION_SCHEMA):
        self.folder = folder.rstrip("/")
        self.version_schema = version_schema
        self.fact_key, self.fact_time, self.version_key = fact_key, fact_time, version_key
        self.payload = list(payload)
        self.delay = delay
        self.how = how

    @staticmethod
    def tag_sides(facts: DataFrame, versions: DataFrame) -> DataFrame:
        """One stream carrying both inputs, each row tagged with its side."""
        f = facts.select(F.lit("fact").alias("_side"), F.struct(*facts.columns).alias("_fact"))
        v = versions.select(F.lit("version").alias("_side"), F.struct(*versions.columns).alias("_version_row"))
        return f.unionByName(v, allowMissingColumns=True)

    def _join(self, ready: DataFrame, versions: DataFrame) -> DataFrame:
        return as_of_join(ready, versions, self.fact_key, self.fact_time, self.version_key, self.payload, how=self.how)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        versions_new = batch.where(F.col("_side") == "version").select("_version_row.*")
        write_slice(versions_new, f"{self.folder}/versions", batch_id)
        state = VersionedTable(spark, f"{self.folder}/pending")
        marks = VersionedTable(spark, f"{self.folder}/watermark")
        earlier = state.read_latest(before=batch_id)
        pending = batch.where(F.col("_side") == "fact").select("_fact.*")
        if earlier is not None:
            pending = earlier.unionByName(pending)
        seen = _scalar(marks.read_latest(before=batch_id), "max_time")
        newest = _max_micros(versions_new, "version_time")
        top = max([t for t in (seen, newest) if t is not None], default=None)
        versions_so_far = read_slices(spark, f"{self.folder}/versions", self.version_schema)
        if top is not None:
            wm = _watermark(top, self.delay)
            ready = pending.where(F.col(self.fact_time) <= wm)
            waiting = pending.where(~(F.col(self.fact_time) <= wm))
            write_slice(self._join(ready, versions_so_far), f"{self.folder}/output", batch_id)
        else:
            waiting = pending
        state.commit(waiting, batch_id, batch_id)
        marks.commit(spark.createDataFrame([(top,)], "max_time long"), batch_id, batch_id)
        batch.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """Join the facts still waiting when a finite input ends."""
        state = VersionedTable(spark, f"{self.folder}/pending")
        last = state.latest_version()
        if last is not None:
            versions = read_slices(spark, f"{self.folder}/versions", self.version_schema)
            write_slice(self._join(state.read(last), versions), f"{self.folder}/output", FLUSH_SLICE)

    def start(self, tagged: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = tagged.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_slices(spark, f"{self.folder}/output")


class StreamRecordHighs:
    """Rows equal to their key's greatest amount up to their event time, on a stream.

    A row is judged once no row of its event time can follow, that is ``delay`` after it; rows that
    come later than that are dropped, since later maxima would misjudge them.
    """

    def __init__(self, folder: str, key: str, delay: str = "5 seconds", time: str = "event_time", value: str = "amount"):
        self.folder = folder.rstrip("/")
        self.key, self.delay, self.time, self.value = key, delay, time, value

    def _judge(self, ready: DataFrame, best: DataFrame | None) -> DataFrame:
        scanned = running_aggregates(ready, [self.key], [self.time], HOUR,
                                     [Running("_run", "max", F.col(self.value))], TIES)
        if best is not None:
            b = best.withColumnRenamed(self.key, "_bk")
            scanned = scanned.join(b, scanned[self.key].eqNullSafe(b["_bk"]), "left").drop("_bk")
            scanned = scanned.withColumn("_run", F.greatest("_run", "_best")).drop("_best")
        return scanned.where(F.col(self.value).isNotNull() & (F.col(self.value) == F.col("_run"))).drop("_run")

    def _advance(self, ready: DataFrame, best: DataFrame | None) -> DataFrame:
        step = ready.groupBy(self.key).agg(F.max(self.value).alias("_best"))
        if best is not None:
            step = step.unionByName(best).groupBy(self.key).agg(F.max("_best").alias("_best"))
        return step

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending_t = VersionedTable(spark, f"{self.folder}/pending")
        best_t = VersionedTable(spark, f"{self.folder}/best")
        marks = VersionedTable(spark, f"{self.folder}/watermark")
        earlier = pending_t.read_latest(before=batch_id)
        best = best_t.read_latest(before=batch_id)
        seen = _scalar(marks.read_latest(before=batch_id), "max_time")
        newest = _max_micros(batch, self.time)
        if seen is not None:
            batch = batch.where(F.col(self.time) > _watermark(seen, self.delay))
        pending = batch if earlier is None else earlier.unionByName(batch)
        top = max([t for t in (seen, newest) if t is not None], default=None)
        pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
        if top is not None:
            wm = _watermark(top, self.delay)
            ready = pending.where(F.col(self.time) <= wm)
            waiting = pending.where(~(F.col(self.time) <= wm))
            write_slice(self._judge(ready, best), f"{self.folder}/output", batch_id)
            best_t.commit(self._advance(ready, best), batch_id, batch_id)
        else:
            waiting = pending
        pending_t.commit(waiting, batch_id, batch_id)
        marks.commit(spark.createDataFrame([(top,)], "max_time long"), batch_id, batch_id)
        pending.unpersist()

    def flush(self, spark: SparkSession) -> None:
        pending_t = VersionedTable(spark, f"{self.folder}/pending")
        best_t = VersionedTable(spark, f"{self.folder}/best")
        last = pending_t.latest_version()
        if last is not None:
            write_slice(self._judge(pending_t.read(last), best_t.read_latest()), f"{self.folder}/output", FLUSH_SLICE)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_slices(spark, f"{self.folder}/output")
