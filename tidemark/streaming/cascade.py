"""Two levels of windows on a stream, the second computed from the results of the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefns import shift
from tidemark.plans.windows import cascaded_levels, coarse_level
from tidemark.streaming.late_windows import FLUSH_SLICE, LateDropWindows
from tidemark.streaming.state import VersionedTable, read_slices, write_slice


class CascadedTargetCounts(LateDropWindows):
    """5-minute target counts per user, and 10-minute ones from them, each in its own output.

    A 10-minute window is emitted once the watermark has passed its end, when both of its 5-minute
    windows have been.  Until then their results wait in state.
    """

    def __init__(self, folder: str, delay: str):
        super().__init__(folder, "5 minutes", delay, lambda rows: cascaded_levels(rows)[0], ["user_id", "product", "amount", "event_time"])

    @property
    def coarse_output(self) -> str:
        return f"{self.folder}/output10"

    def _waiting(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/fine_waiting")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        spark = batch.sparkSession
        fine = read_slices(spark, self.output, only=batch_id)
        waiting = self._waiting(spark).read_latest(before=batch_id)
        fine = fine if waiting is None else waiting.unionByName(fine)
        top = self._tables(spark)[0].read_latest().select(shift("max_time", "-" + self.delay).alias("_passed"))
        end = F.timestamp_seconds(F.ceil(F.unix_seconds("window_end") / 600) * 600)
        flagged = self._attach(fine, top, "_passed").withColumn("_closed", F.coalesce(end <= F.col("_passed"), F.lit(False))).drop("_passed")
        write_slice(coarse_level(flagged.where("_closed").drop("_closed")), self.coarse_output, batch_id)
        self._waiting(spark).commit(flagged.where(~F.col("_closed")).drop("_closed"), batch_id, batch_id)

    def flush(self, spark: SparkSession) -> None:
        super().flush(spark)
        waiting = self._waiting(spark).read_latest()
        if waiting is not None:
            fine = waiting.unionByName(read_slices(spark, self.output, only=FLUSH_SLICE))
            write_slice(coarse_level(fine), self.coarse_output, FLUSH_SLICE)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_slices(spark, self.output).unionByName(read_slices(spark, self.coarse_output))


# The same rows in DuckDB: lines whose 5-minute window had closed on arrival are left out.
ON_TIME_CASCADE_SQL = """
WITH o AS (
  SELECT *, epoch_us(event_time) AS us
  FROM (SELECT *, max(event_time) OVER (ORDER BY arrival_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM web_orders)
  WHERE top IS NULL OR make_timestamp(epoch_us(event_time) // 300000000 * 300000000 + 300000000) > top - INTERVAL 72 HOUR),
levels AS (SELECT unnest([5, 10]) AS minutes)
SELECT minutes AS window_minutes, make_timestamp(us // (minutes * 60000000) * minutes * 60000000) AS window_start,
       make_timestamp((us // (minutes * 60000000) + 1) * minutes * 60000000) AS window_end, user_id,
       count(*) FILTER (WHERE product = 'pale-ale-6pk') AS target_rows, CAST(sum(amount) AS BIGINT) AS total,
       CASE WHEN minutes = 5 THEN make_timestamp((us // 300000000 + 1) * 300000000 - 1000) END AS row_time
FROM o, levels GROUP BY ALL
"""
