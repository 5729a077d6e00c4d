"""Starting queries that keep arbitrary state per key in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_table(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``df`` into a Parquet table; each micro-batch is added once, also after a stop.

    Such state needs the RocksDB store.  A query keeps the settings that it was started under, so the
    session's own setting is put back at once.
    """
    spark = df.sparkSession
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)
    try:
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        return (w.trigger(availableNow=True) if available_now else w).start()
    finally:
        spark.conf.set(PROVIDER, before)
