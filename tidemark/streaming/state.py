"""Versioned tables for micro-batch state and keyed outputs.

A ``VersionedTable`` keeps numbered snapshots in one Parquet folder partitioned by
``_v``, and a small ledger of committed versions with the slice (micro-batch) each came
from and the schema of the snapshot (an empty snapshot writes no files to read it from).  Writing a version overwrites only its own partition, so replaying a batch after a
failure rewrites the same version; a version counts once the ledger lists it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import read_if_written


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _ledger(self) -> str:
        return f"{self.path}/ledger"

    def ledger(self) -> DataFrame | None:
        return read_if_written(self.spark, self._ledger)

    def _latest(self, before: int | None = None):
        """Ledger row of the highest committed version (below ``before``), or None."""
        led = self.ledger()
        if led is None:
            return None
        if before is not None:
            led = led.where(F.col("version") < before)
        rows = led.orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0] if rows else None

    def latest_version(self, before: int | None = None) -> int | None:
        """Highest committed version (below ``before``, if given)."""
        row = self._latest(before)
        return None if row is None else int(row["version"])

    def applied(self, slice_id: int) -> bool:
        led = self.ledger()
        return led is not None and led.where(F.col("slice_id") == slice_id).limit(1).count() > 0

    def _read_entry(self, row) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(row["schema"]))
        full = T.StructType([*schema.fields, T.StructField("_v", T.LongType())])
        return self.spark.read.schema(full).parquet(self._data).where(F.col("_v") == row["version"]).drop("_v")

    def read(self, version: int | None) -> DataFrame | None:
        if version is None:
            return None
        row = self.ledger().where(F.col("version") == version).select("version", "schema").first()
        return self._read_entry(row)

    def read_latest(self, before: int | None = None) -> DataFrame | None:
        """The highest committed version below ``before`` (one small ledger query)."""
        row = self._latest(before)
        return None if row is None else self._read_entry(row)

    def commit(self, df: DataFrame, version: int, slice_id: int) -> None:
        (
            df.withColumn("_v", F.lit(version))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_v")
            .parquet(self._data)
        )
        if not self.applied(slice_id):
            entry = [(slice_id, version, json.dumps(df.schema.jsonValue()))]
            self.spark.createDataFrame(entry, "slice_id long, version long, schema string").write.mode("append").parquet(
                self._ledger
            )


def write_slice(df: DataFrame, path: str, slice_id: int) -> None:
    """Write one micro-batch's output rows as their own partition; a replay replaces them.

    The first slice also writes the schema beside ``path``, as empty slices leave no files to
    read it from.
    """
    if read_if_written(df.sparkSession, f"{path}_schema") is None:
        schema = df.sparkSession.createDataFrame([(json.dumps(df.schema.jsonValue()),)], "schema string")
        schema.write.mode("overwrite").parquet(f"{path}_schema")
    (
        df.withColumn("_batch", F.lit(slice_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(path)
    )


def read_slices(
    spark: SparkSession, path: str, schema: T.StructType | None = None, only: int | None = None, before: int | None = None
) -> DataFrame:
    """All slices written to ``path``, ``only`` one, or those ``before`` one; without any row the table is empty."""
    if schema is None:
        schema = T.StructType.fromJson(json.loads(spark.read.parquet(f"{path}_schema").first()["schema"]))
    full = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    rows = rows if only is None else rows.where(F.col("_batch") == only)
    return (rows if before is None else rows.where(F.col("_batch") < before)).drop("_batch")
