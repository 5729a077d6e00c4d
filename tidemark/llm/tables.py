"""Reading corpus tables and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.session import fresh_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(df: DataFrame, job: str, schema: StructType | None = None, **options: object) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs a read and not a recomputation,
    and several passes over one intermediate result see exactly the same rows.  ``schema`` names
    the types to read it back with, where they differ from those written; ``options`` go to the writer.
    """
    folder = fresh_folder(df.sparkSession, job)
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(schema or df.schema).parquet(folder)


def id_and(docs: DataFrame, id_column: str, others: str) -> StructType:
    """A schema of ``id``, typed like the id column, and the columns of a DDL string."""
    return StructType([StructField("id", docs.schema[id_column].dataType), *StructType.fromDDL(others).fields])


def columns_of(df: DataFrame) -> list[Column]:
    """All columns, whatever characters their names have."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns]
