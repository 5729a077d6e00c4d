"""Batch readers with declared schemas.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a data folder.
Declaring the schema keeps a job from silently picking up a changed column type, and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import fresh_folder

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_handle", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

USER_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("version_time", T.TimestampType()),
        T.StructField("change_seq", T.LongType()),
    ]
)

# the same changes as delivered, with the time each one arrived
PROFILE_CHANGE_SCHEMA = T.StructType([*USER_VERSION_SCHEMA.fields, T.StructField("arrival_time", T.TimestampType())])

PROFILE_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The two order feeds and the tag each one carries once they are merged.
FEEDS = {"web": "web_orders", "store": "store_orders"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Only a missing folder or one without data files counts as that; any other fault is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    For results that several later steps read: each starts from the files, not from the beginning.
    """
    folder = fresh_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_orders(spark: SparkSession, data_dir: str, feed: str = "web") -> DataFrame:
    """One order feed: ``feed`` is ``"web"`` or ``"store"``."""
    return _read(spark, data_dir, FEEDS[feed], ORDER_SCHEMA)


def read_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "user_versions", USER_VERSION_SCHEMA)


def read_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "profile_changes", PROFILE_CHANGE_SCHEMA)


def read_profile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "profile_batches", PROFILE_BATCH_SCHEMA)


def tag_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), *df.columns)


def order_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds as one relation with a leading ``feed`` column; copies are kept."""
    web = tag_feed(read_orders(spark, data_dir, "web"), "web")
    store = tag_feed(read_orders(spark, data_dir, "store"), "store")
    return web.unionByName(store)
