"""Joins in which one buyer has most of the order lines."""

import pytest
from pyspark.sql import functions as F
from tidemark.plans.joins import order_user_join, order_user_left_join
from tidemark.sources.tables import ORDER_SCHEMA, PROFILE_BATCH_SCHEMA, USER_VERSION_SCHEMA

LINES = 200_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """``LINES`` lines of buyer 7, as many of guests, one of buyer 8, and two profiles of buyer 7."""
    folder = str(tmp_path_factory.mktemp("tables"))
    line = "id order_id, {} user_id, 'h' user_handle, 'ale' product, 1 amount, timestamp_seconds(id) event_time, timestamp_seconds(id) arrival_time"
    buyer, guests, other = (spark.range(n).selectExpr(*line.format(user).split(", ")) for n, user in ((LINES, "7L"), (LINES, "cast(null as bigint)"), (1, "8L")))
    buyer.union(guests).union(other).to(ORDER_SCHEMA).write.parquet(f"{folder}/web_orders.parquet")
    spark.sql("select 1L batch_id, timestamp_seconds(0) received_at, '7,Ann,30\\n7,Ann,31' payload").to(PROFILE_BATCH_SCHEMA).write.parquet(f"{folder}/profile_batches.parquet")
    spark.sql("select 7L user_id, 'h' handle, 'Ann' display_name, 30 age, timestamp_seconds(0) version_time, 1L change_seq").to(USER_VERSION_SCHEMA).write.parquet(f"{folder}/user_versions.parquet")
    return folder


@pytest.fixture()
def shuffled(spark):
    """Every join shuffles, and nothing splits its partitions afterwards."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_profile_rows_of_one_buyer_are_joined_by_several_tasks(spark, tables, shuffled):
    tasks = per_task(order_user_join(spark, tables))
    assert sum(tasks) == LINES and max(tasks) < LINES / 2


def test_lines_without_a_profile_row_are_kept_by_several_tasks(spark, tables, shuffled):
    tasks = per_task(order_user_left_join(spark, tables))
    assert sum(tasks) == 2 * LINES + 1 and max(tasks) < LINES
