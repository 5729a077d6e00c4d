"""Native streaming operators checked against the batch jobs.

Each input is a table split into files in event-time order, plus one extra file holding a
single order line far in the future (made up for the test) that moves the watermark past
every real row, so every window and outer row is emitted before the comparison."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.plans import joins, windows
from tidemark.sources.streams import stream_table
from tidemark.sources.tables import ORDER_SCHEMA, USER_VERSION_SCHEMA
from tidemark.streaming.builtin import (
    stream_cascade,
    stream_distinct_products,
    stream_interval_join,
    stream_interval_join_tumble,
    stream_union_filter,
    stream_user_join,
)

FAR = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
MARKER_USER = -1


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def feed_folder(src, dest, time_col, marker=None, parts=4):
    t = pq.read_table(src).sort_by([(time_col, "ascending")])
    os.makedirs(dest)
    for i, idx in enumerate(np.array_split(np.arange(t.num_rows), parts)):
        f = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.take(idx), f)
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    if marker is not None:
        f = os.path.join(dest, "part-999.parquet")
        pq.write_table(pa.Table.from_pylist([marker], schema=t.schema), f)
        os.utime(f, (1_800_000_000, 1_800_000_000))
    return dest


def order_marker():
    return {"order_id": -1, "user_id": MARKER_USER, "user_handle": None, "product": None, "amount": None,
            "event_time": FAR, "arrival_time": FAR}


def version_marker():
    return {"user_id": MARKER_USER - 1, "handle": "-", "display_name": None, "age": None, "version_time": FAR, "change_seq": -1}


def run(spark, df, folder, mode="append"):
    q = (df.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ck")
         .outputMode(mode).trigger(availableNow=True).start())
    q.awaitTermination()
    assert q.exception() is None
    return spark.read.parquet(f"{folder}/out")


def streams(spark, small, scratch):
    o = stream_table(spark, feed_folder(f"{small}/web_orders.parquet", f"{scratch}/o", "event_time", order_marker()), ORDER_SCHEMA, 1)
    v = stream_table(spark, feed_folder(f"{small}/user_versions.parquet", f"{scratch}/v", "version_time", version_marker()),
                     USER_VERSION_SCHEMA, 1)
    return o, v


def test_union_filter_on_streams(spark, small, scratch):
    web = stream_table(spark, feed_folder(f"{small}/web_orders.parquet", f"{scratch}/w", "arrival_time"), ORDER_SCHEMA, 1)
    store = stream_table(spark, feed_folder(f"{small}/store_orders.parquet", f"{scratch}/s", "arrival_time"), ORDER_SCHEMA, 1)
    got = run(spark, stream_union_filter(web, store), f"{scratch}/q")
    assert_same(got.toPandas(), windows.union_filter_orders(spark, small).toPandas())


def test_unbounded_user_join_on_streams(spark, small, scratch):
    o, v = streams(spark, small, scratch)
    got = run(spark, stream_user_join(o, v), f"{scratch}/q")
    assert_same(got.toPandas(), joins.order_user_join(spark, small).toPandas())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_on_streams(spark, small, scratch, how):
    o, v = streams(spark, small, scratch)
    got = run(spark, stream_interval_join(o, v, "5 seconds", "5 seconds", how), f"{scratch}/q").where(F.col("order_id") >= 0)
    expected = joins.order_version_pairs(spark, small, "5 seconds", how)
    assert_same(got.toPandas(), expected.toPandas())


def test_interval_join_then_window_on_streams(spark, small, scratch):
    o, v = streams(spark, small, scratch)
    got = run(spark, stream_interval_join_tumble(o, v), f"{scratch}/q")
    assert_same(got.toPandas(), joins.interval_join_tumble_5s(spark, small).toPandas())


def test_distinct_products_on_streams(spark, small, scratch):
    o, _ = streams(spark, small, scratch)
    got = run(spark, stream_distinct_products(o, "5 minutes", "10 minutes"), f"{scratch}/q").where(~F.col("user_id").eqNullSafe(MARKER_USER))
    assert_same(got.toPandas(), windows.distinct_products_5min(spark, small).toPandas())


def test_cascade_on_streams(spark, small, scratch):
    o, _ = streams(spark, small, scratch)
    fine, coarse = stream_cascade(o)
    got_fine = run(spark, fine, f"{scratch}/q5").where(~F.col("user_id").eqNullSafe(MARKER_USER))
    o2, _ = streams(spark, small, f"{scratch}/again")
    got_coarse = run(spark, stream_cascade(o2)[1], f"{scratch}/q10").where(~F.col("user_id").eqNullSafe(MARKER_USER))
    expected = windows.cascaded_target_counts(spark, small)
    assert_same(got_fine.toPandas(), expected.where("window_minutes = 5").toPandas())
    assert_same(got_coarse.toPandas(), expected.where("window_minutes = 10").toPandas())


def test_stream_record_highs_equal_batch(spark, small, scratch):
    from tidemark.plans.highs import record_high_orders
    from tidemark.streaming.buffered import StreamRecordHighs

    cols = ["order_id", "user_id", "product", "amount", "event_time"]
    o = stream_table(spark, feed_folder(f"{small}/web_orders.parquet", f"{scratch}/o", "event_time"), ORDER_SCHEMA, 1)
    job = StreamRecordHighs(f"{scratch}/job", "user_id", delay="1 second")
    q = job.start(o.select(*cols), f"{scratch}/ck")
    q.awaitTermination()
    assert q.exception() is None
    job.flush(spark)
    assert_same(job.result(spark).select(*cols).toPandas(), record_high_orders(spark, small).toPandas())


def test_buffered_enrichment_by_handle_equals_batch(spark, small, scratch):
    from tidemark.plans.profiles import enrich_age_event_time
    from tidemark.streaming.buffered import BufferedAsOfJoin

    cols = ["order_id", "user_handle", "product", "amount", "event_time"]
    o = stream_table(spark, feed_folder(f"{small}/web_orders.parquet", f"{scratch}/o", "event_time"), ORDER_SCHEMA, 1)
    v = stream_table(spark, feed_folder(f"{small}/user_versions.parquet", f"{scratch}/v", "version_time"), USER_VERSION_SCHEMA, 1)
    job = BufferedAsOfJoin(f"{scratch}/job", "user_handle", "event_time", "handle", ["age"], delay="1 second", how="left")
    q = job.start(BufferedAsOfJoin.tag_sides(o.select(*cols), v), f"{scratch}/ck")
    q.awaitTermination()
    assert q.exception() is None
    job.flush(spark)
    age = F.when(F.col("_version").isNotNull(), F.col("_version.age")).otherwise(F.lit(0)).cast("int")
    got = job.result(spark).select(*cols, age.alias("age"))
    assert_same(got.toPandas(), enrich_age_event_time(spark, small).toPandas())
