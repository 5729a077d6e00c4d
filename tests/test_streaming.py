"""Streaming jobs fed with a table split into files in arrival order, one file per
micro-batch, stopped part way and resumed from their checkpoints: the final tables must
equal the batch jobs over the whole table."""

import datetime
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidemark.plans import highs, profiles, windows
from tidemark.sources.streams import stream_table
from tidemark.sources.tables import ORDER_SCHEMA, USER_VERSION_SCHEMA, read_orders
from tidemark.streaming import jobs
from tidemark.streaming.buffered import StreamRecordHighs
from tidemark.streaming.changelog import ChangelogStream
from tidemark.streaming.enrich import ArrivalEnrichment
from tidemark.streaming.ingest import OrderIngest
from tidemark.streaming.state import VersionedTable
from tidemark.streaming.upserts import latest_version_upsert, totals_upsert

PARTS = 5


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def split_files(src, dest, parts=PARTS, order=("arrival_time", "order_id")):
    """Write ``src`` as ``parts`` files sorted by ``order``; file i gets modification time i."""
    t = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    os.makedirs(dest, exist_ok=True)
    files = []
    for i, idx in enumerate(np.array_split(np.arange(t.num_rows), parts)):
        f = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.take(idx), f)
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(f)
    return files


def run_in_two_stops(job, make_stream, files, folder, first=2):
    """Feed the first files, stop, then add the rest and resume from the checkpoint."""
    inbox = os.path.join(folder, "inbox")
    os.makedirs(inbox)
    for f in files[:first]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    ck = os.path.join(folder, "_checkpoint")
    job.start(make_stream(inbox), ck).awaitTermination()
    for f in files[first:]:
        os.link(f, os.path.join(inbox, os.path.basename(f)))
    q = job.start(make_stream(inbox), ck)
    q.awaitTermination()
    assert q.exception() is None


def orders_stream(spark):
    return lambda path: stream_table(spark, path, ORDER_SCHEMA, max_files_per_trigger=1)


def test_order_ingest_replayed_batch_adds_nothing(spark, small, scratch):
    job = OrderIngest(f"{scratch}/job")
    df = read_orders(spark, small, "web")
    job.process(df, 0)
    job.process(df, 0)
    job.process(df, 1)
    assert job.result(spark).count() == df.where("product IS NOT NULL AND amount IS NOT NULL").select("order_id").distinct().count()


def test_changelog_stream_equals_batch(spark, small, scratch):
    files = split_files(f"{small}/web_orders.parquet", f"{scratch}/src")
    job = ChangelogStream(f"{scratch}/job")
    run_in_two_stops(job, orders_stream(spark), files, scratch)
    assert_same(job.result(spark).toPandas(), highs.user_product_changelog(spark, small).toPandas())


def test_repeated_micro_batches_leave_the_changelog_whole(spark, scratch):
    """Two micro-batches, each delivered twice."""
    lines = lambda low, high: spark.range(low, high).selectExpr("id order_id", "7L user_id", "'ale' product", "int(id % 2) amount", "timestamp_seconds(id) arrival_time")
    job = ChangelogStream(f"{scratch}/job")
    for number, batch in enumerate((lines(0, 1000), lines(1000, 1500))):
        job.process(batch, number)
        job.process(batch, number)
    got = job.result(spark)
    assert got.where("is_add").agg(F.count("*"), F.max("version"), F.max("total")).first()[:] == (751, 751, 750)
    assert got.where("not is_add").count() == 750


def test_totals_upsert_independent_of_slicing(spark, small, scratch):
    df = read_orders(spark, small, "web")
    slices = df.randomSplit([1.0, 1.0, 1.0], seed=7)
    job = totals_upsert(f"{scratch}/job", ["user_id", "product"], "amount")
    for i in (2, 0, 1):
        assert job.merge(slices[i], i)
    assert not job.merge(slices[0], 0)
    assert_same(job.result(spark).toPandas(), windows.user_product_totals_batch(spark, small).toPandas())


def test_current_users_upsert_stream(spark, small, scratch):
    files = split_files(f"{small}/user_versions.parquet", f"{scratch}/src", order=("change_seq",))
    job = latest_version_upsert(f"{scratch}/job", "user_id", ["handle", "display_name", "age"])
    run_in_two_stops(job, lambda p: stream_table(spark, p, USER_VERSION_SCHEMA, 1), list(reversed(files)), scratch)
    assert_same(job.result(spark).toPandas(), profiles.current_users(spark, small).toPandas())


def test_arrival_enrichment_over_several_batches_and_a_stop(spark, small, scratch):
    days = ["2026-03-09", "2026-03-16", "2026-03-23", "2100-01-01"]
    since = "1900-01-01"
    for name in ("orders", "versions"):
        os.makedirs(f"{scratch}/{name}")
    job = ArrivalEnrichment(f"{scratch}/job", out_of_order="1 hour")
    for i, day in enumerate(days):  # each week's changes and orders are delivered together
        for name, table, time in (("orders", "web_orders", "arrival_time"), ("versions", "user_versions", "version_time")):
            week = spark.read.parquet(f"{small}/{table}.parquet").where(f"{time} > '{since}' and {time} <= '{day}'").coalesce(1)
            week.write.parquet(f"{scratch}/{name}-{i}")
            made = next(f for f in os.listdir(f"{scratch}/{name}-{i}") if f.endswith(".parquet"))
            os.link(f"{scratch}/{name}-{i}/{made}", f"{scratch}/{name}/{i}.parquet")
        since = day
        orders, versions = stream_table(spark, f"{scratch}/orders", ORDER_SCHEMA), stream_table(spark, f"{scratch}/versions", USER_VERSION_SCHEMA)
        job.start(orders, versions, f"{scratch}/_checkpoint").awaitTermination()
    assert_same(job.result(spark).toPandas(), profiles.enrich_age_on_arrival(spark, small).toPandas())


def test_a_handles_orders_are_never_gathered_in_one_python_process(spark, scratch):
    """All orders have one handle; they are enriched without Python state, and replaced versions are dropped."""
    at = lambda t: f"timestamp_seconds({t})"
    orders = spark.range(2000).selectExpr("id order_id", "1L user_id", "'h' user_handle", "'p' product", "1 amount", f"{at('id')} event_time", f"{at('id')} arrival_time")
    versions = spark.range(100, 2100, 100).selectExpr("1L user_id", "'h' handle", "'n' display_name", "cast(id as int) age", f"{at('id')} version_time", "id change_seq")
    orders.write.parquet(f"{scratch}/orders")
    versions.write.parquet(f"{scratch}/versions")
    job = ArrivalEnrichment(f"{scratch}/job", out_of_order="150 seconds")
    query = job.start(stream_table(spark, f"{scratch}/orders", ORDER_SCHEMA), stream_table(spark, f"{scratch}/versions", USER_VERSION_SCHEMA), f"{scratch}/_checkpoint")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    got = {r["order_id"]: (r["age"], r["known_version"]) for r in job.result(spark).collect()}
    assert got == {i: (i // 100 * 100, i // 100 * 100 or None) for i in range(2000)}
    held = VersionedTable(spark, f"{scratch}/job/versions").read_latest()
    assert sorted(r["change_seq"] for r in held.collect()) == [1800, 1900, 2000]


def test_state_holds_only_versions_that_orders_can_still_need():
    class Held:
        value = None
        get = lambda self: self.value
        update = lambda self, value: setattr(self, "value", value)

    from pyspark.sql import Row
    from tidemark.streaming.enrich import KnownVersions

    processor = KnownVersions("10 seconds")
    processor.held = Held()
    row = lambda at, seq=None: Row(order_id=1, user_handle="h", product="p", amount=1, at=at * 1_000_000, change_seq=seq, age=seq)
    got = list(processor.handleInputRows(("h", 0), iter([row(100), *(row(t, t) for t in range(1, 120))]), None))
    assert [r["known_version"] for r in got] == [100]
    assert processor.held.value[1] == list(range(90, 120))


def test_late_rows_table_is_empty_when_no_row_is_late(spark, scratch):
    """One order line cannot be late, so the side table holds no rows but has its columns."""
    line = [(1, 7, "h", "ale", 2, datetime.datetime(2026, 3, 2), datetime.datetime(2026, 3, 2, 0, 0, 1))]
    spark.createDataFrame(line, ORDER_SCHEMA).write.parquet(f"{scratch}/web_orders.parquet")
    late = jobs.stream_late_rows_dropped(spark, scratch)
    assert late.count() == 0 and "watermark" in late.columns


def test_record_highs_wait_for_late_lines(spark, scratch):
    """Files in arrival order, one per micro-batch; the second line is 70 hours late and still a record."""
    day = lambda d, h=0: datetime.datetime(2026, 3, d, h)
    rows = [(1, 7, "h", "ale", 5, day(5), day(5)), (2, 7, "h", "ale", 3, day(2, 2), day(5, 1)), (3, 7, "h", "ale", 4, day(6), day(6)), (4, 7, "h", "ale", 9, day(9), day(9))]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], ORDER_SCHEMA).write.parquet(f"{scratch}/in/part{i}")
    job = StreamRecordHighs(f"{scratch}/job", "user_id", jobs.FEED_LATENESS)
    for i in range(len(rows)):
        job.process(spark.read.parquet(f"{scratch}/in/part{i}"), i)
    job.flush(spark)
    assert sorted(r["order_id"] for r in job.result(spark).collect()) == [1, 2, 4]
