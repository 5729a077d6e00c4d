"""The streaming jobs, run over the given tables read as file streams.

Each job gets a fresh folder under the shared checkpoint folder for its checkpoints,
state and outputs, runs until the available input is processed, and returns the table
it wrote.  Pointed at a folder that keeps receiving files (and run without
``available_now``), the same classes run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_folder
from tidemark.sources.streams import stream_table
from tidemark.sources.tables import ORDER_SCHEMA, PROFILE_BATCH_SCHEMA, PROFILE_CHANGE_SCHEMA, USER_VERSION_SCHEMA, table_path
from tidemark.operators.temporal import version_fields
from tidemark.streaming.buffered import BufferedAsOfJoin, StreamRecordHighs
from tidemark.streaming.builtin import stream_interval_join, stream_union_filter
from tidemark.streaming.cascade import CascadedTargetCounts
from tidemark.streaming.changelog import ChangelogStream
from tidemark.streaming.continuous_sql import IntervalTotalsSql
from tidemark.streaming.enrich import ArrivalEnrichment
from tidemark.streaming.held_joins import HeldIntervalJoin, left_join_within_5s, tag_sides, totals_within_50s
from tidemark.streaming.ingest import OrderIngest, ProfileBatchIngest
from tidemark.streaming.late_updates import LateUpdatingTotals
from tidemark.streaming.late_windows import LateDropWindows
from tidemark.streaming.sales_report import SalesReport
from tidemark.streaming.upserts import latest_version_upsert, totals_upsert
from tidemark.streaming.user_join import UserJoin


FEED_LATENESS = "73 hours"  # order lines are delivered up to 72 hours after their event time
FILES_PER_BATCH = 256  # bounds a micro-batch when many files wait


def _orders(spark: SparkSession, data_dir: str, feed: str = "web") -> DataFrame:
    name = {"web": "web_orders", "store": "store_orders"}[feed]
    return stream_table(spark, table_path(data_dir, name), ORDER_SCHEMA, FILES_PER_BATCH)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean web order table loaded from the feed as a stream (quarantine beside it)."""
    folder = fresh_folder(spark, "stream_ingest_web_orders")
    job = OrderIngest(folder)
    _run(job.start(_orders(spark, data_dir), f"{folder}/_checkpoint"))
    return job.result(spark)


def stream_ingest_profile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records parsed from the profile text batches as they stream in, each batch id once."""
    folder = fresh_folder(spark, "stream_ingest_profile_batches")
    job = ProfileBatchIngest(folder)
    stream = stream_table(spark, table_path(data_dir, "profile_batches"), PROFILE_BATCH_SCHEMA)
    _run(job.start(stream, f"{folder}/_checkpoint"))
    return job.result(spark).select("batch_id", "line_no", "user_id", "name", "age")


def _late_job(spark, data_dir, name, feed, window, delay, aggregate, columns, late_columns=None) -> LateDropWindows:
    folder = fresh_folder(spark, name)
    job = LateDropWindows(folder, window, delay, aggregate, columns, late_columns=late_columns)
    _run(job.start(_orders(spark, data_dir, feed), f"{folder}/_checkpoint"))
    job.flush(spark)
    return job


def _late_windows(spark, data_dir, name, feed, window, delay, aggregate, columns) -> DataFrame:
    return _late_job(spark, data_dir, name, feed, window, delay, aggregate, columns).result(spark)


def _sum_per_window(df: DataFrame) -> DataFrame:
    return df.groupBy("window_start", "window_end").agg(F.sum("amount").cast("long").alias("total"))


def _count_users_per_window(df: DataFrame) -> DataFrame:
    return df.groupBy("window_start", "window_end").agg(F.count("user_id").alias("row_count"))


def _distinct_per_user_window(df: DataFrame) -> DataFrame:
    return df.groupBy("window_start", "window_end", "user_id").agg(
        F.count_distinct("product").alias("distinct_products"), F.sum("amount").cast("long").alias("total")
    )


def stream_tumble_sum_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second totals of the web stream, 5 s of disorder, late rows dropped, flushed at the end."""
    return _late_windows(spark, data_dir, "stream_tumble_sum_late_drop", "web", "5 seconds", "5 seconds",
                         _sum_per_window, ["amount"])


def stream_distinct_products_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products and amount per user and 5 minutes on the web stream, 10 minutes of disorder."""
    return _late_windows(spark, data_dir, "stream_distinct_products_late_drop", "web", "5 minutes", "10 minutes",
                         _distinct_per_user_window, ["user_id", "product", "amount"])


def stream_late_window_count(spark: SparkSession, data_dir: str, feed: str = "web") -> DataFrame:
    """Lines with a user per 5-second window of a feed stream, 5 s of disorder, flushed at the end."""
    return _late_windows(spark, data_dir, f"late_window_count_{feed}", feed, "5 seconds", "5 seconds",
                         _count_users_per_window, ["user_id"])


def stream_store_late_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_late_window_count(spark, data_dir, "store")


def stream_ascending_time_tumble_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second totals of the store stream declared ascending (1 ms watermark delay)."""
    def agg(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").agg(F.sum("amount").cast("long").alias("total"), F.count(F.lit(1)).alias("kept_rows"))

    return _late_windows(spark, data_dir, "ascending_time_tumble_sum", "store", "5 seconds", "1 millisecond", agg, ["amount"])


def stream_hourly_sum_with_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per feed over both streams, late rows accepted for 72 hours, upserted."""
    folder = fresh_folder(spark, "hourly_sum_with_late_updates")
    web = _orders(spark, data_dir, "web").withColumn("feed", F.lit("web"))
    store = _orders(spark, data_dir, "store").withColumn("feed", F.lit("store"))
    job = LateUpdatingTotals(folder)
    _run(job.start(web.unionByName(store), f"{folder}/_checkpoint"))
    return job.result(spark).select("feed", "window_start", "line_count", "total")


def stream_user_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and line count per (user, product), merged micro-batch by micro-batch."""
    folder = fresh_folder(spark, "user_product_totals_upsert")
    job = totals_upsert(folder, ["user_id", "product"], "amount")
    _run(job.start(_orders(spark, data_dir), f"{folder}/_checkpoint"))
    return job.result(spark).select("user_id", "product", "total", "line_count")


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile per user, merged from the change-log stream; the latest change wins."""
    folder = fresh_folder(spark, "current_users_upsert")
    job = latest_version_upsert(folder, "user_id", ["handle", "display_name", "age"])
    stream = stream_table(spark, table_path(data_dir, "user_versions"), USER_VERSION_SCHEMA)
    _run(job.start(stream, f"{folder}/_checkpoint"))
    return job.result(spark).select("user_id", "handle", "display_name", "age", "version_time", "change_seq")


def stream_user_product_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of running totals per (user, product) over the web stream."""
    folder = fresh_folder(spark, "user_product_changelog")
    job = ChangelogStream(folder)
    _run(job.start(_orders(spark, data_dir), f"{folder}/_checkpoint"))
    return job.result(spark).select("user_id", "product", "version", "is_add", "total")


def stream_enrich_age_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders enriched with the age known at arrival; profile changes arrive as a stream too.

    All changes that wait when the job starts come first, so no order misses one that was in effect."""
    folder = fresh_folder(spark, "enrich_age_on_arrival")
    job = ArrivalEnrichment(folder)
    versions = stream_table(spark, table_path(data_dir, "user_versions"), USER_VERSION_SCHEMA)
    _run(job.start(_orders(spark, data_dir), versions, f"{folder}/_checkpoint"))
    return job.result(spark).select("order_id", "user_handle", "product", "amount", "age", "known_version")


LATE_ROW_COLUMNS = ["order_id", "user_id", "product", "amount", "event_time", "arrival_time"]


def stream_late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web lines the 5-second rule drops, as written to the stream's side table."""
    job = _late_job(spark, data_dir, "late_rows_dropped", "web", "5 seconds", "5 seconds",
                    _count_users_per_window, ["user_id"], late_columns=LATE_ROW_COLUMNS)
    return job.late_rows(spark).select(*LATE_ROW_COLUMNS, "window_start", "watermark")


def stream_window_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second late-window counts of the web stream, each stamped with the wall-clock time
    of the micro-batch (or the end-of-input flush) that emitted it."""
    def agg(df: DataFrame) -> DataFrame:
        return _count_users_per_window(df).withColumn("emitted_at", F.current_timestamp())

    return _late_windows(spark, data_dir, "window_processing_time", "web", "5 seconds", "5 seconds", agg, ["user_id"])


def stream_ingest_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web lines stamped, as they are read, with the processing time beside their event time."""
    folder = fresh_folder(spark, "ingest_time_stamp")
    stamped = _orders(spark, data_dir).select(
        "order_id", "user_id", "product", "amount", "event_time", F.current_timestamp().alias("ingest_time")
    )
    q = (
        stamped.writeStream.format("parquet")
        .option("path", f"{folder}/stamped")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(f"{folder}/stamped")


def _sink(df: DataFrame, folder: str) -> DataFrame:
    """Run a native streaming query into a Parquet table under ``folder``; return the table."""
    spark = df.sparkSession
    q = (
        df.writeStream.format("parquet")
        .option("path", f"{folder}/out")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(f"{folder}/out")


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "user_versions"), USER_VERSION_SCHEMA)


def stream_union_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds read as streams, merged and filtered on amount > 2, written to a table."""
    out = stream_union_filter(_orders(spark, data_dir, "web"), _orders(spark, data_dir, "store"))
    return _sink(out, fresh_folder(spark, "union_filter_orders_stream"))


def stream_order_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and profile streams joined on user; both sides are kept for ever, in tables."""
    folder = fresh_folder(spark, "order_user_join_stream")
    job = UserJoin(folder)
    _run(job.start(_orders(spark, data_dir), _versions(spark, data_dir), f"{folder}/_checkpoint"))
    return job.result(spark)


def stream_interval_join_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and profile streams joined within 5 s, join state bounded by both watermarks."""
    out = stream_interval_join(_orders(spark, data_dir), _versions(spark, data_dir), "5 seconds", FEED_LATENESS)
    return _sink(out, fresh_folder(spark, "interval_join_5s_stream"))


def stream_temporal_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders held until the profile stream passes their time, then joined to the version
    current at their event time; flushed at the end of input."""
    folder = fresh_folder(spark, "temporal_user_join_stream")
    cols = ["order_id", "user_id", "product", "amount", "event_time"]
    job = BufferedAsOfJoin(folder, "user_id", "event_time", "user_id", ["display_name", "age"])
    tagged = BufferedAsOfJoin.tag_sides(_orders(spark, data_dir).select(*cols), _versions(spark, data_dir))
    _run(job.start(tagged, f"{folder}/_checkpoint"))
    job.flush(spark)
    return job.result(spark).select(*cols, *version_fields("_version", ["display_name", "age", "version_time", "change_seq"]))


def stream_record_high_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record-high lines per user on the web stream, each judged once its time is complete."""
    folder = fresh_folder(spark, "record_high_orders_stream")
    cols = ["order_id", "user_id", "product", "amount", "event_time"]
    job = StreamRecordHighs(folder, "user_id", FEED_LATENESS)
    _run(job.start(_orders(spark, data_dir).select(*cols), f"{folder}/_checkpoint"))
    job.flush(spark)
    return job.result(spark).select(*cols)


def stream_cascaded_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product's lines and the amount per user and 5 minutes, rolled up to 10 minutes; lines
    whose window closed more than 72 hours of event time ago are dropped."""
    folder = fresh_folder(spark, "stream_cascaded_target_counts")
    job = CascadedTargetCounts(folder, "72 hours")
    _run(job.start(_orders(spark, data_dir), f"{folder}/_checkpoint"))
    job.flush(spark)
    return job.result(spark)


def _held_join(spark: SparkSession, data_dir: str, name: str, finish, within: str, window: str | None = None) -> DataFrame:
    folder = fresh_folder(spark, name)
    job = HeldIntervalJoin(folder, finish, within, "72 hours", window)
    changes = stream_table(spark, table_path(data_dir, "profile_changes"), PROFILE_CHANGE_SCHEMA, FILES_PER_BATCH)
    _run(job.start(tag_sides(_orders(spark, data_dir), changes), f"{folder}/_checkpoint"))
    job.flush(spark)
    return job.result(spark)


def stream_interval_join_left_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web line with its user's profile changes within 5 seconds, or with nulls once none can come."""
    return _held_join(spark, data_dir, "stream_interval_join_left_5s", left_join_within_5s, "5 seconds")


def stream_left_interval_join_tumble_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts per 5-second window of web lines left-joined to profile changes within 50 seconds."""
    return _held_join(spark, data_dir, "stream_left_interval_join_tumble_5s", totals_within_50s, "50 seconds", "5 seconds")


def stream_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly figures per product over both feeds, revised by late lines and late profile changes."""
    folder = fresh_folder(spark, "stream_sales_report")
    web, store = (_orders(spark, data_dir, feed).withColumn("feed", F.lit(feed)) for feed in ("web", "store"))
    changes = stream_table(spark, table_path(data_dir, "profile_changes"), PROFILE_CHANGE_SCHEMA, FILES_PER_BATCH)
    job = SalesReport(folder)
    _run(job.start(web.unionByName(store), changes, f"{folder}/_checkpoint"))
    return job.result(spark)


def stream_left_interval_totals_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval join and windows as one SQL statement over the order and profile-change streams, run to the end."""
    job = IntervalTotalsSql(fresh_folder(spark, "stream_left_interval_totals_sql"))
    for last in (False, True):
        changes = stream_table(spark, table_path(data_dir, "profile_changes"), PROFILE_CHANGE_SCHEMA, FILES_PER_BATCH)
        _run(job.start(_orders(spark, data_dir), changes))
        if not last:
            job.finish(spark)
    return job.result(spark)
