"""Jobs over the profile change log: snapshots, validity intervals, temporal joins and
age enrichment of order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bands import age_band
from tidemark.functions.timefns import tumble_start, utc_date
from tidemark.operators.joins import lookup_with_default, sized_broadcast
from tidemark.operators.temporal import as_of_join, latest_versions, version_fields, version_intervals
from tidemark.sources.tables import read_orders, read_user_versions

PROFILE_COLS = ["handle", "display_name", "age"]
SNAPSHOT_COLS = ["user_id", "handle", "display_name", "age", "version_time", "change_seq"]
SNAPSHOT_INSTANT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def user_version_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = SNAPSHOT_INSTANT) -> DataFrame:
    """Every user's profile as it stood at ``at``; users whose first version is later are absent."""
    v = read_user_versions(spark, data_dir)
    at_col = F.timestamp_micros(F.lit(_micros(at)))
    return latest_versions(v, "user_id", PROFILE_COLS, at=at_col).select(*SNAPSHOT_COLS)


def _micros(t: dt.datetime) -> int:
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    d = t - epoch
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


USER_VERSION_AS_OF_SQL = """
SELECT user_id, handle, display_name, age, version_time, change_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY version_time DESC, change_seq DESC) AS rk
  FROM user_versions WHERE version_time <= TIMESTAMPTZ '2026-03-16 00:00:00+00')
WHERE rk = 1
"""


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: the latest change by (version_time, change_seq)."""
    return latest_versions(read_user_versions(spark, data_dir), "user_id", PROFILE_COLS).select(*SNAPSHOT_COLS)


CURRENT_USERS_UPSERT_SQL = USER_VERSION_AS_OF_SQL.replace(" WHERE version_time <= TIMESTAMPTZ '2026-03-16 00:00:00+00'", "")


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validity interval per distinct version: [valid_from, valid_to), open at the end."""
    iv = version_intervals(read_user_versions(spark, data_dir), "user_id", ["change_seq", "display_name", "age"])
    return iv.select("user_id", "change_seq", "display_name", "age", "valid_from", "valid_to")


USER_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_versions)
SELECT user_id, change_seq, display_name, age, version_time AS valid_from,
       lead(version_time) OVER (PARTITION BY user_id ORDER BY version_time, change_seq) AS valid_to
FROM v
"""

TEMPORAL_COLS = ["order_id", "user_id", "product", "amount", "event_time"]
TEMPORAL_VERSION_COLS = ["display_name", "age", "version_time", "change_seq"]


def temporal_user_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web line with its user's profile version current at the line's event time."""
    o = read_orders(spark, data_dir, "web").select(*TEMPORAL_COLS)
    v = read_user_versions(spark, data_dir)
    j = as_of_join(o, v, "user_id", "event_time", "user_id", ["display_name", "age"], how="inner")
    return j.select(*TEMPORAL_COLS, *version_fields("_version", TEMPORAL_VERSION_COLS))


_AS_OF_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_versions),
m AS (
  SELECT o.*, v.display_name, v.age, v.version_time, v.change_seq,
         row_number() OVER (PARTITION BY o.rid ORDER BY v.version_time DESC, v.change_seq DESC) AS rk
  FROM (SELECT *, row_number() OVER () AS rid FROM web_orders) o
  {join} v ON o.user_id = v.user_id AND v.version_time <= o.event_time)
"""

TEMPORAL_USER_JOIN_SQL = _AS_OF_SQL.format(join="JOIN") + """
SELECT order_id, user_id, product, amount, event_time, display_name, age, version_time, change_seq FROM m WHERE rk = 1
"""


def temporal_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web lines with a user that find no profile version at their event time, and why.

    A line misses exactly when its user's first version is later than the line (or the
    user has none), so one aggregate per user and an equi-join answer it.
    """
    o = read_orders(spark, data_dir, "web").where(F.col("user_id").isNotNull()).select("order_id", "user_id", "event_time")
    first = read_user_versions(spark, data_dir).groupBy("user_id").agg(F.min("version_time").alias("_first"))
    j = o.join(first, "user_id", "left")
    miss = j.where(F.col("_first").isNull() | (F.col("_first") > F.col("event_time")))
    reason = F.when(F.col("_first").isNull(), F.lit("no_profile")).otherwise(F.lit("before_first_version"))
    return miss.select("order_id", "user_id", "event_time", reason.alias("reason"))


TEMPORAL_JOIN_MISSES_SQL = """
WITH f AS (SELECT user_id, min(version_time) AS fv FROM user_versions GROUP BY 1)
SELECT o.order_id, o.user_id, o.event_time,
       CASE WHEN f.fv IS NULL THEN 'no_profile' ELSE 'before_first_version' END AS reason
FROM web_orders o LEFT JOIN f ON o.user_id = f.user_id
WHERE o.user_id IS NOT NULL AND (f.fv IS NULL OR f.fv > o.event_time)
"""


def age_band_hourly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly lines and amount per age band of the buyer's profile as of each order.

    Lines of one checkout share user and event time, hence also their version: they are
    reduced per (user, event time) before the as-of join.
    """
    o = read_orders(spark, data_dir, "web")
    c = o.groupBy("user_id", "event_time").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    v = read_user_versions(spark, data_dir)
    j = as_of_join(c, v, "user_id", "event_time", "user_id", ["age"], how="left")
    banded = j.select(
        tumble_start("event_time", "1 hour").alias("window_start"),
        age_band(F.col("_version.age")).alias("age_band"),
        "lines",
        "amount",
    )
    return banded.groupBy("window_start", "age_band").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("amount").cast("long").alias("total")
    )


AGE_BAND_HOURLY_SUM_SQL = _AS_OF_SQL.format(join="LEFT JOIN") + """
SELECT make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3600000000) AS window_start,
       CASE WHEN age IS NULL OR age < 0 THEN 'unknown'
            ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_band,
       count(*) AS lines, CAST(sum(amount) AS BIGINT) AS total
FROM m WHERE rk = 1 GROUP BY 1, 2
"""


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: lines, distinct products, amount, first and last order time,
    and the display name current at the end of the day."""
    o = read_orders(spark, data_dir, "web").where(F.col("user_id").isNotNull())
    daily = o.groupBy("user_id", utc_date("event_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product").alias("distinct_products"),
        F.sum("amount").cast("long").alias("total"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    # the last instant of the day: versions strictly before the next midnight apply
    day_end = F.timestamp_micros((F.unix_date(F.col("order_day")).cast("long") + F.lit(1)) * F.lit(86_400_000_000) - F.lit(1))
    facts = daily.withColumn("_day_end", day_end)
    v = read_user_versions(spark, data_dir)
    # one fact per user and day, and few versions per user: no key can be hot
    j = as_of_join(facts, v, "user_id", "_day_end", "user_id", ["display_name"], how="left", bucket="1 day", hot_rows=None)
    return j.select(
        "user_id", "order_day", "lines", "distinct_products", "total", "first_time", "last_time",
        F.col("_version.display_name").alias("display_name"),
    )


USER_DAILY_ACTIVITY_SQL = """
WITH d AS (
  SELECT user_id, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS order_day, count(*) AS lines,
         count(DISTINCT product) AS distinct_products, CAST(sum(amount) AS BIGINT) AS total,
         min(event_time) AS first_time, max(event_time) AS last_time
  FROM web_orders WHERE user_id IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT d.*, v.display_name,
         row_number() OVER (PARTITION BY d.user_id, d.order_day ORDER BY v.version_time DESC, v.change_seq DESC) AS rk
  FROM d LEFT JOIN user_versions v
    ON v.user_id = d.user_id AND epoch_us(v.version_time) < (epoch_us(CAST(d.order_day AS TIMESTAMP)) + 86400000000))
SELECT user_id, order_day, lines, distinct_products, total, first_time, last_time, display_name FROM m WHERE rk = 1
"""

ENRICH_COLS = ["order_id", "user_handle", "product", "amount"]


def handle_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile version per handle: handle, version_time, change_seq, age."""
    return latest_versions(read_user_versions(spark, data_dir), "handle", ["age"])


def enrich_age_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web line with the age of its handle's latest profile, 0 for an unknown handle.

    The dimension (one row per handle) is copied to every task when its size allows,
    so the order lines are never shuffled.
    """
    o = read_orders(spark, data_dir, "web").select(*ENRICH_COLS)
    j = lookup_with_default(o, handle_dimension(spark, data_dir), "user_handle", "handle", "age", 0)
    return j.select(*ENRICH_COLS, F.col("age").cast("int").alias("age"))


ENRICH_AGE_STATIC_SQL = """
WITH d AS (SELECT handle, arg_max_null(age, (version_time, change_seq)) AS age, true AS hit FROM user_versions GROUP BY 1)
SELECT o.order_id, o.user_handle, o.product, o.amount, CASE WHEN d.hit THEN d.age ELSE 0 END AS age
FROM web_orders o LEFT JOIN d ON o.user_handle = d.handle
"""


def enrich_age_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, web lines that get the default age, split by cause: a null handle, a
    handle known only up to case and blanks, or an unknown handle."""
    o = read_orders(spark, data_dir, "web")
    per_handle = o.groupBy(utc_date("event_time").alias("order_day"), "user_handle").agg(F.count(F.lit(1)).alias("lines"))
    handles = read_user_versions(spark, data_dir).select("handle").distinct()
    exact, _ = sized_broadcast(handles.withColumn("_hit", F.lit(True)))
    misses = per_handle.join(exact, per_handle["user_handle"] == exact["handle"], "left").where(F.col("_hit").isNull())
    norm = handles.select(F.lower(F.trim("handle")).alias("_norm")).distinct().withColumn("_loose", F.lit(True))
    norm, _ = sized_broadcast(norm)
    m = misses.join(norm, F.lower(F.trim(misses["user_handle"])) == norm["_norm"], "left")
    cause = (
        F.when(F.col("user_handle").isNull(), F.lit("null_handle"))
        .when(F.col("_loose").isNotNull(), F.lit("case_or_blank"))
        .otherwise(F.lit("unknown_handle"))
    )
    return m.groupBy("order_day", cause.alias("cause")).agg(F.sum("lines").cast("long").alias("lines"))


ENRICH_AGE_MISSES_SQL = """
WITH h AS (SELECT DISTINCT handle FROM user_versions),
n AS (SELECT DISTINCT lower(trim(handle)) AS nh FROM user_versions),
mi AS (
  SELECT o.* FROM web_orders o WHERE o.user_handle IS NULL OR o.user_handle NOT IN (SELECT handle FROM h))
SELECT CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS order_day,
       CASE WHEN user_handle IS NULL THEN 'null_handle'
            WHEN lower(trim(user_handle)) IN (SELECT nh FROM n) THEN 'case_or_blank'
            ELSE 'unknown_handle' END AS cause,
       count(*) AS lines
FROM mi GROUP BY 1, 2
"""


def _enrich_as_of(spark: SparkSession, data_dir: str, time: str) -> DataFrame:
    o = read_orders(spark, data_dir, "web")
    v = read_user_versions(spark, data_dir)
    return as_of_join(o, v, "user_handle", time, "handle", ["age"], how="left")


def enrich_age_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web line with the age of its handle's profile current at the event time, 0
    when none applies (a null age on the applicable version stays null)."""
    j = _enrich_as_of(spark, data_dir, "event_time")
    age = F.when(F.col("_version").isNotNull(), F.col("_version.age")).otherwise(F.lit(0))
    return j.select(*ENRICH_COLS, "event_time", age.cast("int").alias("age"))


def enrich_age_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web line with the age known when it arrived (versions become known at their
    version time), 0 when none is known, and the change_seq of the version used."""
    j = _enrich_as_of(spark, data_dir, "arrival_time")
    hit = F.col("_version").isNotNull()
    return j.select(
        *ENRICH_COLS,
        F.when(hit, F.col("_version.age")).otherwise(F.lit(0)).cast("int").alias("age"),
        F.col("_version.change_seq").alias("known_version"),
    )


_ENRICH_AS_OF_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_versions),
m AS (
  SELECT o.*, v.age AS vage, v.change_seq AS vseq, v.handle AS vh,
         row_number() OVER (PARTITION BY o.rid ORDER BY v.version_time DESC, v.change_seq DESC) AS rk
  FROM (SELECT *, row_number() OVER () AS rid FROM web_orders) o
  LEFT JOIN v ON o.user_handle = v.handle AND v.version_time <= o.{time})
"""

ENRICH_AGE_EVENT_TIME_SQL = _ENRICH_AS_OF_SQL.format(time="event_time") + """
SELECT order_id, user_handle, product, amount, event_time, CASE WHEN vh IS NULL THEN 0 ELSE vage END AS age
FROM m WHERE rk = 1
"""

ENRICH_AGE_ON_ARRIVAL_SQL = _ENRICH_AS_OF_SQL.format(time="arrival_time") + """
SELECT order_id, user_handle, product, amount, CASE WHEN vh IS NULL THEN 0 ELSE vage END AS age, vseq AS known_version
FROM m WHERE rk = 1
"""
