"""Running aggregates over an ordered relation, split into time buckets.

A running maximum or sum "over all earlier rows" is a window with an unbounded
preceding frame.  Written naively (``partitionBy(key).orderBy(t)``) every row of a key
lands in one task, and with no key at all the whole table does.  Here the order is cut
into buckets that follow it (for example the minute of the ordering timestamp):

1. each (key, bucket) is reduced to one partial aggregate (map-side combined);
2. the small table of partials gets its own running aggregate over earlier buckets;
3. that prefix is joined back, and a window partitioned by (key, bucket) finishes the
   job inside each bucket.

A hot key is therefore spread over as many tasks as it has buckets, and a scan with
no key at all still runs in parallel.  The bucket table grows with the time span, not
with the rows.

For keys that are not hot the buckets would only add work (their bucket table is about
as large as the rows), so keys are first split by a map-side-combined count: keys with
more than ``hot_rows`` rows take the bucketed path, all others a plain window per key,
whose partitions then hold at most ``hot_rows`` rows each.  The hot keys form a small
table (at most rows / hot_rows keys) that is broadcast after a size check.

Bucket width adapts to each hot key: the same aggregate that counts a key's rows finds
its time span, and the width is chosen so that a bucket holds about
``bucket_rows`` of the key's rows on average (never wider than ``bucket_micros``).  A key
with a third of all rows is thus cut into proportionally more, narrower buckets.  A
bucket that still holds several times its share (a burst inside a short time range) is
split once more by its own density, so a hot bucket is spread over several tasks too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# frame names: rows strictly before, rows up to and including, or every row whose single
# order value is <= the current one (ties included)
BEFORE = "before"
THROUGH = "through"
TIES = "ties"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``"max"``, ``"min"`` or ``"sum"`` of ``value``, written to ``name``."""

    name: str
    kind: str
    value: Column


def _agg(kind: str, c: Column) -> Column:
    return {"max": F.max, "min": F.min, "sum": F.sum}[kind](c)


def _combine(kind: str, a: Column, b: Column) -> Column:
    if kind == "max":
        return F.greatest(a, b)
    if kind == "min":
        return F.least(a, b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def _key_columns(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by a null flag and a non-null value, so null keys group together
    and the keys can be plain equi-join keys that keep the partitioning for the window."""
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.StringType):
            default = F.lit("")
        elif isinstance(dtype, T.TimestampType):
            default = F.timestamp_micros(F.lit(0))
        else:
            default = F.lit(0).cast(dtype)
        df = df.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(f"_kv{i}", F.coalesce(F.col(k), default))
        cols += [f"_kn{i}", f"_kv{i}"]
    return df, cols


# keys with more rows than this are scanned in time buckets
HOT_ROWS = 200_000
# rows a time bucket of a hot key should hold on average
BUCKET_ROWS = 1_000_000
# a hot-key table larger than this is joined by shuffle rather than broadcast
HOT_KEYS_BROADCAST_LIMIT = 1_000_000


def _frame(w, order_values, frame):
    w = w.orderBy(*order_values)
    if frame == BEFORE:
        return w.rowsBetween(Window.unboundedPreceding, -1)
    if frame == THROUGH:
        return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return w.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket_micros: int,
    aggregates: Sequence[Running],
    frame: str = THROUGH,
    hot_rows: int | None = HOT_ROWS,
    bucket_rows: int | None = BUCKET_ROWS,
) -> DataFrame:
    """Add one column per ``Running`` holding its aggregate over the frame of each row.

    ``order[0]`` must be a timestamp; buckets are intervals of it, at most
    ``bucket_micros`` wide.  ``frame`` is ``BEFORE`` (rows strictly earlier in ``order``),
    ``THROUGH`` (earlier rows and the row itself) or ``TIES`` (rows whose single order
    value is at most the row's, rows at the same value included).  A key holding null
    is a group of its own.  ``hot_rows=None`` skips the search for hot keys, for callers
    whose keys are known to hold few rows each; ``bucket_rows=None`` keeps buckets at
    ``bucket_micros`` instead of sizing them from the data (for small inputs).
    """
    if frame == TIES and len(order) != 1:
        raise ValueError("a frame with ties needs exactly one order column")
    d, kcols = _key_columns(df, keys)
    for a in aggregates:
        d = d.withColumn(f"_v_{a.name}", a.value)
    scan = _by_instant if frame == TIES else _bucketed
    t = F.unix_micros(F.col(order[0]))
    stats = [F.count(F.lit(1)).alias("_cnt"), F.min(t).alias("_lo"), F.max(t).alias("_hi")]
    if keys and hot_rows is None:
        return _finish(_plain(d, kcols, order, aggregates, frame))
    if not keys:
        if bucket_rows is None:
            width, largest = bucket_micros, 0
        else:
            row = d.agg(*stats).first()
            width = _width(row["_cnt"], row["_lo"], row["_hi"], bucket_micros, bucket_rows)
            largest = row["_cnt"] or 0
        d = d.withColumn("_b", floor_div(t, width))
        return _finish(scan(d, kcols, order, aggregates, frame, bucket_rows, largest))
    hot = d.groupBy(*kcols).agg(*stats).where(F.col("_cnt") > F.lit(hot_rows))
    span = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double")
    if bucket_rows is None:
        width = F.lit(bucket_micros).cast("long")
    else:
        even = F.floor(span * F.lit(float(bucket_rows)) / F.col("_cnt"))
        width = F.greatest(F.lit(1), F.least(F.lit(float(bucket_micros)), even)).cast("long")
    hot = hot.select(*kcols, width.alias("_width"), "_cnt").persist()
    n_hot, largest = hot.agg(F.count(F.lit(1)), F.max("_cnt")).first()
    hot = hot.drop("_cnt")
    if n_hot == 0:
        hot.unpersist()
        return _finish(_plain(d, kcols, order, aggregates, frame))
    hot_side = F.broadcast(hot) if n_hot <= HOT_KEYS_BROADCAST_LIMIT else hot
    tagged = d.join(hot_side, on=kcols, how="left")
    cold = _plain(tagged.where(F.col("_width").isNull()), kcols, order, aggregates, frame)
    warm = tagged.where(F.col("_width").isNotNull()).withColumn("_b", floor_div(t, F.col("_width")))
    warm = scan(warm, kcols, order, aggregates, frame, bucket_rows, largest).drop("_b")
    return _finish(cold.drop("_width").unionByName(warm.drop("_width")))


def _width(count, lo, hi, bucket_micros: int, bucket_rows: int) -> int:
    """Bucket width in microseconds for ``count`` rows spread over [lo, hi]."""
    if not count or lo is None:
        return bucket_micros
    return max(1, min(bucket_micros, (hi - lo + 1) * bucket_rows // count))


def _plain(d: DataFrame, kcols, order, aggregates, frame) -> DataFrame:
    w = _frame(Window.partitionBy(*kcols), [F.col(o) for o in order], frame)
    out = d
    for a in aggregates:
        out = out.withColumn(a.name, _agg(a.kind, F.col(f"_v_{a.name}")).over(w))
    return out


def _finish(out: DataFrame) -> DataFrame:
    helper = [c for c in out.columns if c.startswith(("_kn", "_kv", "_v_", "_q_")) or c in ("_b", "_width")]
    return out.drop(*helper)


# a bucket holding more than this many times its target rows is split again
SPLIT_FACTOR = 4


def _split_hot_buckets(d: DataFrame, kcols, order, bucket_rows: int | None, largest: int) -> DataFrame:
    """Add ``_s``, a sub-bucket that splits any bucket holding more than
    ``SPLIT_FACTOR * bucket_rows`` rows into intervals of its own average density; 0 in
    all other buckets.  (bucket, sub-bucket) still follows the order.  Skipped when no
    group has enough rows to fill such a bucket."""
    if bucket_rows is None or largest <= SPLIT_FACTOR * bucket_rows:
        return d.withColumn("_s", F.lit(0).cast("long"))
    t = F.unix_micros(F.col(order[0]))
    stats = d.groupBy(*kcols, "_b").agg(F.count(F.lit(1)).alias("_n"), F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    dense = stats.where(F.col("_n") > F.lit(SPLIT_FACTOR * bucket_rows))
    span = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double")
    sub = F.greatest(F.lit(1.0), F.floor(span * F.lit(float(bucket_rows)) / F.col("_n"))).cast("long")
    dense = dense.select(*kcols, "_b", sub.alias("_sw")).persist()
    n_dense = dense.count()
    if n_dense == 0:
        return d.withColumn("_s", F.lit(0).cast("long"))
    side = F.broadcast(dense) if n_dense <= HOT_KEYS_BROADCAST_LIMIT else dense
    tagged = d.join(side, on=[*kcols, "_b"], how="left")
    return tagged.withColumn("_s", F.coalesce(floor_div(t, F.col("_sw")), F.lit(0).cast("long"))).drop("_sw")


def _bucketed(d: DataFrame, kcols, order, aggregates, frame, bucket_rows: int | None = None, largest: int = 0) -> DataFrame:
    values = [F.col(o) for o in order]
    d = _split_hot_buckets(d, kcols, order, bucket_rows, largest)
    parts = ["_b", "_s"]
    partials = d.groupBy(*kcols, *parts).agg(*[_agg(a.kind, F.col(f"_v_{a.name}")).alias(f"_p_{a.name}") for a in aggregates])
    prior_w = Window.partitionBy(*kcols).orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    prior = partials.select(
        *kcols,
        *parts,
        *[_agg(a.kind, F.col(f"_p_{a.name}")).over(prior_w).alias(f"_q_{a.name}") for a in aggregates],
    )

    joined = d.join(prior, on=[*kcols, *parts], how="inner")
    inner_w = _frame(Window.partitionBy(*kcols, *parts), values, frame)
    out = joined
    for a in aggregates:
        inner = _agg(a.kind, F.col(f"_v_{a.name}")).over(inner_w)
        out = out.withColumn(a.name, _combine(a.kind, F.col(f"_q_{a.name}"), inner))
    return out.drop(*[f"_q_{a.name}" for a in aggregates], "_s")


def _by_instant(d: DataFrame, kcols, order, aggregates, frame, bucket_rows: int | None = None, largest: int = 0) -> DataFrame:
    """The scan of a frame with ties: rows of one key at one instant share their result.

    They are first reduced to one row, combined map-side, so an instant with very many rows is no
    window task of its own; the results are joined back to the rows.
    """
    at = [*kcols, "_b", order[0]]
    instants = d.groupBy(*at).agg(*[_agg(a.kind, F.col(f"_v_{a.name}")).alias(f"_v_{a.name}") for a in aggregates])
    scanned = _bucketed(instants, kcols, order, aggregates, THROUGH, bucket_rows, largest)
    return d.join(scanned.select(*at, *[a.name for a in aggregates]), at)


def time_bucket(ts: str | Column, size_micros: int) -> Column:
    """Bucket number of a timestamp: epoch microseconds divided by ``size_micros``, rounded down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return floor_div(F.unix_micros(c), size_micros)


def floor_div(micros: Column, n: int | Column) -> Column:
    """Exact integer ``floor(micros / n)``, also for negative values."""
    n = F.lit(n) if isinstance(n, int) else n
    return ((micros - F.pmod(micros, n)) / n).cast("long")
