"""Exact top-k search by inner product over vectors bucketed by length.

Vectors of similar length share a bucket.  A query's k-th best product so far, divided by its own
length and the bucket's greatest, is the least cosine that could still matter there.  From it each
bucket is either skipped, or narrowed by whichever leaves fewer vectors: their lengths, or the range
that the query's strongest coordinates allow.  Products of the vectors left are then computed
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import kept, read_table

BUCKET_ROWS = 4096
QUERY_ROWS = 1024
FOCUS = 3  # strongest coordinates of a query that narrow a bucket
SCALE = 256
LIMIT = np.iinfo(np.int64).max
EVERY = 50  # ids divisible by this are queries


def _matrix(column: pa.Array) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, -k)[-k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


class _Bucket:
    """Vectors of one bucket with what pruning needs."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        order = np.argsort(-self.lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], self.lengths[order]
        self.unit = (self.vectors / np.maximum(self.lengths, 1e-300)[:, None]).T.copy()

    def near(self, query: np.ndarray, least: float) -> np.ndarray | slice:
        """Vectors whose product with ``query`` could reach ``least``."""
        length = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        if least <= 0 or not length or not len(self.ids):
            return slice(None)
        cosine = least / (length * max(self.lengths[0], 1e-300)) - 1e-9
        if cosine > 1:
            return slice(0, 0)
        long_enough = int(np.searchsorted(-self.lengths, -(least / length) + 1e-6, side="right"))
        angle = np.arccos(cosine)
        unit = query / length
        inside = np.ones(long_enough, bool)
        for f in np.argsort(-np.abs(unit), kind="stable")[:FOCUS]:
            own = np.arccos(np.clip(unit[f], -1, 1))
            low, high = np.cos(min(own + angle, np.pi)) - 1e-9, np.cos(max(own - angle, 0.0)) + 1e-9
            inside &= (self.unit[f, :long_enough] >= low) & (self.unit[f, :long_enough] <= high)
        found = np.flatnonzero(inside)
        return found if 2 * len(found) < long_enough else slice(0, long_enough)  # gathering few rows beats reading all


def _search(queries: pa.Table, bucket: pa.Table, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its id, and the ids and products of the bucket's k best that reach its threshold."""
    held = _Bucket(bucket["vec_id"].to_numpy(), _matrix(bucket["vector"].combine_chunks()))
    vectors = _matrix(queries["vector"].combine_chunks())
    width = max(vectors.shape[1], held.vectors.shape[1])
    vectors, held.vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, held.vectors))
    held.unit = np.pad(held.unit, ((0, width - len(held.unit)), (0, 0)))
    for own, vector, least in zip(queries["vec_id"].to_pylist(), vectors, queries["least"].to_pylist()):
        near = held.near(vector, float("-inf") if least is None else least)
        ids, scores = held.ids[near], held.vectors[near] @ vector
        if len(ids) and held.lengths[0] * np.sqrt((vector.astype(np.float64) ** 2).sum()) >= 2.0**62:  # products may leave 64 bits
            about = held.vectors[near].astype(np.float64) @ vector.astype(np.float64)
            scores = np.where(np.abs(about) < 2.0**63, scores, np.where(about > 0, LIMIT, -LIMIT))
        others = ids != own
        ids, scores = ids[others], scores[others]
        top = _best(scores, ids, k)
        yield own, ids[top], scores[top]


FOUND = "query_id long, vec_id long, score long"


def _rows(found: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    parts = [(np.full(len(ids), own), ids, scores) for own, ids, scores in found]
    columns = [np.concatenate([p[i] for p in parts]).astype(np.int64) if parts else np.empty(0, np.int64) for i in range(3)]
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    Both tables have ``vec_id`` and an integer array ``vector``.  Returns query_id, rank from 1,
    vec_id and score; ties go to the smaller vec_id, and a query never finds its own id.  Vectors are
    not null; repeated rows are found each.  A product beyond 64 bits counts as the largest they hold.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = kept(vectors.select("vec_id", "vector", length.alias("length")), "top-products")
    n = rows.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    # the longest vectors give every query a first threshold; they fit one bucket
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(BUCKET_ROWS).select("vec_id", "vector").toArrow()
    seeds = vectors.sparkSession.sparkContext.broadcast(longest)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = pa.Table.from_batches([batch]).append_column("least", pa.nulls(len(batch), pa.int64()))
            least = [int(scores[k - 1]) if len(scores) >= k else None for _, _, scores in _search(asked, seeds.value, k)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], ["vec_id", "vector", "least"])

    started = kept(queries.select("vec_id", "vector").mapInArrow(begin, "vec_id long, vector array<long>, least long"), "top-products")
    query_groups = 1 + started.count() // QUERY_ROWS

    # buckets of like length; one with many vectors of the same length is dealt out further
    steps = max(1, n // BUCKET_ROWS)
    bounds = sorted(set(rows.agg(F.percentile_approx("length", [i / steps for i in range(1, steps)] or [0.5], 10_000)).first()[0]))
    step = F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: b < F.col("length")))
    binned = rows.withColumn("step", step)
    deals = binned.groupBy("step").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("deals"))
    number = F.sum("deals").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    numbered = deals.withColumn("before", F.coalesce(number, F.lit(0)))
    dealt = dict(deals.collect())  # one row for each of the bounds
    starts = [sum(n for s, n in dealt.items() if s < i) for i in range(len(bounds) + 2)]
    bucketed = binned.join(numbered, "step").withColumn("bucket", (F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("deals"))).cast("long"))

    # a product is at most the two lengths multiplied, so short vectors of later buckets alone are out
    own = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    needed = F.coalesce(F.try_divide(F.col("least") - 1.0, own) * (1 - 1e-9), F.lit(0.0))
    first = F.element_at(F.lit(starts).cast("array<long>"), F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: b < needed)) + 1)
    asked = started.select(F.pmod(F.xxhash64("vec_id"), F.lit(query_groups)).cast("int").alias("group"), "vec_id", "vector", "least", first.alias("first"))
    last = F.lit(starts[-1] - 1).cast("long")
    asked = asked.where(F.col("first") <= last).withColumn("bucket", F.explode(F.sequence("first", last))).drop("first")
    wanted = asked.select(F.col("group").alias("by_group"), F.col("bucket").alias("wanted")).distinct()
    held = bucketed.join(wanted, F.col("bucket") == F.col("wanted")).select(F.col("by_group").alias("group"), F.col("wanted").alias("bucket"), "vec_id", "vector")

    def search(queries: pa.Table, bucket: pa.Table) -> pa.Table:
        return _rows(_search(queries, bucket, k) if len(queries) and len(bucket) else iter(()))

    found = asked.groupBy("group", "bucket").cogroup(held.groupBy("group", "bucket")).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every ``EVERY``-th vector among all vectors, in integer steps of 1/256.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.col("embedding").isNotNull() & F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(sound).select("vec_id", F.transform(wide, lambda x: F.floor(x * SCALE)).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
