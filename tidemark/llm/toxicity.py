"""Toxicity scores from a character n-gram linear classifier with naive Bayes features.

A text's features are the distinct character n-grams in it, each worth the log ratio of its
frequency in toxic and in clean training texts.  A logistic regression on these scaled features
gives the score.  Learning uses a bounded sample of labelled texts, spread over tasks; scoring runs
over every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.chars import IS_SPACE, Characters, characters_of
from tidemark.llm.language import held_out_fold
from tidemark.llm.tables import id_and, kept, read_table
from tidemark.llm.words import pieces

SAMPLE_PER_CLASS = 8_000  # labelled texts that learning reads at most of either class
PIECE_BYTES = 2 << 20  # a piece's n-grams take many times its size
ORDERS = (4, 5, 6)
BUCKETS = 1 << 20
MIN_Z = 2.0  # an n-gram is a feature if its log ratio exceeds this many standard errors
PENALTY = 1e-3
STEPS = 100


@dataclass
class ToxicityModel:
    weights: np.ndarray  # per bucket: log-count ratio times learned coefficient, 0 for no feature
    intercept: float


def _buckets(chars: Characters) -> Iterator[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram that begins at each character.

    White space counts as one kind of character; padding between texts hashes to n-grams of its own.
    """
    codes = np.where(IS_SPACE[chars.small()], 32, chars.codes).astype(np.uint32)
    codes = np.concatenate([codes, np.zeros(max(ORDERS), np.uint32)])
    rolling = np.zeros(len(chars.codes), np.uint32)
    for i in range(max(ORDERS)):
        rolling = (rolling ^ codes[i : i + len(rolling)]) * np.uint32(0x9E3779B1)
        rolling ^= rolling >> np.uint32(15)
        if i + 1 in ORDERS:
            yield (rolling * np.uint32(0x85EBCA77 + 2 * i)) >> np.uint32(12)


def _distinct(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each text, the buckets of its n-grams, each once; only those that ``wanted`` marks, if given."""
    chars = characters_of(texts)
    by_order = list(_buckets(chars))
    last_seen = np.zeros(BUCKETS, np.int32)
    for start, length in zip(chars.text_at, chars.lengths):
        buckets = np.concatenate([b[start : start + length] for b in by_order])
        if wanted is not None:
            buckets = buckets[wanted[buckets]]
        number = np.arange(len(buckets), dtype=np.int32)
        last_seen[buckets] = number
        yield buckets[last_seen[buckets] == number]


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram of a task's texts, how many clean and how many toxic texts hold it."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for piece in pieces(batches, most=PIECE_BYTES):
        for label, buckets in zip(piece["toxic"].to_pylist(), _distinct(piece["text"])):
            counts[label, buckets] += 1
    found = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(a) for a in (found, *counts[:, found])], ["bucket", "clean", "toxic"])


def _log_ratios(sample: DataFrame, clean_texts: int, toxic_texts: int) -> np.ndarray:
    """Per bucket, the log ratio of its n-gram's frequency in toxic and in clean texts; 0 for no feature."""
    counts = sample.mapInArrow(_count_texts, "bucket long, clean long, toxic long").groupBy("bucket").agg((F.sum("clean") + 0.5).alias("clean"), (F.sum("toxic") + 0.5).alias("toxic"))
    ratio = F.log(F.col("toxic") / (toxic_texts + 1)) - F.log(F.col("clean") / (clean_texts + 1))
    sure = F.abs("ratio") > MIN_Z * F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    found = counts.withColumn("ratio", ratio).where(sure).select("bucket", "ratio").toPandas()  # at most BUCKETS rows
    ratios = np.zeros(BUCKETS)
    ratios[found["bucket"]] = found["ratio"]
    return ratios


def _vectors(sample: DataFrame, ratios: np.ndarray) -> DataFrame:
    """The sample as toxic, weight and a sparse vector of log ratios, one place per feature."""
    shared = sample.sparkSession.sparkContext.broadcast(ratios)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = shared.value
        place = np.cumsum(ratios != 0, dtype=np.int32) - 1
        for piece in pieces(batches, most=PIECE_BYTES):
            found = [np.sort(buckets) for buckets in _distinct(piece["text"], ratios != 0)]
            bucket = np.concatenate(found)
            first = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            sparse, size = np.zeros(len(piece), np.int8), np.full(len(piece), place[-1] + 1, np.int32)
            lists = [pa.ListArray.from_arrays(first, pa.array(values)) for values in (place[bucket], ratios[bucket])]
            vector = pa.StructArray.from_arrays([pa.array(sparse), pa.array(size), *lists], ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([piece["toxic"], piece["weight"], vector], ["toxic", "weight", "features"])

    plain = StructType.fromDDL("toxic int, weight double").add("features", VectorUDT.sqlType())
    typed = StructType.fromDDL("toxic int, weight double").add("features", VectorUDT())
    # a reader holds a row group's vectors at once: groups of about a hundred texts keep that small
    return kept(sample.mapInArrow(build, plain), "toxicity", typed, **{"parquet.block.size": 1 << 20})


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> ToxicityModel:
    """Learn from texts whose id has a ``toxic`` label of 0 or 1.

    At most ``SAMPLE_PER_CLASS`` texts of either class are used, the first by a hash of their id,
    and weighted so that the classes keep their shares among all labels.  The chosen ids and the
    model (one row per feature) are therefore bounded, whatever the size of the corpus.  Without
    texts of both classes, or n-grams that tell them apart, every text scores the share of toxic ones.
    """
    known = labels.where("toxic in (0, 1)").select(id_column, F.col("toxic").cast("int").alias("toxic"))
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    first = [known.where(F.col("toxic") == c).orderBy(F.xxhash64(id_column), id_column).limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    weight = F.when(F.col("toxic") == 1, max(1.0, totals.get(1, 0) / SAMPLE_PER_CLASS)).otherwise(max(1.0, totals.get(0, 0) / SAMPLE_PER_CLASS))
    chosen = first[0].union(first[1]).withColumn("weight", weight)
    sample = kept(docs.join(F.broadcast(chosen), id_column).repartition(id_column).select("text", "toxic", "weight"), "toxicity")
    rows = {row["toxic"]: row for row in sample.groupBy("toxic").agg(F.count("*").alias("texts"), F.sum("weight").alias("weight")).collect()}
    ratios = _log_ratios(sample, rows[0]["texts"], rows[1]["texts"]) if len(rows) == 2 else np.zeros(BUCKETS)
    if not ratios.any():
        clean, toxic = (rows[c]["weight"] if c in rows else 0.0 for c in (0, 1))
        return ToxicityModel(ratios.astype(np.float32), float(np.log((toxic + 1e-4) / (clean + 1e-4))))
    regression = LogisticRegression(labelCol="toxic", weightCol="weight", regParam=PENALTY, standardization=False, maxIter=STEPS)
    fitted = regression.fit(_vectors(sample, ratios))
    weights = ratios.copy()
    weights[ratios != 0] *= fitted.coefficients.toArray()
    return ToxicityModel(weights.astype(np.float32), fitted.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """Score every whole text from 0 to 1; higher is likelier toxic.

    Null and empty texts get the score of a text without any known n-gram.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        wanted = weights != 0
        for piece in pieces(batches, most=PIECE_BYTES):
            margin = np.array([weights[buckets].sum(dtype=np.float64) for buckets in _distinct(piece["text"], wanted)]) + shared.value.intercept
            yield pa.RecordBatch.from_arrays([piece["id"], pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))], ["id", "score"])

    return docs.select(F.col(id_column).alias("id"), "text").mapInArrow(score, id_and(docs, id_column, "score double")).withColumnRenamed("id", id_column)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one fold in five is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = held_out_fold("doc_id", 5, 0)
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
