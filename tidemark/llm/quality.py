"""Quality filter: hashed n-gram log-likelihood ratio between trusted texts and the raw corpus.

Two multinomials over hashed word unigrams and bigrams are counted, one on documents marked as
trusted and one on the whole corpus.  A document's score is the mean log ratio of its n-grams:
above zero it reads more like trusted text than the corpus does, far below zero it is made of
n-grams that trusted text hardly has.  Every document is compared with one fixed threshold, so
reruns decide alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import id_and, read_table
from tidemark.llm.words import BLANKS, mixed, pieces, runs_of, words_of

TRUSTED_ROWS = 20_000  # trusted documents that the target model learns from at most
BUCKETS = 1 << 16  # size of the model, whatever the corpus
THRESHOLD = -0.12  # nats per n-gram
PRIOR = 10.0  # occurrences added to both the seen and the expected count; rare n-grams stay near 0
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 10
WINDOW = 5
MAX_REPEATED_PERCENT = 20

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_BLANK_TEXT = BLANKS.decode()


def _buckets(hashes: np.ndarray) -> np.ndarray:
    """Model buckets of all unigrams and bigrams of one text."""
    both = np.concatenate([mixed(hashes), runs_of(hashes, 2)])
    return (both >> np.uint64(48)).astype(np.int64) & (BUCKETS - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for piece in pieces(batches):
        words = words_of(piece["text"])
        trusted = piece["trusted"].to_pylist()
        for i, (start, end) in enumerate(zip(words.first, words.first[1:])):
            found = _buckets(words.hashes[start:end])
            counts[0] += np.bincount(found, minlength=BUCKETS)
            if trusted[i]:
                counts[1] += np.bincount(found, minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "raw", "trusted"])


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw probability for each of the ``BUCKETS`` n-gram buckets.

    ``docs`` has ``text`` and a boolean ``trusted``.  All texts are counted; the driver receives
    one row per bucket, never more than ``BUCKETS``.  Without trusted texts every ratio is 0.
    """
    partial = docs.select("text", "trusted").mapInArrow(_count_ngrams, "bucket long, raw long, trusted long")
    rows = partial.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas()
    raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[rows["bucket"]], trusted[rows["bucket"]] = rows["raw"], rows["trusted"]
    if not trusted.sum():
        return np.zeros(BUCKETS)
    expected = raw * (trusted.sum() / raw.sum())
    return np.log((trusted + PRIOR) / (expected + PRIOR))


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside any ``WINDOW``-word run that occurs at least twice in the text."""
    runs = runs_of(hashes, WINDOW)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = np.flatnonzero(again)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _repeated_lines(text: str | None) -> int:
    seen: set[str] = set()
    repeated = 0
    for line in (text or "").split("\n"):
        if line.strip(_BLANK_TEXT):
            repeated += line in seen
            seen.add(line)
    return repeated


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def quality_scores(docs: DataFrame, ratios: np.ndarray, id_column: str = "doc_id") -> DataFrame:
    """Word and repetition measures of every whole text with its mean log ratio ``score``.

    Null and empty texts have zero for all measures and score 0.
    """
    table = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece["text"])
            data, first = words.data, words.first
            in_word = _STARTS_CHARACTER[data] & ~np.isin(data, list(BLANKS))
            repeats, scores = [], []
            for start, end in zip(first, first[1:]):
                hashes = words.hashes[start:end]
                repeats.append(_repeated_words(hashes))
                scores.append(float(table.value[_buckets(hashes)].mean(dtype=np.float64)) if end > start else 0.0)
            lines = [_repeated_lines(t) for t in piece["text"].to_pylist()]
            columns = [piece["id"], np.diff(first), words.count_bytes(in_word), words.count_bytes(_IS_SYMBOL[data]), lines, repeats, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], ["id", *names])

    names = [part.split()[0] for part in MEASURES.split(", ")]
    rows = docs.select(F.col(id_column).alias("id"), "text").mapInArrow(measure, id_and(docs, id_column, MEASURES))
    return rows.withColumnRenamed("id", id_column)


def with_verdict(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scores.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents against those whose quality label is 1.

    The raw corpus is counted whole.  Of the trusted documents the first ``TRUSTED_ROWS`` by a hash
    of their id are used, so their ids can be sent to every task and no text is moved.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS).withColumn("trusted", F.lit(True))
    marked = docs.join(F.broadcast(good), "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    scored = with_verdict(quality_scores(docs, log_ratios(marked)))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
