"""Language identification of whole texts, also where several languages are mixed.

Every word gets a score per language from character trigrams.  The script of a word narrows its
candidates to the languages that were seen in that script.  Viterbi's algorithm then labels the
words of a text, paying ``SWITCH_PENALTY`` for each change of language, so single odd words follow
their neighbours and only real passages become spans of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chars import IS_LETTER, Characters, characters_of
from tidemark.llm.tables import id_and, read_table
from tidemark.llm.words import pieces

PIECE_BYTES = 2 << 20  # the arrays of a piece take many times its size
BUCKETS = 1 << 15  # trigram table per language
SWITCH_PENALTY = 12.0  # nats that a change of language costs
MIN_SCRIPT_SHARE = 0.01  # of a language's letters, for the script to make it a candidate
SMOOTHING = 0.5
UNDETERMINED = "und"

# First code points of script blocks, in order; each range ends where the next begins.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other_indic"), (0x0E00, "thai"), (0x0E80, "other_asian"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3130, "hangul"), (0x3190, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"),
    (0xFB50, "arabic"), (0xFE00, "other"), (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "other"), (0x20000, "han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])


@dataclass
class Trigrams:
    """The letters of some texts: where they are, which word they belong to, their trigram's bucket."""

    at: np.ndarray
    word_starts: np.ndarray  # indexes into at
    buckets: np.ndarray
    scripts: np.ndarray  # script of each word's first letter


def _trigrams(chars: Characters) -> Trigrams:
    letter = IS_LETTER[chars.small()]
    at = np.flatnonzero(letter)
    codes = np.where(letter, chars.codes, 0).astype(np.uint32)
    mixed = (codes[at - 1] * np.uint32(0x9E3779B1) + codes[at]) * np.uint32(0x85EBCA77) + codes[at + 1]
    buckets = (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
    word_starts = np.flatnonzero(~letter[at - 1])
    scripts = _RANGE_SCRIPT[np.searchsorted(_RANGE_STARTS, chars.codes[at[word_starts]], side="right") - 1]
    return Trigrams(at, word_starts, buckets.astype(np.int64), scripts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language; letters per script follow in the buckets from ``BUCKETS`` on."""
    size = BUCKETS + len(SCRIPTS)
    counts: dict[str, np.ndarray] = {}
    for piece in pieces(batches, most=PIECE_BYTES):
        chars = characters_of(piece["text"])
        grams = _trigrams(chars)
        ends = np.searchsorted(grams.at, np.append(chars.text_at, len(chars.codes)))
        word_ends = np.searchsorted(grams.word_starts, ends)
        word_letters = np.diff(np.append(grams.word_starts, len(grams.at)))
        for i, lang in enumerate(piece["lang"].to_pylist()):
            total = counts.setdefault(lang, np.zeros(size, np.int64))
            total[:BUCKETS] += np.bincount(grams.buckets[ends[i] : ends[i + 1]], minlength=BUCKETS)
            words = slice(word_ends[i], word_ends[i + 1])
            total[BUCKETS:] += np.bincount(grams.scripts[words], word_letters[words], len(SCRIPTS)).astype(np.int64)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # by language and bucket
    barred: np.ndarray  # by script and language: 0 for candidates, a prohibitive score for others
    known: np.ndarray  # scripts that some language uses


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count trigrams per ``lang`` over all ``docs`` that have a text and a language.

    The driver receives at most ``BUCKETS`` rows per language.
    """
    counts = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(_count, "lang string, bucket long, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[rows["bucket"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    grams, letters = table[:BUCKETS] + SMOOTHING, table[BUCKETS:]
    candidate = letters >= MIN_SCRIPT_SHARE * np.maximum(letters.sum(0), 1)
    known = candidate.any(1)
    candidate |= ~known[:, None]  # a script that nobody was seen in excludes nobody
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32).T.copy(), np.where(candidate, 0, -1e4).astype(np.float32), known)


def _viterbi(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best language of each word; text ``i`` has words ``first[i]:first[i + 1]``.

    All texts advance together, one word a step, the longest first so that those still running
    stay in front.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    begin = first[:-1][order]
    came_from = np.empty(scores.shape, np.uint8)
    same = np.arange(scores.shape[1], dtype=np.uint8)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    for step, n in enumerate(running):
        at = begin[:n] + step
        now = best[:n]
        top = now.argmax(1)
        switched = now[np.arange(n), top][:, None] - SWITCH_PENALTY
        came_from[at] = np.where(now >= switched, same, top[:, None])
        np.maximum(now, switched, out=now)
        now -= switched
        now += scores[at]
    path = np.empty(len(scores), np.uint8)
    state = best.argmax(1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = begin[:n] + step
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id") -> DataFrame:
    """Predict the language of every whole text.

    Returns the id, ``lang_pred`` (the language with most letters), ``score`` (its share of the
    letters), ``known`` (the share of letters in scripts that some language uses) and ``spans``:
    stretches of one language as character offsets.  A text that is null or has no letter is ``und``
    with scores of 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = [*shared.value.languages, UNDETERMINED]
        for piece in pieces(batches, most=PIECE_BYTES):
            chars = characters_of(piece["text"])
            grams = _trigrams(chars)
            n = len(piece)
            if not len(grams.at) or len(languages) == 1:
                none = pa.array([[]] * n, SPANS)
                yield pa.RecordBatch.from_arrays([piece["id"], pa.array([UNDETERMINED] * n), pa.array([0.0] * n), pa.array([0.0] * n), none], FIELDS)
                continue
            scores = shared.value.barred[grams.scripts]
            for number, log_prob in enumerate(shared.value.log_prob):
                scores[:, number] += np.add.reduceat(log_prob[grams.buckets], grams.word_starts)
            starts = grams.at[grams.word_starts]
            letters = np.diff(np.append(grams.word_starts, len(grams.at)))
            first = np.searchsorted(starts, np.append(chars.text_at, len(chars.codes)))
            path = _viterbi(scores, first)
            text = np.repeat(np.arange(n), np.diff(first))
            share = np.bincount(text * (len(languages) - 1) + path, letters, n * (len(languages) - 1)).reshape(n, -1)
            total = share.sum(1)
            known = np.bincount(text, letters * shared.value.known[grams.scripts], n)
            chosen = np.where(total > 0, share.argmax(1), len(languages) - 1)
            opens = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(path.astype(int), prepend=-1) != 0))
            closes = np.append(opens[1:], len(path)) - 1
            offset = chars.text_at[text[opens]]
            spans = pa.StructArray.from_arrays(
                [pa.array((starts[opens] - offset).astype(np.int32)), pa.array((starts[closes] + letters[closes] - offset).astype(np.int32)), pa.array(languages).take(pa.array(path[opens]))],
                ["start", "end", "lang"],
            )
            bounds = pa.array(np.searchsorted(text[opens], np.arange(n + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [piece["id"], pa.array(languages).take(pa.array(chosen)), pa.array(share.max(1) / np.maximum(total, 1)), pa.array(known / np.maximum(total, 1)), pa.ListArray.from_arrays(bounds, spans)], FIELDS
            )

    rows = docs.select(F.col(id_column).alias("id"), "text").mapInArrow(
        predict, id_and(docs, id_column, "lang_pred string, score double, known double, spans array<struct<start: int, end: int, lang: string>>")
    )
    return rows.withColumnRenamed("id", id_column)


FIELDS = ["id", "lang_pred", "score", "known", "spans"]
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def held_out_fold(id_column: str, folds: int, fold: int) -> Column:
    """True for the documents of one fold, dealt by the CRC-32 of the id's digits."""
    return F.crc32(F.col(id_column).cast("string")) % folds == fold


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; one fold in three is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out_fold("doc_id", 3, 1))
    model = learn_languages(docs.where(~F.col("held_out")))
    found = identify(docs, model)
    return found.select("doc_id", held_out_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")
