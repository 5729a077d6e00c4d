"""From raw documents to training tokens: five steps, each written before the next one reads it.

Every step takes ``(spark, docs, data_dir)``.  All but the last return the columns that ``docs``
has, whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import Vocabulary, default_ranks, encode_and_decode
from tidemark.llm.language import UNDETERMINED, identify, learn_languages
from tidemark.llm.mixing import mix
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.repeated_lines import without_repeated_lines
from tidemark.llm.tables import columns_of, kept, read_table

MIN_LANGUAGE_SHARE = 0.3  # of a text's letters in its main language
MIN_KNOWN_SHARE = 0.5  # of a text's letters in scripts of the languages learned


def in_a_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, those without a main language and those in a script that no language uses."""
    whole = docs.select(F.struct(*columns_of(docs)).alias("row"), "text")
    found = identify(whole, learn_languages(docs), id_column="row")
    main = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    return found.where(main & (F.col("known") >= MIN_KNOWN_SHARE)).select("row.*")


def without_copied_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs; documents of which nothing is left go."""
    rows = docs.select("doc_id", "text", F.struct(*columns_of(docs)).alias("row"))
    cleaned = without_repeated_lines(rows).where((F.col("n_deleted_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_deleted_lines") == 0, F.col("row.n_chars")).otherwise(F.length("text").cast("long"))}
    return cleaned.select(*[changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; rows that share its id stay with it."""
    later = near_duplicates(docs.select("doc_id", "text")).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*columns_of(docs))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mix(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    vocabulary = Vocabulary.from_ranks(default_ranks())
    both = encode_and_decode(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select("doc_id", "lang", "source", (F.length("tokens") / 4).cast("long").alias("n_tokens"), "tokens", exact.alias("exact"))


STAGES = [
    ("language", in_a_known_language),
    ("line dedup", without_copied_lines),
    ("near dedup", without_near_copies),
    ("mixing", mixed_to_weights),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = kept(step(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
