"""Runs of lines that occur again in the corpus, deleted where they come later.

The corpus is a set of line-id sequences, one per document.  Prefix doubling names the suffix that
begins at each line by its first 1, 2, 4, ... lines; suffixes whose name occurs once drop out, so
each round works on what is still repeated.  Between the last length at which a suffix repeats an
earlier one and its double, steps of half the size each time find the most lines that it repeats,
whichever earlier suffix has them.  This gives the maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import kept, read_table

MIN_WORDS = 10  # a run with fewer words is ordinary language and stays
WORD = r"[^\x20\x09-\x0D]+"
JOB = "repeated-lines"


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: its document, place, words and a 64-bit id."""
    split = docs.select("id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line")).where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    return split.select("id", "place", F.regexp_count("line", F.lit(WORD)).alias("words"), F.xxhash64("line", F.length("line")).alias("name"))


def _repeated(named: DataFrame) -> DataFrame:
    """The suffixes whose name others have too, with the earliest of them as ``origin``."""
    groups = named.groupBy("name").agg(F.min(F.struct("id", "at")).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    return named.join(groups, "name")


def _longest(levels: list[DataFrame]) -> DataFrame:
    """For each suffix the most lines, ``length``, with which it repeats an earlier one.

    ``levels`` has the repeated suffixes by their first 1, 2, 4, ... lines.  A group holds suffixes that
    begin with the same ``length`` lines: those that repeat no more than that as far as is known, and
    the earliest of all.  Each step divides the groups by the lines that follow, half as many as in the
    step before.  Of every part, all but the earliest go on as a group of their own; the earliest stands
    for the part in the old group, and for comparison in the new one.
    """
    found = None
    for i, level in enumerate(levels):
        later = level.where("origin.id <> id or origin.at <> at").select("id", "at", F.struct(F.lit(2**i).alias("length"), "name", "origin").alias("deepest"))
        found = later if found is None else found.union(later)
    deepest = kept(found.groupBy("id", "at").agg(F.max_by("deepest", "deepest.length").alias("deepest")).select("id", "at", "deepest.*"), JOB)

    groups = None
    for i in reversed(range(len(levels) - 1)):
        added = deepest.where(F.col("length") == 2 ** (i + 1))
        earliest = added.select(F.col("name").alias("group"), "origin.id", "origin.at", "length", F.lit(False).alias("later")).distinct()
        added = added.select(F.col("name").alias("group"), "id", "at", "length", F.lit(True).alias("later")).union(earliest)
        groups = added if groups is None else groups.union(added)
        following = levels[i].select("id", F.col("at").alias("end"), F.col("name").alias("next"))
        alone = F.xxhash64("id", "at", "length")
        parts = groups.withColumn("end", F.col("at") + F.col("length")).join(following, ["id", "end"], "left").withColumn("part", F.xxhash64("group", F.coalesce("next", alone)))
        firsts = parts.groupBy("part").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        member = lambda group, length, later: F.struct(group.alias("group"), "id", "at", length.cast("int").alias("length"), later.alias("later"))
        old = member(F.col("group"), F.col("length"), F.col("later"))
        new = lambda later: member(F.col("part"), F.col("length") + 2**i, F.lit(later))
        is_first = (F.col("first.id") == F.col("id")) & (F.col("first.at") == F.col("at"))
        members = F.when(F.col("first").isNull(), F.array(old)).when(is_first, F.array(old, new(False))).otherwise(F.array(new(True)))
        groups = kept(parts.join(firsts, "part", "left").select(F.explode(members).alias("member")).select("member.*"), JOB)
    single = deepest.where("length = 1").select("id", "at", "length")
    return single if groups is None else single.union(groups.where("later").select("id", "at", "length"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Maximal runs of lines that also occur earlier: ``id``, ``start``, ``length``, ``words``.

    ``docs`` has ``id`` and ``text``; earlier means a smaller id, or a smaller place in the same
    document.  ``start`` and ``length`` count the document's lines that hold a word, and ``places``
    gives their positions among all its lines.
    """
    lines = kept(_lines(docs), JOB)
    common = lines.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    within = common.join(lines, "name").select("id").distinct()
    order = Window.partitionBy("id").orderBy("place")
    suffixes = kept(lines.join(within, "id", "left_semi").withColumn("at", F.row_number().over(order).cast("int")), JOB)

    level, reach, levels = kept(_repeated(suffixes.select("id", "at", "name")), JOB), 1, []
    while not level.isEmpty():
        levels.append(level)
        after = level.select("id", (F.col("at") - reach).alias("at"), F.col("name").alias("next"))
        doubled = level.join(after, ["id", "at"]).select("id", "at", F.xxhash64("name", "next").alias("name"))
        level, reach = kept(_repeated(doubled), JOB), 2 * reach
    if not levels:
        return suffixes.select("id", F.col("at").alias("start"), F.lit(0).alias("length"), "words", F.array("place").alias("places")).limit(0)

    # of suffixes whose runs end together, the first covers the others
    before = Window.partitionBy("id").orderBy("at")
    same = (F.lag("at").over(before) == F.col("at") - 1) & (F.lag("length").over(before) == F.col("length") + 1)
    starts = _longest(levels).withColumn("inside", F.coalesce(same, F.lit(False))).where(~F.col("inside"))

    sequence = F.sort_array(F.collect_list(F.struct("at", "words", "place")))
    documents = suffixes.groupBy("id").agg(sequence.alias("lines"))
    runs = starts.join(documents, "id").withColumn("lines", F.slice("lines", F.col("at"), F.col("length")))
    words = F.aggregate("lines", F.lit(0), lambda total, line: total + line["words"])
    return runs.select("id", F.col("at").alias("start"), "length", words.alias("words"), F.col("lines.place").alias("places"))


def _told_apart(docs: DataFrame, id_column: str) -> DataFrame:
    """``docs`` with a key of its own for each row, ``_row``: the id, with a number if any rows share one."""
    shared = kept(docs.groupBy(F.col(id_column).alias("_id")).agg(F.count("*").alias("n")).where("n > 1 or _id is null").select("_id"), JOB)
    if shared.isEmpty():
        return docs.withColumn("_row", F.col(id_column))
    same = F.col(id_column).eqNullSafe(F.col("_id"))
    order = Window.partitionBy(id_column).orderBy(F.xxhash64("text"), F.length("text"))
    several = docs.join(shared, same, "left_semi").withColumn("_copy", F.row_number().over(order))
    numbered = docs.join(shared, same, "left_anti").withColumn("_copy", F.lit(1)).union(several)
    return numbered.withColumn("_row", F.struct(F.col(id_column).alias("id"), F.col("_copy").alias("copy"))).drop("_copy")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with later copies of repeated runs of at least ``min_words`` words deleted from ``text``.

    All columns stay; ``n_deleted_lines`` is added.  The first occurrence of a run stays, blank
    lines stay, and null or empty texts stay as they are.  Rows that share an id are documents of their
    own, so the first of several equal rows keeps its text.
    """
    rows = _told_apart(docs, id_column)
    runs = repeated_runs(rows.select(F.col("_row").alias("id"), "text")).where(F.col("words") >= min_words)
    deleted = runs.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("_deleted"))
    marked = rows.join(deleted.withColumnRenamed("id", "_row"), "_row", "left")
    chosen = F.map_from_arrays("_deleted", "_deleted")
    kept_lines = F.transform(F.split("text", "\n", -1), lambda line, i: F.when(~F.map_contains_key(chosen, i), line))
    text = F.when(F.col("_deleted").isNull(), F.col("text")).otherwise(F.array_join(F.filter(kept_lines, lambda line: line.isNotNull()), "\n"))
    others = [c for c in docs.columns if c != "text"]
    result = marked.select(*others, text.alias("text"), F.when(F.col("_deleted").isNull(), 0).otherwise(F.size("_deleted")).alias("n_deleted_lines"))
    return result.select(*docs.columns, "n_deleted_lines")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    return without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
