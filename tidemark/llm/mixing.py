"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in shuffled order, up to ``MAX_COPIES`` times round.  A document's
virtual finish time is the number of words its source has sent by then, divided by the source's
target, so every source reaches its target at time 1.  All queues merge by finish time, and the
mix ends where the total budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import columns_of, kept, read_table
from tidemark.llm.totals import running_total

WEIGHTS = (1, 2, 3)  # dealt to the sources in code point order, over and over
MAX_COPIES = 3
BUCKET_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def fair_targets(sizes: list[int], weights: list[int], cap: int = MAX_COPIES) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds ``cap`` times its size.

    What is above a cap is shared again among the rest, by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    left, total_weight = float(sum(sizes)), sum(weights)
    for i in sorted(range(len(sizes)), key=lambda i: cap * sizes[i] / weights[i]):
        targets[i] = min(float(cap * sizes[i]), left * weights[i] / total_weight)
        left -= targets[i]
        total_weight -= weights[i]
    return targets


def _looked_up(values: dict[str | None, float], key: str) -> Column:
    """The value for each source; one literal per source."""
    known = {k: v for k, v in values.items() if k is not None}
    found = F.element_at(F.create_map(*[F.lit(x) for pair in known.items() for x in pair]), F.col(key)) if known else F.lit(None)
    return F.when(F.col(key).isNull(), F.lit(values.get(None))).otherwise(found)


def mixing_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, ``size`` in words, ``source_size``, ``target`` and ``copies`` (0 to
    ``MAX_COPIES``).  Null and empty texts have size 0 and are never taken.  The driver sees one
    row per source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    queued = kept(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("place"), F.monotonically_increasing_id().alias("row")), "mixing")
    found = queued.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = fair_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(found))])
    names = [r["source"] for r in found]
    buckets = 1 + max([r["n"] for r in found], default=0) // BUCKET_ROWS
    queued = queued.withColumns({"source_size": _looked_up(dict(zip(names, sizes)), "source").cast("long"), "target": _looked_up(dict(zip(names, targets)), "source").cast("double")})

    piece = F.floor((F.col("place") / 2.0**64 + 0.5) * max(16, buckets))
    sent = running_total(queued, ["source"], piece, ["place", "row"], F.col("size"), "sent")
    rounds = sent.where("size > 0").withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MAX_COPIES - 1))))
    timed = rounds.withColumn("finish", (F.col("round") * F.col("source_size") + F.col("sent")) / F.col("target"))
    # at time 1 each source lacks less than one document, so the budget is spent soon after
    near = kept(timed.where((F.col("finish") - F.col("size") / F.col("target")) <= 1).select("row", "round", "size", "finish"), "mixing")
    pieces = max(64, MAX_COPIES * sum(r["n"] for r in found) // BUCKET_ROWS)
    merged = running_total(near.withColumn("all", F.lit(0)), ["all"], F.floor(F.col("finish") * pieces), ["finish", "row", "round"], F.col("size"), "spent")
    taken = merged.where(F.col("spent") - F.col("size") / 2 <= sum(sizes)).groupBy("row").agg(F.count("*").alias("copies"))
    return queued.join(taken, "row", "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, with its columns unchanged.

    Null and empty texts are left out.  Rows that share an id all appear as often as the one that the
    plan takes most, so give each its own id where sources must meet their targets.
    """
    plan = mixing_plan(docs, seed).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    whole = docs.select(F.struct(*columns_of(docs)).alias("row")).where(F.col("row.text").rlike(WORD))
    taken = whole.join(plan, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    plan = mixing_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
