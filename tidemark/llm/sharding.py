"""Shards of equal bytes whose documents resemble each other, by a k-d tree over metadata.

Starting from the whole corpus, each node is cut across its widest metadata dimension at the value
that divides its bytes in proportion to the shards on either side.  Cuts are found by summing bytes
in bins, all nodes of a level at once: first bins of the dimension, then, among rows of the bin
with the cut, of the text's checksum, and then of a hash of the id.  Equal texts thus stay together
unless a cut must divide them to keep the sizes equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import kept, read_table
from tidemark.llm.totals import running_total

SHARDS = 24
BINS = 4096
SLOT_BUCKETS = 64
SLOT_BUCKET_ROWS = 10_000


def _by_node(values: dict[int, float]) -> Column:
    """A number for each node that is being cut, null for others; nodes are fewer than shards."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("node"))


def _cut_bins(rows: DataFrame, key: str, goals: dict[int, float]) -> dict[int, tuple[int, float, float]]:
    """Per node, the bin of ``key`` in which the running bytes reach the goal, the bytes before it and in it."""
    upto = Window.partitionBy("node").orderBy(key)
    sums = rows.groupBy("node", key).agg(F.sum("size").alias("size")).withColumn("upto", F.sum("size").over(upto))
    reached = sums.where(F.col("upto") >= _by_node(goals)).groupBy("node").agg(F.min(F.struct("upto", key, "size")).alias("cut"))
    return {r["node"]: (r["cut"][key], r["cut"]["upto"] - r["cut"]["size"], r["cut"]["size"]) for r in reached.collect()}


def shard_by_metadata(rows: DataFrame, dimensions: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, 0 to ``shards - 1``, to rows with ``size``, ``text_crc32``, ``doc_id`` and numeric dimensions.

    A null dimension counts as 0.  Each level of the tree writes the rows once, so ``rows`` should be narrow.
    """
    axes = {d: F.coalesce(F.col(d).cast("double"), F.lit(0.0)) for d in dimensions}
    last = {"second": F.floor(F.col("text_crc32") / (2**32 / BINS)), "third": F.pmod(F.xxhash64("doc_id"), F.lit(BINS))}
    rows = rows.withColumns({**axes, **last, "node": F.lit(0)})
    span = {0: (0, shards)}  # node: its first shard and number of shards
    extent: dict[str, float] = {}
    while any(n > 1 for _, n in span.values()):
        bounds = [x for d in dimensions for x in (F.min(d).alias(f"{d}_low"), F.max(d).alias(f"{d}_high"))]
        stats = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("size"), *bounds).collect()}
        extent = extent or {d: max((r[f"{d}_high"] - r[f"{d}_low"] for r in stats.values()), default=0) or 1.0 for d in dimensions}
        cut = {node: n for node, (_, n) in span.items() if n > 1 and node in stats}
        if not cut:
            break
        widest = {node: max(dimensions, key=lambda d: (stats[node][f"{d}_high"] - stats[node][f"{d}_low"]) / extent[d]) for node in cut}
        axis = F.coalesce(*[F.when(F.col("node").isin([n for n, w in widest.items() if w == d]), F.col(d)) for d in dimensions])
        low = _by_node({node: stats[node][f"{w}_low"] for node, w in widest.items()})
        width = _by_node({node: (stats[node][f"{w}_high"] - stats[node][f"{w}_low"]) or 1.0 for node, w in widest.items()})
        placed = rows.withColumn("first", F.floor((axis - low) / width * (BINS - 1)))
        goals = {node: stats[node]["size"] * (n // 2) / n for node, n in cut.items()}
        undecided, left = placed.where(F.col("first").isNotNull()), F.lit(False)
        same = F.lit(True)
        for key in ("first", "second", "third"):
            found = _cut_bins(undecided, key, goals)
            at = _by_node({node: b for node, (b, _, _) in found.items()})
            left = left | (same & (F.col(key) < at))
            same = same & (F.col(key) == at)
            undecided = undecided.where(F.col(key) == at)
            goals = {node: goals[node] - before for node, (_, before, _) in found.items()}
        children = {node: 2 * node + 1 for node in cut}
        nearer = [node for node, (_, _, size) in found.items() if 2 * goals[node] >= size]  # with the last bin on the left
        side = F.when(left | (same & F.col("node").isin(nearer)), 0).otherwise(1)
        moved = F.when(F.col("node").isin(list(cut)), _by_node(children) + side).otherwise(F.col("node"))
        rows = kept(placed.withColumn("node", moved.cast("int")).drop("first"), "sharding")
        for node, n in cut.items():
            start, _ = span.pop(node)
            span |= {2 * node + 1: (start, n // 2), 2 * node + 2: (start + n // 2, n - n // 2)}
    return rows.withColumn("shard", _by_node({node: start for node, (start, _) in span.items()}).cast("int")).drop("node", "second", "third")


def with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0 without gaps, in order of a hash of the id."""
    buckets = max(SLOT_BUCKETS, rows.count() // SLOT_BUCKET_ROWS)
    hashed = rows.withColumn("_place", F.xxhash64("doc_id"))
    bucket = F.floor((F.col("_place") / 2.0**64 + 0.5) * buckets)
    numbered = running_total(hashed, ["shard"], bucket, ["_place", "doc_id", "text_crc32"], F.lit(1), "slot")
    return numbered.withColumn("slot", F.col("slot") - 1).drop("_place")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to ``SHARDS`` shards of near equal bytes, alike in language and length."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.log2(F.octet_length(text) + F.lit(1)).alias("length"),
        (F.ascii("lang") * 256 + F.ascii(F.substring("lang", 2, 1))).alias("language"),
    )
    sharded = shard_by_metadata(kept(rows, "sharding"), ["language", "length"])
    return with_slots(sharded).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
