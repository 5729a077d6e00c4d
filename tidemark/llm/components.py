"""Connected components of links that no single task or driver could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in the links ``a``, ``b``.

    Alternates two steps until nothing changes: every id hands its larger neighbours to the
    smallest one it knows, then its smaller neighbours.  Each step is a grouped minimum and a join,
    so an id with very many links is split among tasks; a few steps suffice for any shape.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        raised = both.join(smallest, "a").where("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("least"))
        moved = raised.join(lowest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = kept(moved.union(lowest).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(links.select("b", "b")).distinct()
