"""Running totals as a changelog of additions and retractions.

For each key, rows are taken in arrival order and a running total is kept.  When a row
changes the total (or is the key's first row) the previous total is retracted and the
new one added; each emitted total gets the next version number of its key.  Summing
additions minus retractions gives the final total, so a downstream table can apply the
changelog row by row.

The running total, row count and first row are bucketed running aggregates (see
``prefix``), so a hot key is spread over time buckets rather than one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.prefix import HOT_ROWS, THROUGH, Running, running_aggregates
from tidemark.functions.timefns import duration_micros


def retract_changelog(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: Sequence[str],
    bucket: str = "1 hour",
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Changelog rows ``(*keys, version, is_add, total)``; rows with a null ``value`` are ignored.

    When ``df`` carries ``_init_total``, ``_init_n`` and ``_init_version`` (a key's total,
    row count and last version before these rows, as a stream keeps them between
    micro-batches), the changelog continues from there.
    """
    rows = df.where(F.col(value).isNotNull())
    has_init = "_init_total" in df.columns
    init_total = F.coalesce(F.col("_init_total"), F.lit(0)).cast("long") if has_init else F.lit(0).cast("long")
    init_n = F.coalesce(F.col("_init_n"), F.lit(0)).cast("long") if has_init else F.lit(0).cast("long")
    init_version = F.coalesce(F.col("_init_version"), F.lit(0)).cast("long") if has_init else F.lit(0).cast("long")
    v = F.col(value)
    scanned = running_aggregates(
        rows,
        keys=list(keys),
        order=list(order),
        bucket_micros=duration_micros(bucket),
        aggregates=[
            Running("_total", "sum", v.cast("long")),
            Running("_n", "sum", F.lit(1).cast("long")),
            Running("_nonzero", "sum", F.when(v != 0, 1).otherwise(0).cast("long")),
            Running("_first", "min", F.struct(*[F.col(o) for o in order], v.alias("v"))),
        ],
        frame=THROUGH,
        hot_rows=hot_rows,
    )
    emits = (v != 0) | ((init_n + F.col("_n")) == 1)
    zero_first = (init_n == 0) & (F.col("_first.v") == 0)
    version = init_version + F.col("_nonzero") + F.when(zero_first, 1).otherwise(0)
    d = scanned.where(emits).withColumn("_version", version.cast("long")).withColumn("_total", init_total + F.col("_total"))
    add = F.struct(F.col("_version").alias("version"), F.lit(True).alias("is_add"), F.col("_total").alias("total"))
    retract = F.when(
        F.col("_version") > 1,
        F.struct(
            (F.col("_version") - 1).alias("version"),
            F.lit(False).alias("is_add"),
            (F.col("_total") - v.cast("long")).alias("total"),
        ),
    )
    out = d.select(*keys, F.explode(F.filter(F.array(retract, add), lambda s: s.isNotNull())).alias("_c"))
    return out.select(*keys, "_c.version", "_c.is_add", "_c.total")
