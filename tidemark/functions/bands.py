"""Banding of numeric attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_band(age: Column, width: int = 10) -> Column:
    """Decade of an age as text, ``'0-9'``, ``'10-19'``...; ``'unknown'`` for null or negative."""
    low = (F.floor(age / F.lit(width)) * F.lit(width)).cast("bigint")
    band = F.concat(low.cast("string"), F.lit("-"), (low + F.lit(width - 1)).cast("string"))
    return F.when(age.isNull() | (age < 0), F.lit("unknown")).otherwise(band)
