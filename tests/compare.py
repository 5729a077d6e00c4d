"""Helpers to compare Spark results with DuckDB queries or expected rows as multisets."""

from __future__ import annotations

import datetime

import duckdb
import pandas as pd

TABLES = ["web_orders", "store_orders", "user_versions", "profile_changes", "profile_batches"]


def _text(x):
    if x is None or (isinstance(x, float) and pd.isna(x)):
        return None
    if isinstance(x, datetime.date) and not isinstance(x, datetime.datetime):
        return str(pd.Timestamp(x))
    return str(x)


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            df[c] = s.astype("datetime64[us]").map(lambda x: None if pd.isna(x) else str(x))
        elif s.dtype == object:
            df[c] = s.map(_text)
        elif pd.api.types.is_bool_dtype(s):
            df[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            df[c] = s.astype("float64")
    df = df.astype(object).where(pd.notna(df), None)
    def key(col):
        return col.map(lambda x: (x is None, str(x) if x is not None else ""))

    return df.sort_values(list(df.columns), key=key).reset_index(drop=True)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    expected = expected[list(got.columns)]
    a, b = normalize(got), normalize(expected)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    diff = a.compare(b) if a.shape == b.shape else None
    assert a.equals(b), f"rows differ:\n{diff.head(20) if diff is not None else ''}"


def rows(df) -> list[tuple]:
    """A Spark DataFrame as a sorted list of tuples (for small expected results)."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))
