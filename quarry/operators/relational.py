"""Projections, filters and unions.

Filters are written as plain comparisons on the stored column types so that
Catalyst can push them into the Parquet scan (a day filter becomes a
timestamp range, not a ``to_date`` call).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, names) -> DataFrame:
    """Projects by name."""
    return df.select(*names)


def select_positions(df: DataFrame, positions) -> DataFrame:
    """Projects by 1-based position."""
    cols = df.columns
    return df.select(*[cols[i - 1] for i in positions])


def rename_columns(df: DataFrame, names) -> DataFrame:
    """Renames all columns in order."""
    return df.toDF(*names)


def filter_contains(df: DataFrame, cols, text: str, sep: str = ",") -> DataFrame:
    """Keeps rows whose projected text (fields joined by ``sep``) contains a literal."""
    return df.where(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).contains(text))


def day_start(day) -> Column:
    """Midnight of a calendar day as a TIMESTAMP_NTZ literal."""
    d = day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))
    return F.expr(f"TIMESTAMP_NTZ '{d.isoformat()} 00:00:00'")


def day_range(ts: str, day) -> Column:
    """``ts`` within one calendar day, half-open, as a pushable range predicate."""
    start = day_start(day)
    return (F.col(ts) >= start) & (F.col(ts) < start + F.expr("INTERVAL 1 DAY"))


def filter_day(df: DataFrame, ts: str, day) -> DataFrame:
    """Keeps rows whose timestamp falls on one calendar day."""
    return df.where(day_range(ts, day))


def filter_at_least(df: DataFrame, col: str, bound) -> DataFrame:
    """Inclusive numeric threshold."""
    return df.where(F.col(col) >= bound)


def filter_not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Drops a sentinel value; NULLs are dropped too."""
    return df.where(F.col(col) != value)


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Keeps rows equal to a value."""
    return df.where(F.col(col) == value)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenates by column position and keeps duplicates."""
    return reduce(DataFrame.union, dfs)
