"""Frequency tables and top-k rankings.

Counting is a ``groupBy().count()``: Spark combines partial counts on the
map side, so a key holding a large share of all rows (a hot pickup zone)
costs one small partial row per task, never a skewed task. Rankings use
``row_number`` with a filter, which Spark plans as a per-partition
``WindowGroupLimit`` before the final sort, so only the k best candidates of
each task travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import day_range


def value_counts(df: DataFrame, keys, count_col: str = "n") -> DataFrame:
    """Rows per distinct key (NULL is a key of its own)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def frequency_where(df: DataFrame, key, predicate: Column, count_col: str = "n") -> DataFrame:
    """Frequency of one column among the rows that satisfy a condition."""
    return value_counts(df.where(predicate), key, count_col)


def _order(order_by):
    return [F.col(o) if isinstance(o, str) else o for o in order_by]


def rank_rows(df: DataFrame, order_by, partition_by=(), k: int | None = None,
              rank_col: str = "rank") -> DataFrame:
    """1-based ``row_number`` within each partition; keeps the first k when k is given.

    A whole-table ranking without k is numbered by ``global_row_number``,
    which switches to range partitions beyond a checked size.
    """
    if not partition_by and k is None:
        from quarry.operators.aggregates import global_row_number
        return global_row_number(df, _order(order_by), rank_col)
    w = Window.orderBy(*_order(order_by))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*_order(order_by))
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        if k < 1:
            raise ValueError("k must be at least 1")
        out = out.where(F.col(rank_col) <= k)
    return out


def sort_counts(counts: DataFrame, key: str, count_col: str = "n", ascending: bool = False,
                rank_col: str = "rank") -> DataFrame:
    """The whole frequency table ranked by count (descending by default), then key ascending."""
    by_count = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    return rank_rows(counts, [by_count, F.col(key).asc()], rank_col=rank_col)


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "n", partition_by=(),
          rank_col: str = "rank") -> DataFrame:
    """The k keys with the highest count (per partition group); ties go to the smaller key."""
    return rank_rows(counts, [F.col(count_col).desc(), F.col(key).asc()], partition_by, k, rank_col)


def top_k_on_day(df: DataFrame, ts: str, key: str, day, k: int = 3,
                 count_col: str = "n") -> DataFrame:
    """The k most frequent keys among rows on one calendar day: ``(rank, key, n)``."""
    counts = value_counts(df.where(day_range(ts, day)), key, count_col)
    return top_k(counts, key, k, count_col).select(
        F.col("rank").cast("int").alias("rank"), key, count_col)


def top_k_per_day(df: DataFrame, ts: str, key: str, k: int = 3, day_col: str = "day",
                  count_col: str = "n", days=None) -> DataFrame:
    """For every calendar day that occurs (or only ``days``), the k most frequent keys:
    ``(day, rank, key, n)``. Selected days reach the scan as timestamp ranges, and one scan
    serves all of them."""
    if days:
        cond = None
        for d in days:
            term = day_range(ts, d)
            cond = term if cond is None else cond | term
        df = df.where(cond)
    counts = value_counts(df.withColumn(day_col, F.to_date(ts)), [day_col, key], count_col)
    return top_k(counts, key, k, count_col, partition_by=[day_col]).select(
        day_col, F.col("rank").cast("int").alias("rank"), key, count_col)


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """The first n rows; repeatable only with an order (then a distributed top-n)."""
    if order_by is None:
        return df.limit(n)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    return rank_rows(df, order, k=n)
