"""Joins against small derived tables.

A lookup table derived from the data (one row per group, per class, per
file) is broadcast only after its row count has been checked against a
limit; beyond the limit the join falls back to a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT, null_safe: bool = False) -> DataFrame:
    """Join ``big`` with a derived lookup table, broadcasting it only when its size is proven small.

    ``small`` should be cached or cheap to recompute, since its size check runs
    a job of its own. ``null_safe`` matches NULL keys to NULL keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    side = F.broadcast(small) if is_small(small, limit) else small
    if not null_safe:
        return big.join(side, keys, how)
    renamed = side.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c)
                            for c in side.columns])
    cond = None
    for k in keys:
        term = big[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return big.join(renamed, cond, how).drop(*[f"_k_{k}" for k in keys])
