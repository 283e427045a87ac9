"""Keyed, repeatable sampling, splitting and class rebalancing.

Every random decision is a function of a seed and the row's key, computed as
a uniform number in [0, 1) from the first 32 bits of ``md5("<seed>:<key>")``.
Results are therefore identical on any partitioning, on reruns and after an
executor is lost and its tasks are retried, unlike ``randomSplit`` or
``sample``, whose draws depend on partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import join_small

_TWO_32 = 4294967296.0


def hash_uniform(seed, *keys) -> Column:
    """A uniform number in [0, 1) determined by the seed and the key columns."""
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / _TWO_32


def keyed_split(df: DataFrame, keys, weights=(0.8, 0.2), seed: int = 42, side_col: str = "side",
                names=("train", "test")) -> DataFrame:
    """Adds the side of each row; all rows of one key land on the same side."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = hash_uniform(seed, *keys)
    expr, edge = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = (F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(side_col, expr)


def split_sides(df: DataFrame, keys, weights=(0.8, 0.2), seed: int = 42):
    """``(train, test)`` DataFrames of a keyed split."""
    marked = keyed_split(df, keys, weights, seed, "_side")
    return (marked.where(F.col("_side") == "train").drop("_side"),
            marked.where(F.col("_side") == "test").drop("_side"))


def copies(fraction: Column, u: Column) -> Column:
    """Copies of a row when sampling with replacement at ``fraction``: the whole part,
    plus one more with probability equal to the fractional part."""
    whole = F.floor(fraction)
    return (whole + F.when(u < fraction - whole, F.lit(1)).otherwise(F.lit(0))).cast("int")


def oversample(df: DataFrame, fraction: float, seed: int = 42, key="rating_id") -> DataFrame:
    """Samples rows with replacement at a fraction (may exceed 1), repeatably by key.

    Each row appears ``floor(fraction)`` times plus once more with
    probability ``fraction - floor(fraction)``, so the expected size is
    ``fraction * rows`` with a far smaller spread than independent draws.
    """
    if fraction < 0:
        raise ValueError("fraction must not be negative")
    u = hash_uniform(seed, key)
    n = copies(F.lit(float(fraction)), u)
    return (df.withColumn("_copies", n).where(F.col("_copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_copies", "_copy"))


def class_fractions(df: DataFrame, label: str) -> DataFrame:
    """Per class: its row count and the oversampling fraction that brings it to the majority size.

    The majority class (most rows, ties to the smaller name) gets fraction 1.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_rows"))
    # One row per class, so these windows over the whole table stay small.
    ranked = counts.selectExpr(
        f"`{label}`", "_class_rows",
        "max(_class_rows) OVER () AS _major_rows",
        f"row_number() OVER (ORDER BY _class_rows DESC, `{label}` ASC) AS _pos")
    return ranked.select(
        label, "_class_rows", "_major_rows",
        F.when(F.col("_pos") == 1, F.lit(1.0))
        .otherwise(F.col("_major_rows") / F.col("_class_rows")).alias("_fraction"))


def rebalance_classes(df: DataFrame, label: str, seed: int = 42, key="rating_id",
                      copy_col: str | None = None) -> DataFrame:
    """Keeps the majority class once and oversamples every other class to about its size.

    Rows with a NULL label are dropped. The per-class fraction table has one
    row per class and is joined back after a size check. When ``copy_col``
    is given, each output row carries its copy number (1, 2, ...), which lets
    a later keyed split tell copies of one row apart.
    """
    data = df.where(F.col(label).isNotNull())
    fractions = class_fractions(data, label).select(label, "_fraction").cache()
    joined = join_small(data, fractions, label)
    n = copies(F.col("_fraction"), hash_uniform(seed, key))
    out = (joined.withColumn("_copies", n).where(F.col("_copies") > 0)
           .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    cols = [c for c in df.columns]
    if copy_col:
        return out.select(*cols, F.col("_copy").alias(copy_col))
    return out.select(*cols)


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key=None):
    """``(train, test)``: keyed by ``key`` columns (repeatable on any partitioning), else
    ``randomSplit``, whose draws depend on the partition layout."""
    if key is None:
        return tuple(df.randomSplit(list(weights), seed))
    keys = [key] if isinstance(key, str) else list(key)
    return split_sides(df, keys, weights, seed)
