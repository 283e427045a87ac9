"""Aggregates: counts, moments, extremes, latest versions and quantiles.

Everything here is a declarative aggregate that Spark evaluates partially on
the map side, so a group holding a third of all rows is combined in many
tasks before one small partial row per task reaches the final stage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """Counts rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_count_mean(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """Sum, count of non-NULL values and their ratio (NULL for no values)."""
    p = prefix or col
    c = F.col(col)
    return (df.agg(F.sum(c).alias(f"{p}_sum"), F.count(c).alias(f"{p}_count"))
            .withColumn(f"{p}_mean", F.try_divide(F.col(f"{p}_sum"), F.col(f"{p}_count"))))


def column_range(df: DataFrame, cols) -> DataFrame:
    """Minimum and maximum per column, in one pass."""
    return df.agg(*[e for c in cols for e in (F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"))])


def moments(value: Column, prefix: str = "") -> list[Column]:
    """n, min, max, mean and population stddev (divisor n) of a numeric expression."""
    return [F.count(value).alias(f"{prefix}n"), F.min(value).alias(f"{prefix}min"),
            F.max(value).alias(f"{prefix}max"), F.avg(value).alias(f"{prefix}mean"),
            F.stddev_pop(value).alias(f"{prefix}stddev")]


def population_stddev(df: DataFrame, cols) -> DataFrame:
    """Standard deviation with divisor n per column."""
    return df.agg(*[F.stddev_pop(c).alias(f"{c}_stddev") for c in cols])


def latest_per_key(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per key: the row with the greatest ordering value (a later row replaces an earlier one).

    A ``max_by`` aggregate instead of a ranking window: partial aggregation
    keeps one candidate per key per task, so a key repeated many times never
    sorts all its rows in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*payload), order).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])
            .select(*df.columns))


def extreme_rows(df: DataFrame, score: str, fields, order_by, skip_null: bool = True) -> DataFrame:
    """The highest- and lowest-scoring rows; on a tie the first row in ``order_by`` wins.

    Returns two rows ``(which, *fields)`` with ``which`` = ``'top'`` / ``'lowest'``.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    src = df.where(F.col(score).isNotNull()) if skip_null else df
    payload = F.struct(*fields)
    top = F.min_by(payload, F.struct(-F.col(score), *order_by)).alias("top")
    low = F.min_by(payload, F.struct(F.col(score), *order_by)).alias("lowest")
    agg = src.agg(top, low)
    return (agg.select(F.explode(F.array(
        F.struct(F.lit("top").alias("which"), F.col("top").alias("r")),
        F.struct(F.lit("lowest").alias("which"), F.col("lowest").alias("r")))).alias("x"))
        .where(F.col("x.r").isNotNull())
        .select(F.col("x.which").alias("which"), *[F.col(f"x.r.{f}").alias(f) for f in fields]))


def approx_quantiles(df: DataFrame, keys, value: str, probs, names, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact n, min and max, and quantiles from a mergeable sketch.

    Each returned quantile is a value present in the group whose rank is
    within ``n / accuracy`` of the target; memory per group is bounded by the
    sketch, whatever the group size.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value)
    q = F.percentile_approx(v, list(probs), accuracy)
    return (df.groupBy(*keys)
            .agg(F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), q.alias("_q"))
            .select(*keys, "n", "min", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)], "max"))


def exact_quantiles(df: DataFrame, keys, value: str, probs, names, accuracy: int = 10_000,
                    broadcast_limit: int = 200_000) -> DataFrame:
    """Per group: n, min, max and exact quantiles with linear interpolation.

    Quantile p is read at the 0-based position p*(n-1) of the group's sorted
    non-NULL values, interpolating between the two neighbouring order
    statistics. The selection never gathers a whole group in one task:

    1. one aggregate per group gives n, min, max and, from a mergeable sketch,
       a narrow value band around every target rank;
    2. values are pre-aggregated to ``(group, value, count)`` with map-side
       combining; the counts below each band collapse into one row per
       group and target, and only the distinct values inside the band (a few
       per thousand of the group) are kept;
    3. a running count over those few rows finds the exact order statistics.

    Groups of at most ``accuracy`` values use their whole value range as band.
    The per-group summary is broadcast when its row count is at most
    ``broadcast_limit``; larger group counts fall back to shuffle joins.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    probs = list(probs)
    v = F.col(value)
    base = df.select(*keys, value).where(v.isNotNull())
    delta = 5.0 / accuracy
    band_probs = []
    for p in probs:
        band_probs += [max(0.0, p - delta), min(1.0, p + delta)]
    summary = (base.groupBy(*keys)
               .agg(F.count(v).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
                    F.percentile_approx(v, band_probs, accuracy).alias("_cuts"))
               .cache())
    small = summary.limit(broadcast_limit + 1).count() <= broadcast_limit

    def side(frame: DataFrame) -> DataFrame:
        return F.broadcast(frame) if small else frame

    targets = (summary
               .select(*[F.col(k).alias(f"_t_{k}") for k in keys], "_n", "_min", "_max", "_cuts",
                       F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_pi", "_p"))
               .withColumn("_pos", F.col("_p") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_pos"))
               .withColumn("_hi", F.ceil("_pos"))
               .withColumn("_frac", F.col("_pos") - F.col("_lo"))
               .withColumn("_small", F.col("_n") <= accuracy)
               .withColumn("_lower", F.when(F.col("_small"), F.col("_min"))
                           .otherwise(F.element_at("_cuts", (F.col("_pi") * 2 + 1).cast("int"))))
               .withColumn("_upper", F.when(F.col("_small"), F.col("_max"))
                           .otherwise(F.element_at("_cuts", (F.col("_pi") * 2 + 2).cast("int"))))
               .drop("_cuts", "_n", "_min", "_max", "_p", "_pos", "_small"))
    counts = base.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    cond = None
    for k in keys:
        term = counts[k].eqNullSafe(F.col(f"_t_{k}"))
        cond = term if cond is None else cond & term
    joined = counts.join(side(targets), cond).drop(*[f"_t_{k}" for k in keys])
    tagged = joined.where(v <= F.col("_upper"))
    below = (tagged.where(v < F.col("_lower"))
             .groupBy(*keys, "_pi", "_lo", "_hi", "_frac")
             .agg(F.sum("_c").alias("_c"))
             .withColumn(value, F.lit(float("-inf"))))
    band = tagged.where(v >= F.col("_lower")).select(*keys, "_pi", "_lo", "_hi", "_frac", value, "_c")
    rows = band.unionByName(below.select(*keys, "_pi", "_lo", "_hi", "_frac", value, "_c"))
    w = (Window.partitionBy(*keys, "_pi").orderBy(v)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_cum", F.sum("_c").over(w))
    picked = (rows.groupBy(*keys, "_pi", "_lo", "_hi", "_frac")
              .agg(F.min(F.when(F.col("_cum") > F.col("_lo"), v)).alias("_vlo"),
                   F.min(F.when(F.col("_cum") > F.col("_hi"), v)).alias("_vhi")))
    picked = picked.withColumn(
        "_q", F.when(F.col("_frac") == 0, F.col("_vlo"))
        .otherwise(F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")))
    wide = picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_pi") == i, F.col("_q"))).alias(nm) for i, nm in enumerate(names)])
    wide = wide.select(*[F.col(k).alias(f"_w_{k}") for k in keys], *names)
    cond = None
    for k in keys:
        term = summary[k].eqNullSafe(F.col(f"_w_{k}"))
        cond = term if cond is None else cond & term
    out = summary.join(side(wide), cond, "left")
    return out.select(*keys, F.col("_n").alias("n"), F.col("_min").alias("min"), *names,
                      F.col("_max").alias("max"))


def global_row_number(df: DataFrame, order_by, col: str = "rank", small_limit: int = 1_000_000,
                      rows_per_partition: int = 1_000_000) -> DataFrame:
    """Consecutive 1-based numbers over the whole table in the order of ``order_by``.

    A table of at most ``small_limit`` rows (checked) is numbered by one
    ordered window. A larger one is range-partitioned on the order and
    sorted within each partition; ``monotonically_increasing_id`` is
    consecutive inside a partition, so a row's number is its partition's
    offset (a running sum over one row per partition, broadcast) plus its
    position there. No task ever holds more than one range partition.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    if df.limit(small_limit + 1).count() <= small_limit:
        return df.withColumn(col, F.row_number().over(Window.orderBy(*order)))
    parts = max(1, math.ceil(df.count() / rows_per_partition))
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .cache())
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"), F.min("_seq").alias("_first"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.drop("_size")), "_pid")
            .withColumn(col, F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1)
            .drop("_pid", "_seq", "_first", "_offset"))


def number_rows(df: DataFrame, order_col: str, line_col: str = "line_no",
                rows_per_block: int = 1_000_000, count: int | None = None) -> DataFrame:
    """Consecutive 1-based numbers in the order of a column, without a single-task sort for
    large tables (see ``global_row_number``)."""
    small = rows_per_block if count is None or count > rows_per_block else count
    out = global_row_number(df, [order_col], line_col, small_limit=small, rows_per_partition=rows_per_block)
    return out.withColumn(line_col, F.col(line_col).cast("int"))
