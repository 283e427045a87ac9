"""Column profiles: position, name, numeric flag, and n / min / max / mean / population stddev.

Two shapes are supported:

- a typed DataFrame, profiled with one wide aggregate over all of its
  columns (a single pass, whatever the column count);
- delimited text lines of many files with different headers, turned into
  ``(file, idx, value)`` cells and profiled with one grouped aggregate over
  all files and positions, so each file is profiled under its own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import DIGITS_AND_DOTS_REGEX, decimal_regex, split_fields, strip_quotes
from quarry.operators.aggregates import moments

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def profile_typed(df: DataFrame) -> DataFrame:
    """One row per column in table order: ``idx, feature, is_numeric, n, min, max, mean, stddev``.

    Numeric columns are profiled over their non-NULL values with divisor n;
    other columns get NULL statistics.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NUMERIC_TYPES)]
    aggs = []
    for i, name in enumerate(numeric):
        v = F.col(f"`{name}`").cast("double")
        aggs += [e.alias(f"_{i}_{m}") for e, m in zip(
            [F.count(v), F.min(v), F.max(v), F.avg(v), F.stddev_pop(v)],
            ["n", "min", "max", "mean", "stddev"])]
    wide = df.agg(*aggs) if aggs else df.limit(1).select(F.lit(1).alias("_one"))
    rows = []
    for idx, f in enumerate(fields, start=1):
        if f.name in numeric:
            i = numeric.index(f.name)
            stats = [F.col(f"_{i}_n"), *[F.col(f"_{i}_{m}") for m in ("min", "max", "mean", "stddev")]]
        else:
            stats = [F.lit(None).cast("long"), *[F.lit(None).cast("double")] * 4]
        rows.append(F.struct(F.lit(idx).alias("idx"), F.lit(f.name).alias("feature"),
                             F.lit(f.name in numeric).alias("is_numeric"),
                             stats[0].alias("n"), stats[1].alias("min"), stats[2].alias("max"),
                             stats[3].alias("mean"), stats[4].alias("stddev")))
    return wide.select(F.inline(F.array(*rows)))


def header_names(lines: DataFrame, group_cols, sep: str, line_col: str = "line",
                 line_no_col: str = "line_no") -> DataFrame:
    """The numbered header names of every file: line 1 split on ``sep``, double quotes removed."""
    return (lines.where(F.col(line_no_col) == 1)
            .select(*group_cols, F.posexplode(split_fields(strip_quotes(F.col(line_col)), sep))
                    .alias("_pos", "feature"))
            .select(*group_cols, (F.col("_pos") + 1).cast("int").alias("idx"), "feature"))


def first_row_numeric(lines: DataFrame, headers: DataFrame, group_cols, sep: str,
                      line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Per header column: is field idx of line 2, untrimmed, non-empty and only digits and dots."""
    second = lines.where(F.col(line_no_col) == 2).select(
        *group_cols, split_fields(F.col(line_col), sep).alias("_f"))
    joined = headers.join(second, list(group_cols), "left")
    value = F.coalesce(F.element_at(F.col("_f"), F.col("idx")), F.lit(""))
    value = F.when(F.size("_f") >= F.col("idx"), value).otherwise(F.lit(""))
    return joined.select(*group_cols, "idx", value.rlike(DIGITS_AND_DOTS_REGEX).alias("numeric_first_row"))


def data_cells(lines: DataFrame, group_cols, sep: str, line_col: str = "line",
               line_no_col: str = "line_no") -> DataFrame:
    """``(group..., idx, raw)`` for every field of every non-blank data line (line_no > 1)."""
    data = lines.where((F.col(line_no_col) > 1) & (F.trim(F.col(line_col)) != ""))
    return (data.select(*group_cols, F.posexplode(split_fields(F.col(line_col), sep)).alias("_pos", "raw"))
            .select(*group_cols, (F.col("_pos") + 1).cast("int").alias("idx"), "raw"))


def cell_stats(cells: DataFrame, group_cols, signed: bool = True, exponent: bool = True) -> DataFrame:
    """Per (group, idx): moments over the trimmed cells that are decimal numbers, plus
    whether every non-blank cell is one (and at least one is)."""
    t = F.trim(F.col("raw"))
    is_num = t.rlike(decimal_regex(signed, exponent))
    value = F.when(is_num, t.try_cast("double"))
    return (cells.groupBy(*group_cols, "idx")
            .agg(*moments(value),
                 F.count(F.when(t != "", F.lit(1))).alias("_nonblank"),
                 F.count(F.when((t != "") & ~is_num, F.lit(1))).alias("_bad"))
            .withColumn("numeric_all_rows", (F.col("_nonblank") > 0) & (F.col("_bad") == 0))
            .drop("_nonblank", "_bad"))


def profile_lines(lines: DataFrame, group_cols, sep: str = ";") -> DataFrame:
    """Profile every file of delimited lines under its own header, matched by position.

    Output: ``group..., idx, feature, is_numeric, numeric_all_rows, n, min, max, mean, stddev``.
    ``is_numeric`` follows the first-data-row rule (digits and dots only);
    statistics are over trimmed signed decimal values and are NULL for
    non-numeric columns. Fields past the header are ignored.
    """
    group_cols = list(group_cols)
    headers = header_names(lines, group_cols, sep)
    first = first_row_numeric(lines, headers, group_cols, sep)
    stats = cell_stats(data_cells(lines, group_cols, sep), group_cols)
    out = (headers.join(first, [*group_cols, "idx"], "left")
           .join(stats, [*group_cols, "idx"], "left"))
    numeric = F.coalesce(F.col("numeric_first_row"), F.lit(False))
    stat_cols = []
    for c in ("n", "min", "max", "mean", "stddev"):
        col = F.col(c)
        if c == "n":
            col = F.coalesce(col, F.lit(0).cast("long"))
        stat_cols.append(F.when(numeric, col).alias(c))
    return out.select(*group_cols, "idx", "feature", numeric.alias("is_numeric"),
                      F.coalesce(F.col("numeric_all_rows"), F.lit(False)).alias("numeric_all_rows"),
                      *stat_cols)


def feature_index(df: DataFrame) -> DataFrame:
    """The numbered column list of a DataFrame: ``idx`` from 1 and ``feature``."""
    from quarry.session import small_table
    return small_table(df.sparkSession, list(enumerate(df.columns, start=1)), "idx int, feature string")


def detect_numeric(df: DataFrame, mode: str = "all_rows", order_by=None) -> DataFrame:
    """Flags each string column of ``df`` as numeric or not: ``idx, feature, is_numeric``.

    ``all_rows``: every non-blank trimmed value is a signed decimal number
    (optional exponent) and at least one is; one aggregate over all columns.
    ``first_row``: the first row in ``order_by`` is non-empty and only digits
    and dots (a top-1 pick, not a full sort).
    """
    cols = df.columns
    if mode == "all_rows":
        aggs = []
        for i, c in enumerate(cols):
            t = F.trim(F.col(f"`{c}`").cast("string"))
            aggs += [F.count(F.when(t != "", 1)).alias(f"_{i}_nb"),
                     F.count(F.when((t != "") & ~t.rlike(decimal_regex(True, True)), 1)).alias(f"_{i}_bad")]
        wide = df.agg(*aggs)
        flags = [((F.col(f"_{i}_nb") > 0) & (F.col(f"_{i}_bad") == 0)) for i in range(len(cols))]
    elif mode == "first_row":
        if not order_by:
            raise ValueError("first_row needs order_by to say which row is first")
        order = [order_by] if isinstance(order_by, str) else list(order_by)
        wide = df.orderBy(*order).limit(1)
        flags = [F.coalesce(F.col(f"`{c}`").cast("string").rlike(DIGITS_AND_DOTS_REGEX), F.lit(False))
                 for c in cols]
    else:
        raise ValueError("mode is 'all_rows' or 'first_row'")
    rows = [F.struct(F.lit(i + 1).alias("idx"), F.lit(c).alias("feature"), flags[i].alias("is_numeric"))
            for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def profile(df: DataFrame) -> DataFrame:
    """Profile of any DataFrame: numeric types as they are, string columns parsed when every
    non-blank value is a decimal number. One row per column:
    ``idx, feature, is_numeric, n, min, max, mean, stddev`` (population stddev)."""
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not string_cols:
        return profile_typed(df)
    flags = {r["feature"]: r["is_numeric"] for r in detect_numeric(df.select(*string_cols)).collect()}
    converted = df.select(*[
        F.when(F.trim(F.col(f"`{c}`")).rlike(decimal_regex(True, True)),
               F.trim(F.col(f"`{c}`")).try_cast("double")).alias(c) if flags.get(c) else F.col(f"`{c}`")
        for c in df.columns])
    return profile_typed(converted)
