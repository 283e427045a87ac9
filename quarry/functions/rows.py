"""Row-wise arithmetic, labels and formatted cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._util import as_col


def row_total(values) -> Column:
    """Sum of a variable-length array of numbers within one row (0 for an empty array)."""
    return F.aggregate(as_col(values), F.lit(0.0), lambda acc, x: acc + x)


def row_average(values) -> Column:
    """Row total divided by that row's own value count; NULL when the row has none."""
    v = as_col(values)
    return F.try_divide(row_total(v), F.size(v).cast("double"))


def threshold_label(col, cutoff: float = 70.0, labels: tuple[str, str] = ("Pass", "Fail")) -> Column:
    """First label at or above an inclusive cutoff on the unrounded value, else the second; NULL stays NULL."""
    c = as_col(col)
    return F.when(c >= cutoff, F.lit(labels[0])).when(c < cutoff, F.lit(labels[1]))


def smaller_of(a, b) -> Column:
    """The smaller of two values (NULLs are skipped)."""
    return F.least(as_col(a), as_col(b))


def expand_multiples(df, col: str, n: int = 10, value_name: str = "value",
                     index_name: str = "i", product_name: str = "product"):
    """One row per value and i in 1..n with the product value * i."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return (df.select(F.col(col).alias(value_name))
            .withColumn(index_name, F.explode(F.sequence(F.lit(1), F.lit(n))))
            .withColumn(product_name, F.col(value_name) * F.col(index_name)))


def printf(template: str, *cols) -> Column:
    """A printf-style cell (Java Formatter rules: ``%-8s``, ``%-9d``, ``%-11.3f``)."""
    return F.format_string(template, *[as_col(c) for c in cols])


def truncated_long(col) -> Column:
    """A number truncated toward zero as a long, for ``%d`` cells."""
    return as_col(col).try_cast("long")


def format_row(template: str, *cols) -> Column:
    """A report cell or sentence from a printf template (alias of ``printf``)."""
    return printf(template, *cols)
