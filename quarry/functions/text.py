"""Column expressions for raw delimited text.

Raw lines are split on a bare delimiter (quotes are not special), fields are
addressed by 1-based position, and numbers are recognised by explicit
patterns instead of a permissive cast, so that values such as ``NaN``,
``1d`` or ``1.2.3`` are never mistaken for numbers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._util import as_col


def decimal_regex(signed: bool = True, exponent: bool = False) -> str:
    """Anchored pattern for a decimal number: digits with at most one dot.

    ``signed`` allows a leading ``+``/``-``; ``exponent`` allows a trailing
    ``e``/``E`` exponent such as ``7.4e-01``.
    """
    body = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
    sign = r"[+-]?" if signed else ""
    exp = r"([eE][+-]?[0-9]+)?" if exponent else ""
    return f"^{sign}{body}{exp}$"


# The leading decimal number of a text, as a C library string-to-number
# conversion reads it: '85abc' -> 85, '87.5' -> 87.5, 'W' -> no number.
LEADING_NUMBER_REGEX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"

# Text made only of digits and dots; the first-data-row rule for a numeric column.
DIGITS_AND_DOTS_REGEX = r"^[0-9.]+$"


def split_fields(col, sep: str) -> Column:
    """All fields of a line split on a literal separator, empty fields kept."""
    return F.split(as_col(col), re.escape(sep), -1)  # a single character is found without a pattern


def field(col, sep: str, n: int) -> Column:
    """The n-th (1-based) field of a line, or ``''`` past the end."""
    if n < 1:
        raise ValueError("field positions start at 1")
    return F.split_part(as_col(col), F.lit(sep), F.lit(n))


def field_count(col, sep: str) -> Column:
    """Number of fields; an empty line has none."""
    c = as_col(col)
    return F.when(c == "", F.lit(0)).otherwise(F.size(split_fields(c, sep)))


def strip_quotes(col) -> Column:
    """Removes every double quote."""
    return F.translate(as_col(col), '"', "")


def drop_prefix(col, n: int) -> Column:
    """Drops the first n characters."""
    return F.substring(as_col(col), n + 1, 1 << 30)


def looks_numeric(col, pattern: str | None = None) -> Column:
    """True where the text matches a number pattern (default: signed decimal)."""
    return as_col(col).rlike(pattern or decimal_regex())


def is_decimal(col, signed: bool = True, exponent: bool = False) -> Column:
    """True where the text is a decimal number (the ``decimal_regex`` forms), without a regex.

    The text may hold only digits, dots (and signs, and ``e``/``E`` when
    allowed); among such texts, exactly the well-formed numbers parse as a
    double, so the cheap character check plus ``try_cast`` accepts the same
    texts as the pattern while avoiding a regular expression per value.
    """
    c = as_col(col)
    allowed = "0123456789." + ("+-" if signed else "") + ("eE" if exponent else "")
    only = F.translate(c, allowed, "") == ""
    ok = only & (c != "") & c.try_cast("double").isNotNull()
    if exponent and not signed:
        ok = ok & ~c.rlike(r"^[+-]")
    return ok


def parse_decimal(col, signed: bool = True, exponent: bool = False, trim: bool = True) -> Column:
    """The value of a text that is a decimal number, else NULL."""
    c = as_col(col)
    if trim:
        c = F.trim(c)
    return F.when(is_decimal(c, signed, exponent), c.try_cast("double"))


def timestamp_text(col, allow_t: bool = True) -> Column:
    """A ``YYYY-MM-DD HH:MM:SS`` text (optionally with ``T`` for the space) as TIMESTAMP_NTZ,
    NULL when malformed or not a real date and time."""
    c = as_col(col)
    sep = F.substring(c, 11, 1)
    sep_ok = (sep == " ") | (sep == "T") if allow_t else (sep == " ")
    digits = F.concat(F.substring(c, 1, 4), F.substring(c, 6, 2), F.substring(c, 9, 2),
                      F.substring(c, 12, 2), F.substring(c, 15, 2), F.substring(c, 18, 2))
    shape = ((F.length(c) == 19) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-") & sep_ok
             & (F.substring(c, 14, 1) == ":") & (F.substring(c, 17, 1) == ":")
             & (F.translate(digits, "0123456789", "") == ""))
    parts = [F.substring(c, a, n).try_cast("int") for a, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(shape, F.try_make_timestamp_ntz(*parts))


def leading_number(col, trim: bool = True) -> Column:
    """The leading decimal number of a text, 0.0 when there is none.

    ``'85abc'`` gives 85, ``'87.5'`` gives 87.5 and ``''`` or ``'W'`` give 0,
    the way text-processing tools convert strings in arithmetic.
    """
    c = as_col(col)
    if trim:
        c = F.trim(c)
    prefix = F.regexp_extract(c, LEADING_NUMBER_REGEX, 0)
    return F.coalesce(F.when(prefix != "", prefix.try_cast("double")), F.lit(0.0))


def to_double(col, lenient: bool = False) -> Column:
    """Text to number: strict (NULL unless a signed decimal) or lenient (leading number, else 0)."""
    return leading_number(col) if lenient else parse_decimal(col, signed=True, exponent=True)


def parse_long(col, trim: bool = True) -> Column:
    """The value of an optionally signed integer text, else NULL (also on overflow)."""
    c = as_col(col)
    if trim:
        c = F.trim(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("long"))
