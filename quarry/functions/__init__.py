"""Column-level functions: text fields, lenient numbers, row arithmetic and cells."""

from quarry.functions.rows import (expand_multiples, printf, row_average, row_total, smaller_of,
                                   threshold_label, truncated_long)
from quarry.functions.text import (DIGITS_AND_DOTS_REGEX, decimal_regex, drop_prefix, field,
                                   field_count, leading_number, looks_numeric, parse_decimal,
                                   parse_long, split_fields, strip_quotes, to_double)

__all__ = [
    "DIGITS_AND_DOTS_REGEX", "decimal_regex", "drop_prefix", "expand_multiples", "field",
    "field_count", "leading_number", "looks_numeric", "parse_decimal", "parse_long", "printf",
    "row_average", "row_total", "smaller_of", "split_fields", "strip_quotes", "threshold_label",
    "to_double", "truncated_long",
]
