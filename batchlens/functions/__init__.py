"""Column expressions shared by the operators.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation and gives the
same answer with ANSI mode on or off.
"""

from batchlens.functions.dates import brew_day, brew_month, brew_timestamp, month_start
from batchlens.functions.numeric import (
    is_present,
    nan_to_null,
    parse_decimal,
    safe_divide,
)
from batchlens.functions.text import format_fixed, format_vector, split_text, strip_space

__all__ = [
    "brew_day",
    "brew_month",
    "brew_timestamp",
    "format_fixed",
    "format_vector",
    "is_present",
    "month_start",
    "nan_to_null",
    "parse_decimal",
    "safe_divide",
    "split_text",
    "strip_space",
]
