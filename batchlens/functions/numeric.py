"""Numeric expressions that stay NULL-safe and NaN-aware."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.functions.text import strip_space

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal(text: Column) -> Column:
    """Text to DOUBLE after trimming white space; NULL unless a plain decimal."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, NULL when either is NULL or ``den`` is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def nan_to_null(col: Column) -> Column:
    """Map NaN to NULL so aggregates skip it."""
    return F.when(~F.isnan(col), col)


def is_present(col: Column, is_double: bool) -> Column:
    """False when the value is NULL, or NaN for a floating-point column."""
    return col.isNotNull() & ~F.isnan(col) if is_double else col.isNotNull()
