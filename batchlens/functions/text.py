"""Text expressions: trimming, splitting and fixed-point formatting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (space, tab, line breaks, form feed).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove white space of any kind at both ends (``trim`` only drops spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def split_text(col: Column, sep: str = ":") -> Column:
    """Split text at every literal ``sep``; empty pieces are kept."""
    return F.split(col, re.escape(sep), -1)


def format_fixed(col: Column, places: int = 4) -> Column:
    """A number as fixed-point text with ``places`` decimals; NULL stays NULL."""
    return F.when(col.isNotNull(), F.format_string(f"%.{places}f", col))


def format_vector(col: Column, places: int = 4) -> Column:
    """An array of numbers as ``[a, b, ...]`` with fixed-point elements."""
    parts = F.transform(col, lambda x: F.format_string(f"%.{places}f", x))
    return F.concat(F.lit("["), F.array_join(parts, ", "), F.lit("]"))
