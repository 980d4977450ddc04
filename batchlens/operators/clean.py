"""Cleaning and enrichment: completeness, duplicates, casts and derived columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.numeric import is_present, parse_decimal, safe_divide
from batchlens.functions.text import split_text
from batchlens.schema import double_columns


def completeness(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True for a row with no NULL, and no NaN in a floating-point column."""
    cols = list(subset or df.columns)
    doubles = set(double_columns(df))
    return reduce(lambda a, b: a & b, [is_present(F.col(c), c in doubles) for c in cols])


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    return df.toDF(*names)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows that have every field present; exact copies all stay.

    A NULL anywhere, or NaN in a DOUBLE column, makes a row incomplete.  The
    ``IS NOT NULL`` parts reach the Parquet scan as pushed filters.
    """
    return df.filter(completeness(df, subset))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each fully identical row (NULL equals NULL, NaN equals NaN).

    Spark aggregates partially before the shuffle, so a row repeated across
    a third of the table still costs one entry per map task.
    """
    return df.dropDuplicates()


def duplicate_count(df: DataFrame) -> DataFrame:
    """``(n_rows, n_distinct, n_duplicates)``: three identical rows count as two surplus copies."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct"))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given types in one projection; values that do not fit become NULL.

    Text such as ``8.7`` reaches an integer type through DOUBLE (truncated
    toward zero), as a plain cast would under non-ANSI rules; whole numbers
    are cast directly and keep every digit.
    """
    out = {}
    for c, t in types.items():
        x = F.col(c)
        if t.lower() in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
            out[c] = F.coalesce(x.try_cast(t), x.try_cast("double").try_cast(t))
        else:
            out[c] = x.try_cast(t)
    return df.withColumns(out)


def truncate_to_int(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast scores to INT, truncating toward zero (8.99 gives 8); NaN or overflow give NULL."""
    return df.withColumns({c: F.col(c).try_cast("int") for c in cols})


def split_ratio(
    df: DataFrame,
    col: str = "ingredient_ratio",
    sep: str = ":",
    parts: int = 3,
    prefix: str = "ingredient",
    count_col: str | None = None,
) -> DataFrame:
    """Add ``<prefix>1..parts`` from text packed as ``a:b:c``.

    The text splits at every literal ``sep``.  Each part is trimmed and read
    as a plain decimal; a missing, empty or non-numeric part is NULL and
    parts beyond ``parts`` are ignored.  ``count_col`` optionally keeps the
    number of pieces (NULL for NULL text).
    """
    pieces = split_text(F.col(col), sep)
    # One transform parses the leading parts, keeping the generated code small.
    values = F.transform(F.slice(pieces, 1, parts), parse_decimal)
    new = {f"{prefix}{k + 1}": F.get(values, k) for k in range(parts)}
    if count_col:
        new = {count_col: F.when(F.col(col).isNotNull(), F.size(pieces)), **new}
    return df.withColumns(new)


def component_ratio(df: DataFrame, top: str, rest: Sequence[str], out: str = "brew_ratio") -> DataFrame:
    """``top / sum(rest)``; NULL when any operand is NULL or the sum is zero."""
    total = reduce(lambda a, b: a + b, [F.col(c) for c in rest])
    return df.withColumn(out, safe_divide(F.col(top), total))


def per_unit(df: DataFrame, amount: str, units: str, out: str) -> DataFrame:
    """``amount / units`` per row; NULL on zero or NULL units."""
    return df.withColumn(out, safe_divide(F.col(amount), F.col(units)))


def enrich_batches(
    df: DataFrame,
    ratio_col: str = "ingredient_ratio",
    score_cols: Sequence[str] = ("quality_score",),
) -> DataFrame:
    """Casts and derived columns of the enriched table, without the row filter.

    Scores are truncated to INT; the ratio is split into ``ingredient1..3``;
    ``brew_ratio = ingredient1 / (ingredient2 + ingredient3)`` and
    ``sales_efficiency = total_sales / volume_produced`` are added; the
    packed ratio is dropped.  One projection, no shuffle.
    """
    score_cols = [c for c in score_cols if c in df.columns]
    out = truncate_to_int(df, score_cols)
    out = split_ratio(out, ratio_col)
    out = component_ratio(out, "ingredient1", ["ingredient2", "ingredient3"], "brew_ratio")
    out = per_unit(out, "total_sales", "volume_produced", "sales_efficiency")
    return out.drop(ratio_col)


def prepare_batches(raw: DataFrame, dedupe: bool = False) -> DataFrame:
    """Raw batch records to the enriched table.

    Drops incomplete rows (NULL anywhere, NaN in a DOUBLE), optionally
    removes exact duplicates, then applies :func:`enrich_batches`.
    """
    complete = drop_incomplete(raw)
    if dedupe:
        complete = drop_duplicates(complete)
    return enrich_batches(complete)
