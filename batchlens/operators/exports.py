"""Parsing delivered CSV export lines into typed batch rows.

A delivery is one ``file_name`` with one ``arrived_at``; only the earliest
delivery of a file counts.  Every line loses one trailing carriage return;
line 1 is the header.  A data line must be one RFC 4180 record (comma
separated, double-quoted fields with doubled quotes inside) with exactly as
many fields as the header; an empty field, quoted or not, is NULL.  Fields convert
by position to the declared types; a line that is empty, malformed, of the
wrong width or with a value that does not convert is rejected with a
reason.  All of it is Spark SQL expressions, evaluated per line inside
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.dates import brew_timestamp
from batchlens.schema import BATCH_COLUMNS, BATCH_TYPES, EXPORT_HEADER

# One CSV field: a quoted field with doubled quotes inside, or unquoted text.
# Possessive repetition never steps back, so a line of any length needs no deep recursion.
_FIELD = r'"(?:[^"]|"")*+"|[^,"]*+'
RECORD_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Applied to the record with a comma in front, so every field follows a comma
# and no match is empty.
FIELD_PATTERN = rf",({_FIELD})"

INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines with a ``redelivery`` flag: true unless the line belongs to its file's earliest delivery.

    The earliest arrival per file is a partial aggregate (one row per file
    and task before the shuffle) joined back on the file name, so even a
    file holding a large share of all lines is never gathered in one task;
    adaptive execution splits a skewed join key.
    """
    first = lines.groupBy("file_name").agg(F.min("arrived_at").alias("_first_at"))
    flagged = lines.join(first, on="file_name", how="inner")
    return flagged.withColumn("redelivery", F.col("arrived_at") > F.col("_first_at")).drop("_first_at")


def split_record(text: Column) -> tuple[Column, Column]:
    """(well_formed, raw fields) of a CSV record; raw fields keep their quotes.

    Text without quotes is always well formed, and is cut at its commas.
    """
    plain = ~text.contains('"')
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return plain | text.rlike(RECORD_PATTERN), F.when(plain, F.split(text, ",")).otherwise(quoted)


def field_value(raw: Column) -> Column:
    """Field value: quoted text without quotes and with ``""`` as ``"``; an empty field is NULL."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.startswith('"'), F.when(raw != '""', inner)).when(raw != "", raw)


def _type_code(dtype: T.DataType) -> str:
    if isinstance(dtype, T.LongType):
        return "L"
    if isinstance(dtype, T.IntegerType):
        return "I"
    if isinstance(dtype, T.DoubleType):
        return "D"
    return "S"


def field_fits(value: Column, code: Column) -> Column:
    """True when a field value (NULL allowed) converts to the type with the given code."""
    is_int = value.rlike(INT_PATTERN)
    return (
        value.isNull()
        | (code == "S")
        | ((code == "L") & is_int & value.try_cast("bigint").isNotNull())
        | ((code == "I") & is_int & value.try_cast("int").isNotNull())
        | ((code == "D") & value.rlike(DOUBLE_PATTERN))
    )


def sound_pattern(columns: Sequence[str]) -> str:
    """Matches records of ``columns`` whose numbers all fit their types at first sight.

    Quoted or very long numbers may fit too; :func:`field_fits` decides on them.
    """
    number = r"(?:[+-]?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+|NaN)?+"
    fields = {"L": "(?:[+-]?[0-9]{1,18}+)?+", "I": "(?:[+-]?[0-9]{1,9}+)?+", "D": number, "S": f"(?:{_FIELD})"}
    return "^" + ",".join(fields[_type_code(BATCH_TYPES[c])] for c in columns) + r"\z"


def type_bits(value: Column) -> Column:
    """The types that a text fits, added up: 1 INT, 2 BIGINT, 4 DOUBLE, 8 TIMESTAMP."""
    is_int = value.rlike(INT_PATTERN)
    fits = {
        1: is_int & value.try_cast("int").isNotNull(),
        2: is_int & value.try_cast("bigint").isNotNull(),
        4: value.rlike(DOUBLE_PATTERN),
        8: value.rlike(TIMESTAMP_PATTERN) & brew_timestamp(value).isNotNull(),
    }
    return reduce(Column.__add__, [F.when(fit, bit).otherwise(0) for bit, fit in fits.items()])


def parse_lines(lines: DataFrame, columns: Sequence[str] = BATCH_COLUMNS) -> DataFrame:
    """Parse data lines (not headers) into typed columns plus ``reject_reason`` (NULL when valid).

    Keeps ``file_name``, ``line_no``, ``arrived_at`` and ``line`` (as stored).
    The record is split once; all fields are unquoted by one ``transform``,
    and checked against their column types by one ``zip_with`` unless one
    pattern shows that the whole record is sound.  That keeps the generated
    code small however many columns the export has.
    """
    width = len(columns)
    codes = F.array(*[F.lit(_type_code(BATCH_TYPES[c])) for c in columns])
    names = F.array(*[F.lit(c) for c in columns])
    staged = lines.withColumn("_text", strip_cr(F.col("line")))
    well_formed, raw = split_record(F.col("_text"))
    staged = staged.withColumn("_ok", well_formed).withColumn(
        "_fields", F.transform(F.when(well_formed, raw), field_value)
    )
    checked = F.array_position(F.zip_with("_fields", codes, field_fits), False)
    staged = staged.withColumn("_bad", F.when(~F.col("_text").rlike(sound_pattern(columns)), checked))
    n = F.size("_fields")
    reason = (
        F.when(F.col("_text") == "", F.lit("empty line"))
        .when(~F.col("_ok"), F.lit("malformed csv record"))
        .when(n != width, F.concat(F.lit(f"expected {width} fields, found "), n.cast("string")))
        .when(F.col("_bad") > 0, F.concat(F.lit("invalid "), F.element_at(names, F.col("_bad").cast("int"))))
    )
    typed = {c: F.get(F.col("_fields"), i).try_cast(BATCH_TYPES[c]) for i, c in enumerate(columns)}
    out = staged.withColumn("reject_reason", reason).withColumns(typed)
    return out.drop("_text", "_ok", "_fields", "_bad")


def export_rows(lines: DataFrame) -> DataFrame:
    """All data lines of first deliveries, parsed, with ``reject_reason`` NULL for valid rows."""
    data = first_deliveries(lines).filter(~F.col("redelivery") & (F.col("line_no") != 1))
    return parse_lines(data)


def valid_rows(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed batch rows of the valid lines: the 20 columns plus provenance (and ``keep``)."""
    cols = [*BATCH_COLUMNS, "file_name", "line_no", "arrived_at", *keep]
    return parsed.filter(F.col("reject_reason").isNull()).select(*cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The rejected lines with the first problem found."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "arrived_at", "line", F.col("reject_reason").alias("reason")
    )


def header_ok(line: Column, header: Sequence[str] = EXPORT_HEADER) -> Column:
    """Line 1 without a trailing carriage return and a leading byte-order mark equals the header, case ignored."""
    text = F.regexp_replace(strip_cr(line), "^\ufeff", "")
    return F.lower(text) == F.lit(",".join(header).lower())


def latest_versions(rows: DataFrame, key: str = "batch_id") -> DataFrame:
    """Per non-NULL key, the row with the latest ``arrived_at``, then greatest ``file_name`` and ``line_no``.

    ``max`` of a struct led by the ordering fields is a partial aggregate,
    so a key repeated across much of the input costs one row per map task.
    """
    payload = [c for c in rows.columns if c not in ("arrived_at", "file_name", "line_no")]
    best = F.max(F.struct("arrived_at", "file_name", "line_no", *payload)).alias("_v")
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(best).select("_v.*")


def upsert(target: DataFrame, versions: DataFrame, key: str = "batch_id", columns: Sequence[str] = BATCH_COLUMNS) -> DataFrame:
    """Target rows whose key has a new version are replaced by it; new keys are inserted.

    Rows with a NULL key are kept (target) or inserted (source) one per
    row.  Applying the same versions twice gives the same table.
    """
    cols = list(columns)
    keys = versions.filter(F.col(key).isNotNull()).select(key)
    kept = target.join(keys, on=key, how="left_anti").select(*cols)
    return kept.unionByName(versions.select(*cols))


def merge_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """The batch table after merging export rows: the newest version of each key, and every row without one."""
    merged = upsert(target, latest_versions(rows).select(*BATCH_COLUMNS))
    return merged.unionByName(rows.filter(F.col("batch_id").isNull()).select(*BATCH_COLUMNS))
