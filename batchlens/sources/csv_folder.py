"""Reading folders of CSV files that differ in columns, column order and header case.

Every file begins with a header line.  Files with the same header are read
together by Spark's CSV source, with a type for each column, and values go to
columns by name.  Records may span lines; a record that does not fit its
header or the types is set apart whole, with its file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.operators.clean import rename_columns
from batchlens.operators.exports import field_value, split_record, strip_cr, type_bits
from batchlens.schema import BATCH_SCHEMA
from batchlens.session import written_table

#: How exports write their values: quotes are doubled, an empty field is NULL and ``""`` is empty text.
#: No field holds the text that stands for NULL here, so the two stay apart.
FORMAT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": "\ue000",
    "emptyValue": "",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "recursiveFileLookup": True,
}
DAMAGED = "damaged_record"


def headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the lower-cased column names of their first line.

    What reaches the driver are the file names, which it lists to plan any
    read, and the distinct headers.
    """
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.option("recursiveFileLookup", True).text(path).select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("line"))
    _, fields = split_record(F.regexp_replace(strip_cr(F.col("line")), "^\ufeff", ""))
    names = F.transform(fields, lambda f: F.lower(F.trim(F.coalesce(field_value(f), F.lit("")))))
    found = first.groupBy(names.alias("names")).agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    return {tuple(r["names"]): r["files"] for r in sorted(found, key=lambda r: r["files"][0])}


def _as_paths(files: list[str]) -> list[str]:
    """File names as paths to read, where no sign stands for others."""
    return [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(f)) for f in files]


def _columns(names: tuple[str, ...]) -> Iterator[tuple[int, str]]:
    """Places and names of the columns; the first of equal names counts, and unnamed ones do not."""
    return ((i, name) for i, name in enumerate(names) if name and names.index(name) == i)


def infer_schema(spark: SparkSession, layouts: dict[tuple[str, ...], list[str]]) -> T.StructType:
    """The narrowest type for each column that holds its values in the sound records of all files.

    Columns are in order of appearance.  One without values is text.
    """
    names = list(dict.fromkeys(name for header in layouts for _, name in _columns(header)))
    texts = read_records(spark, layouts, T.StructType([T.StructField(c, T.StringType()) for c in names]))
    values = texts.where(F.col(DAMAGED).isNull()).select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in names])).alias("place", "value")) if names else None
    found = values.where("value IS NOT NULL").groupBy("place").agg(F.bit_and(type_bits(F.col("value"))).alias("bits")).collect() if names else []
    bits = {r["place"]: r["bits"] for r in found}  # one row per column
    types = [(1, T.IntegerType()), (2, T.LongType()), (4, T.DoubleType()), (8, T.TimestampType())]
    return T.StructType([T.StructField(c, next((t for bit, t in types if bits.get(i, 0) & bit), T.StringType())) for i, c in enumerate(names)])


def read_records(spark: SparkSession, layouts: dict[tuple[str, ...], list[str]], schema: T.StructType) -> DataFrame:
    """All records, with ``file_name`` and ``damaged_record`` (NULL for a sound one) behind the columns of ``schema``.

    A column that a file lacks is NULL, and columns that ``schema`` does not
    name are left out.  In a file whose header names none of them, every
    line is a damaged record.
    """
    types = {f.name: f.dataType for f in schema}
    parts = []
    for names, files in layouts.items():
        places = {name: i for i, name in _columns(names) if name in types}
        if places:
            stored = [T.StructField(f"_{i}", types[name] if places.get(name) == i else T.StringType()) for i, name in enumerate(names)]
            stored = T.StructType([*stored, T.StructField(DAMAGED, T.StringType())])
            rows = spark.read.schema(stored).options(**FORMAT, columnNameOfCorruptRecord=DAMAGED).csv(_as_paths(files))
            damaged = F.col(DAMAGED)
        else:
            rows = spark.read.option("recursiveFileLookup", True).text(_as_paths(files))
            damaged = F.col("value")
        columns = [F.col(f"_{places[c]}") if c in places else F.lit(None).cast(t) for c, t in types.items()]
        parts.append(rename_columns(rows.select(*columns, "_metadata.file_path", damaged), [*types, "file_name", DAMAGED]))
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema, T.StructField("file_name", T.StringType()), T.StructField(DAMAGED, T.StringType())]))
    return reduce(DataFrame.unionByName, parts)


def _sound(records: DataFrame) -> DataFrame:
    # Spark tells damage only where it reads all columns, so the parsed records are stored whole.
    return written_table(records, "csv-records").where(F.col(DAMAGED).isNull()).drop("file_name", DAMAGED)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType = BATCH_SCHEMA) -> DataFrame:
    """The sound records of a CSV file or folder with the declared types, parsed once and stored."""
    return _sound(read_records(spark, headers(spark, path), schema))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """The sound records of a CSV file or folder, with types inferred from all files in a pass of its own."""
    layouts = headers(spark, path)
    return _sound(read_records(spark, layouts, infer_schema(spark, layouts)))


def merge_csv_folder(spark: SparkSession, path: str, output_dir: str, schema: T.StructType | None = BATCH_SCHEMA) -> DataFrame:
    """Load a folder of CSV files into one typed table under ``output_dir``; returns it with each row's ``file_name``.

    Damaged records go to ``output_dir``/quarantine with their file.  The
    files are parsed once.  Without ``schema`` the types are inferred.
    """
    layouts = headers(spark, path)
    records = read_records(spark, layouts, schema or infer_schema(spark, layouts))
    stored = f"{output_dir.rstrip('/')}/records"
    records.withColumn("is_damaged", F.col(DAMAGED).isNotNull()).write.partitionBy("is_damaged").parquet(stored)
    stored = spark.read.schema(T.StructType([*records.schema, T.StructField("is_damaged", T.BooleanType())])).parquet(stored)
    stored.where("is_damaged").select("file_name", F.col(DAMAGED).alias("record")).write.parquet(f"{output_dir.rstrip('/')}/quarantine")
    return stored.where("NOT is_damaged").drop(DAMAGED, "is_damaged")
