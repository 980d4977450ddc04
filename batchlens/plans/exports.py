"""Jobs over the delivered CSV export lines: ingest, quarantine, audit and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import exports
from batchlens.schema import BATCH_COLUMNS, BATCH_TYPES, EXPORT_HEADER, type_name
from batchlens.session import scratch_path
from batchlens.sources.export_store import ExportStore
from batchlens.sources.tables import read_batches, read_landing_lines


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.export_rows(read_landing_lines(spark, base_dir))


def valid_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed batch rows of every valid data line of each file's first delivery, without storing them."""
    return exports.valid_rows(_parsed(spark, base_dir))


def ingest_batch_exports(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the delivered files that the store does not know yet; returns all its batch rows.

    Bad lines go to the store's quarantine.  Without ``store_dir`` a new store is made.
    """
    store = ExportStore(spark, store_dir or scratch_path(spark, "exports"))
    store.ingest(read_landing_lines(spark, base_dir))
    return store.rows()


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of first deliveries that cannot become batch rows, with the first problem found."""
    return exports.rejected_lines(_parsed(spark, base_dir))


def ingest_delivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery: lines, accepted, rejected, re-delivery, header check and line endings.

    Lines are parsed once; one grouping by delivery counts everything.
    """
    lines = exports.parse_lines(exports.first_deliveries(read_landing_lines(spark, base_dir)))
    data = ~F.col("redelivery") & (F.col("line_no") != 1)
    return lines.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(data & F.col("reject_reason").isNull()).alias("n_valid"),
        F.count_if(data & F.col("reject_reason").isNotNull()).alias("n_rejected"),
        F.bool_or("redelivery").alias("redelivery"),
        F.coalesce(F.bool_or(F.when(F.col("line_no") == 1, exports.header_ok(F.col("line")))), F.lit(False)).alias("header_ok"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
    )


def infer_export_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrowest type (INT, BIGINT, DOUBLE, TIMESTAMP, STRING) each export column's values fit.

    Each field of a well-formed line of the declared width becomes a bit
    mask of the types it fits (an empty field fits all); one partial
    ``bit_and`` per position then gives the types every value fits.
    """
    lines = exports.first_deliveries(read_landing_lines(spark, base_dir))
    data = lines.filter(~F.col("redelivery") & (F.col("line_no") != 1)).withColumn(
        "_text", exports.strip_cr(F.col("line"))
    )
    ok, raw = exports.split_record(F.col("_text"))
    width = len(EXPORT_HEADER)
    fields = data.select(F.transform(F.when(ok, raw), exports.field_value).alias("_f")).filter(
        F.size("_f") == width
    )

    def fits(v):
        return F.when(v.isNull() | (v == ""), F.lit(15)).otherwise(exports.type_bits(v))

    per_field = fields.select(F.posexplode(F.transform("_f", fits)).alias("pos", "bits"))
    agg = per_field.groupBy("pos").agg(
        F.bit_and("bits").alias("bits"), F.count_if(F.col("bits") != 15).alias("n_values")
    )
    bits = F.col("bits")
    inferred = (
        F.when(F.col("n_values") == 0, F.lit("STRING"))
        .when(bits.bitwiseAND(1) > 0, F.lit("INT"))
        .when(bits.bitwiseAND(2) > 0, F.lit("BIGINT"))
        .when(bits.bitwiseAND(4) > 0, F.lit("DOUBLE"))
        .when(bits.bitwiseAND(8) > 0, F.lit("TIMESTAMP"))
        .otherwise(F.lit("STRING"))
    )
    names = F.array(*[F.lit(h.lower()) for h in EXPORT_HEADER])
    declared = F.array(*[F.lit(type_name(BATCH_TYPES[c])) for c in BATCH_COLUMNS])
    return agg.select(
        (F.col("pos") + 1).cast("int").alias("position"),
        F.get(names, F.col("pos")).alias("column"),
        inferred.alias("inferred_type"),
        F.get(declared, F.col("pos")).alias("declared_type"),
    )


def source_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch number, the newest exported version (latest arrival, file name, line)."""
    return exports.latest_versions(valid_export_rows(spark, base_dir))


def upsert_batch_revisions(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge newly delivered files into the stored batch table: revisions replace, new batches are inserted.

    The store starts from the folder's batch records, which stay as they
    are.  Merging the same deliveries again changes nothing.
    """
    store = ExportStore(spark, store_dir or scratch_path(spark, "batches"), base=read_batches(spark, base_dir))
    store.ingest(read_landing_lines(spark, base_dir))
    return store.batches()


def revision_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each re-sent batch's quality and sales change against its existing records."""
    new = source_versions(spark, base_dir).select(
        *[F.col(c).alias(f"new_{c}") for c in BATCH_COLUMNS]
    ).withColumnRenamed("new_batch_id", "batch_id")
    old = read_batches(spark, base_dir).select(*BATCH_COLUMNS).filter(F.col("batch_id").isNotNull())
    joined = old.join(new, on="batch_id", how="inner")
    same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in BATCH_COLUMNS if c != "batch_id"]
    row_same = same[0]
    for s in same[1:]:
        row_same = row_same & s
    q = F.when(~F.isnan("quality_score"), F.col("quality_score"))
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_old_rows"),
        F.min(q).alias("old_quality_min"),
        F.max(q).alias("old_quality_max"),
        F.first("new_quality_score").alias("new_quality"),
        F.min("total_sales").alias("old_sales_min"),
        F.max("total_sales").alias("old_sales_max"),
        F.first("new_total_sales").alias("new_sales"),
        F.bool_or(~row_same).alias("changed"),
    )
