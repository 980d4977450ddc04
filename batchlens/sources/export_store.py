"""A folder that keeps ingested exports: batch rows, quarantine, known files and the merged batch table."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.operators import exports
from batchlens.schema import BATCH_COLUMNS, BATCH_SCHEMA, LANDING_SCHEMA
from batchlens.sources.tables import read_if_written

_PROVENANCE = [LANDING_SCHEMA["file_name"], LANDING_SCHEMA["line_no"], LANDING_SCHEMA["arrived_at"]]
_ROWS = T.StructType([*BATCH_SCHEMA.fields, *_PROVENANCE])
_QUARANTINE = T.StructType([*_PROVENANCE, LANDING_SCHEMA["line"], T.StructField("reason", T.StringType())])


class ExportStore:
    """Ingests deliveries so that each file counts once, however often a job is run or breaks off.

    Every ingest writes its own ``run=<id>`` folder in each table and, last of
    all, one commit row.  Readers see committed runs only, so what a broken
    run left behind is never read.  One job at a time may write to a store.

    With ``base``, the store also keeps the batch table that results from
    merging every run into it; each run writes a new version.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None) -> None:
        self.spark, self.path, self.base = spark, path.rstrip("/"), base

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        schema = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
        return read_if_written(self.spark, f"{self.path}/{table}", schema)

    def _commits(self) -> DataFrame:
        return self._read("commits", T.StructType([T.StructField("at", T.LongType())]))

    def _committed(self, table: str, schema: T.StructType) -> DataFrame:
        return self._read(table, schema).join(self._commits().select("run"), "run", "left_semi").drop("run")

    def rows(self) -> DataFrame:
        """The valid rows of all files, with file_name, line_no and arrived_at."""
        return self._committed("rows", _ROWS)

    def quarantine(self) -> DataFrame:
        """The rejected lines of all files, with the reason."""
        return self._committed("quarantine", _QUARANTINE)

    def batches(self) -> DataFrame:
        """The batch table as of the last committed run."""
        last = self._commits().orderBy(F.desc("at")).first()
        if last is None:
            return self.base.select(*BATCH_COLUMNS)
        return self.spark.read.schema(BATCH_SCHEMA).parquet(f"{self.path}/batches/run={last['run']}")

    def ingest(self, lines: DataFrame) -> None:
        """Take in the files among the delivered ``lines`` that the store does not know yet."""
        known = self._committed("files", T.StructType([LANDING_SCHEMA["file_name"]]))
        new = lines.where("file_name IS NOT NULL").join(known, "file_name", "left_anti")
        if new.isEmpty():
            return
        run = f"run={uuid.uuid4().hex}"
        parsed = exports.export_rows(new).persist()
        try:
            exports.valid_rows(parsed).write.parquet(f"{self.path}/rows/{run}")
            exports.rejected_lines(parsed).write.parquet(f"{self.path}/quarantine/{run}")
        finally:
            parsed.unpersist()
        new.select("file_name").distinct().write.parquet(f"{self.path}/files/{run}")
        if self.base is not None:
            added = self.spark.read.schema(_ROWS).parquet(f"{self.path}/rows/{run}")
            exports.merge_rows(self.batches(), added).write.parquet(f"{self.path}/batches/{run}")
        self.spark.createDataFrame([(time.time_ns(),)], "at bigint").coalesce(1).write.parquet(f"{self.path}/commits/{run}")
