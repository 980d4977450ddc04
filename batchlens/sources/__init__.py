"""Readers for the brewery tables and for CSV exports."""

from batchlens.sources.csv_folder import merge_csv_folder, read_csv_inferred, read_csv_typed
from batchlens.sources.tables import (
    read_batches,
    read_landing_lines,
    read_pending,
    table_path,
)

__all__ = [
    "merge_csv_folder",
    "read_batches",
    "read_csv_inferred",
    "read_csv_typed",
    "read_landing_lines",
    "read_pending",
    "table_path",
]
