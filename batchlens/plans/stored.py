"""Results that several jobs share: made once for each version of the table they come from."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from batchlens.session import scratch_path
from batchlens.sources.tables import path_exists, table_path, table_version

_log = logging.getLogger("batchlens")
_lock = threading.Lock()
_key_locks: dict[tuple, threading.Lock] = {}
_made: dict[tuple, Any] = {}


def once(spark: SparkSession, base_dir: str, name: tuple, make: Callable[[], Any], usable: Callable[[Any], bool] = lambda _: True) -> Any:
    """The result called ``name``, made again only if the folder's batch records changed or it is no longer ``usable``.

    Different results can be made at the same time.
    """
    path = table_path(base_dir, "brew_batches")
    key = (spark.sparkContext.applicationId, path, table_version(spark, path), *name)
    with _lock:
        lock = _key_locks.setdefault(key, threading.Lock())
    with lock:
        if key not in _made or not usable(_made[key]):
            _made[key] = make()
        return _made[key]


class Selection(NamedTuple):
    """Stored rows, and how many rows there were and were left out."""

    path: str
    rows: DataFrame
    n_rows: int
    n_left_out: int


def store_selection(rows: DataFrame, usable: Column, columns: Sequence[Column | str], name: str) -> Selection:
    """Write the ``usable`` rows, and beside them how many were left out.

    The rows are counted while they are written, without a pass of their own.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, name)
    counted = Observation()
    kept = rows.observe(counted, F.count(F.lit(1)).alias("n_rows"), F.count_if(~usable).alias("n_left_out")).where(usable).select(*columns)
    kept.write.parquet(f"{path}/rows")
    counts = counted.get
    spark.createDataFrame([counts], "n_rows bigint, n_left_out bigint").coalesce(1).write.parquet(f"{path}/counts")
    _log.info("%s: %d of %d rows left out", name, counts["n_left_out"], counts["n_rows"])
    return Selection(path, spark.read.schema(kept.schema).parquet(f"{path}/rows"), counts["n_rows"], counts["n_left_out"])


def is_stored(spark: SparkSession) -> Callable[[Selection], bool]:
    """Tells whether a selection's files are still there."""
    return lambda selection: path_exists(spark, f"{selection.path}/counts")
