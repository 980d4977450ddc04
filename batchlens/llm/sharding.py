"""Sharding by extendible hashing, in DataFrame operations only.

Rows are spread by the leading bits of a hash.  A bucket that exceeds the
byte limit splits on its next bit, and only such buckets split, so shards of
a growing corpus keep their content until they fill up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.session import scratch_path

#: Largest text size of a shard, in bytes.
SHARD_BYTES = 16 * 1024 * 1024
#: Bits looked at beyond those that evenly filled shards would need.
SPARE_BITS = 3
#: Bits added for buckets that are still too large, which takes texts much longer than others or repeated ids.
NEXT_BITS = 10
_BITS = 63


def _prefix(key: Column, bits: int | Column) -> Column:
    """The leading ``bits`` of a non-negative 63-bit key."""
    return F.call_function("shiftright", key, F.lit(_BITS) - bits if isinstance(bits, int) else (F.lit(_BITS) - bits).cast("int"))


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of every row of ``documents``: doc_id, n_bytes, depth, shard_id.

    ``shard_id`` is the shard's hash prefix as text of ``depth`` bits; the
    single shard of a small table has none.  The bytes of a shard's texts
    are at most ``max_bytes``, unless one text alone is longer: it has a
    shard of its own.  A missing text has 0 bytes.  The first 40 bits come
    from doc_id; the others from the row's place, so repeated rows and rows
    without doc_id can be parted too.
    """
    spark = documents.sparkSession
    by_id = F.call_function("shiftrightunsigned", F.xxhash64(F.lit("shard"), "doc_id"), F.lit(24))
    by_row = F.call_function("shiftrightunsigned", F.xxhash64(F.monotonically_increasing_id()), F.lit(41))
    keyed = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        (by_id * (1 << 23) + by_row).alias("key"),
    )
    # Ids, sizes and keys are written once: the texts are read a single time, and
    # a lost executor cannot change the place that a row's key was made from.
    path = scratch_path(spark, "shard-keys")
    keyed.write.parquet(path)
    rows = spark.read.schema(keyed.schema).parquet(path)

    total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    bits = math.ceil(math.log2(max(1, total / max_bytes))) + SPARE_BITS
    assigned, depth = [], 0
    while True:
        bits = min(bits, _BITS)
        cells = rows.groupBy(_prefix(F.col("key"), bits).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        # Every cell adds to the buckets around it, from the current depth down to itself.
        around = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(bits))))
        around = around.withColumn("prefix", F.call_function("shiftright", "cell", (F.lit(bits) - F.col("depth")).cast("int")))
        buckets = around.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
        whole = (F.col("bytes") <= max_bytes) | (F.col("rows") == 1) | (F.col("depth") == _BITS)
        directory = (
            around.select("cell", "depth", "prefix")
            .join(buckets.where(whole).select("depth", "prefix"), ["depth", "prefix"])
            .groupBy("cell")
            .agg(F.min("depth").alias("depth"))
        )
        placed = rows.withColumn("cell", _prefix(F.col("key"), bits)).join(directory, "cell", "left")
        assigned.append(placed.where("depth IS NOT NULL").select("doc_id", "n_bytes", "depth", "key"))
        if bits == _BITS or cells.where((F.col("bytes") > max_bytes) & (F.col("rows") > 1)).isEmpty():
            break
        # Buckets that are still too large go on with further bits.
        path = scratch_path(spark, "shard-rest")
        placed.where("depth IS NULL").select("doc_id", "n_bytes", "key").write.parquet(path)
        rows = spark.read.schema(keyed.schema).parquet(path)
        depth, bits = bits + 1, bits + NEXT_BITS
    out = assigned[0]
    for more in assigned[1:]:
        out = out.unionByName(more)
    text = F.lpad(F.bin(_prefix(F.col("key"), F.col("depth"))), F.col("depth"), F.lit("0"))
    return out.select("doc_id", "n_bytes", "depth", F.when(F.col("depth") == 0, "").otherwise(text).alias("shard_id"))


def write_shards(documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write ``documents`` with one folder of Parquet files per shard under ``path``.

    doc_id must be unique and not null; any other columns are kept.
    """
    places = assign_shards(documents, max_bytes).select("doc_id", F.concat(F.lit("s"), "shard_id").alias("shard"))
    documents.join(places, "doc_id").repartition("shard").write.partitionBy("shard").parquet(path)
