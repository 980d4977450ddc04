"""Compressing vectors to a few bytes with k-means whose bounds adapt.

Every vector is cut into parts, and each part is coded by the nearest entry
of a codebook.  Between rounds each part keeps its closest entries with lower
bounds of their distances in rising order, and one outer bound for all other
entries (Drake and Hamerly).  Entries move a little from round to round; only
those whose bounds come within reach of the nearest entry are measured again,
in whole numbers.  How many entries a part keeps follows from how many had to
be measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.session import scratch_path, written_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are coded as whole multiples of 1 / SCALE, up to this size.
SCALE, LARGEST = 1024, 1 << 23
#: Closest entries that a part keeps at first, and at least; and the share of vectors they should serve.
MOST_NEAR, LEAST_NEAR, SERVED = 8, 2, 0.99
#: Bounds are stored as 16-bit floats, lowered by more than their rounding; below the smallest exact one they count as 0.
SLACK, SMALLEST = 1e-3, 1e-4

STATE = "vec_id bigint, label string, vector binary, near binary, bounds binary, measured int"


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds nothing but finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vectors: pd.Series, scale: int = SCALE) -> np.ndarray:
    """The components of equally long vectors, scaled and rounded down."""
    return np.clip(np.floor(np.stack(vectors.to_numpy()).astype(float) * scale), -LARGEST, LARGEST)


def _nearest_first(distances: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries and their distances in rising order; of equally near ones the lowest comes first."""
    least = distances.min(1, keepdims=True)
    first = np.where(distances == least, entries, ENTRIES).min(1, keepdims=True)
    order = np.argsort(np.where(entries == first, -1, distances), 1)
    return np.take_along_axis(entries, order, 1), np.take_along_axis(distances, order, 1)


def measure_all(vectors: np.ndarray, codebook: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` nearest entries, lower bounds for all but the first and for the rest, and the least distance."""
    n = len(codebook)
    keep = min(keep, n)
    distances = (vectors**2).sum(1)[:, None] - 2 * vectors @ codebook.T + (codebook**2).sum(1)
    nearest = distances.argmin(1)
    least = distances[np.arange(len(vectors)), nearest]
    distances[np.arange(len(vectors)), nearest] = -1
    near = np.argpartition(distances, min(keep, n - 1), 1)[:, : keep + 1]
    near = np.take_along_axis(near, np.argsort(np.take_along_axis(distances, near, 1), 1), 1)
    bounds = np.sqrt(np.take_along_axis(distances, near[:, 1:], 1)) * (1 - SLACK)
    if keep == n:
        bounds = np.column_stack([bounds, np.full(len(vectors), np.inf)])
    return near[:, :keep], bounds, least


def measure_again(
    vectors: np.ndarray, codebook: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same after the entries have ``moved`` by these distances, and how many bounds were in reach.

    ``near`` and ``bounds`` are those of the last round.  The last bound is
    the outer one: where it is in reach, all entries are measured.
    """
    keep = near.shape[1]
    bounds = bounds - np.column_stack([moved[near[:, 1:]], np.full(len(near), moved.max())]) * (1 + SLACK)
    bounds = np.minimum.accumulate(bounds[:, ::-1], 1)[:, ::-1]
    least = ((vectors - codebook[near[:, 0]]) ** 2).sum(1)
    in_reach = (bounds <= np.sqrt(least)[:, None] * (1 + SLACK)).sum(1)
    near = near.copy()
    for k in range(1, keep):
        rows = np.flatnonzero(in_reach == k)
        if len(rows):
            tried = near[rows, : k + 1]
            distances = ((vectors[rows, None] - codebook[tried]) ** 2).sum(2)
            near[rows, : k + 1], distances = _nearest_first(distances, tried)
            bounds[rows, :k] = np.sqrt(distances[:, 1:]) * (1 - SLACK)
            least[rows] = distances[:, 0]
    rows = np.flatnonzero(in_reach == keep)
    if len(rows):
        near[rows], bounds[rows], least[rows] = measure_all(vectors[rows], codebook, keep)
    return near, np.minimum.accumulate(bounds[:, ::-1], 1)[:, ::-1], least, in_reach


def _matrix(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), PARTS, -1)


def _rows(matrix: np.ndarray, kind: str) -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(matrix.reshape(len(matrix), -1), kind)]


def _assign(batch: pd.DataFrame, codebooks: np.ndarray, moved: np.ndarray | None, keep: int) -> tuple[np.ndarray, ...]:
    """Nearest entries and bounds of every vector and part, least distances, and the most bounds in reach."""
    vectors = _matrix(batch["vector"], "<i4").astype(float)
    if moved is None:
        found = [(*measure_all(vectors[:, p], codebooks[p], keep), np.full(len(batch), keep)) for p in range(PARTS)]
    else:
        near, bounds = _matrix(batch["near"], "u1")[:, :, :keep].astype(int), _matrix(batch["bounds"], "<f2").astype(float)[:, :, :keep]
        found = [measure_again(vectors[:, p], codebooks[p], moved[p], near[:, p], bounds[:, p]) for p in range(PARTS)]
    near, bounds, least, in_reach = (np.stack(x, 1) for x in zip(*found, strict=True))
    return near, bounds, least, in_reach.max(1)


def assign_round(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None, keep: int) -> DataFrame:
    """The state after one assignment of all vectors, as a written table."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near, bounds, _, measured = _assign(batch, codebooks, moved, keep)
                # Rounded to 16 bits, a bound must not rise; one too large for them is still one when lowered.
                bounds = np.where(np.isinf(bounds), bounds, np.minimum(bounds * (1 - SLACK), 65_000))
                bounds = _rows(np.where(bounds < SMALLEST, np.minimum(bounds, 0), bounds), "<f2")
                yield batch.assign(near=_rows(near, "u1"), bounds=bounds, measured=measured)

    path = scratch_path(state.sparkSession, "near-entries")
    state.mapInPandas(rows, state.schema).write.option("compression", "zstd").parquet(path)
    return state.sparkSession.read.schema(state.schema).parquet(path)


def mean_entries(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of its parts, rounded down; unused entries stay."""
    width = codebooks.shape[2]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((PARTS, codebooks.shape[1], width + 1))
        for batch in batches:
            if len(batch):
                vectors, nearest = _matrix(batch["vector"], "<i4"), _matrix(batch["near"], "u1")[:, :, 0]
                for p in range(PARTS):
                    for k in range(width):
                        sums[p, :, k] += np.bincount(nearest[:, p], vectors[:, p, k], sums.shape[1])
                    sums[p, :, width] += np.bincount(nearest[:, p], minlength=sums.shape[1])
        part, entry = np.nonzero(sums[:, :, width])
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "sums": list(sums[part, entry].astype(np.int64))})

    sums = state.select("vector", "near").mapInPandas(rows, "part int, entry int, sums array<bigint>")
    total = F.array(*[F.sum(F.col("sums")[k]) for k in range(width + 1)])
    codebooks = codebooks.copy()
    for part, entry, sums in sums.groupBy("part", "entry").agg(total).collect():  # one row per entry
        codebooks[part, entry] = np.array(sums[:width]) // sums[width]
    return codebooks


def compress_vectors(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to (part, entry, component).

    ``embeddings`` has vec_id, embedding and label.  Returned are vec_id,
    label, code (one byte per part), error (squared distance to the coded
    entries) and label_error (its sum over rows with that label, missing
    labels together).  Rows are left out whose vector is missing, holds
    missing or non-finite components, or has another length than that of the
    smallest vec_id, and rows without vec_id.  Repeated rows are coded each.
    Components above 8192 count as 8192.  An empty table gives
    no rows.
    """
    whole = embeddings.select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
    whole = whole.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")) & (F.size("embedding") > 0))
    first = whole.orderBy("vec_id", "embedding").limit(ENTRIES).select("embedding").toPandas()["embedding"]
    size = len(first[0]) if len(first) else PARTS
    if size % PARTS:
        raise ValueError(f"vectors of {size} components cannot be cut into {PARTS} equal parts")
    same = [v for v in first if len(v) == size]
    codebooks = whole_numbers(pd.Series(same)) if same else np.zeros((1, size))
    codebooks = np.ascontiguousarray(codebooks.reshape(-1, PARTS, size // PARTS).transpose(1, 0, 2))

    def started(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = _rows(whole_numbers(batch.pop("embedding")), "<i4")
                yield batch.assign(vector=vectors, near=None, bounds=None, measured=0)

    state = whole.where(F.size("embedding") == size).mapInPandas(started, STATE)
    moved, keep = None, MOST_NEAR
    for _ in range(ROUNDS):
        state = assign_round(state, codebooks, moved, keep)
        if moved is not None:
            keep = adapted(state, keep)
        means = mean_entries(state, codebooks)
        moved, codebooks = np.sqrt(((means - codebooks) ** 2).sum(2)), means

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near, _, least, _ = _assign(batch, codebooks, moved, keep)
                yield batch[["vec_id", "label"]].assign(code=_rows(near[:, :, 0], "u1"), error=least.sum(1).astype(np.int64))

    codes = written_table(state.mapInPandas(coded, "vec_id bigint, label string, code binary, error bigint"), "vector-codes")
    by_label = written_table(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    codes = codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
    return codes.withColumn("label", F.col("label").cast(embeddings.schema["label"].dataType)), codebooks


def adapted(state: DataFrame, keep: int) -> int:
    """The number of nearest entries that serves most vectors whose outer bound was out of reach."""
    times = dict(state.groupBy("measured").count().collect())  # at most one row per number kept
    served = np.cumsum([times.get(k, 0) for k in range(keep)])
    return max(LEAST_NEAR, int(np.searchsorted(served, SERVED * served[-1])) + 1) if served[-1] else keep


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()
