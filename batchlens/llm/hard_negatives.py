"""Hard negatives from an inverted multi-index over two halves of each vector.

Every half has its own codebook, and a pair of entries forms a cell.  The
score of a row with an anchor is at most the sum of two half scores: those of
the cell's entries, each raised by the radius of its members.  A heap over
both sorted lists of half scores visits the cells from the highest such bound
down, and a search ends as soon as no later cell can hold a row it still
wants.  Results are those of comparing every anchor with all rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.vector_codes import is_finite, whole_numbers
from batchlens.session import scratch_path, written_table

#: Components count as whole multiples of 1 / SCALE.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Scores of negatives, in hundredths of the positive's.
LEAST_SHARE, LARGEST_SHARE = 30, 90
#: Entries of each half's codebook, learned from so many rows.
ENTRIES, SAMPLE_ROWS, SWEEPS = 32, 4096, 8
#: Rows that a task indexes at a time, and scores at a time.
BLOCK_ROWS, ROWS_AT_ONCE = 65_536, 1024
#: Anchors sent to all tasks at a time.
ANCHORS_AT_ONCE = 32_768

FOUND = "anchor_id bigint, window int, vec_id bigint, score bigint"


def learn_halves(vectors: np.ndarray) -> list[np.ndarray]:
    """A codebook for each half of the vectors, by k-means from evenly spread rows."""
    books = []
    for half in np.split(vectors, [vectors.shape[1] // 2], axis=1):
        book = half[np.linspace(0, len(half) - 1, min(ENTRIES, len(half))).astype(int)]
        for _ in range(SWEEPS):
            nearest = nearest_entries(half, book)
            used, times = np.unique(nearest, return_counts=True)
            sums = np.zeros_like(book)
            np.add.at(sums, nearest, half)
            book = book.copy()
            book[used] = sums[used] / times[:, None]
        books.append(book)
    return books


def nearest_entries(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book**2).sum(1) - 2 * half @ book.T).argmin(1)


class Anchor(NamedTuple):
    """A row to search from, with the lowest and highest score of each of its windows."""

    vec_id: int
    label: str
    vector: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class CellIndex:
    """Some rows in order of their cells, with the radius of every entry's members."""

    def __init__(self, rows: pd.DataFrame, books: list[np.ndarray]) -> None:
        rows = rows.sort_values(["first", "second"])
        self.ids, self.vectors, cells = rows["vec_id"].to_numpy(), _vectors(rows["vector"]), rows[["first", "second"]].to_numpy()
        self.labels, names = pd.factorize(rows["label"])
        self.label_codes = {name: code for code, name in enumerate(names)}
        self.half = self.vectors.shape[1] // 2
        self.entries, self.books, self.radii, numbers = [], [], [], []
        for k, part in enumerate(np.split(self.vectors, [self.half], axis=1)):
            entries, number = np.unique(cells[:, k], return_inverse=True)
            radii = np.zeros(len(entries))
            np.maximum.at(radii, number, np.sqrt(((part - books[k][cells[:, k]]) ** 2).sum(1)))
            self.books.append(books[k][entries])
            self.radii.append(radii)
            numbers.append(number)
        cell = numbers[0] * len(self.radii[1]) + numbers[1]
        self.edges = np.searchsorted(cell, np.arange(len(self.radii[0]) * len(self.radii[1]) + 1)).tolist()

    def half_scores(self, anchors: np.ndarray) -> list[np.ndarray]:
        """The highest score that each entry's members may have with every anchor, by half."""
        halves = np.split(anchors, [self.half], axis=1)
        found = zip(halves, self.books, self.radii, strict=True)
        # The radii are a little too large, so no rounding can push a bound below a score.
        return [a @ book.T + np.sqrt((a**2).sum(1))[:, None] * (radii + 1e-3) for a, book, radii in found]

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells that hold rows, by falling bound: the bound, first row and end."""
        one, two = np.argsort(-first), np.argsort(-second)
        first, second, one, two = first[one].tolist(), second[two].tolist(), one.tolist(), two.tolist()
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            if j + 1 < len(two):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            cell = one[i] * len(two) + two[j]
            if self.edges[cell] < self.edges[cell + 1]:
                yield -bound, self.edges[cell], self.edges[cell + 1]

    def search(self, anchor: Anchor, halves: tuple[np.ndarray, np.ndarray], same_label: bool, most: int) -> Iterator[tuple[int, int, int, int]]:
        """The ``most`` best rows in each of the anchor's windows: window, vec_id and score."""
        lowest, highest = anchor.lowest.copy(), anchor.highest
        label = self.label_codes.get(anchor.label, -1)
        best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in lowest]
        cells, bound = self.visit(*halves), math.inf
        while bound >= lowest.min():
            taken, held = [], 0
            for bound, begin, end in cells:
                if bound < lowest.min():
                    break
                taken.append(np.arange(begin, end))
                held += end - begin
                if held >= ROWS_AT_ONCE:
                    break
            else:
                bound = -math.inf
            if not held:
                break
            rows = np.concatenate(taken)
            rows = rows[((self.labels[rows] == label) == same_label) & (self.ids[rows] != anchor.vec_id)]
            scores = self.vectors[rows] @ anchor.vector
            for w in range(len(lowest)):
                fits = (scores >= lowest[w]) & (scores <= highest[w])
                if fits.any():
                    found, ids = np.append(best[w][0], scores[fits]), np.append(best[w][1], self.ids[rows[fits]])
                    order = np.lexsort((ids, -found))[:most]
                    best[w] = found[order], ids[order]
                    if len(order) == most:
                        lowest[w] = found[order[-1]]
        for w, (scores, ids) in enumerate(best):
            yield from ((w, i, s) for i, s in zip(ids.tolist(), scores.astype(np.int64).tolist(), strict=True))


def _vectors(column: pd.Series) -> np.ndarray:
    size = len(column.iloc[0]) // 4 if len(column) else 0
    return np.frombuffer(b"".join(column), "<i4").reshape(len(column), size).astype(float)


def raise_floors(anchors: DataFrame, sample: pd.DataFrame, same_label: bool, most: int) -> DataFrame:
    """The anchors' windows without scores below what ``most`` rows of the sample already reach."""
    ids, labels, vectors = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), _vectors(sample["vector"])

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raised = []
            for anchor, vector in zip(batch.itertuples(), _vectors(batch["vector"]), strict=True):
                scores = (vectors @ vector)[((labels == anchor.label) == same_label) & (ids != anchor.vec_id)]
                lowest = np.array(anchor.lowest)
                for w, (low, high) in enumerate(zip(anchor.lowest, anchor.highest, strict=True)):
                    fits = scores[(scores >= low) & (scores <= high)]
                    if len(fits) >= most:
                        lowest[w] = np.partition(fits, -most)[-most]
                raised.append(lowest)
            yield batch.assign(lowest=raised)

    return anchors.mapInPandas(rows, anchors.schema)


def search_windows(index: DataFrame, anchors: DataFrame, books: list[np.ndarray], same_label: bool, most: int) -> DataFrame:
    """For every anchor and score window the ``most`` best rows, as ``FOUND`` and ``place`` (from 1).

    ``anchors`` has vec_id, label, vector, and lists of the lowest and
    highest score.  They are sent to all tasks in groups of bounded size;
    each task answers from its own rows, and the answers are merged.
    """
    spark = index.sparkSession
    path = scratch_path(spark, "window-answers")
    groups = max(1, math.ceil(anchors.count() / ANCHORS_AT_ONCE))
    for group in range(groups):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toPandas()
        limits = [[np.array(x, float) for x in some[name]] for name in ("lowest", "highest")]
        sent = spark.sparkContext.broadcast([Anchor(*a) for a in zip(some["vec_id"], some["label"], _vectors(some["vector"]), *limits, strict=True)])

        def rows(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            anchors = sent.value
            for block in _blocks(batches) if anchors else []:
                out = []
                cells = CellIndex(block, books)
                halves = cells.half_scores(np.stack([a.vector for a in anchors]))
                reach = halves[0].max(1) + halves[1].max(1)
                for k, anchor in enumerate(anchors):
                    if reach[k] >= anchor.lowest.min():
                        out += [(anchor.vec_id, *found) for found in cells.search(anchor, (halves[0][k], halves[1][k]), same_label, most)]
                yield pd.DataFrame(out, columns=["anchor_id", "window", "vec_id", "score"])

        index.mapInPandas(rows, FOUND).write.mode("append").parquet(path)
        sent.unpersist()
    found = spark.read.schema(FOUND).parquet(path)
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        held += [batch] if len(batch) else []
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows of other labels that score close to, but clearly below, each anchor's positives.

    ``embeddings`` has vec_id, label and embedding; ``is_anchor`` tells by
    vec_id which rows are anchors.  A score is the inner product of two
    vectors in whole numbers.  An anchor's positives are the ``POSITIVES``
    best other rows of its label.  For each of them the ``NEGATIVES`` best
    rows of other labels are returned whose score is between ``LEAST_SHARE``
    and ``LARGEST_SHARE`` hundredths of the positive's: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.  Equal
    scores are ordered by vec_id.

    Rows without vec_id, label or vector, or with a missing or non-finite
    component, take no part, nor do vectors of another length than the
    sample's shortest.  Of rows that repeat a vec_id the one with the smallest
    label and vector counts.  Components above 32768 count as that.
    """
    rows = embeddings.select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")) & (F.size("embedding") > 1))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")

    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    size = min(map(len, chosen["embedding"]), default=2)
    chosen = chosen[[len(v) == size for v in chosen["embedding"]]] if len(chosen) else chosen
    vectors = whole_numbers(chosen["embedding"], SCALE) if len(chosen) else np.zeros((1, size))
    books = learn_halves(vectors)
    sample = chosen.drop(columns="embedding").assign(vector=[v.tobytes() for v in vectors.astype("<i4")][: len(chosen)])

    def into_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = whole_numbers(batch.pop("embedding"), SCALE)
                first, second = (nearest_entries(h, b) for h, b in zip(np.split(vectors, [size // 2], axis=1), books, strict=True))
                yield batch.assign(vector=[v.tobytes() for v in vectors.astype("<i4")], first=first, second=second)

    index = rows.where(F.size("embedding") == size).mapInPandas(into_cells, "vec_id bigint, label string, vector binary, first int, second int")
    index = written_table(index.repartitionByRange("first", "second", "vec_id"), "multi-index")

    anchors = index.where(is_anchor).select("vec_id", "label", "vector")
    anything = [F.array(F.lit(x).cast("bigint")).alias(name) for name, x in (("lowest", -(1 << 53)), ("highest", 1 << 53))]
    first = written_table(raise_floors(anchors.select("*", *anything), sample, True, POSITIVES), "anchors")
    positives = search_windows(index, first, books, True, POSITIVES).select("anchor_id", "vec_id", "score", "place")
    positives = written_table(positives, "positives")

    # Whole scores at the window's ends; a positive without a score between them has no negatives.
    lowest, highest = F.ceil(F.col("score") * LEAST_SHARE / 100), F.floor(F.col("score") * LARGEST_SHARE / 100)
    lists = positives.withColumns({"lowest": lowest, "highest": highest}).where("lowest <= highest")
    lists = lists.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "lowest", "highest"))).alias("windows"))
    second = anchors.join(lists, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "windows.lowest", "windows.highest", "windows.place")
    second = written_table(raise_floors(second, sample, False, NEGATIVES), "anchor-windows")
    negatives = search_windows(index, second.drop("place"), books, False, NEGATIVES)
    places = second.select(F.col("vec_id").alias("anchor_id"), F.posexplode("place").alias("window", "positive_place"))
    scored = positives.select("anchor_id", F.col("place").alias("positive_place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        negatives.join(places, ["anchor_id", "window"])
        .join(scored, ["anchor_id", "positive_place"])
        .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
