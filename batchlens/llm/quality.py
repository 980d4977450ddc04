"""Quality classifier: an additive model of text figures with pairwise terms.

Every feature has a lookup table over its bins, and a few pairs of features
have a two-way table.  Small trees, fitted to the residuals of one feature
after the other in turn, fill the tables; scoring a text only adds up the
entries of its bins, so each figure's part in a verdict can be read off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most labelled documents that a fit uses; they are the only rows brought to the driver.
MAX_TRAINING_ROWS = 20_000
#: A document counts as good from this score on.
THRESHOLD = 0.3

BINS, PAIR_BINS, PAIRS = 32, 8, 5
ROUNDS, PAIR_ROUNDS, LEARNING_RATE, RIDGE = 120, 40, 0.1, 2.0

FEATURES = (
    "log_words", "word_length", "symbols", "pipes", "upper", "digits", "exclamations", "punctuation",
    "distinct_words", "distinct_pairs", "repeated_next", "words_per_line", "distinct_lines",
)
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))


def _count(text: bytes, wanted: bytes) -> int:
    return len(text) - len(text.translate(None, wanted))


def figures(text: str | None) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one whole text; an empty text gives zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(data)
    pairs = set(zip(words, words[1:], strict=False))
    lines = [line for line in data.split(b"\n") if line]
    return (
        np.log1p(n),
        sum(map(len, words)) / n,
        _count(data, b"#*$%&<>") / n,
        data.count(b"|") / n,
        _count(data, _UPPER) / size,
        _count(data, _DIGITS) / size,
        data.count(b"!") / n,
        _count(data, b".,;:?") / n,
        len(set(words)) / n**0.8,
        len(pairs) / max(1, n - 1),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        n / max(1, len(lines)),
        len(set(lines)) / max(1, len(lines)),
    )


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; a score is the logistic function of their sum."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k])]
        for (i, j), table in self.pairs.items():
            rows = np.searchsorted(self.pair_edges[i], x[:, i])
            total += table[rows, np.searchsorted(self.pair_edges[j], x[:, j])]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Cuts at quantiles of the rows and of the distinct values: most texts share a value such as 0."""
    at = np.arange(0, bins, 2) / bins
    return np.unique([np.quantile(values, at), np.quantile(np.unique(values), at)])


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + RIDGE)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A shallow tree over ordered bins with gradient and curvature sums: a value per bin."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        best = (1e-9, None, 0)
        for a, b in parts:
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            if len(left_g):
                all_g, all_h = g[a:b].sum(), h[a:b].sum()
                gains = _gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h) - _gain(all_g, all_h)
                cut = int(gains.argmax())
                best = max(best, (float(gains[cut]), (a, b), a + cut + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        a, b = best[1]
        parts[parts.index((a, b)) : parts.index((a, b)) + 1] = [(a, best[2]), (best[2], b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + RIDGE)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut across the first feature, then one across the second on either side."""
    best = (-1.0, np.zeros(g.shape))
    for cut in range(1, len(g)):
        sides = [(slice(0, cut), _tree(g[:cut].sum(0), h[:cut].sum(0), 2)), (slice(cut, None), _tree(g[cut:].sum(0), h[cut:].sum(0), 2))]
        gain = sum(float((g[rows].sum(0) * values).sum()) for rows, values in sides)
        if gain > best[0]:
            out = np.zeros(g.shape)
            for rows, values in sides:
                out[rows] = values
            best = (gain, out)
    return best


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the tables to rows ``x`` with labels ``y`` (0 or 1).

    Without rows of both labels there is nothing to learn, and every score
    is the share of label 1 (one half without any row).
    """
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), [np.zeros(0)] * x.shape[1], [np.zeros(1)] * x.shape[1])
    if len(np.unique(y)) < 2:
        return model
    features = range(x.shape[1])
    model.edges = [_edges(x[:, k], BINS) for k in features]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(model.edges[k], x[:, k]) for k in features]
    total = np.full(len(y), model.intercept)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in features:
            g, h = residuals()
            size = len(model.tables[k])
            step = LEARNING_RATE * _tree(np.bincount(bins[k], g, size), np.bincount(bins[k], h, size))
            model.tables[k] += step
            total += step[bins[k]]

    # The pairs that explain most of what is left get tables of their own.
    model.pair_edges = [_edges(x[:, k], PAIR_BINS) for k in features]
    coarse = [np.searchsorted(model.pair_edges[k], x[:, k]) for k in features]
    sizes = [len(e) + 1 for e in model.pair_edges]

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
        cell, shape = coarse[i] * sizes[j] + coarse[j], (sizes[i], sizes[j])
        return _pair_tree(*(np.bincount(cell, v, sizes[i] * sizes[j]).reshape(shape) for v in residuals()))

    ranked = sorted(combinations(features, 2), key=lambda p: -pair_tree(*p)[0])
    model.pairs = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in ranked[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            step = LEARNING_RATE * pair_tree(i, j)[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels no fit may see: a fifth, by the checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model on labelled documents that are not held out.

    Uses at most ``MAX_TRAINING_ROWS`` labels, chosen by a hash of doc_id.
    Labels other than 0 and 1 and documents without doc_id are left out; a
    document or label that comes repeatedly counts once.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_TRAINING_ROWS)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "label": batch["label"], "x": [list(map(float, figures(t))) for t in batch["text"]]}
            )

    found = (
        texts.mapInPandas(rows, "doc_id bigint, label int, x array<double>")
        .groupBy("doc_id")
        .agg(F.min(F.struct("x", "label")).alias("row"))
        .select("doc_id", "row.*")
        .toPandas()
        .sort_values("doc_id")
    )
    x = np.array(found["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive_model(x, found["label"].to_numpy(float))


def quality_scorer(spark: SparkSession, model: AdditiveModel) -> Callable[[Column | str], Column]:
    """A function from a text column to its score, for use in any select or filter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.array([figures(t) for t in texts], float).reshape(-1, len(FEATURES))))

    return score


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Every row of ``documents`` with ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Returns doc_id, score and predicted, one row per input row; an empty or
    missing text is scored like any other.  Other columns are ignored.
    """
    score = quality_scorer(documents.sparkSession, model)
    return documents.select("doc_id", score("text").alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
