"""Vector operators against brute force, on small tables made up for the tests."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.llm import hard_negatives, vector_codes

SCHEMA = "vec_id bigint, label int, embedding array<float>, code string, error string"


@pytest.fixture(scope="module")
def vectors():
    """Rows of vec_id, label and vector: clusters, ties, copies, and vectors that are no numbers."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    found = [(i, i % 4, (centres[i % 12] + rng.normal(size=16) * 0.3).tolist()) for i in range(900)]
    found += [(900 + i, None if i % 3 else 2, found[7][2]) for i in range(150)]
    found += [(2000, 1, None), (2001, 1, [*found[3][2][:-1], None]), (2002, 1, [float("nan")] * 16), (2003, 1, [float("inf")] * 16), (2100, 3, [0.0] * 16)]
    found += [(None, 1, found[5][2])]
    return [(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in found]


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    # The extra columns clash with names of the results.
    return spark.createDataFrame([(*row, "c", "e") for row in vectors], SCHEMA).repartition(5).cache()


def kept(vectors):
    return [r for r in vectors if r[0] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """K-means of each part that measures every distance in every round."""
    rows = sorted(rows)
    data = np.floor(np.array([r[2] for r in rows]) * 1024).astype(np.int64).reshape(len(rows), parts, -1)
    books = data[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distances = ((data[:, :, None] - books[None]) ** 2).sum(3)
        codes = distances.argmin(2)
        if step < rounds:
            for p in range(parts):
                for e in set(codes[:, p].tolist()):
                    books[p, e] = data[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    return {r[0]: (bytes(c.tolist()), int(e)) for r, c, e in zip(rows, codes, distances.min(2).sum(1), strict=True)}, books


def test_codes_equal_plain_k_means(embeddings, vectors):
    codes, books = vector_codes.compress_vectors(embeddings)
    expected, expected_books = plain_codes(kept(vectors))
    assert (books == expected_books).all()
    found = codes.collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == expected and len(found) == len(expected)
    labels = {r[0]: r[1] for r in vectors}
    errors = defaultdict(int)
    for i, (_, error) in expected.items():
        errors[labels[i]] += error
    assert all(r.label == labels[r.vec_id] and r.label_error == errors[r.label] for r in found)


def test_codes_of_few_vectors_and_none(spark, vectors):
    few = spark.createDataFrame([(*row, "c", "e") for row in vectors[:3]] * 2, SCHEMA)
    codes, books = vector_codes.compress_vectors(few)
    expected, expected_books = plain_codes(vectors[:3] * 2)
    assert (books == expected_books).all()
    assert sorted((r.vec_id, r.error) for r in codes.collect()) == sorted((i, e) for i, (_, e) in expected.items() for _ in range(2))
    assert vector_codes.compress_vectors(few.limit(0))[0].count() == 0


def test_bounds_spare_measuring(vectors):
    """After a small move most vectors keep their entry unmeasured, and none gets a wrong one."""
    data = np.floor(np.array([r[2] for r in kept(vectors)]) * 1024)[:, :4]
    book = data[:100].copy()
    near, bounds, _ = vector_codes.measure_all(data, book, 8)
    moved = book + np.random.default_rng(1).integers(-9, 10, book.shape)
    near, _, least, in_reach = vector_codes.measure_again(data, moved, np.sqrt(((moved - book) ** 2).sum(1)), near, bounds)
    distances = ((data[:, None] - moved) ** 2).sum(2)
    assert (near[:, 0] == distances.argmin(1)).all() and (least == distances.min(1)).all()
    assert (in_reach == 0).mean() > 0.4 and (in_reach == 8).mean() < 0.1


def plain_negatives(rows, is_anchor):
    """Every anchor scored with all rows."""
    rows = sorted(r for r in rows if r[1] is not None)
    data = np.floor(np.array([r[2] for r in rows]) * 256).astype(np.int64)
    out = set()
    for k, (anchor, label, _) in enumerate(rows):
        if is_anchor(anchor):
            scored = sorted((-int(s), i, own) for s, (i, own, _) in zip(data @ data[k], rows, strict=True) if i != anchor)
            for p, positive, _ in [x for x in scored if x[2] == label][:5]:
                fits = [(i, s) for s, i, own in scored if own != label and 30 * -p <= 100 * -s <= 90 * -p]
                out |= {(anchor, positive, n, i, -p, -s) for n, (i, s) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("at_once", [20, 32_768])
def test_hard_negatives_equal_all_pairs(embeddings, vectors, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 50)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 20 == 0).collect()]
    expected = plain_negatives(kept(vectors), lambda i: i % 20 == 0)
    assert set(found) == expected and len(found) == len(expected) > 500


def test_hard_negatives_of_repeated_rows_and_none(spark, embeddings, vectors):
    some = spark.createDataFrame([(*row, "c", "e") for row in vectors[:200]] * 3, SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(some, F.col("vec_id") % 50 == 0).collect()]
    assert sorted(found) == sorted(plain_negatives(vectors[:200], lambda i: i % 50 == 0))
    assert hard_negatives.mine_hard_negatives(embeddings.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_search_leaves_out_cells_below_its_window(vectors):
    """Cells come by falling bound, no row exceeds its cell's bound, and a search ends early."""
    import pandas as pd

    data = np.floor(np.array([r[2] for r in vectors[:900]]) * 256)
    books = hard_negatives.learn_halves(data)
    first, second = (hard_negatives.nearest_entries(data[:, h], b) for h, b in zip((slice(8), slice(8, 16)), books, strict=True))
    rows = pd.DataFrame({"vec_id": range(900), "label": "x", "vector": [v.tobytes() for v in data.astype("<i4")], "first": first, "second": second})
    cells = hard_negatives.CellIndex(rows, books)
    one, two = cells.half_scores(data[:1])
    visited = list(cells.visit(one[0], two[0]))
    bounds = [bound for bound, _, _ in visited]
    assert bounds == sorted(bounds, reverse=True) and sum(end - begin for _, begin, end in visited) == 900
    assert all((cells.vectors[begin:end] @ data[0]).max() <= bound for bound, begin, end in visited)
    fifth = np.sort(data @ data[0])[-6]
    assert sum(end - begin for bound, begin, end in visited if bound >= fifth) < 450
