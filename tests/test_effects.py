"""Effects within groups against a plain least-squares fit with one column per group."""

import math

import numpy as np
import pytest

from batchlens.ml.effects import within_group_effects


def _plain(groups, x, y):
    names = sorted(set(groups))
    design = np.column_stack([x, np.array([[g == n for n in names] for g in groups], float)])
    effects, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    left = len(y) - rank
    variance = ((y - design @ effects) ** 2).sum() / left
    errors = np.sqrt(variance * np.diag(np.linalg.pinv(design.T @ design)))
    return effects[: x.shape[1]], errors[: x.shape[1]]


def _frame(spark, groups, x, y):
    rows = [(g, [float(v) for v in a], float(b)) for g, a, b in zip(groups, x, y)]
    return spark.createDataFrame(rows, "style string, features array<double>, label double")


def test_effects_equal_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    groups = [f"s{k}" for k in rng.integers(0, 5, 400)]
    x = rng.normal(size=(400, 3)) * [1, 100, 0.01] + [5, 1000, 1]
    y = 2 * x[:, 0] - 0.01 * x[:, 1] + np.array([int(g[1]) for g in groups]) + rng.normal(size=400)
    effects, errors = _plain(groups, x, y)
    found = within_group_effects(_frame(spark, groups, x, y), "style", ["a", "b", "c"])
    for k, (name, effect, error, t, n) in enumerate(found):
        assert name == "abc"[k] and n == 400
        assert math.isclose(effect, effects[k], rel_tol=1e-6) and math.isclose(error, errors[k], rel_tol=1e-6) and math.isclose(t, effect / error)


def test_effects_that_rows_do_not_determine_are_missing(spark):
    rng = np.random.default_rng(4)
    groups = ["p", "q"] * 50
    x = rng.normal(size=(100, 4))
    x[:, 1] = [7.1 if g == "p" else 0.3 for g in groups]  # constant within every group
    x[:, 3] = 2 * x[:, 2] + 1  # cannot be told from the one before it
    found = within_group_effects(_frame(spark, groups, x, 3 * x[:, 0] + rng.normal(size=100)), "style", list("abcd"))
    assert [r[1] is None for r in found] == [False, True, True, True] and {r[4] for r in found} == {100}
    one = within_group_effects(_frame(spark, ["p", "p"], x[:2, :1], [1, 2]), "style", ["a"])
    assert one[0][1] is not None and one[0][2] is one[0][3] is None
    assert within_group_effects(_frame(spark, [], x[:0], []), "style", ["a"]) == [("a", None, None, None, 0)]
