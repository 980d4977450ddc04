"""Linear effects of features on a label within groups, by ordinary least squares.

The model has a constant for every group and one effect per feature.  Taking
each group's means off first leaves a problem of the features alone, so what
leaves Spark is one small matrix, whatever the number of rows and groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.session import written_table

#: A feature varies if its spread within groups is over this part of its size,
#: and a direction of the features is known if its share of their variance is over ``KNOWN``.
VARIES, KNOWN = 1e-9, 1e-10


def centred_products(rows: DataFrame, group: str) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Products of ``values`` around their groups' means, summed; their mean squares; and the number of rows and groups."""
    vector = array_to_vector(F.col("values"))
    means = rows.groupBy(F.col(group).alias("_of")).agg(
        vector_to_array(Summarizer.mean(vector)).alias("_means"), vector_to_array(Summarizer.normL2(vector)).alias("_norms"), F.count(F.lit(1)).alias("_n")
    )
    means = written_table(means, "group-means")
    squares = F.transform("_norms", lambda x: x * x)
    size = means.agg(F.sum("_n"), F.count(F.lit(1)), vector_to_array(Summarizer.sum(array_to_vector(squares)))).first()
    width = len(size[2])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch["values"].to_numpy()) - np.stack(batch["_means"].to_numpy())
                total += centred.T @ centred
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "product": total.ravel()})

    joined = rows.join(means.select("_of", "_means"), F.col(group).eqNullSafe(F.col("_of"))).select("values", "_means")
    products = np.zeros((width, width))
    for i, j, product in joined.mapInPandas(partial, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product")).collect():
        products[i, j] = product
    return products, np.array(size[2]) / max(1, size[0]), int(size[0]), int(size[1])


def within_group_effects(rows: DataFrame, group: str, features: list[str]) -> list[tuple]:
    """(feature, effect, standard error, t value, rows) for each feature.

    ``rows`` has the ``group`` column, ``features`` (an array in the given
    order) and ``label``; all values are finite.  A feature whose effect the
    rows do not determine, such as one that is constant within every group or
    a sum of others, has no effect, error or t value.
    """
    values = rows.select(group, F.concat("features", F.array(F.col("label").cast("double"))).alias("values"))
    if values.isEmpty():
        return [(name, None, None, None, 0) for name in features]
    products, squares, n, groups = centred_products(values, group)
    spread = np.sqrt(np.diag(products)[:-1] / n)
    varying = np.flatnonzero(spread > VARIES * np.sqrt(squares[:-1]))
    scale = spread[varying]
    inner = products[np.ix_(varying, varying)] / np.outer(scale, scale) / n
    share, directions = np.linalg.eigh(inner)
    known = share > KNOWN * share.max(initial=0)
    inverse = directions[:, known] / share[known] @ directions[:, known].T
    effects = inverse @ (products[varying, -1] / scale / n)
    left = n - groups - int(known.sum())
    unexplained = max(0.0, products[-1, -1] - n * float(effects @ (products[varying, -1] / scale / n)))
    determined = (directions[:, ~known] ** 2).sum(1) < 1e-6
    found = {}
    for k, feature in enumerate(varying):
        if determined[k]:
            effect = float(effects[k] / scale[k])
            error = float(np.sqrt(unexplained / left * inverse[k, k] / n) / scale[k]) if left > 0 else None
            found[feature] = effect, error, effect / error if error else None
    return [(name, *found.get(i, (None, None, None)), n) for i, name in enumerate(features)]
