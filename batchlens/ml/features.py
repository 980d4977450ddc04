"""Feature vectors, their validity, scaling and a partition-independent split."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.schema import FEATURE_COLUMNS


def feature_array(cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """The features as ``ARRAY<DOUBLE>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def feature_valid(cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """True when no feature is NULL or NaN."""
    return reduce(
        lambda a, b: a & b,
        [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in cols],
    )


def bad_features(cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Names of the features that are NULL or NaN, in feature order."""
    flags = [
        F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), F.lit(c)) for c in cols
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def model_columns(
    keep: Sequence[str] = ("batch_id", "brew_date"), label: str | None = "quality_score", cols: Sequence[str] = FEATURE_COLUMNS
) -> list[Column]:
    """The ``keep`` columns, ``label`` (INT) and ``features`` (ARRAY<DOUBLE>)."""
    labels = [F.col(label).cast("int").alias("label")] if label else []
    return [*(F.col(c) for c in keep), *labels, feature_array(cols).alias("features")]


def assemble_features(
    df: DataFrame,
    keep: Sequence[str] = ("batch_id", "brew_date"),
    label: str | None = "quality_score",
    cols: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Model rows: ``keep`` columns, ``label`` (INT) and ``features`` (ARRAY<DOUBLE>).

    Rows with a NULL or NaN feature are left out; :func:`invalid_features`
    lists them.  Copies of a row all stay.
    """
    return df.filter(feature_valid(cols)).select(*model_columns(keep, label, cols))


def invalid_features(
    df: DataFrame, keep: Sequence[str] = ("batch_id",), cols: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Rows that cannot become feature vectors, with ``bad_features`` naming the culprits."""
    return df.filter(~feature_valid(cols)).select(*keep, bad_features(cols).alias("bad_features"))


def to_vector(df: DataFrame, array_col: str = "features", out: str = "vec") -> DataFrame:
    """Add an MLlib vector column from an ``ARRAY<DOUBLE>`` column."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def scale_by_stddev(df: DataFrame, array_col: str = "features", out: str = "scaled") -> DataFrame:
    """Divide each position by its sample standard deviation (0.0 where it is 0); no centring.

    Uses MLlib's ``StandardScaler``; fitting is one summary pass and the
    model holds one number per position.
    """
    vec = to_vector(df, array_col, "_vec")
    model = StandardScaler(inputCol="_vec", outputCol="_scaled", withMean=False, withStd=True).fit(vec)
    return model.transform(vec).withColumn(out, vector_to_array(F.col("_scaled"))).drop("_vec", "_scaled")


def unit_hash(seed: int, key: Sequence[Column | str], salt: str = "split") -> Column:
    """A uniform number in [0, 1) from the row's own key values and a seed.

    The first 32 bits of ``md5('<salt>:<seed>:' || key)``: the same row
    always lands in the same place, whatever the partitioning or order,
    and exact copies land together.
    """
    parts = [F.lit(f"{salt}:{seed}")] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("")) for k in key]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(1 << 32))


def split_sides(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    key: Sequence[str] = ("batch_id", "brew_date"),
    names: Sequence[str] = ("train", "test"),
    side_col: str = "side",
) -> DataFrame:
    """Label each row with a side; shares follow ``weights``, decided by :func:`unit_hash`."""
    total = float(sum(weights))
    u = unit_hash(seed, key)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    side = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names[:-1]))):
        side = F.when(u < F.lit(edge), F.lit(name)).otherwise(side)
    return df.withColumn(side_col, side)


def fold_of(seed: int, key: Sequence[str], folds: int) -> Column:
    """Fold number 0..folds-1 from the row's key, independent of the split's hash."""
    return F.floor(unit_hash(seed, key, salt="fold") * folds).cast("int")
