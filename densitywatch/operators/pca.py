"""Standardisation and principal components over numeric feature columns.

Moments are one Spark aggregate; only the k x k second-moment matrix is
decomposed on the Spark driver (k is the number of features). Projections are
column expressions with the loadings as literals, so every row is handled in
one narrow pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from densitywatch.operators.gaussian import join_small, second_moments


def _deviation(feature: str) -> Column:
    """Sample standard deviation; exactly 0 for a constant feature or a single row."""
    return F.when(F.min(feature) == F.max(feature), F.lit(0.0)).otherwise(F.stddev_samp(feature))


def fit_standardizer(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature with the ``n``, ``mean`` and ``sd`` that :func:`standardize` uses."""
    stats = [F.struct(F.lit(f).alias("feature"), F.count(f).alias("n"), F.avg(f).alias("mean"), _deviation(f).alias("sd")) for f in features]
    return df.agg(F.array(*stats).alias("stats")).select(F.inline("stats"))


def standardize(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Replace each feature by its z-score (mean and sample standard deviation over all rows).

    A constant column, or a single row, gives 0.
    """
    stats = df.agg(*[F.avg(f).alias(f"_m_{f}") for f in features], *[_deviation(f).alias(f"_s_{f}") for f in features])
    j = join_small(df, stats, [])
    out = []
    for f in features:
        s = F.col(f"_s_{f}")
        z = F.when(s.isNull() | (s == 0) | F.isnan(s), F.lit(0.0)).otherwise((F.col(f) - F.col(f"_m_{f}")) / s)
        out.append(z.alias(f))
    return j.select(*keep, *out)


def principal_components(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (largest first) and unit eigenvectors (columns) of X'X / m, without centring.

    Each component's sign makes its largest-magnitude loading positive (the
    earliest feature on ties).
    """
    mat, _ = second_moments(df, features, centred=False)
    vals, vecs = np.linalg.eigh(mat)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for c in range(vecs.shape[1]):
        mags = np.abs(vecs[:, c])
        top = int(np.flatnonzero(mags >= mags.max() - 1e-12)[0])
        if vecs[top, c] < 0:
            vecs[:, c] = -vecs[:, c]
    return vals, vecs


def components_table(spark, features: Sequence[str], vals: np.ndarray, vecs: np.ndarray) -> DataFrame:
    """One row per (component, feature): loading and the component's eigenvalue."""
    rows = [
        (c + 1, f, float(vecs[i, c]), float(vals[c]))
        for c in range(len(features))
        for i, f in enumerate(features)
    ]
    schema = T.StructType(
        [
            T.StructField("component", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("loading", T.DoubleType()),
            T.StructField("eigenvalue", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def project(df: DataFrame, features: Sequence[str], vecs: np.ndarray, n: int, keep: Sequence[str] = ()) -> DataFrame:
    """Add pc1..pcn: dot products of each row's features with the first n components."""
    pcs = []
    for c in range(n):
        expr = F.lit(0.0)
        for i, f in enumerate(features):
            expr = expr + F.col(f) * F.lit(float(vecs[i, c]))
        pcs.append(expr.alias(f"pc{c + 1}"))
    return df.select(*keep, *pcs)
