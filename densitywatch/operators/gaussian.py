"""Per-feature (diagonal) Gaussian models: fitting and scoring.

A fitted model is a small table with one row per group (for example a run)
and, for each feature ``f``: ``mean_f``, ``var_f``, ``ignored_f`` and
``keep_f``; plus ``n`` (training rows) and ``k`` (kept features). Scoring
broadcasts that table (one row per group) and computes the log density as a
plain column expression, so it runs inside generated code without Python.

A feature whose variance is at most 2^-52 x k x the largest variance is
ignored: its term is left out of the sum, but it still counts in k. This is
the rule of the common numerical libraries for near-singular diagonals, and
it also covers a zero variance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densitywatch.session import attach

LOG_2PI = math.log(2.0 * math.pi)
IGNORE_TOLERANCE = 2.0**-52


def join_small(df: DataFrame, small: DataFrame, keys: Sequence[str], columns=None) -> DataFrame:
    """Attach columns of a small per-group table (one row per group) to every row of its group.

    The small side holds one row per group of a run request, so its size is
    bounded by the request, not by the data; see :func:`densitywatch.session.attach`.
    """
    return attach(df, small, keys, columns)


def fit_gaussian(
    train: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    ddof: int = 1,
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """Mean and variance of each feature per group: sample variance (``ddof=1``) or population (``ddof=0``).

    One training row gives variance 0. An empty ungrouped input fails the job.
    ``keep`` optionally maps a feature to a boolean column, constant within a
    group, saying whether the group uses it; the columns it names must be in
    ``keys``.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        var = F.var_samp(f) if ddof == 1 else F.var_pop(f)
        aggs += [F.avg(f).alias(f"mean_{f}"), var.alias(f"_v_{f}")]
    return finished_model(train.groupBy(*keys).agg(*aggs), features, keep)


def finished_model(moments: DataFrame, features: Sequence[str], keep: dict[str, Column] | None = None) -> DataFrame:
    """Models from moments: ``n`` and, for each feature ``f``, ``mean_f`` and ``_v_f`` (variance).

    Adds the number of kept features and marks those that a model ignores.
    """
    m = moments.withColumn(
        "n", F.when(F.col("n") == 0, F.raise_error(F.lit("fit_gaussian: no training rows"))).otherwise(F.col("n"))
    )
    for f in features:
        m = m.withColumn(f"var_{f}", F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col(f"_v_{f}")))
        m = m.withColumn(f"keep_{f}", (keep or {}).get(f, F.lit(True)))
    m = m.withColumn("k", sum((F.col(f"keep_{f}").cast("int") for f in features), F.lit(0)))
    largest = F.greatest(*[F.when(F.col(f"keep_{f}"), F.col(f"var_{f}")) for f in features], F.lit(0.0))
    for f in features:
        tol = F.lit(IGNORE_TOLERANCE) * F.col("k") * largest
        m = m.withColumn(f"ignored_{f}", F.col(f"keep_{f}") & (F.col(f"var_{f}") <= tol))
    return m.drop(*[f"_v_{f}" for f in features])


def log_density_expr(features: Sequence[str]) -> Column:
    """Diagonal Gaussian log density over the model columns attached to a row."""
    used = [F.col(f"keep_{f}") & ~F.col(f"ignored_{f}") for f in features]
    terms = [deviation_term(F.col(f), F.col(f"mean_{f}"), F.col(f"var_{f}")) for f in features]
    return log_density_of(F.col("k"), [F.when(u, t).otherwise(F.lit(0.0)) for u, t in zip(used, terms)])


def deviation_term(value: Column, mean: Column, variance: Column) -> Column:
    d = value - mean
    return F.log(variance) + d * d / variance


def log_density_of(k: Column, terms: Sequence[Column]) -> Column:
    """The log density of ``k`` features from the terms of those that are not ignored, summed in their order."""
    return F.lit(-0.5) * (k * F.lit(LOG_2PI) + sum(terms, F.lit(0.0)))


def model_columns(features: Sequence[str]) -> list[str]:
    cols = ["k"]
    for f in features:
        cols += [f"mean_{f}", f"var_{f}", f"keep_{f}", f"ignored_{f}"]
    return cols


def score_log_density(
    df: DataFrame, model: DataFrame, features: Sequence[str], keys: Sequence[str] = (), out: str = "score"
) -> DataFrame:
    """Add ``out``: each row's log density under its group's model.

    With ``keys`` the mean, variance and its logarithm are attached only where a model uses the feature: whether it is
    kept and whether it is ignored are settled once a model, not once a row.
    """
    if keys:
        used = {f: F.col(f"keep_{f}") & ~F.col(f"ignored_{f}") for f in features}
        settled = [
            F.when(used[f], value).alias(f"_{name}_{f}")
            for f in features
            for name, value in (("mean", F.col(f"mean_{f}")), ("var", F.col(f"var_{f}")), ("log", F.log(f"var_{f}")))
        ]
        d = join_small(df, model.select(*keys, "k", *settled), keys)

        def term(f: str) -> Column:
            away = F.col(f) - F.col(f"_mean_{f}")
            return F.when(F.col(f"_var_{f}").isNotNull(), F.col(f"_log_{f}") + away * away / F.col(f"_var_{f}")).otherwise(F.lit(0.0))

        unused = [f"_{name}_{f}" for f in features for name in ("mean", "var", "log")]
        return d.withColumn(out, log_density_of(F.col("k"), [term(f) for f in features])).drop("k", *unused)
    cols = model_columns(features)
    return join_small(df, model, keys, cols).withColumn(out, log_density_expr(features)).drop(*cols)


def score_density(
    df: DataFrame, model: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``log_density`` and ``density`` = exp(log_density); tiny densities underflow to 0."""
    d = score_log_density(df, model, features, keys, out="log_density")
    return d.withColumn("density", F.exp("log_density"))


def model_table(model: DataFrame, features: Sequence[str], keys: Sequence[str] = (), positions=None) -> DataFrame:
    """The wide model as one row per (group, feature): feature, position, n, mean, variance, ignored."""
    positions = positions or {}
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(positions.get(f, i)).cast("int").alias("position"),
            F.col(f"mean_{f}").alias("mean"),
            F.col(f"var_{f}").alias("variance"),
            F.col(f"ignored_{f}").alias("ignored"),
            F.col(f"keep_{f}").alias("kept"),
        )
        for i, f in enumerate(features)
    ]
    t = model.select(*list(keys), "n", "k", F.explode(F.array(*rows)).alias("_f"))
    return t.select(*list(keys), "_f.feature", "_f.position", "n", "_f.mean", "_f.variance", "_f.ignored", "_f.kept", "k")


def second_moments(df: DataFrame, features: Sequence[str], centred: bool) -> tuple[np.ndarray, np.ndarray]:
    """k x k matrix of E[x_i x_j] (or the population covariance when ``centred``) and the means, in one aggregate.

    Covariances are summed around running means, so that a mean that is large beside the spread costs
    no digits. Only the k(k+1)/2 sums reach the Spark driver, never rows.
    """
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(features))]

    def moment(a: str, b: str) -> Column:
        return F.covar_pop(a, b) if centred else F.avg(F.col(a) * F.col(b))

    row = df.agg(F.array(*[F.avg(f) for f in features]), F.array(*[moment(features[i], features[j]) for i, j in pairs])).first()
    if None in row[0]:
        raise ValueError("no rows to fit")
    mat = np.zeros((len(features), len(features)))
    for (i, j), value in zip(pairs, row[1]):
        mat[i, j] = mat[j, i] = value
    return mat, np.array(row[0])


def score_density_full_cov(
    df: DataFrame, train: DataFrame, features: Sequence[str], rank_tol: float = 1e-10
) -> DataFrame:
    """Add ``log_density`` and ``density`` under a full-covariance Gaussian fitted on ``train``.

    Mean and population covariance come from one aggregate; the k x k
    inverse and log-determinant are computed on the Spark driver; the
    quadratic form is a column expression with those constants. A covariance
    of rank below k gives null scores.
    """
    cov, mu = second_moments(train, features, centred=True)
    k = len(features)
    # Rank is decided on features scaled to unit variance, so that units do not matter.
    scale = np.sqrt(np.maximum(np.diag(cov), 0.0))
    full_rank = bool((scale > 0).all())
    if full_rank:
        correlation = cov / np.outer(scale, scale)
        full_rank = bool((np.linalg.eigvalsh(correlation) > rank_tol).all())
    if not full_rank:
        return df.withColumn("log_density", F.lit(None).cast("double")).withColumn(
            "density", F.lit(None).cast("double")
        )
    pinv = np.linalg.inv(correlation) / np.outer(scale, scale)
    logdet = np.linalg.slogdet(correlation)[1] + 2 * np.log(scale).sum()
    diffs = [F.col(f) - F.lit(float(mu[i])) for i, f in enumerate(features)]
    quad = F.lit(0.0)
    for i in range(k):
        for j in range(k):
            if pinv[i, j] != 0.0:
                quad = quad + F.lit(float(pinv[i, j])) * diffs[i] * diffs[j]
    log_d = F.lit(-0.5 * k * LOG_2PI - 0.5 * float(logdet)) - F.lit(0.5) * quad
    return df.withColumn("log_density", log_d).withColumn("density", F.exp("log_density"))
