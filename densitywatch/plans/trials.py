"""How the detector does under other conditions: other features, other exponents, and week by week as if live."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from densitywatch.functions.powers import EXPONENT_BY_FEATURE, FEATURES
from densitywatch.operators import evaluate, gaussian, sampling, threshold
from densitywatch.plans import detection
from densitywatch.plans.detection import RunRequest
from densitywatch.plans.transactions import default_detection, load_transfers
from densitywatch.session import bounded_collect, checkpointed, new_work_dir, small_table
from densitywatch.sources.reports import write_table

# The type is the same for all cash-outs, so no set has it.
TYPE = FEATURES.index("type_code")
HOURS_PER_WEEK = 168


def compare_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every set of features, named by the positions it skips, ranked by its cross-validation F1.

    Features are independent in the model, so their means and variances are fitted once, and all sets
    share one split. What each feature adds to a held-out row's score is computed once, and every set adds up
    its own features in the task that reads the row; only counts are shuffled. Ties go to the smaller set, then to the skip list that sorts first as text.
    """
    det = default_detection(spark, tables_dir, RunRequest(skip=(TYPE,)))
    names = det.features
    places = [FEATURES.index(f) for f in names]
    sets = [kept for size in range(1, len(places) + 1) for kept in combinations(places, size)]
    rows = [(",".join(str(p) for p in range(len(FEATURES)) if p not in kept), *[p in kept for p in places]) for kept in sets]
    chosen = spark.createDataFrame(rows, "skip_features string, " + ", ".join(f"keep_{f} boolean" for f in names))
    fitted = det.model.select("n", *[f"mean_{f}" for f in names], *[F.col(f"var_{f}").alias(f"_v_{f}") for f in names])
    models = small_table(gaussian.finished_model(gaussian.join_small(chosen, fitted, []), names, {f: F.col(f"keep_{f}") for f in names}))

    key = ["skip_features"]
    every = [
        F.struct(F.lit(m["skip_features"]).alias(*key), F.lit(m["k"]).alias("k"), *[F.lit(m[f"keep_{f}"] and not m[f"ignored_{f}"]).alias(f"use_{f}") for f in names])
        for m in bounded_collect(models)
    ]
    held_out = gaussian.join_small(det.split_rows.where("split != 'train'"), det.model, [], gaussian.model_columns(names))
    term = lambda f: F.when(F.col(f"var_{f}") > 0, gaussian.deviation_term(F.col(f), F.col(f"mean_{f}"), F.col(f"var_{f}")))
    terms = held_out.select("is_fraud", "split", *[term(f).alias(f) for f in names], F.inline(F.array(*every)))
    score = gaussian.log_density_of(F.col("k"), [F.when(F.col(f"use_{f}"), F.col(f)).otherwise(F.lit(0.0)) for f in names])
    scored = terms.select(*key, "is_fraud", "split", score.alias("score"))
    _, best = threshold.threshold_sweep(scored.where("split = 'cross'"), key)
    test = evaluate.detection_counts(scored, best, key, splits=("test",))
    ranking = Window.orderBy(F.desc("f1"), F.desc(F.size(F.split("skip_features", ","))), "skip_features")
    return best.join(test, key).select(
        "skip_features",
        F.row_number().over(ranking).cast("int").alias("rank"),
        F.col("f1").alias("cross_f1"),
        "epsilon",
        *[F.col(c).alias(f"test_{c}") for c in ("frauds", "found", "flagged")],
    )


def merged_moments(parts: Sequence, feature: str) -> tuple[float, float | None]:
    """Mean and sample variance of a feature over groups of rows with known size, mean and population variance."""
    n = sum(p["n"] for p in parts)
    mean = math.fsum(p["n"] * p[f"mean_{feature}"] for p in parts) / n
    spread = math.fsum(p["n"] * (p[f"var_{feature}"] + (p[f"mean_{feature}"] - mean) ** 2) for p in parts)
    return mean, spread / (n - 1) if n > 1 else None


def backtest(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Detection in each week with a model of the weeks before the last and a threshold tuned on the last.

    ``rows`` has ``week``, ``is_fraud`` and the features ``names``. Only normal rows are fitted. Weeks
    without training, cross or test rows are left out. One aggregate per week is taken from the rows,
    and models merge those, so that no row is read again for each later week.
    """
    normal = F.col("is_fraud") == 0
    moments = [F.count_if(normal).alias("n")]
    for f in names:
        value = F.when(normal, F.col(f))
        moments += [F.avg(value).alias(f"mean_{f}"), F.var_pop(value).alias(f"var_{f}")]
    weeks = sorted(bounded_collect(rows.groupBy("week").agg(*moments)), key=lambda w: w["week"])
    known = {w["week"] for w in weeks}
    fitted = []
    for week in sorted(w for w in known if w - 1 in known):
        past = [w for w in weeks if w["week"] < week - 1 and w["n"]]
        if past:
            fitted.append((week, sum(w["n"] for w in past), *[x for f in names for x in merged_moments(past, f)]))
    schema = "week int, n long, " + ", ".join(f"mean_{f} double, _v_{f} double" for f in names)
    models = small_table(gaussian.finished_model(rows.sparkSession.createDataFrame(fitted, schema), names))

    # A week's rows test its own model and tune the next week's.
    uses = F.array(
        F.struct(F.col("week"), F.lit("test").alias("split")), F.struct((F.col("week") + 1).alias("week"), F.lit("cross").alias("split"))
    )
    used = rows.select("is_fraud", *names, F.explode(uses).alias("use")).select("is_fraud", *names, "use.*")
    scored = gaussian.score_log_density(used, models, names, ["week"])
    _, best = threshold.threshold_sweep(scored.where("split = 'cross'"), ["week"])
    counts = evaluate.detection_counts(scored, best, ["week"])
    cross = counts.where("split = 'cross'").select("week", F.col("rows").alias("cross_rows"), F.col("frauds").alias("cross_frauds"))
    tuned = models.select("week", F.col("n").alias("train_rows")).join(best.select("week", "epsilon", F.col("f1").alias("cross_f1")), "week")
    found = tuned.join(cross, "week").join(counts.where("split = 'test'"), "week")
    return found.select("week", "train_rows", "cross_rows", "cross_frauds", "epsilon", "cross_f1", *evaluate.COUNT_COLUMNS)


def backtest_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly backtest over the clean cash-outs, by the sender's balances.

    The time step is left out: later steps lie outside every training period.
    """
    names = ["old_balance_orig", "new_balance_orig"]
    request = RunRequest(skip=tuple(p for p, f in enumerate(FEATURES) if f not in names))
    clean = detection.clean_for_runs(load_transfers(spark, tables_dir), [request], extra=["step"])
    week = F.floor((F.col("step") - 1) / HOURS_PER_WEEK).cast("int")
    rows = checkpointed(clean.select(week.alias("week"), "is_fraud", *names), "weeks")
    return backtest(detection.with_features(rows, names, encoded=True), names)


# The amounts, balances and the time step: all fields but the codes.
TUNED = [f for f in FEATURES if f not in ("type_code", "name_orig", "name_dest")]
EXPONENT_GRID = np.arange(1, 101) / 100
# Logarithms of a feature are counted in bins, at least so many over its range and so many per unit.
BINS, BINS_PER_UNIT = 512, 8
# Terms of the series that follows values within a bin; with these bins the rest is below 1e-17.
TERMS = 12


def log_bins(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature and bin of its logarithms: rows, the bin's centre, and sums of the powers of the distance to it.

    Zeros have a null bin. There are at most 12,000 bins for any feature, whatever its range.
    """
    def logs(f: str):
        return F.when(F.col(f) > 0, F.log(f))

    ends = rows.agg(*[end(logs(f)) for f in features for end in (F.min, F.max)]).first()
    values = []
    for i, f in enumerate(features):
        low, high = ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0
        width = min((high - low) / BINS, 1 / BINS_PER_UNIT) or 1.0
        log_bin = F.floor((logs(f) - low) / width)
        centre = low + (log_bin + 0.5) * width
        values.append(F.struct(F.lit(f).alias("feature"), log_bin.alias("bin"), centre.alias("centre"), (logs(f) - centre).alias("off"), F.col(f).alias("value")))
    sums = [F.coalesce(F.sum(F.pow("off", F.lit(float(j)))), F.lit(0.0)) for j in range(1, TERMS + 1)]
    return rows.select(F.inline(F.array(*values))).groupBy("feature", "bin").agg(
        F.first("centre").alias("centre"), F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"), F.min("value").alias("low"), F.max("value").alias("high")
    )


def gaussian_distance(bins: Sequence, exponent: float) -> float:
    """Squared skewness plus a quarter of the squared excess kurtosis of all values raised to ``exponent``.

    A value x in a bin with centre c is ``exp(p c) (1 + u)``, where ``u = exp(p (log x - c)) - 1`` is small.
    The sums of u, u^2, u^3 and u^4 follow from the bin's sums, so no value is read again.
    """
    n = np.array([b["n"] for b in bins], float)
    zero = np.array([b["bin"] is None for b in bins])
    centre = np.array([b["centre"] or 0.0 for b in bins])
    level = np.where(zero, 0.0, np.exp(exponent * (centre - centre[~zero].max())))
    powers = np.array([b["sums"] for b in bins]) * np.array([exponent**j / math.factorial(j) for j in range(1, TERMS + 1)])
    small = [n]
    for i in range(1, 5):
        terms = [sum((-1) ** (i - k) * math.comb(i, k) * k**j for k in range(i + 1)) for j in range(1, TERMS + 1)]
        small.append(powers @ np.array(terms, float))
    mean = (level * (n + small[1])).sum() / n.sum()
    second, third, fourth = (
        sum(math.comb(k, i) * (level - mean) ** (k - i) * level**i * small[i] for i in range(k + 1)).sum() / n.sum() for k in (2, 3, 4)
    )
    return third**2 / second**3 + (fourth / second**2 - 3) ** 2 / 4


def best_exponents(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """The exponent that makes each feature of ``rows`` look most Gaussian, beside the fixed one.

    Rows are read twice, whatever the number of exponents. Distances within one part in 10^9 are equal,
    and the largest exponent wins. A feature whose values are all equal has no exponent.
    """
    found = {f: [] for f in features}
    for b in bounded_collect(log_bins(rows, features)):
        found[b["feature"]].append(b)
    out = []
    for f, bins in found.items():
        best = (None, None, EXPONENT_BY_FEATURE[f], None)
        if bins and min(b["low"] for b in bins) < max(b["high"] for b in bins):
            distances = np.array([gaussian_distance(bins, p) for p in EXPONENT_GRID])
            place = np.flatnonzero(distances <= distances.min() * (1 + 1e-9))[-1]
            best = (float(EXPONENT_GRID[place]), float(distances[place]), EXPONENT_BY_FEATURE[f], gaussian_distance(bins, EXPONENT_BY_FEATURE[f]))
        out.append((f, sum(b["n"] for b in bins), *[x if x is None else float(x) for x in best]))
    return rows.sparkSession.createDataFrame(out, "feature string, n long, exponent double, distance double, fixed_exponent double, fixed_distance double")


def tune_exponents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The best exponent of each amount, balance and the time step over the default training rows, saved under ``out_dir``."""
    out = out_dir or new_work_dir(spark, "exponents")
    request = RunRequest(skip=tuple(p for p, f in enumerate(FEATURES) if f not in TUNED))
    rows = checkpointed(detection.clean_for_runs(load_transfers(spark, tables_dir), [request]))
    write_table(best_exponents(sampling.split_by_fraction(rows).filter(F.col("split") == "train"), TUNED), out)
    return spark.read.parquet(out)


def saved_exponents(spark: SparkSession, path: str) -> dict[str, float]:
    """The exponents that :func:`tune_exponents` saved, by feature, for a detection run."""
    rows = bounded_collect(spark.read.parquet(path).filter(F.col("exponent").isNotNull()))
    return {r["feature"]: r["exponent"] for r in rows}
