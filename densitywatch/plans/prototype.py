"""Density detection and projections over the all-numeric prototype rows (``proto_rows``).

The numeric layout has eight features (no type). Detection here splits each
class by fixed counts in hash order (frauds not drawn stay in training), fits
mean and population variance, scores plain density and tunes the threshold
over 1,001 density candidates, ties going to the smallest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.functions.powers import NUMERIC_EXPONENTS, NUMERIC_FEATURES, powered
from densitywatch.operators import evaluate, gaussian, pca, sampling, threshold
from densitywatch.session import checkpointed, new_work_dir, small_table
from densitywatch.sources import feed
from densitywatch.sources.copies import numbered_copies
from densitywatch.sources.reports import write_partitioned, write_table
from densitywatch.sources.tables import read_table

# Share of each class drawn for cross-validation and again for test when no
# counts are given; fixed counts larger than a class would fail the split.
DEFAULT_HOLDOUT_SHARE = 0.2


def numeric_reason() -> Column:
    """The first column of a prototype row that is unusable, or null when the row is valid."""
    expr = F.when(F.col("is_fraud").isNull() | ~F.col("is_fraud").isin(0.0, 1.0), F.lit("is_fraud"))
    for f in NUMERIC_FEATURES:
        c = F.col(f)
        expr = expr.when(c.isNull() | F.isnan(c) | (c < 0), F.lit(f))
    return expr


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prototype rows with a 0/1 label and eight non-null, non-NaN, non-negative features."""
    return read_table(spark, tables_dir, "proto_rows").filter(numeric_reason().isNull())


def load_numeric_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The valid prototype rows; the others go to ``<out_dir>/quarantine`` with their first failing column."""
    out = out_dir or new_work_dir(spark, "numeric-rows")
    write_table(numeric_rejects(spark, tables_dir), out + "/quarantine")
    return valid_rows(spark, tables_dir)


def numeric_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined prototype rows with the name of their first failing column."""
    rows = read_table(spark, tables_dir, "proto_rows")
    return rows.withColumn("reason", numeric_reason()).filter(F.col("reason").isNotNull())


def holdout_counts(valid: DataFrame, cross: dict | None = None, test: dict | None = None) -> tuple[dict, dict]:
    """The cross and test counts of both classes; one that is not given is a fifth of its class, rounded down."""
    given = [dict(cross or {}), dict(test or {})]
    if any(c not in counts for counts in given for c in (0, 1)):
        rows = valid.groupBy(F.col("is_fraud").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n")).collect()
        fifth = {0: 0, 1: 0} | {r["label"]: int(DEFAULT_HOLDOUT_SHARE * r["n"]) for r in rows}
        given = [fifth | counts for counts in given]
    return given[0], given[1]


@dataclass
class DensityRun:
    rows: DataFrame
    scored: DataFrame
    model: DataFrame
    best: DataFrame
    flagged: DataFrame


def density_run(
    spark: SparkSession,
    tables_dir: str,
    powers: bool = False,
    cross: dict | None = None,
    test: dict | None = None,
    seed: int = 42,
) -> DensityRun:
    """The density run over the valid prototype rows of a tables folder; see :func:`run_on`."""
    return run_on(valid_rows(spark, tables_dir), powers, cross, test, seed)


def run_on(valid: DataFrame, powers: bool = False, cross: dict | None = None, test: dict | None = None, seed: int = 42) -> DensityRun:
    """Split by counts, fit population variances on train, score density, tune epsilon, flag."""
    cross, test = holdout_counts(valid, cross, test)
    feats = NUMERIC_FEATURES
    rows = valid.select(
        "row_id",
        "is_fraud",
        *[(powered(f, e) if powers else F.col(f)).alias(f) for f, e in zip(feats, NUMERIC_EXPONENTS)],
    )
    rows = checkpointed(sampling.split_by_count(rows, cross, test, key="row_id", seed=seed))
    model = small_table(gaussian.fit_gaussian(rows.filter(F.col("split") == "train"), feats, ddof=0))
    scored = gaussian.score_density(rows, model, feats)
    cv = scored.filter(F.col("split") == "cross")
    rng = small_table(threshold.score_range(cv, score="density"))
    _, best = threshold.threshold_sweep(cv, score="density", inclusive=True, rng=rng, tie="first")
    # With no frauds in cross the threshold is 0 and no candidate is chosen.
    best = small_table(
        gaussian.join_small(best, rng, [], ["frauds"]).select(
            F.when(F.col("frauds") > 0, F.col("best_i")).alias("best_i"),
            F.when(F.col("frauds") > 0, F.col("epsilon")).otherwise(F.lit(0.0)).alias("epsilon"),
            F.when(F.col("frauds") > 0, F.col("f1")).otherwise(F.lit(0.0)).alias("f1"),
        )
    )
    flagged = evaluate.flag_anomalies(scored, best, score="density")
    return DensityRun(rows, scored, model, best, flagged)


def detect_density(
    spark: SparkSession,
    tables_dir: str,
    powers: bool = False,
    out_dir: str | None = None,
    cross: dict | None = None,
    test: dict | None = None,
) -> DataFrame:
    """One row: best_i, epsilon, cross F1, outcome counts, diff and training rows below epsilon.

    ``cross`` and ``test`` give the rows to hold out of each class (``{0: normal, 1: frauds}``). Each of the
    four counts can be set alone; the others are a fifth of their class.

    The quarantined prototype rows and every row's outcome label are written
    under ``out_dir`` (a new folder under the work root by default).
    """
    target = out_dir or new_work_dir(spark, "density-run")
    write_table(numeric_rejects(spark, tables_dir), target + "/quarantine")
    return save_outcomes(density_run(spark, tables_dir, powers, cross, test), target)


def save_outcomes(run: DensityRun, target: str) -> DataFrame:
    """Write every row's outcome under ``target``; returns the totals as one row."""
    spark = run.rows.sparkSession
    write_table(evaluate.classify_outcomes(run.flagged).select("row_id", "split", "outcome", "outcome_code", "flagged"), target + "/outcomes")
    out = spark.read.parquet(target + "/outcomes")
    below = out.agg(F.count_if((F.col("split") == "train") & F.col("flagged")).alias("train_below"))
    res = gaussian.join_small(gaussian.join_small(evaluate.outcome_reconciliation(out), run.best, []), below, [])
    return res.select(
        F.col("best_i").cast("int"), "epsilon", F.col("f1").alias("cross_f1"), "false_alarms", "missed", "regular", "found", "diff", "train_below"
    )


def detect_density_powered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The density run after raising each of the eight features to its exponent."""
    return detect_density(spark, tables_dir, powers=True)


def split_by_count(spark: SparkSession, tables_dir: str, cross: dict | None = None, test: dict | None = None) -> DataFrame:
    """Each valid prototype row's split by per-class counts in hash order; counts are set as in :func:`detect_density`."""
    valid = valid_rows(spark, tables_dir)
    cross, test = holdout_counts(valid, cross, test)
    return sampling.split_by_count(valid.select("row_id", "is_fraud"), cross, test).select("row_id", "is_fraud", "split")


def fit_gaussian_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: training rows, mean, population variance and whether it is ignored."""
    run = density_run(spark, tables_dir)
    t = gaussian.model_table(run.model, NUMERIC_FEATURES)
    return t.select("feature", "n", "mean", "variance", "ignored")


def score_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density and log density of every prototype row under the population-variance model."""
    run = density_run(spark, tables_dir)
    return run.scored.select("row_id", "split", "is_fraud", "density", "log_density")


def score_density_full_cov(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross and test rows scored by a full-covariance Gaussian fitted on the train rows."""
    valid = valid_rows(spark, tables_dir)
    cross, test = holdout_counts(valid)
    rows = checkpointed(sampling.split_by_count(valid, cross, test))
    train = rows.filter(F.col("split") == "train")
    held = rows.filter(F.col("split").isin("cross", "test"))
    scored = gaussian.score_density_full_cov(held, train, NUMERIC_FEATURES)
    return scored.select("row_id", "split", "density", "log_density")


def train_anomaly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows, those below the density threshold, and frauds left in training."""
    run = density_run(spark, tables_dir)
    train = F.col("split") == "train"
    return run.flagged.agg(
        F.count_if(train).alias("train_rows"),
        F.count_if(train & F.col("flagged")).alias("train_below"),
        F.count_if(train & (F.col("is_fraud") == 1)).alias("train_frauds"),
    )


def classify_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prototype row's outcome after density detection."""
    run = density_run(spark, tables_dir)
    return evaluate.classify_outcomes(run.flagged).select("row_id", "split", "outcome", "outcome_code")


def outcome_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome totals and diff = flagged + missed + regular - input rows."""
    run = density_run(spark, tables_dir)
    return evaluate.outcome_reconciliation(evaluate.classify_outcomes(run.flagged))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of the eight features over all valid prototype rows."""
    return pca.standardize(valid_rows(spark, tables_dir), NUMERIC_FEATURES, keep=["row_id"])


def fit_standardizer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The mean and deviation that :func:`standardize` uses, saved under ``out_dir`` so that new rows can be scaled alike."""
    out = out_dir or new_work_dir(spark, "standardizer")
    write_table(pca.fit_standardizer(valid_rows(spark, tables_dir), NUMERIC_FEATURES), out)
    return spark.read.parquet(out)


def pca_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Principal directions of the raw features from their uncentred second moments."""
    vals, vecs = pca.principal_components(valid_rows(spark, tables_dir), NUMERIC_FEATURES)
    return pca.components_table(spark, NUMERIC_FEATURES, vals, vecs)


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid row projected on the first three components (no centring or scaling)."""
    valid = valid_rows(spark, tables_dir)
    _, vecs = pca.principal_components(valid, NUMERIC_FEATURES)
    return pca.project(valid, NUMERIC_FEATURES, vecs, 3, keep=["row_id"])


def pca_view_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-component view of the raw rows with their label."""
    valid = valid_rows(spark, tables_dir)
    _, vecs = pca.principal_components(valid, NUMERIC_FEATURES)
    view = pca.project(valid, NUMERIC_FEATURES, vecs, 2, keep=["row_id", "is_fraud"])
    return view.select("row_id", "pc1", "pc2", "is_fraud")


def pca_view_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-component view of the z-scored rows with their label."""
    valid = valid_rows(spark, tables_dir)
    z = checkpointed(pca.standardize(valid, NUMERIC_FEATURES, keep=["row_id", "is_fraud"]))
    _, vecs = pca.principal_components(z, NUMERIC_FEATURES)
    return pca.project(z, NUMERIC_FEATURES, vecs, 2, keep=["row_id", "is_fraud"]).select("row_id", "pc1", "pc2", "is_fraud")


def pca_view_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-component view of the classified rows (training frauds left out), scaled and fitted on them."""
    run = density_run(spark, tables_dir)
    out = evaluate.classify_outcomes(run.flagged).filter(F.col("outcome_code").between(1, 4))
    z = checkpointed(pca.standardize(out, NUMERIC_FEATURES, keep=["row_id", "outcome"]))
    _, vecs = pca.principal_components(z, NUMERIC_FEATURES)
    return pca.project(z, NUMERIC_FEATURES, vecs, 2, keep=["row_id", "outcome"]).select("row_id", "pc1", "pc2", "outcome")


def staged_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Check numeric CSV lines once and write them, the invalid ones apart, under ``out_dir``."""
    checked = feed.check_numeric_lines(lines)
    write_partitioned(checked, out_dir, ["valid"])
    return lines.sparkSession.read.schema(checked.schema).parquet(out_dir)


def detect_density_in_lines(lines: DataFrame, out_dir: str | None = None, cross: dict | None = None, test: dict | None = None) -> DataFrame:
    """The density run straight from numeric CSV lines, on raw and on powered features: one row each.

    ``lines`` has ``line_id`` and ``line``, as :func:`densitywatch.sources.feed.numeric_csv_lines` reads them
    from files. A row's key is its line's text and a number among equal lines, so the order of lines and
    files does not matter. Hold-out counts are set as in :func:`detect_density`. All lines, with the
    invalid ones apart, and the outcomes of both runs are written under ``out_dir``.
    """
    spark = lines.sparkSession
    out = out_dir or new_work_dir(spark, "numeric-lines")
    staged = staged_lines(lines, out + "/lines")
    counts = staged.agg(F.count_if("valid").alias("rows"), F.count_if(~F.col("valid")).alias("rejected"))
    valid = checkpointed(numbered_copies(staged.filter("valid").drop("line_id", "valid"), "line", "row_id"))
    reports = []
    for powers in (False, True):
        report = save_outcomes(run_on(valid, powers, cross, test), f"{out}/powered={powers}".lower())
        reports.append(gaussian.join_small(report, counts, []).select(F.lit(powers).alias("powered"), "rows", "rejected", *report.columns))
    return reports[0].union(reports[1])


def pca_views_of_lines(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Two-component views of all valid numeric CSV lines, from raw and from standardised features.

    The lines, with the invalid ones apart, are written under ``out_dir``.
    """
    staged = staged_lines(lines, out_dir or new_work_dir(lines.sparkSession, "numeric-lines"))
    raw = [f"raw_{f}" for f in NUMERIC_FEATURES]
    valid = staged.filter("valid").withColumns({r: F.col(f) for r, f in zip(raw, NUMERIC_FEATURES)})
    rows = checkpointed(pca.standardize(valid, NUMERIC_FEATURES, keep=["line_id", "is_fraud", *raw]))
    for names, view in ((raw, "raw"), (NUMERIC_FEATURES, "std")):
        _, vecs = pca.principal_components(rows, names)
        rows = pca.project(rows, names, vecs, 2, keep=rows.columns).withColumnsRenamed({"pc1": f"{view}_pc1", "pc2": f"{view}_pc2"})
    return rows.select("line_id", "raw_pc1", "raw_pc2", "std_pc1", "std_pc2", "is_fraud")
