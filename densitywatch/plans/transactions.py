"""Jobs over the delivered transaction table (``transfers``) of a tables folder.

Every function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing row-level is collected. Detection jobs share the
engine in :mod:`densitywatch.plans.detection`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.functions import codes
from densitywatch.functions.powers import DEFAULT_SKIP, EXPONENT_BY_FEATURE, FEATURES, kept_positions
from densitywatch.operators import evaluate, features, gaussian, sampling, threshold
from densitywatch.plans import detection
from densitywatch.plans.detection import RunRequest
from densitywatch.sources import transfers as tx
from densitywatch.schemas import TRANSFERS
from densitywatch.session import checkpointed, new_work_dir, small_table
from densitywatch.sources.reports import write_partitioned, write_table
from densitywatch.sources.tables import read_table

DEFAULT = RunRequest()


def load_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transfers")


def clean_transfers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the validated, de-duplicated transaction table (and the quarantine) and read it back.

    The clean table is what every detection job reads; invalid records go to
    ``<out_dir>/quarantine`` with the first rule they break.
    """
    out = out_dir or new_work_dir(spark, "clean-transfers")
    raw = load_transfers(spark, tables_dir)
    write_table(tx.validate_transfers(raw), out + "/quarantine")
    write_table(tx.clean_transfers(raw), out + "/clean")
    return spark.read.schema(TRANSFERS).parquet(out + "/clean")


def validate_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid transaction id with the first rule its record breaks."""
    return tx.validate_transfers(load_transfers(spark, tables_dir))


def _cash_outs(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    raw = load_transfers(spark, tables_dir)
    return tx.valid_rows(raw).filter(F.col("txn_type") == "CASH_OUT").select(*columns).dropDuplicates(["txn_id"])


# ---------------------------------------------------------------- encodings and features


def encode_transaction_type(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each distinct transaction's type code (null for unknown names unless ``strict``)."""
    raw = load_transfers(spark, tables_dir).select("txn_id", "txn_type").dropDuplicates(["txn_id"])
    return raw.select("txn_id", codes.type_code("txn_type", strict=strict).alias("type_code"))


def encode_account_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender and receiver account names as numbers (C -> leading 1, M -> leading 2)."""
    clean = tx.clean_transfers(load_transfers(spark, tables_dir), ["name_orig", "name_dest"])
    return clean.select(
        "txn_id", codes.account_code("name_orig").alias("orig_code"), codes.account_code("name_dest").alias("dest_code")
    )


def numeric_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean transactions in the all-numeric ten-column layout (no type field)."""
    return features.numeric_layout(tx.clean_transfers(load_transfers(spark, tables_dir)))


def power_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine numeric fields of every clean transaction raised to their exponents."""
    return features.power_transform(tx.clean_transfers(load_transfers(spark, tables_dir)))


def assemble_labeled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean transaction's label with its vector of nine powered features."""
    return features.assemble_labeled_features(features.power_transform(tx.clean_transfers(load_transfers(spark, tables_dir))))


def select_features(spark: SparkSession, tables_dir: str, skip: list[int] | None = None) -> DataFrame:
    """The assembled feature vectors with the skipped positions dropped."""
    assembled = assemble_labeled_features(spark, tables_dir)
    return features.select_features(assembled, DEFAULT_SKIP if skip is None else skip)


def filter_transaction_types(spark: SparkSession, tables_dir: str, types: list[str] | None = None) -> DataFrame:
    """Clean transactions whose type is in ``types`` (default cash-outs; ALL keeps every type)."""
    clean = tx.clean_type_codes(load_transfers(spark, tables_dir)).withColumn("txn_type", tx.type_name("type_code"))
    return tx.typed_rows(clean, ["CASH_OUT"] if types is None else types).select("txn_id", "txn_type", "is_fraud")


def filter_by_label(spark: SparkSession, tables_dir: str, label: int = 1) -> DataFrame:
    """Clean cash-outs whose label equals ``label`` (1 fraud, 0 normal)."""
    rows = _cash_outs(spark, tables_dir, ["txn_id", "is_fraud"])
    return features.filter_by_label(rows, label)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal, fraud and all clean transactions per type, plus an ALL row."""
    clean = tx.clean_type_codes(load_transfers(spark, tables_dir))
    return features.class_counts(clean.withColumn("txn_type", tx.type_name("type_code")))


# ---------------------------------------------------------------- sampling and splits


def stratified_sample_exact(spark: SparkSession, tables_dir: str, seed: int = 42, counts=None) -> DataFrame:
    """Exactly n normal and n fraud cash-outs, the first in hash order (defaults: 20% and 70%)."""
    rows = checkpointed(_cash_outs(spark, tables_dir, ["txn_id", "is_fraud"]))
    s = sampling.stratified_sample_exact(rows, counts=counts, seed=seed)
    return s.filter("sampled").select("txn_id", "is_fraud")


def sample_remainder(spark: SparkSession, tables_dir: str, seed: int = 42, counts=None) -> DataFrame:
    """The cash-outs not drawn by the exact stratified sample."""
    rows = checkpointed(_cash_outs(spark, tables_dir, ["txn_id", "is_fraud"]))
    s = sampling.stratified_sample_exact(rows, counts=counts, seed=seed)
    return s.filter(~F.col("sampled")).select("txn_id", "is_fraud")


def stratified_sample_bernoulli(spark: SparkSession, tables_dir: str, seed: int = 42, counts=None) -> DataFrame:
    """About n cash-outs per class, each kept by its own draw with probability n / class size."""
    rows = checkpointed(_cash_outs(spark, tables_dir, ["txn_id", "is_fraud"]))
    return sampling.stratified_sample_bernoulli(rows, counts=counts, seed=seed).select("txn_id", "is_fraud")


def split_by_fraction(spark: SparkSession, tables_dir: str, request: RunRequest = DEFAULT) -> DataFrame:
    """Each cash-out's split (train, cross, test) by per-class shares in hash order."""
    rows = checkpointed(_cash_outs(spark, tables_dir, ["txn_id", "is_fraud"]))
    out = sampling.split_by_fraction(
        rows,
        train={0: request.train_normal, 1: request.train_fraud},
        cross={0: request.cross_normal, 1: request.cross_fraud},
        seed=request.seed,
        exact=request.exact,
    )
    return out.select("txn_id", "is_fraud", "split")


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal, fraud and all rows in each split of the default split."""
    return evaluate.split_sizes(split_by_fraction(spark, tables_dir))


# ---------------------------------------------------------------- the default run and its parts


def default_detection(spark: SparkSession, tables_dir: str, request: RunRequest = DEFAULT, tie: str = "last", carry=(), exponents=None):
    """The engine run for one request over the tables folder; its rows keep the columns in ``carry``."""
    clean = detection.clean_for_runs(load_transfers(spark, tables_dir), [request], extra=carry)
    return detection.detect(clean, [({}, request)], keys=[], tie=tie, carry=carry, exponents=exponents)


def run_and_save(spark: SparkSession, tables_dir: str, request: RunRequest, out_dir: str | None, exponents=None) -> DataFrame:
    """Run one request and save its outputs: quarantine, model table and run report (partitioned by run).

    Returns the counts per split with the chosen threshold.
    """
    out = out_dir or new_work_dir(spark, "detection")
    write_table(tx.validate_transfers(load_transfers(spark, tables_dir)), out + "/quarantine")
    det = default_detection(spark, tables_dir, request, exponents=exponents)
    save_run(det, out)
    return det.report()


def save_run(det: detection.Detection, out: str) -> DataFrame:
    """Save the model table and the report of one run, or of repeated runs, under ``out``; returns the report."""
    write_table(model_with_threshold(det), out + "/model")
    summary = detection.run_summary(det)
    if not det.keys:
        summary = summary.select(F.lit(0).alias("run_id"), "*")
    write_partitioned(summary, out + "/reports", ["run_id"])
    return summary


def detect_log_density(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, exponents: dict[str, float] | None = None
) -> DataFrame:
    """Flagship run: cash-outs split, Gaussian fitted, threshold tuned; counts per split.

    The quarantine, the model (means, variances, ignored features, epsilon)
    and the run report are written under ``out_dir`` (a new folder under the
    work root by default). ``exponents``, such as those that
    :func:`densitywatch.plans.trials.saved_exponents` reads, replace the fixed ones.
    """
    return run_and_save(spark, tables_dir, DEFAULT, out_dir, exponents)


def detect_log_density_sampled(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship run with each row's split decided by its own hash draw; outputs saved as the flagship's."""
    return run_and_save(spark, tables_dir, RunRequest(exact=False), out_dir)


def fit_gaussian_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per default feature: position, training rows, mean, sample variance and whether it is ignored."""
    det = default_detection(spark, tables_dir)
    pos = {FEATURES[p]: p for p in kept_positions(DEFAULT_SKIP)}
    t = gaussian.model_table(det.model, det.features, positions=pos)
    return t.select("feature", "position", "n", "mean", "variance", "ignored")


def score_log_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log density of every cross and test row under the default model."""
    det = default_detection(spark, tables_dir)
    return det.scored.filter(F.col("split") != "train").select("txn_id", "split", "is_fraud", "score")


def score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest cross score and the number of cross rows (no cross rows fails)."""
    det = default_detection(spark, tables_dir)
    r = threshold.score_range(det.scored.filter(F.col("split") == "cross"))
    return r.select(
        F.when(F.col("rows") == 0, F.raise_error(F.lit("score_range: no cross rows"))).otherwise(F.col("lo")).alias("lo"),
        "hi",
        "rows",
    )


def threshold_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 candidate thresholds over the cross score range."""
    det = default_detection(spark, tables_dir)
    return threshold.threshold_grid(threshold.score_range(det.scored.filter(F.col("split") == "cross")))


def threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fp, fn, precision, recall and F1 for every candidate threshold."""
    return default_detection(spark, tables_dir).curve


def best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate with the best cross F1 (ties to the largest i)."""
    return default_detection(spark, tables_dir).best


def flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross and test rows with flagged = score < epsilon."""
    det = default_detection(spark, tables_dir)
    held = det.scored.filter(F.col("split") != "train")
    return evaluate.flag_anomalies(held, det.best).select("txn_id", "split", "is_fraud", "score", "flagged")


def detection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, frauds, found, flagged, missed and frauds at the threshold for cross and test."""
    det = default_detection(spark, tables_dir)
    return evaluate.detection_counts(det.scored, det.best)


def train_and_tune(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reusable model table: per feature mean, variance, ignored; epsilon, F1 and k on every row.

    It is saved under ``out_dir`` (a new folder under the work root by default) for later scoring.
    """
    out = out_dir or new_work_dir(spark, "model")
    write_table(model_with_threshold(default_detection(spark, tables_dir)), out)
    return spark.read.parquet(out)


def train_on(train: DataFrame, cross: DataFrame, out_dir: str, skip: Sequence[int] = DEFAULT_SKIP) -> DataFrame:
    """The model table of :func:`train_and_tune` for given rows, saved under ``out_dir``.

    Both tables hold clean transactions. Every row of ``train`` is fitted; ``cross`` tunes the threshold.
    """
    names = [FEATURES[p] for p in kept_positions(list(skip))]
    model = small_table(gaussian.fit_gaussian(detection.with_features(train, names), names))
    scored = gaussian.score_log_density(detection.with_features(cross, names), model, names)
    _, best = threshold.threshold_sweep(scored)
    write_table(saved_model(model, best, names), out_dir)
    return train.sparkSession.read.parquet(out_dir)


def model_with_threshold(det: detection.Detection) -> DataFrame:
    """The model table of a run; it has an ``exponent`` column if the run did not use the fixed exponents."""
    model = saved_model(det.model, det.best, det.features, det.keys)
    if det.exponents:
        used = EXPONENT_BY_FEATURE | det.exponents
        model = model.withColumn("exponent", F.create_map(*[F.lit(x) for f in det.features for x in (f, used[f])])[F.col("feature")])
    return model


def saved_model(model: DataFrame, best: DataFrame, names: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Fitted models as one row per kept feature, with the threshold on every row."""
    pos = {FEATURES[p]: p for p in range(9)}
    t = gaussian.model_table(model, names, keys, positions=pos).filter("kept")
    t = gaussian.join_small(t, best.select(*keys, "epsilon", "f1"), keys)
    return t.select(
        *keys, "feature", "position", "mean", "variance", "ignored", F.col("k").cast("int").alias("k"), "epsilon", "f1"
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report record of the flagship run (run_id 0)."""
    det = default_detection(spark, tables_dir)
    s = detection.run_summary(det)
    return s.select(F.lit(0).alias("run_id"), "*")


def detect_log_density_in_order_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship run with the threshold chosen by an in-order reduce over repeated-addition candidates.

    Candidates start at the lowest cross score and grow by repeated addition
    of (highest - lowest) / 1000 while below the highest score, so rounding
    gives 1,000 or 1,001 of them. F1 is NaN when nothing is caught, and the
    candidates are reduced in order, keeping the earlier one only when its F1
    is strictly larger: among equal F1 the last wins, and a comparison with
    NaN also moves to the later candidate. Counts per split as the flagship.
    """
    det = default_detection(spark, tables_dir)
    cross = det.scored.filter(F.col("split") == "cross")
    rng = threshold.score_range(cross).first()
    if rng["rows"] == 0:
        raise ValueError("no cross-validation rows")
    grid = threshold.repeated_addition_grid(rng["lo"], rng["hi"])
    swept = threshold.sweep_candidates(cross, grid)
    pick = threshold.reduce_keep_right([(eps, threshold.f1_with_nan(tp, fp, fn)) for _, eps, tp, fp, fn in swept])
    best_i = next(i for i, eps, *_ in swept if eps == pick[0])
    best = spark.createDataFrame([(pick[0],)], "epsilon double")
    counts = evaluate.detection_counts(det.scored, best, splits=("train", "cross", "test"))
    return counts.select(
        "*",
        F.lit(best_i).cast("int").alias("best_i"),
        F.lit(pick[0]).cast("double").alias("epsilon"),
        F.lit(pick[1]).cast("double").alias("cross_f1"),
    )
