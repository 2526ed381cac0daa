"""Batches of detection runs: repeated runs, one run per type, runs from the settings table.

All runs of a batch are evaluated together by :func:`densitywatch.plans.detection.detect`,
so a batch of R runs costs one pass per step, not R separate jobs.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.functions.codes import RECORD_TYPES
from densitywatch.operators import evaluate, gaussian, threshold
from densitywatch.plans import detection
from densitywatch.plans.detection import RunRequest
from densitywatch.plans.transactions import load_transfers
from densitywatch.session import new_work_dir, path_exists, small_table
from densitywatch.sources import configs
from densitywatch.sources.reports import write_partitioned
from densitywatch.sources.tables import read_table

REPEATED_RUNS = 5


def repeated_detection(spark: SparkSession, tables_dir: str, runs: int = REPEATED_RUNS, base: RunRequest | None = None):
    """The default run repeated ``runs`` times; run r hashes with seed 42 + r."""
    req = RunRequest(runs=runs) if base is None else base
    clean = detection.clean_for_runs(load_transfers(spark, tables_dir), [req])
    return detection.detect(clean, [({}, req)], keys=["run_id"])


def detect_repeated_runs(
    spark: SparkSession, tables_dir: str, runs: int = REPEATED_RUNS, out_dir: str | None = None
) -> DataFrame:
    """Counts per (run, split) for repeated runs with fresh splits; no averaging.

    One report per run is written under ``out_dir`` (partitioned by run_id).
    """
    det = repeated_detection(spark, tables_dir, runs)
    out = out_dir or new_work_dir(spark, "repeated-runs")
    write_partitioned(detection.run_summary(det), out + "/reports", ["run_id"])
    return det.report()


def repeated_run_stats(spark: SparkSession, tables_dir: str, runs: int = REPEATED_RUNS) -> DataFrame:
    """Per held-out split: mean and sample standard deviation across runs of recall, flagged and epsilon."""
    rep = detect_repeated_runs(spark, tables_dir, runs).filter(F.col("split").isin("cross", "test"))
    recall = F.when(F.col("frauds") > 0, F.col("found") / F.col("frauds"))
    return rep.groupBy("split").agg(
        F.count_distinct("run_id").cast("int").alias("runs"),
        F.avg(recall).alias("recall_mean"),
        F.stddev_samp(recall).alias("recall_sd"),
        F.avg("flagged").alias("flagged_mean"),
        F.stddev_samp("flagged").alias("flagged_sd"),
        F.avg("epsilon").alias("epsilon_mean"),
        F.stddev_samp("epsilon").alias("epsilon_sd"),
    )


def detect_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run separately for every record type, each with its own model and threshold."""
    reqs = [({"txn_type": t}, RunRequest(types=(t,))) for t in RECORD_TYPES]
    clean = detection.clean_for_runs(load_transfers(spark, tables_dir), [r for _, r in reqs])
    det = detection.detect(clean, reqs, keys=["txn_type"])
    return det.report()


def config_detection(spark: SparkSession, tables_dir: str, only: list[int] | None = None, carry=()):
    """All runs of the valid requests of the settings table, keyed by (config_id, run_id)."""
    reqs = configs.valid_requests(read_table(spark, tables_dir, "run_configs"))
    if only is not None:
        reqs = [(c, r) for c, r in reqs if c in only]
    if not reqs:
        raise ValueError("no valid run request")
    pairs = [({"config_id": c}, r) for c, r in reqs]
    clean = detection.clean_for_runs(load_transfers(spark, tables_dir), [r for _, r in pairs], extra=carry)
    return detection.detect(clean, pairs, keys=["config_id", "run_id"], carry=carry)


def run_from_config(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Counts per (config, run, split) for every valid request of the settings table.

    Requests are checked first and rejections recorded; reports are written
    per (config, run) and a rerun skips those already written.
    """
    out = report_dir or new_work_dir(spark, "config-runs")
    rep = run_configs_to_reports(spark, tables_dir, out)
    return rep.select("config_id", "run_id", "split", *evaluate.COUNT_COLUMNS, "best_i", "epsilon", "cross_f1")


def validate_run_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run request can run, the first reason when not, and its split salt."""
    return configs.validate_run_configs(read_table(spark, tables_dir, "run_configs"))


def run_configs_to_reports(spark: SparkSession, tables_dir: str, report_dir: str) -> DataFrame:
    """Run every valid request not yet reported and write one report per (config, run).

    Reports already present in ``report_dir`` are skipped, so a restarted job
    only computes what is missing. Rejected requests are written next to the
    reports (``rejected``) with their reason.
    """
    checked = validate_run_configs(spark, tables_dir)
    write_partitioned(checked.filter(~F.col("valid")), report_dir + "/rejected", ["config_id"])
    done = set()
    if path_exists(spark, report_dir + "/runs"):
        written = spark.read.parquet(report_dir + "/runs").select("config_id", "run_id").distinct()
        done = {tuple(r) for r in written.collect()}
    reqs = configs.valid_requests(read_table(spark, tables_dir, "run_configs"))
    missing = [(c, r, tuple(k for k in range(r.runs) if (c, k) not in done)) for c, r in reqs]
    todo = [(c, replace(r, only_runs=runs)) for c, r, runs in missing if runs]
    if todo:
        pairs = [({"config_id": c}, r) for c, r in todo]
        clean = detection.clean_for_runs(load_transfers(spark, tables_dir), [r for _, r in pairs])
        rep = detection.detect(clean, pairs, keys=["config_id", "run_id"]).report()
        write_partitioned(rep, report_dir + "/runs", ["config_id", "run_id"])
    return spark.read.parquet(report_dir + "/runs")


def report_configured_runs(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """The full report of every run of every valid request on the clean transactions; see :func:`report_requests`."""
    transfers = load_transfers(spark, tables_dir)
    return report_requests(
        read_table(spark, tables_dir, "run_configs"),
        lambda requests: detection.clean_for_runs(transfers, requests),
        report_dir or new_work_dir(spark, "configured-runs"),
    )


def report_requests(settings_table: DataFrame, rows: Callable[[list[RunRequest]], DataFrame], out: str) -> DataFrame:
    """Run every valid request of a settings table and report each run in full: sizes, counts, ratios, threshold, model.

    ``rows`` returns the input of the runs for the requests given. One report per (config, run) is written
    under ``out``, and the rejected requests beside them. A run without training or cross rows has no
    report. ``elapsed_ms`` is the wall time of the batch of runs.
    """
    spark = settings_table.sparkSession
    start = time.time()
    write_partitioned(configs.validate_run_configs(settings_table).filter(~F.col("valid")), out + "/rejected", ["config_id"])
    reqs = configs.valid_requests(settings_table)
    if not reqs:
        raise ValueError("no valid run request")
    settings = spark.createDataFrame(
        [(c, run, list(r.types), r.kept()) for c, r in reqs for run in range(r.runs)],
        "config_id int, run_id int, types array<string>, positions array<int>",
    )
    det = detection.detect(rows([r for _, r in reqs]), [({"config_id": c}, r) for c, r in reqs], keys=["config_id", "run_id"])
    of_split = [
        F.sum(F.when(F.col("split") == s, F.col(c)).otherwise(0)).alias(f"{s}_{c}")
        for s in ("cross", "test")
        for c in ("found", "flagged", "missed")
    ]
    summary = detection.run_summary(det, settings.drop("positions"))
    full = summary.join(det.counts.groupBy(*det.keys).agg(*of_split), det.keys).join(settings.drop("types"), det.keys)
    full = small_table(full)
    sizes = [f"{s}_{c}" for s in ("train", "cross", "test") for c in ("rows", "normal", "fraud")]
    split_counts = [f"{s}_{c}" for s in ("cross", "test") for c in ("found", "flagged", "missed")]
    reports = full.select(
        *det.keys, "types", "positions", "total_normal", "total_fraud", *sizes, *split_counts,
        "found", "flagged", "missed", "success_ratio", "fail_ratio", "test_recall", "epsilon", "mu", "sigma",
        F.lit(int((time.time() - start) * 1000)).cast("long").alias("elapsed_ms"),
    )
    write_partitioned(reports, out + "/runs", det.keys)
    return spark.read.schema(reports.schema).parquet(out + "/runs").select(*reports.columns)


def flag_rule_comparison(spark: SparkSession, tables_dir: str, config_id: int = 3, run_id: int = 0) -> DataFrame:
    """The source's own fraud flag against the detector's flag on held-out rows of one configured run."""
    det = config_detection(spark, tables_dir, only=[config_id], carry=["is_flagged_fraud"])
    held = det.scored.filter((F.col("run_id") == run_id) & F.col("split").isin("cross", "test"))
    held = gaussian.join_small(held, det.best.select(*det.keys, "epsilon"), det.keys)
    return held.groupBy(
        (F.col("is_flagged_fraud") == 1).alias("rule_flag"), (F.col("score") < F.col("epsilon")).alias("detector_flag")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))


def preset_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the log-density preset and the plain-density preset differ on the same cash-out split.

    The density preset fits population variances on the same train rows,
    scores density, tunes over 1,001 density candidates (ties to the smallest
    i) and flags density < epsilon.
    """
    from densitywatch.plans.transactions import default_detection

    det = default_detection(spark, tables_dir)
    feats = det.features
    model_b = small_table(gaussian.fit_gaussian(det.scored.filter(F.col("split") == "train"), feats, ddof=0))
    dens = gaussian.score_density(det.scored, model_b, feats)
    cross = dens.filter(F.col("split") == "cross")
    rng = small_table(threshold.score_range(cross, score="density"))
    _, best_b = threshold.threshold_sweep(cross, score="density", inclusive=True, rng=rng, tie="first")
    best_b = best_b.select(F.col("epsilon").alias("eps_b"))
    eps_a = det.best.select(F.col("epsilon").alias("eps_a"))
    both = gaussian.join_small(gaussian.join_small(dens, eps_a, []), best_b, [])
    both = both.filter(F.col("split").isin("cross", "test"))
    fa = F.col("score") < F.col("eps_a")
    fb = F.col("density") < F.col("eps_b")
    out = both.groupBy("split").agg(
        F.count_if(fa & fb).alias("both"),
        F.count_if(fa & ~fb).alias("only_a"),
        F.count_if(~fa & fb).alias("only_b"),
        F.count_if(~fa & ~fb).alias("neither"),
        F.count_if(fa & fb & (F.col("is_fraud") == 1)).alias("frauds_both"),
    )
    return out


def write_run_reports(spark: SparkSession, tables_dir: str, report_dir: str | None = None, runs: int = REPEATED_RUNS):
    """Write one report row per repeated run, partitioned by run_id, and read the table back.

    Writing replaces only the partitions of the runs written (atomically, via
    the output committer), so a rerun or a restart after a failed write never
    leaves duplicate or half-written reports. ``elapsed_ms`` is the wall time
    of the batch that computed the runs.
    """
    out = report_dir or new_work_dir(spark, "run-reports")
    start = time.time()
    det = repeated_detection(spark, tables_dir, runs)
    summary = small_table(detection.run_summary(det))
    elapsed = int((time.time() - start) * 1000)
    rows = summary.select(
        "run_id",
        F.array(*[F.lit(t) for t in RunRequest().types]).alias("types"),
        "total_fraud",
        "found",
        "flagged",
        "missed",
        "success_ratio",
        "fail_ratio",
        "epsilon",
        "mu",
        "sigma",
        F.lit(elapsed).cast("long").alias("elapsed_ms"),
    )
    write_partitioned(rows, out, ["run_id"])
    back = spark.read.parquet(out)
    return back.select(*rows.columns)
