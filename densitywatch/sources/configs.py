"""The table of detection run requests: validation and conversion to run settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densitywatch.functions.codes import TYPE_CODES

BACKENDS = ["SPARK", "JAVA_STREAM"]
DEFAULT_SALT = 42
# A settings table larger than this is refused: requests are read on the Spark driver.
MAX_REQUESTS = 10_000

_SHARES = ["train_normal_pct", "train_fraud_pct", "cross_normal_pct", "cross_fraud_pct", "test_normal_pct", "test_fraud_pct"]


def rejection_reason() -> Column:
    """First failing check of a run request, or null when it can run."""
    names = list(TYPE_CODES)
    types_bad = (F.size("txn_types") <= 0) | F.exists("txn_types", lambda t: t.isNull() | ~t.isin(names))
    skip = F.col("skip_features")
    skip_bad = (
        F.exists(skip, lambda p: p.isNull() | (p < 0) | (p > 8))
        | (F.size(F.array_distinct(skip)) != F.size(skip))
        | (F.size(F.array_distinct(skip)) >= 9)
    )
    share_bad = F.lit(False)
    for c in _SHARES:
        share_bad = share_bad | (F.col(c) < 0) | (F.col(c) > 100)
    share_bad = (
        share_bad
        | (F.col("train_normal_pct") + F.col("cross_normal_pct") > 100)
        | (F.col("train_fraud_pct") + F.col("cross_fraud_pct") > 100)
    )
    return (
        F.when(F.coalesce(types_bad, F.lit(True)), F.lit("types"))
        .when(F.coalesce(skip_bad, F.lit(True)), F.lit("skip"))
        .when(F.coalesce(share_bad, F.lit(True)), F.lit("shares"))
        .when(F.coalesce(F.col("runs") < 1, F.lit(True)), F.lit("runs"))
        .when(~F.coalesce(F.col("backend").isin(BACKENDS), F.lit(False)), F.lit("backend"))
    )


def validate_run_configs(configs: DataFrame) -> DataFrame:
    """One row per request: valid, the first failing check (null when valid) and the split salt (42 when unset)."""
    reason = rejection_reason()
    return configs.select(
        "config_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.coalesce(F.col("split_salt"), F.lit(DEFAULT_SALT)).cast("long").alias("split_salt"),
    )


def valid_requests(configs: DataFrame):
    """The valid requests as ``(config_id, RunRequest)`` pairs, read on the Spark driver.

    The settings table is control data with at most ``MAX_REQUESTS`` rows.
    """
    from densitywatch.plans.detection import RunRequest

    checked = configs.withColumn("_reason", rejection_reason()).filter(F.col("_reason").isNull())
    rows = checked.limit(MAX_REQUESTS + 1).collect()
    if len(rows) > MAX_REQUESTS:
        raise ValueError(f"more than {MAX_REQUESTS} run requests")
    out = []
    for r in sorted(rows, key=lambda x: x["config_id"]):
        salt = DEFAULT_SALT if r["split_salt"] is None else int(r["split_salt"])
        out.append(
            (
                int(r["config_id"]),
                RunRequest(
                    types=tuple(r["txn_types"]),
                    skip=tuple(int(p) for p in r["skip_features"]),
                    train_normal=r["train_normal_pct"] / 100.0,
                    train_fraud=r["train_fraud_pct"] / 100.0,
                    cross_normal=r["cross_normal_pct"] / 100.0,
                    cross_fraud=r["cross_fraud_pct"] / 100.0,
                    powers=bool(r["gaussian_powers"]),
                    exact=r["backend"] == "JAVA_STREAM",
                    seed=salt,
                    runs=int(r["runs"]),
                ),
            )
        )
    return out
