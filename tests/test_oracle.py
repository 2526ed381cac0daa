"""Jobs against their SQL statements run in DuckDB, on the given tables and the odd copy."""

import math

import pandas as pd
import pytest

from conftest import duck, tables_dir
from densitywatch.plans import prototype, transactions
from densitywatch.plans import prototype_sql, transactions_sql

CASES = [
    ("clean_transfers", transactions.clean_transfers, transactions_sql.CLEAN_TRANSFERS, ["txn_id"]),
    ("validate_transfers", transactions.validate_transfers, transactions_sql.VALIDATE_TRANSFERS, ["txn_id"]),
    ("split_by_fraction", transactions.split_by_fraction, transactions_sql.SPLIT_BY_FRACTION, ["txn_id"]),
    ("threshold_curve", transactions.threshold_curve, transactions_sql.THRESHOLD_CURVE, ["i"]),
    ("best_threshold", transactions.best_threshold, transactions_sql.BEST_THRESHOLD, []),
    ("detect_log_density", transactions.detect_log_density, transactions_sql.DETECT_LOG_DENSITY, ["split"]),
    ("class_counts", transactions.class_counts, transactions_sql.CLASS_COUNTS, ["txn_type"]),
    ("split_sizes", transactions.split_sizes, transactions_sql.SPLIT_SIZES, ["split"]),
    ("fit_gaussian_sample", transactions.fit_gaussian_sample, transactions_sql.FIT_GAUSSIAN_SAMPLE, ["feature"]),
    ("score_log_density", transactions.score_log_density, transactions_sql.SCORE_LOG_DENSITY, ["txn_id"]),
    ("detection_counts", transactions.detection_counts, transactions_sql.DETECTION_COUNTS, ["split"]),
    ("stratified_sample_exact", transactions.stratified_sample_exact, transactions_sql.STRATIFIED_SAMPLE_EXACT, ["txn_id"]),
    ("sample_remainder", transactions.sample_remainder, transactions_sql.SAMPLE_REMAINDER, ["txn_id"]),
    (
        "stratified_sample_bernoulli",
        transactions.stratified_sample_bernoulli,
        transactions_sql.STRATIFIED_SAMPLE_BERNOULLI,
        ["txn_id"],
    ),
    ("encode_account_id", transactions.encode_account_id, transactions_sql.ENCODE_ACCOUNT_ID, ["txn_id"]),
    ("encode_transaction_type", transactions.encode_transaction_type, transactions_sql.ENCODE_TRANSACTION_TYPE, ["txn_id"]),
    ("load_numeric_rows", prototype.load_numeric_rows, prototype_sql.LOAD_NUMERIC_ROWS, ["row_id"]),
    ("split_by_count", prototype.split_by_count, prototype_sql.SPLIT_BY_COUNT, ["row_id"]),
    ("detect_density", prototype.detect_density, prototype_sql.DETECT_DENSITY, []),
]


def _plain(v):
    """A comparable Python value: missing values become None, timestamps naive UTC."""
    if hasattr(v, "tolist"):
        v = v.tolist()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple, dict)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, duck_df, key):
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    exp = duck_df.df()[cols]
    if key:
        got = got.sort_values(key).reset_index(drop=True)
        exp = exp.sort_values(key).reset_index(drop=True)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            a, b = _plain(a), _plain(b)
            assert _same(a, b), f"{c} row {i}: {a!r} != {b!r}"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, key):
    d = tables_dir(tables)
    compare(job(spark, d), duck(d).sql(sql), key)


@pytest.mark.parametrize("name,job,sql,key", [c for c in CASES if c[0] in ("detect_log_density", "detect_density")])
def test_flagship_at_larger_scale(spark, name, job, sql, key):
    d = tables_dir("sf0.01")
    compare(job(spark, d), duck(d).sql(sql), key)
