"""Jobs without an SQL statement, checked against NumPy, brute force, allowances or each other."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck, tables_dir
from densitywatch.functions.powers import NUMERIC_FEATURES
from densitywatch.plans import prototype, runs, scoring, transactions
from densitywatch.plans import prototype_sql, transactions_sql
from densitywatch.sources.tables import read_table

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def proto(spark):
    return duck(tables_dir(SMALL)).sql(prototype_sql.LOAD_NUMERIC_ROWS).df()


def test_pca_fit_matches_numpy(spark, proto):
    x = proto[NUMERIC_FEATURES].to_numpy(dtype=float)
    vals, vecs = np.linalg.eigh(x.T @ x / len(x))
    order = np.argsort(-vals)
    fit = prototype.pca_fit(spark, tables_dir(SMALL)).toPandas()
    for c in range(1, 9):
        comp = fit[fit.component == c].set_index("feature").loc[NUMERIC_FEATURES]
        expect = vecs[:, order[c - 1]]
        top = int(np.argmax(np.abs(expect)))
        expect = expect if expect[top] > 0 else -expect
        # Entries of X'X/m reach about 1e20 here, so eigenvalues carry an absolute error relative to the largest.
        assert comp.eigenvalue.iloc[0] == pytest.approx(vals[order[c - 1]], abs=1e-12 * vals.max())
        if c <= 3:
            assert np.allclose(comp.loading.to_numpy(), expect, atol=1e-6)
    loadings = fit.pivot(index="feature", columns="component", values="loading").loc[NUMERIC_FEATURES].to_numpy()
    assert np.allclose(loadings.T @ loadings, np.eye(8), atol=1e-8)


def test_pca_project_uses_the_fitted_components(spark, proto):
    fit = prototype.pca_fit(spark, tables_dir(SMALL)).toPandas()
    w = fit.pivot(index="feature", columns="component", values="loading").loc[NUMERIC_FEATURES].to_numpy()[:, :3]
    got = prototype.pca_project(spark, tables_dir(SMALL)).toPandas().sort_values("row_id")
    x = proto.sort_values("row_id")[NUMERIC_FEATURES].to_numpy(dtype=float)
    assert np.allclose(got[["pc1", "pc2", "pc3"]].to_numpy(), x @ w, rtol=1e-9, atol=1e-6)


def test_standardize_matches_numpy(spark, proto):
    got = prototype.standardize(spark, tables_dir(SMALL)).toPandas().sort_values("row_id")
    x = proto.sort_values("row_id")[NUMERIC_FEATURES].to_numpy(dtype=float)
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(got[NUMERIC_FEATURES].to_numpy(), z, atol=1e-9)


def test_score_quantiles_within_allowance(spark):
    scores = np.sort(duck(tables_dir("sf0.01")).sql(transactions_sql.SCORE_LOG_DENSITY).df().query("split == 'cross'").score.to_numpy())
    n = len(scores)
    for r in scoring.score_quantiles_approx(spark, tables_dir("sf0.01")).collect():
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, s in enumerate(scores) if abs(s - r["score"]) <= 1e-9 * max(1.0, abs(s))]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_threshold_is_near_best(spark):
    d = tables_dir("sf0.01")
    best = duck(d).sql(transactions_sql.BEST_THRESHOLD).df().f1.iloc[0]
    got = scoring.approx_best_threshold(spark, d).first()
    # Epsilon is itself one of the scores, so F1 is counted on this engine's own scores.
    cross = transactions.score_log_density(spark, d).toPandas().query("split == 'cross'")
    pos = cross.score <= got["epsilon"]
    tp = int((pos & (cross.is_fraud == 1)).sum())
    fp = int((pos & (cross.is_fraud == 0)).sum())
    fn = int((~pos & (cross.is_fraud == 1)).sum())
    exact = 0.0 if tp == 0 else 2 * tp / (2 * tp + fp + fn)
    assert got["f1"] == pytest.approx(exact) and got["f1"] >= best - 0.01


def test_heavy_destinations_allowance(spark):
    d = tables_dir("sf0.01")
    counts = duck(d).sql(
        "WITH c AS (" + transactions_sql.CLEAN_TRANSFERS + ") SELECT name_dest, count(*) AS n FROM c "
        "WHERE txn_type = 'CASH_OUT' GROUP BY name_dest"
    ).df()
    total = counts.n.sum()
    got = {r["name_dest"]: r["rows_est"] for r in scoring.heavy_destinations_approx(spark, d).collect()}
    true = dict(zip(counts.name_dest, counts.n))
    for name, n in true.items():
        if n >= 0.01 * total:
            assert name in got
        if n < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - true[name]) <= 0.001 * total


def test_alerts_by_destination_add_up(spark):
    d = tables_dir(SMALL)
    got = scoring.alerts_by_destination(spark, d).agg(F.sum("rows"), F.sum("frauds")).first()
    co = duck(d).sql("WITH c AS (" + transactions_sql.CLEAN_TRANSFERS + ") SELECT count(*) n, sum(is_fraud) f FROM c WHERE txn_type = 'CASH_OUT'").df()
    assert (got[0], got[1]) == (co.n.iloc[0], co.f.iloc[0])


def test_repeated_run_zero_is_the_flagship(spark):
    d = tables_dir(SMALL)
    rep = {r["split"]: r.asDict() for r in runs.detect_repeated_runs(spark, d, runs=2).filter("run_id = 0").collect()}
    one = {r["split"]: r.asDict() for r in transactions.detect_log_density(spark, d).collect()}
    for split, row in one.items():
        assert {k: v for k, v in rep[split].items() if k != "run_id"} == row


def test_per_type_cash_out_is_the_flagship(spark):
    d = tables_dir(SMALL)
    per = {r["split"]: r.asDict() for r in runs.detect_per_type(spark, d).filter("txn_type = 'CASH_OUT'").collect()}
    one = {r["split"]: r.asDict() for r in transactions.detect_log_density(spark, d).collect()}
    for split, row in one.items():
        assert {k: v for k, v in per[split].items() if k != "txn_type"} == row


def test_outcomes_reconcile(spark):
    d = tables_dir("sf0.01")
    rec = prototype.outcome_reconciliation(spark, d).first()
    train = prototype.train_anomaly_count(spark, d).first()
    assert rec["diff"] == -train["train_frauds"]
    assert rec["flagged"] == rec["false_alarms"] + rec["found"]


def test_split_is_stable_under_repartition(spark):
    from densitywatch.operators import sampling

    rows = spark.createDataFrame([(i, 1 if i % 7 == 0 else 0) for i in range(2000)], "txn_id long, is_fraud int")
    a = {r["txn_id"]: r["split"] for r in sampling.split_by_fraction(rows.repartition(1)).collect()}
    b = {r["txn_id"]: r["split"] for r in sampling.split_by_fraction(rows.repartition(13)).collect()}
    assert a == b


def test_reduce_keeps_right_on_ties_and_nan():
    from densitywatch.operators.threshold import reduce_keep_right

    assert reduce_keep_right([(1.0, 0.5), (2.0, 0.5), (3.0, 0.2)]) == (2.0, 0.5)
    assert reduce_keep_right([(1.0, 0.9), (2.0, math.nan)])[0] == 2.0
    assert reduce_keep_right([(1.0, math.nan), (2.0, 0.1), (3.0, 0.05)]) == (2.0, 0.1)


def test_in_order_ties_match_brute_force(spark):
    d = tables_dir("sf0.01")
    scored = transactions.score_log_density(spark, d).toPandas()
    cross = scored[scored.split == "cross"]
    lo, hi = cross.score.min(), cross.score.max()
    step = (hi - lo) / 1000.0
    eps, best = lo, None
    while eps < hi:
        pos = cross.score <= eps
        tp = int((pos & (cross.is_fraud == 1)).sum())
        fp = int((pos & (cross.is_fraud == 0)).sum())
        fn = int((~pos & (cross.is_fraud == 1)).sum())
        prec = tp / (tp + fp) if tp + fp else math.nan
        rec = tp / (tp + fn) if tp + fn else math.nan
        f1 = 2 * prec * rec / (prec + rec) if not (math.isnan(prec) or math.isnan(rec) or prec + rec == 0) else math.nan
        best = (eps, f1) if best is None or not (best[1] > f1) else best
        eps = eps + step
    got = transactions.detect_log_density_in_order_ties(spark, d).filter("split = 'cross'").first()
    assert got["epsilon"] == best[0]
    assert got["found"] == int(((cross.score < best[0]) & (cross.is_fraud == 1)).sum())


def test_run_requests_of_the_settings_table(spark):
    d = tables_dir(SMALL)
    checked = {r["config_id"]: (r["valid"], r["reason"]) for r in runs.validate_run_configs(spark, d).collect()}
    valid = {c for c, (ok, _) in checked.items() if ok}
    assert all(reason is None for ok, reason in checked.values() if ok)
    assert all(reason in ("types", "skip", "shares", "runs", "backend") for ok, reason in checked.values() if not ok)
    rep = runs.run_from_config(spark, d)
    got = {(r["config_id"], r["run_id"]) for r in rep.select("config_id", "run_id").distinct().collect()}
    assert {c for c, _ in got} <= valid
    counts = {c: len([1 for cc, _ in got if cc == c]) for c in valid}
    settings = {r["config_id"]: r["runs"] for r in read_table(spark, d, "run_configs").collect()}
    for c, n in counts.items():
        assert n in (0, settings[c])
    assert rep.groupBy("config_id", "run_id").count().filter("count != 3").count() == 0
