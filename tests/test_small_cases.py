"""Hand-checkable cases for fitting, scoring, thresholds, sampling and PCA on rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from densitywatch.functions.powers import kept_positions
from densitywatch.operators import evaluate, gaussian, pca, sampling, threshold
from densitywatch.sources import configs

FEATS = ["a", "b"]


@pytest.fixture(scope="module")
def five(spark):
    return spark.createDataFrame([(i, float(i), 10.0 * i) for i in range(1, 6)], "id long, a double, b double")


def test_fit_sample_and_population(spark, five):
    s = gaussian.fit_gaussian(five, FEATS, ddof=1).first()
    p = gaussian.fit_gaussian(five, FEATS, ddof=0).first()
    assert (s["mean_a"], s["mean_b"]) == (3.0, 30.0)
    assert (s["var_a"], s["var_b"]) == (2.5, 250.0)
    assert (p["var_a"], p["var_b"]) == (2.0, 200.0)


def test_log_density_and_density(spark, five):
    sample = gaussian.fit_gaussian(five, FEATS, ddof=1)
    pop = gaussian.fit_gaussian(five, FEATS, ddof=0)
    pts = spark.createDataFrame([(1, 3.0, 30.0), (2, 9.0, 90.0)], "id long, a double, b double")
    ld = {r["id"]: r["score"] for r in gaussian.score_log_density(pts, sample, FEATS).collect()}
    assert ld[1] == pytest.approx(-5.056753, abs=1e-6)
    assert ld[2] == pytest.approx(-19.456753, abs=1e-6)
    d = {r["id"]: r["density"] for r in gaussian.score_density(pts, pop, FEATS).collect()}
    assert d[1] == pytest.approx(7.957747e-03, rel=1e-6)
    assert d[2] == pytest.approx(1.211963e-10, rel=1e-6)


def test_one_training_row_has_zero_variance(spark):
    one = spark.createDataFrame([(1, 4.0, 5.0)], "id long, a double, b double")
    m = gaussian.fit_gaussian(one, FEATS).first()
    assert m["var_a"] == 0.0 and m["ignored_a"] and m["ignored_b"]


def test_no_training_rows_fails(spark):
    empty = spark.createDataFrame([], "id long, a double, b double")
    with pytest.raises(Exception):
        gaussian.fit_gaussian(empty, FEATS).collect()


def _model(spark, means, variances):
    row = {"n": 10, "k": len(means)}
    for f, m, v in zip(FEATS, means, variances):
        row.update({f"mean_{f}": float(m), f"var_{f}": float(v), f"keep_{f}": True})
    tol = 2.0**-52 * len(means) * max(variances)
    for f, v in zip(FEATS, variances):
        row[f"ignored_{f}"] = v <= tol
    return spark.createDataFrame([row])


def test_zero_variance_feature_is_ignored(spark):
    m = _model(spark, [3, 7], [2.5, 0.0])
    x = spark.createDataFrame([(1, 4.0, 99.0)], "id long, a double, b double")
    s = gaussian.score_log_density(x, m, FEATS).first()["score"]
    assert s == pytest.approx(-2.496022, abs=1e-6)


def test_swamped_variance_is_ignored(spark):
    m = _model(spark, [0, 0], [1e18, 100.0])
    x = spark.createDataFrame([(1, 0.0, 1000.0)], "id long, a double, b double")
    s = gaussian.score_log_density(x, m, FEATS).first()["score"]
    assert s == pytest.approx(-22.561143, abs=1e-6)


def test_full_covariance_density(spark):
    # Rows whose population covariance is [[2, 1], [1, 2]] and mean (0, 0).
    pts = [(1.0, 1.0), (-1.0, -1.0), (1.0, -1.0), (-1.0, 1.0)]
    base = [(x * math.sqrt(1.5) + y * math.sqrt(0.5), x * math.sqrt(1.5) - y * math.sqrt(0.5)) for x, y in pts]
    train = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(base)], "id long, a double, b double")
    x = spark.createDataFrame([(9, 1.0, 1.0)], "id long, a double, b double")
    d = gaussian.score_density_full_cov(x, train, FEATS).first()["density"]
    assert d == pytest.approx(0.065841, abs=1e-6)


def test_full_covariance_rank_deficient_is_null(spark):
    train = spark.createDataFrame([(i, float(i), 2.0 * i) for i in range(5)], "id long, a double, b double")
    d = gaussian.score_density_full_cov(train, train, FEATS).first()
    assert d["density"] is None and d["log_density"] is None


@pytest.fixture(scope="module")
def tie_rows(spark):
    scores = [-10.0, -8.0, -6.0, -4.0, -2.0, 0.0]
    labels = [1, 1, 0, 0, 0, 0]
    return spark.createDataFrame(list(zip(range(6), scores, labels)), "id long, score double, is_fraud int")


def test_f1_ties_go_to_largest_or_smallest(spark, tie_rows):
    curve = threshold.threshold_curve(tie_rows)
    rows = {r["i"]: r for r in curve.collect()}
    assert len(rows) == 1000
    assert rows[200]["f1"] == 1.0 and rows[399]["f1"] == 1.0 and rows[199]["f1"] < 1.0 and rows[400]["f1"] < 1.0
    assert rows[399]["epsilon"] == pytest.approx(-6.01)
    assert threshold.best_threshold(curve, tie="last").first()["best_i"] == 399
    assert threshold.best_threshold(curve, tie="first").first()["best_i"] == 200


def test_curve_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.normal(size=300), 2)
    labels = (rng.random(300) < 0.2).astype(int)
    df = spark.createDataFrame([(i, float(s), int(l)) for i, (s, l) in enumerate(zip(scores, labels))], "id long, score double, is_fraud int")
    curve = {r["i"]: r for r in threshold.threshold_curve(df).collect()}
    lo, hi = scores.min(), scores.max()
    step = (hi - lo) / 1000
    for i in range(1000):
        eps = lo + i * step
        tp = int(((scores <= eps) & (labels == 1)).sum())
        fp = int(((scores <= eps) & (labels == 0)).sum())
        assert (curve[i]["tp"], curve[i]["fp"]) == (tp, fp), i
        assert curve[i]["fn"] == int(labels.sum()) - tp


def test_no_frauds_picks_last_candidate_with_zero_f1(spark):
    df = spark.createDataFrame([(i, float(i), 0) for i in range(5)], "id long, score double, is_fraud int")
    best = threshold.best_threshold(threshold.threshold_curve(df)).first()
    assert best["f1"] == 0.0 and best["best_i"] == 999


def test_constant_scores_give_one_candidate(spark):
    df = spark.createDataFrame([(i, -3.0, i % 2) for i in range(4)], "id long, score double, is_fraud int")
    curve = threshold.threshold_curve(df).collect()
    assert len(curve) == 1 and curve[0]["epsilon"] == -3.0 and curve[0]["tp"] == 2


def test_score_equal_to_threshold_is_neither_found_nor_missed(spark, tie_rows):
    scored = tie_rows.withColumn("split", F.lit("cross"))
    best = spark.createDataFrame([(-8.0,)], "epsilon double")
    c = evaluate.detection_counts(scored, best, splits=["cross"]).first()
    assert (c["frauds"], c["found"], c["flagged"], c["missed"], c["frauds_at_threshold"]) == (2, 1, 1, 0, 1)
    flagged = evaluate.flag_anomalies(scored, best)
    out = {r["id"]: r["outcome"] for r in evaluate.classify_outcomes(flagged).collect()}
    assert out[1] == "missed" and out[0] == "found"


def test_split_sizes_truncate_the_share(spark):
    # 90 invented frauds: 70% of 90 is 62.99..., so cross takes 62 rows.
    rows = spark.createDataFrame([(i, 1) for i in range(90)], "txn_id long, is_fraud int")
    split = sampling.split_by_fraction(rows, train={1: 0.0}, cross={1: 0.7})
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"cross": 62, "test": 28}


def test_exact_split_equals_full_ranking_with_a_hot_class(spark):
    # A made-up table where one class holds most rows, ranked the naive way for comparison.
    rows = spark.createDataFrame([(i, 1 if i % 40 == 0 else 0) for i in range(3000)], "txn_id long, is_fraud int")
    got = sampling.split_by_fraction(rows.repartition(7), train={0: 0.6, 1: 0.1}, cross={0: 0.2, 1: 0.5})
    import hashlib

    exp = {}
    for cls in (0, 1):
        ids = [i for i in range(3000) if (1 if i % 40 == 0 else 0) == cls]
        ids.sort(key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
        p, q = (0.6, 0.2) if cls == 0 else (0.1, 0.5)
        a, b = math.floor(p * len(ids)), math.floor(q * len(ids))
        for r, i in enumerate(ids, start=1):
            exp[i] = "train" if r <= a else "cross" if r <= a + b else "test"
    assert {r["txn_id"]: r["split"] for r in got.collect()} == exp


def test_exact_sample_count_above_class_size_fails(spark):
    rows = spark.createDataFrame([(i, 0) for i in range(5)], "txn_id long, is_fraud int")
    with pytest.raises(Exception):
        sampling.stratified_sample_exact(rows, counts={0: 6, 1: 0}).collect()


def test_split_by_count_keeps_undrawn_frauds_in_train(spark):
    rows = spark.createDataFrame([(i, 1.0 if i < 10 else 0.0) for i in range(50)], "row_id long, is_fraud double")
    s = sampling.split_by_count(rows, cross={1: 3, 0: 10}, test={1: 2, 0: 10})
    counts = {(r["is_fraud"], r["split"]): r["count"] for r in s.groupBy("is_fraud", "split").count().collect()}
    assert counts == {(1.0, "cross"): 3, (1.0, "test"): 2, (1.0, "train"): 5, (0.0, "cross"): 10, (0.0, "test"): 10, (0.0, "train"): 20}
    with pytest.raises(Exception):
        sampling.split_by_count(rows, cross={1: 8, 0: 1}, test={1: 8, 0: 1}).collect()


def test_uncentred_pca(spark):
    df = spark.createDataFrame([(10.0, 1.0), (10.0, -1.0), (12.0, 3.0), (12.0, -3.0)], "a double, b double")
    vals, vecs = pca.principal_components(df, FEATS)
    assert vals == pytest.approx([122.0, 5.0])
    assert vecs[:, 0] == pytest.approx([1.0, 0.0])


def test_standardized_pca(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 3.0), (3, 3.0, 2.0)], "id long, a double, b double")
    z = pca.standardize(df, FEATS, keep=["id"])
    got = sorted((r["id"], r["a"], r["b"]) for r in z.collect())
    assert got == [(1, -1.0, -1.0), (2, 0.0, 1.0), (3, 1.0, 0.0)]
    vals, vecs = pca.principal_components(z, FEATS)
    assert vals == pytest.approx([1.0, 1.0 / 3.0])
    assert vecs[:, 0] == pytest.approx([0.707107, 0.707107], abs=1e-6)


def test_constant_column_standardizes_to_zero(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 2.0)], "id long, a double, b double")
    assert {r["a"] for r in pca.standardize(df, FEATS, keep=["id"]).collect()} == {0.0}


def test_bad_skip_lists_are_rejected():
    for bad in ([9], [2, 2], list(range(9))):
        with pytest.raises(ValueError):
            kept_positions(bad)
    assert kept_positions([1, 2, 3, 6, 7, 8]) == [0, 4, 5]


def test_run_request_checks(spark):
    rows = [
        (1, "ok", ["CASH_OUT"], [1, 2, 3, 6, 7, 8], 60, 0, 20, 70, 20, 30, 1, True, "SPARK", None),
        (2, "label index", ["CASH_OUT"], [1, 9], 60, 0, 20, 70, 20, 30, 1, True, "SPARK", 5),
        (3, "lower-case type", ["cash_out"], [1], 60, 0, 20, 70, 20, 30, 1, True, "SPARK", 5),
        (4, "shares", ["ALL"], [1], 60, 50, 20, 70, 20, 30, 1, True, "SPARK", 5),
        (5, "runs", ["ALL"], [1], 60, 0, 20, 70, 20, 30, 0, True, "SPARK", 5),
        (6, "backend", ["ALL"], [1], 60, 0, 20, 70, 20, 30, 1, True, "OTHER", 5),
        (7, "empty types", [], [1], 60, 0, 20, 70, 20, 30, 1, True, "SPARK", 5),
    ]
    from densitywatch.schemas import RUN_CONFIGS

    df = spark.createDataFrame(rows, RUN_CONFIGS)
    got = {r["config_id"]: (r["valid"], r["reason"], r["split_salt"]) for r in configs.validate_run_configs(df).collect()}
    assert got == {
        1: (True, None, 42),
        2: (False, "skip", 5),
        3: (False, "types", 5),
        4: (False, "shares", 5),
        5: (False, "runs", 5),
        6: (False, "backend", 5),
        7: (False, "types", 5),
    }
