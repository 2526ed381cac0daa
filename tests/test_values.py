"""Job results on small invented tables, against plain NumPy versions of the same rules."""

import datetime as dt
import hashlib

import numpy as np
import pytest

from densitywatch.plans import prototype, runs, scoring, transactions
from densitywatch.schemas import PROTO_ROWS, RUN_CONFIGS, TRANSFERS

FIELDS = ["step", "type_code", "amount", "name_orig", "old_balance_orig", "new_balance_orig", "name_dest", "old_balance_dest", "new_balance_dest"]
EXPONENTS = np.array([0.5, 1, 0.1, 0.3, 0.1, 0.08, 0.3, 0.1, 0.1])
CODES = {"PAYMENT": 1, "TRANSFER": 2, "CASH_OUT": 3, "DEBIT": 4, "CASH_IN": 5}
KEPT = [0, 4, 5]


def invented_transfers(n=400):
    """Made-up records: (id, type, fraud, nine raw values, source flag, receiver)."""
    rng = np.random.default_rng(5)
    out = []
    for i in range(n):
        kind = list(CODES)[int(rng.choice(5, p=[0.1, 0.2, 0.5, 0.1, 0.1]))]
        fraud = int(kind in ("TRANSFER", "CASH_OUT") and rng.random() < 0.15)
        old = round(float(rng.lognormal(8, 1)), 2)
        new = 0.0 if fraud else round(old * float(rng.random()), 2)
        values = [int(rng.integers(1, 700)), CODES[kind], round(old - new, 2), int(f"1{i}"), old, new, int(f"2{i % 7}"), round(float(rng.lognormal(7, 1)), 2), round(float(rng.lognormal(7, 1)), 2)]
        out.append((i, kind, fraud, np.array(values, float), int(fraud and rng.random() < 0.3), f"M{i % 7}"))
    return out


ROWS = invented_transfers()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    t = dt.datetime(2026, 3, 2)
    records = [
        (i, int(v[0]), kind, v[2], f"C{i}", v[4], v[5], dest, v[7], v[8], fraud, flag, t, t) for i, kind, fraud, v, flag, dest in ROWS
    ]
    records = [tuple(float(x) if isinstance(x, np.floating) else x for x in r) for r in records]
    records += records[:20]  # delivered twice
    records += [(9000, 1, "CASH_OUT", None, "C1", 1.0, 1.0, "M1", 1.0, 1.0, 0, 0, t, t), (9001, 1, "REVERSAL", 1.0, "C1", 1.0, 1.0, "M1", 1.0, 1.0, 1, 0, t, t)]
    spark.createDataFrame(records, TRANSFERS).write.parquet(str(root / "transfers.parquet"))
    proto = [(i, *[float(x) for x in v[[0, 2, 3, 4, 5, 6, 7, 8]]], float(fraud), 0.0) for i, _, fraud, v, _, _ in ROWS]
    spark.createDataFrame(proto + [(9000, 1.0, None, *[1.0] * 6, 0.0, 0.0)], PROTO_ROWS).write.parquet(str(root / "proto_rows.parquet"))
    config = (3, "both", ["TRANSFER", "CASH_OUT"], [1, 2, 3, 6, 7, 8], 60, 0, 20, 70, 20, 30, 1, True, "JAVA_STREAM", 7)
    spark.createDataFrame([config], RUN_CONFIGS).write.parquet(str(root / "run_configs.parquet"))
    return str(root)


def in_hash_order(ids, seed):
    return sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))


def log_density(x, mean, var):
    return -0.5 * (x.shape[1] * np.log(2 * np.pi) + (np.log(var) + (x - mean) ** 2 / var).sum(axis=1))


def best_candidate(score, fraud, grid, last):
    found = []
    for eps in grid:
        tp = int(((score <= eps) & fraud).sum())
        found.append(2 * tp / (2 * tp + int(((score <= eps) & ~fraud).sum()) + int((fraud & (score > eps)).sum())) if tp else 0.0)
    best = np.flatnonzero(np.array(found) == max(found))
    return int(best[-1] if last else best[0]), max(found)


class Run:
    """The default detection over the invented records of some types."""

    def __init__(self, seed=42, kinds=("CASH_OUT",)):
        rows = [r for r in ROWS if r[1] in kinds]
        self.ids = np.array([r[0] for r in rows])
        self.fraud = np.array([r[2] == 1 for r in rows])
        self.rule = np.array([r[4] == 1 for r in rows])
        self.x = np.array([(r[3] ** EXPONENTS)[KEPT] for r in rows])
        split = {}
        for label, train, cross in ((0, 0.6, 0.2), (1, 0.0, 0.7)):
            order = in_hash_order([r[0] for r in rows if r[2] == label], seed)
            a, b = int(train * len(order)), int(cross * len(order))
            split |= {i: "train" if k < a else "cross" if k < a + b else "test" for k, i in enumerate(order)}
        self.split = np.array([split[i] for i in self.ids])
        self.train, self.cross, self.test = (self.split == s for s in ("train", "cross", "test"))
        self.mean, self.var = self.x[self.train].mean(0), self.x[self.train].var(0, ddof=1)
        self.score = log_density(self.x, self.mean, self.var)
        cv = self.score[self.cross]
        self.grid = cv.min() + np.arange(1000) * ((cv.max() - cv.min()) / 1000)
        self.best, self.f1 = best_candidate(cv, self.fraud[self.cross], self.grid, last=True)
        self.eps = self.grid[self.best]
        self.flagged = self.score < self.eps

    def found(self, rows):
        return int((rows & self.fraud & self.flagged).sum())


DEFAULT = Run()


def test_summary_of_the_default_run(spark, tables):
    got, run = transactions.run_summary(spark, tables).first(), DEFAULT
    held = run.cross | run.test
    assert (got.types, got.total_normal, got.total_fraud) == (["CASH_OUT"], int((~run.fraud).sum()), int(run.fraud.sum()))
    for name in ("train", "cross", "test"):
        rows = getattr(run, name)
        assert [got[f"{name}_{c}"] for c in ("rows", "normal", "fraud")] == [int(rows.sum()), int((rows & ~run.fraud).sum()), int((rows & run.fraud).sum())]
    assert (got.found, got.flagged, got.missed) == (run.found(held), int((held & run.flagged).sum()), int((held & run.fraud & (run.score > run.eps)).sum()))
    assert got.success_ratio == got.found / got.total_fraud and got.fail_ratio == got.missed / got.total_fraud
    assert got.test_recall == run.found(run.test) / (run.test & run.fraud).sum()
    np.testing.assert_allclose([got.epsilon, *got.mu, *got.sigma], [run.eps, *run.mean, *run.var], rtol=1e-9)


def test_range_grid_and_lowest_scores(spark, tables):
    run, cv = DEFAULT, DEFAULT.score[DEFAULT.cross]
    got = transactions.score_range(spark, tables).first()
    np.testing.assert_allclose([got.lo, got.hi, got.rows], [cv.min(), cv.max(), len(cv)])
    grid = transactions.threshold_grid(spark, tables).orderBy("i").collect()
    assert [r.i for r in grid] == list(range(1000))
    np.testing.assert_allclose([r.epsilon for r in grid], run.grid)
    order = np.lexsort((run.ids, run.score))[:100]
    top = scoring.top_anomalies(spark, tables).orderBy("rank").collect()
    assert [(r["rank"], r.txn_id, r.is_fraud, r.name_dest) for r in top] == [(k + 1, run.ids[i], int(run.fraud[i]), ROWS[run.ids[i]][5]) for k, i in enumerate(order)]


def test_presets_and_source_flags_are_compared_on_held_out_rows(spark, tables):
    run = DEFAULT
    density = np.exp(log_density(run.x, run.mean, run.x[run.train].var(0)))
    cv = density[run.cross]
    grid = cv.min() + np.arange(1001) * ((cv.max() - cv.min()) / 1000)
    b = density < grid[best_candidate(cv, run.fraud[run.cross], grid, last=False)[0]]
    a = run.flagged
    expected = {}
    for name in ("cross", "test"):
        rows = getattr(run, name)
        expected[name] = [int((rows & x).sum()) for x in (a & b, a & ~b, ~a & b, ~a & ~b, a & b & run.fraud)]
    got = runs.preset_agreement(spark, tables).collect()
    assert {r.split: [r.both, r.only_a, r.only_b, r.neither, r.frauds_both] for r in got} == expected

    run = Run(7, ("TRANSFER", "CASH_OUT"))
    held, expected = run.cross | run.test, {}
    for rule in (False, True):
        for flag in (False, True):
            rows = held & (run.rule == rule) & (run.flagged == flag)
            if rows.any():
                expected[rule, flag] = (int(rows.sum()), int((rows & run.fraud).sum()))
    assert {(r.rule_flag, r.detector_flag): (r.rows, r.frauds) for r in runs.flag_rule_comparison(spark, tables).collect()} == expected


def test_repeated_runs_are_summed_up_and_reported_once(spark, tables, tmp_path):
    repeated = [Run(42 + k) for k in range(5)]
    for r in runs.repeated_run_stats(spark, tables).collect():
        recall = [run.found(run.split == r.split) / (run.fraud & (run.split == r.split)).sum() for run in repeated]
        flagged = [(run.flagged & (run.split == r.split)).sum() for run in repeated]
        expected = [f(v) for v in (recall, flagged, [run.eps for run in repeated]) for f in (np.mean, lambda v: np.std(v, ddof=1))]
        np.testing.assert_allclose([r.recall_mean, r.recall_sd, r.flagged_mean, r.flagged_sd, r.epsilon_mean, r.epsilon_sd], expected, rtol=1e-9)
    for _ in range(2):  # the second run replaces the reports of the first
        got = runs.write_run_reports(spark, tables, str(tmp_path / "reports")).orderBy("run_id").collect()
        assert [r.run_id for r in got] == [0, 1, 2, 3, 4]
    for r, run in zip(got, repeated):
        found = run.found(run.cross | run.test)
        assert (r.types, r.total_fraud, r.found, r.success_ratio) == (["CASH_OUT"], run.fraud.sum(), found, found / run.fraud.sum())
        np.testing.assert_allclose([r.epsilon, *r.mu, *r.sigma], [run.eps, *run.mean, *run.var], rtol=1e-9)


def test_feature_tables(spark, tables):
    powers = {r[0]: r[3] ** EXPONENTS for r in ROWS}
    got = {r.txn_id: r for r in transactions.power_transform(spark, tables).collect()}
    assert set(got) == set(powers)
    for i, values in powers.items():
        np.testing.assert_allclose([got[i][f] for f in FIELDS], values)
    for r in transactions.assemble_labeled_features(spark, tables).collect():
        assert r.label == ROWS[r.txn_id][2]
        np.testing.assert_allclose(r.features, powers[r.txn_id])
    for r in transactions.select_features(spark, tables, [0, 1, 2, 8]).collect():
        np.testing.assert_allclose(r.features, powers[r.txn_id][3:8])
    numeric = transactions.numeric_layout(spark, tables).collect()
    np.testing.assert_allclose([r.name_dest for r in numeric], [ROWS[r.txn_id][3][6] for r in numeric])
    assert {r.txn_id for r in numeric} == set(powers)


def test_filters(spark, tables):
    def ids(df):
        return sorted(r.txn_id for r in df.collect())

    assert ids(transactions.filter_transaction_types(spark, tables, ["DEBIT", "CASH_IN"])) == [r[0] for r in ROWS if r[1] in ("DEBIT", "CASH_IN")]
    assert ids(transactions.filter_transaction_types(spark, tables, ["ALL"])) == [r[0] for r in ROWS]
    for label in (0, 1):
        assert ids(transactions.filter_by_label(spark, tables, label)) == [r[0] for r in ROWS if r[1] == "CASH_OUT" and r[2] == label]
    assert ids(transactions.filter_by_label(spark, tables, 2)) == []


def test_feature_profile(spark, tables):
    got = {(r.feature, r.is_fraud, r.powered): r for r in scoring.feature_profile(spark, tables).collect()}
    assert len(got) == 36
    for (feature, label, powered), r in got.items():
        k = FIELDS.index(feature)
        v = np.array([row[3][k] for row in ROWS if row[2] == label]) ** (EXPONENTS[k] if powered else 1)
        d = v - v.mean()
        np.testing.assert_allclose([r.n, r.mean, r.variance, r.min, r.max], [len(v), v.mean(), v.var(ddof=1), v.min(), v.max()], rtol=1e-9)
        if d.any():
            np.testing.assert_allclose(r.skewness, (d**3).mean() / (d**2).mean() ** 1.5, rtol=1e-6, atol=1e-9)
        else:
            assert r.skewness is None


class DensityRun:
    """The density detection over the invented numeric rows; ``held`` has the cross and test counts by label."""

    def __init__(self, powered, held=None):
        self.fraud = np.array([r[2] == 1 for r in ROWS])
        columns = [0, 2, 3, 4, 5, 6, 7, 8]
        self.raw = np.array([r[3][columns] for r in ROWS])
        x = self.raw ** EXPONENTS[columns] if powered else self.raw
        self.split = np.full(len(ROWS), "train", dtype=object)
        for label in (0, 1):
            order = in_hash_order([r[0] for r in ROWS if r[2] == label], 42)
            fifth = int(0.2 * len(order))
            cross, test = (held or {}).get(label, (None, None))
            cross, test = fifth if cross is None else cross, fifth if test is None else test
            self.split[order[:cross]], self.split[order[cross : cross + test]] = "cross", "test"
        train, cv = self.split == "train", self.split == "cross"
        self.mean, self.var = x[train].mean(0), x[train].var(0)
        used = self.var > 2.0**-52 * 8 * self.var.max()
        terms = np.where(used, np.log(self.var) + (x - self.mean) ** 2 / self.var, 0).sum(1)
        self.density = np.exp(-0.5 * (8 * np.log(2 * np.pi) + terms))
        lo, hi = self.density[cv].min(), self.density[cv].max()
        grid = lo + np.arange(1001) * ((hi - lo) / 1000)
        self.best, self.f1 = best_candidate(self.density[cv], self.fraud[cv], grid, last=False)
        self.eps = grid[self.best]
        flagged = self.density < self.eps
        self.outcome = np.where(flagged, np.where(self.fraud, "found", "false_alarm"), np.where(self.fraud, "missed", "regular")).astype(object)
        self.outcome[train] = np.where(self.fraud[train], "train_fraud", "regular")
        self.below = int((flagged & train).sum())


@pytest.mark.parametrize("held", [{}, {1: (9, None)}, {0: (None, 30), 1: (5, 12)}])
def test_density_detection_with_any_of_the_four_counts(spark, tables, held):
    cross, test = ({label: counts[k] for label, counts in held.items() if counts[k] is not None} for k in (0, 1))
    for powered in (False, True):
        run = DensityRun(powered, held)
        got = prototype.detect_density(spark, tables, powered, cross=cross or None, test=test).first()
        assert got.best_i == run.best and got.train_below == run.below
        assert [got[c] for c in ("false_alarms", "missed", "regular", "found")] == [int((run.outcome == o).sum()) for o in ("false_alarm", "missed", "regular", "found")]
        np.testing.assert_allclose([got.epsilon, got.cross_f1], [run.eps, run.f1], rtol=1e-9)
    split = {r.row_id: r.split for r in prototype.split_by_count(spark, tables, cross, test).collect()}
    assert [split[i] for i in range(len(ROWS))] == list(run.split)


def test_population_fit(spark, tables):
    run = DensityRun(False)
    got = prototype.fit_gaussian_population(spark, tables).collect()
    np.testing.assert_allclose([[r.n, r["mean"], r.variance] for r in got], [[(run.split == "train").sum(), m, v] for m, v in zip(run.mean, run.var)], rtol=1e-9)


def first_components(x, n=2):
    vectors = np.linalg.eigh(x.T @ x / len(x))[1][:, ::-1][:, :n]
    return x @ (vectors * np.sign(vectors[np.abs(vectors).argmax(0), range(n)]))


def test_projections(spark, tables):
    run = DensityRun(False)
    scaled = lambda x: (x - x.mean(0)) / x.std(0, ddof=1)
    kept = run.outcome != "train_fraud"
    views = [
        (prototype.pca_view_raw, run.raw, np.arange(len(ROWS)), "is_fraud", run.fraud),
        (prototype.pca_view_standardized, scaled(run.raw), np.arange(len(ROWS)), "is_fraud", run.fraud),
        (prototype.pca_view_outcomes, scaled(run.raw[kept]), np.flatnonzero(kept), "outcome", run.outcome[kept]),
    ]
    for view, x, ids, column, marks in views:
        got = {r.row_id: r for r in view(spark, tables).collect()}
        assert set(got) == set(ids) and [got[i][column] for i in ids] == list(marks)
        expected = first_components(x)
        np.testing.assert_allclose([[got[i].pc1, got[i].pc2] for i in ids], expected, rtol=1e-6, atol=1e-7 * np.abs(expected).max())


def test_rejected_numeric_rows(spark, tables):
    assert [(r.row_id, r.reason) for r in prototype.numeric_rejects(spark, tables).collect()] == [(9000, "amount")]


def test_detection_with_other_exponents(spark, tables, tmp_path):
    exponents = {"step": 1.0, "old_balance_orig": 0.5}
    transactions.detect_log_density(spark, tables, str(tmp_path), exponents)
    model = spark.read.parquet(str(tmp_path / "model"))
    raw = {r[0]: r[3][KEPT] for r in ROWS if r[1] == "CASH_OUT"}
    x = np.array([raw[i] ** [1.0, 0.5, 0.08] for i in DEFAULT.ids])
    mean, var = x[DEFAULT.train].mean(0), x[DEFAULT.train].var(0, ddof=1)
    saved = sorted(model.collect(), key=lambda r: r.position)
    np.testing.assert_allclose([[r["mean"], r.variance, r.exponent] for r in saved], np.stack([mean, var, [1.0, 0.5, 0.08]], axis=1), rtol=1e-9)
    # The saved model scores new rows with the exponents it was fitted with.
    clean = transactions.tx.clean_transfers(transactions.load_transfers(spark, tables)).filter("txn_type = 'CASH_OUT'")
    got = {r.txn_id: r.score for r in scoring.score_with_model(clean, model).collect()}
    np.testing.assert_allclose([got[i] for i in DEFAULT.ids], log_density(x, mean, var), rtol=1e-9)
