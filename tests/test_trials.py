"""Feature sets and weekly backtests, compared with single runs and with plain Python."""

import statistics

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from densitywatch.plans import transactions, trials
from densitywatch.plans.detection import RunRequest


@pytest.fixture(scope="module")
def d():
    return tables_dir("sf0.001")


def test_each_feature_set_gives_the_figures_of_its_own_run(spark, d):
    got = {r.skip_features: r for r in trials.compare_feature_sets(spark, d).collect()}
    assert len(got) == 255 and sorted(r["rank"] for r in got.values()) == list(range(1, 256))
    ranked = sorted(got.values(), key=lambda r: (-r.cross_f1, -len(r.skip_features), r.skip_features))
    assert [r["rank"] for r in ranked] == list(range(1, 256))
    for skip in ((1, 2, 3, 6, 7, 8), (0, 1, 3, 5, 6, 7)):
        report = transactions.default_detection(spark, d, RunRequest(skip=skip)).report().where("split = 'test'").first()
        row = got[",".join(map(str, skip))]
        assert (row.test_frauds, row.test_found, row.test_flagged) == (report.frauds, report.found, report.flagged)
        assert (row.cross_f1, row.epsilon) == pytest.approx((report.cross_f1, report.epsilon))


def test_backtest_uses_only_earlier_weeks(spark):
    # Made-up rows: week 3 is missing, so weeks 3 to 4 cannot be tested, and week 6 can.
    rows = [(w, int(i % 10 == 0), 100.0 if i % 10 == 0 else float((7 * i + w) % 13)) for w in (0, 1, 2, 4, 5, 6) for i in range(60)]
    table = spark.createDataFrame(rows, "week int, is_fraud int, x double")
    got = {r.week: r for r in trials.backtest(table, ["x"]).collect()}
    assert sorted(got) == [2, 5, 6]
    for week, r in got.items():
        assert r.train_rows == sum(w < week - 1 and not fraud for w, fraud, _ in rows)
        assert (r.cross_rows, r.cross_frauds, r.rows, r.frauds, r.cross_f1) == (60, 6, 60, 6, 1.0)
        assert r.found + r.frauds_at_threshold == 6 and r.flagged == r.found
    cut = {r.week: r for r in trials.backtest(table.where("week < 6"), ["x"]).collect()}
    assert cut == {w: r for w, r in got.items() if w < 6}
    assert trials.backtest(table.where("week = 0"), ["x"]).count() == 0


def test_merged_moments_equal_those_of_all_rows():
    groups = [[1.0, 2.0, 4.5], [1e3], [3.0, 3.0]]
    parts = [{"n": len(g), "mean_x": statistics.mean(g), "var_x": statistics.pvariance(g)} for g in groups]
    whole = [x for g in groups for x in g]
    assert trials.merged_moments(parts, "x") == pytest.approx((statistics.mean(whole), statistics.variance(whole)))
    assert trials.merged_moments(parts[1:2], "x") == (1e3, None)


def test_model_of_given_tables_equals_the_default_one(spark, d, tmp_path):
    clean = transactions.clean_transfers(spark, d).join(transactions.split_by_fraction(spark, d).select("txn_id", "split"), "txn_id")
    got = transactions.train_on(clean.where(F.col("split") == "train"), clean.where(F.col("split") == "cross"), str(tmp_path / "model"))
    want = transactions.train_and_tune(spark, d)
    assert got.columns == want.columns
    for a, b in zip(got.orderBy("position").collect(), want.orderBy("position").collect()):
        assert (a.feature, a.position, a.ignored, a.k) == (b.feature, b.position, b.ignored, b.k)
        assert (a["mean"], a.variance, a.epsilon, a.f1) == pytest.approx((b["mean"], b.variance, b.epsilon, b.f1))
