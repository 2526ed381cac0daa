"""Detection, projections and exponents on invented CSV lines and rows, against NumPy and against each other."""

import numpy as np
import pytest

from densitywatch.plans import scoring, trials
from densitywatch.plans.detection import RunRequest


def transaction_lines(n=240):
    """Made-up transaction lines; one in eight cash-outs is a fraud that empties the account."""
    rng = np.random.default_rng(3)
    lines = []
    for i in range(n):
        kind = ["CASH_OUT", "TRANSFER", "PAYMENT"][int(rng.integers(3))]
        fraud = int(kind != "PAYMENT" and rng.random() < 0.13)
        old = int(rng.integers(100, 90000))
        new = 0 if fraud else int(old * rng.random())
        lines.append(f"{int(rng.integers(1, 700))},{kind},{old - new},C{i},{old},{new},{'CM'[i % 2]}{i % 9},{int(rng.integers(9000))},{i}.5,{fraud},0")
    return lines


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("delivered")
    lines = transaction_lines()
    lines += lines[:40]  # equal records count one by one
    (root / "a.csv").write_text("step,type,...\n" + "\n".join(lines[:100]) + "\nbroken line\n")
    (root / "b.csv").write_text("\r\n".join(lines[100:]) + "\r\n")
    return str(root)


@pytest.fixture(scope="module")
def numeric_file(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("numeric")
    rows = [line.replace("C", "1").replace("M", "2").split(",") for line in transaction_lines()]
    lines = [",".join(r[:1] + r[2:]) for r in rows]
    bad = ["1,2,3", lines[0] + ",0", "-" + lines[1], lines[2].replace(",", ",x", 1), ",".join(lines[3].split(",")[:8] + ["2", "0"])]
    (root / "rows.csv").write_text("Step,amount,...\n" + "\n".join(lines + lines[:3] + bad) + "\n\n")
    return str(root / "rows.csv"), np.array([[float(v) for v in line.split(",")] for line in lines + lines[:3]])


def test_best_exponents_equal_those_found_value_by_value(spark, tmp_path):
    rng = np.random.default_rng(1)
    n = 3000
    columns = {
        "step": rng.integers(1, 745, n).astype(float),
        "amount": rng.lognormal(9, 2, n),
        "old_balance_orig": np.where(rng.random(n) < 0.3, 0, rng.gamma(2, 5e4, n)),
        "new_balance_orig": 1e6 + rng.random(n),  # close together, far from zero
        "old_balance_dest": np.full(n, 7.0),
        "new_balance_dest": rng.normal(50, 5, n) ** 4 / 1e3,
    }
    df = spark.createDataFrame(np.column_stack(list(columns.values())).tolist(), list(columns))
    got = {r.feature: r for r in trials.best_exponents(df, trials.TUNED).collect()}

    def distance(v, p):
        v = (v / v.max()) ** p
        d = v - v.mean()
        return (d**3).mean() ** 2 / (d**2).mean() ** 3 + ((d**4).mean() / (d**2).mean() ** 2 - 3) ** 2 / 4

    for f, v in columns.items():
        r = got[f]
        if f == "old_balance_dest":
            assert (r.n, r.exponent, r.distance, r.fixed_exponent, r.fixed_distance) == (n, None, None, 0.1, None)
            continue
        found = np.array([distance(v, k / 100) for k in range(1, 101)])
        assert r.n == n and (f == "new_balance_orig" or r.exponent == (found.argmin() + 1) / 100)
        np.testing.assert_allclose([r.distance, r.fixed_distance], [found.min(), distance(v, r.fixed_exponent)], rtol=1e-5)
    trials.write_table(trials.best_exponents(df, trials.TUNED), str(tmp_path / "exponents"))
    saved = trials.saved_exponents(spark, str(tmp_path / "exponents"))
    assert saved == {f: got[f].exponent for f in columns if f != "old_balance_dest"}


def test_review_curve_counts_in_review_order(spark):
    rng = np.random.default_rng(2)
    for n in (0, 3, 250):
        rows = [(i, float(rng.integers(0, 40)), int(rng.random() < 0.2), float(rng.integers(1, 999))) for i in range(n)]
        df = spark.createDataFrame(rows, "txn_id long, score double, is_fraud int, amount double")
        got = scoring.caught_by_review(df.repartition(5)).orderBy("percent").collect()
        order = sorted(rows, key=lambda r: (r[1], r[0]))
        total = [sum(r[2] for r in rows), sum(r[2] * r[3] for r in rows)]
        assert [r.percent for r in got] == (list(range(1, 101)) if n else [])
        for r in got:
            seen = order[: -(-r.percent * n // 100)]
            caught = [sum(x[2] for x in seen), sum(x[2] * x[3] for x in seen)]
            assert (r.reviewed, r.score_limit, r.frauds, r.fraud_amount) == (len(seen), seen[-1][1], *caught)
            assert (r.recall, r.amount_recall) == tuple(c / t if t else None for c, t in zip(caught, total))
