"""Physical plans: no Python evaluation, pruned scans, and no whole-class windows over rows."""

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from densitywatch.functions.hashing import draw_limit, hash_order, uniform_draw
from densitywatch.operators import gaussian
from densitywatch.plans import detection, runs, transactions
from densitywatch.session import checkpointed
from densitywatch.sources import transfers as tx
from densitywatch.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d():
    return tables_dir("sf0.001")


def test_scan_reads_only_needed_columns(spark, d):
    req = detection.RunRequest()
    clean = detection.clean_for_runs(read_table(spark, d, "transfers"), [req])
    text = plan_text(clean)
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    for unused in ("ts:", "loaded_at:", "is_flagged_fraud:"):
        assert unused not in schema


def test_dedup_of_encoded_rows_is_hash_aggregated(spark, d):
    req = detection.RunRequest()
    clean = detection.clean_for_runs(read_table(spark, d, "transfers"), [req])
    text = plan_text(clean)
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_split_labelling_has_no_window_over_rows(spark, d):
    det = transactions.default_detection(spark, d)
    assert "Window" not in plan_text(det.split_rows)


def test_validation_quarantine_is_hash_aggregated(spark, d):
    text = plan_text(tx.validate_transfers(read_table(spark, d, "transfers")))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_runs_stage_the_clean_rows_once(spark, d):
    staged = []
    clean = detection.clean_for_runs(read_table(spark, d, "transfers"), [detection.RunRequest()])

    def keep(rows):
        staged.append(checkpointed(rows))
        return staged[-1]

    det = detection.detect(clean, [({}, detection.RunRequest(runs=120))], keys=["run_id"], materialize=keep)
    assert [s.count() for s in staged] == [clean.count()]
    assert det.report().select("run_id").distinct().count() == 120


def test_clean_transfers_are_hash_aggregated(spark, d):
    text = plan_text(tx.clean_transfers(read_table(spark, d, "transfers")))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_code_for_batches_of_runs_is_small_enough_to_compile(spark, d):
    """The JVM leaves methods of more than 8,000 bytes uncompiled, which makes each row many times as slow."""
    det = runs.config_detection(spark, d)
    scores = det.scored.groupBy(*det.keys, "split").agg(F.min("score"), F.max("score"), F.count_if(F.col("is_fraud") == 1))
    fitted = gaussian.fit_gaussian(det.split_rows.where("split = 'train'"), det.features, det.keys)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (scores, fitted):
            parts = df.select("*")._jdf.queryExecution().debug().codegenToSeq()
            sizes = [parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_sampled_splits_follow_the_draws(spark):
    """Comparing hashes with a limit as text gives the split that the draws give, also for shares of 0 and 1."""
    rows = spark.range(3000).crossJoin(spark.createDataFrame([(s,) for s in (0.0, 0.1, 0.6, 0.6 + 0.2, 1.0, 1.2)], "share double"))
    wrong = rows.where((uniform_draw("id", 7) < F.col("share")) != (hash_order("id", 7) < draw_limit(F.col("share"))))
    assert wrong.count() == 0


def test_sampled_runs_read_draws_made_once_for_each_seed(spark):
    """Rows are hashed when they are staged; later steps neither hash them again nor evaluate lambdas for each run."""
    requests = [
        ({"config_id": 1}, detection.RunRequest(exact=False, runs=3, seed=5)),
        ({"config_id": 2}, detection.RunRequest(exact=False, types=("ALL",), seed=6)),
        ({"config_id": 3}, detection.RunRequest(exact=False, types=("CASH_OUT", "TRANSFER"), seed=2, cross_normal=0.4)),
    ]
    clean = spark.range(3000).selectExpr(
        "id AS txn_id",
        "CAST(1 + id % 5 AS INT) AS type_code",
        "CAST(id % 7 = 0 AS INT) AS is_fraud",
        "CAST(id % 700 AS DOUBLE) AS step",
        "CAST(id * 3 % 1000 AS DOUBLE) AS old_balance_orig",
        "CAST(id * 7 % 900 AS DOUBLE) AS new_balance_orig",
    )
    det = detection.detect(clean, requests, keys=["config_id", "run_id"])
    text = plan_text(det.scored)
    assert "md5(" not in text and "lambda" not in text

    seeds = {(1, 0): 5, (1, 1): 6, (1, 2): 7, (2, 0): 6, (3, 0): 2}
    for (config, run), seed in seeds.items():
        fraud, u = F.col("is_fraud") == 1, uniform_draw("txn_id", seed)
        train = F.when(fraud, 0.0).otherwise(0.6)
        cross = F.when(fraud, 0.7).otherwise(0.6 + (0.4 if config == 3 else 0.2))
        expected = F.when(u < train, "train").when(u < cross, "cross").otherwise("test")
        rows = det.split_rows.where((F.col("config_id") == config) & (F.col("run_id") == run))
        types = {1: [3], 2: [1, 2, 3, 4, 5], 3: [2, 3]}[config]
        assert rows.count() == clean.where(F.col("type_code").isin(types)).count()
        assert rows.where(F.col("split") != expected).count() == 0
