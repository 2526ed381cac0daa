"""Feed parsing on invented lines, and restart safety of the merge, report and streaming sinks."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from densitywatch.operators import gaussian, threshold
from densitywatch.schemas import FEED_LINES, TRANSFERS
from densitywatch.sources.reports import write_partitioned

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
T0 = dt.datetime(2026, 3, 2, 4, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, FEED_LINES)


@pytest.fixture(scope="module")
def feed_lines(spark):
    # Invented delivery files, including dirty lines and a second delivery of file a.
    a = [
        HEADER,
        "1,PAYMENT,120.50,C101,900.00,779.50,M201,0.0,0.0,0,0",
        "4,transfer ,1024.00,C102,1024.00,0.0,C202,0.0,1024.00,1,1\r",
        "\ufeff" + HEADER.lower(),
        "",
        "9,CASH_OUT,1.0E3,C103,1024,0.0,C203,50.00,1074.00,1,0",
        "16,CASH_OUT,n/a,C104,500.00,460.00,C204,10.00,50.00,0,0",
        "25,DEBIT,15.25,C105,-100.00,84.75,C205,5.00,20.25,0,0",
        "36,CASH_IN,1000,X106,0.0,1000.00,C206,3000.00,2000.00,0,0",
        "36,REVERSAL,1000,C106,0.0,1000.00,C206,3000.00,2000.00,0,0",
        "5,PAYMENT,1.0",
        "7,PAYMENT,1.0,C1,1,1,M2,0,0,2,0",
        "3\r,PAYMENT,1.0,C1,1,1,M2,0,0,0,0",
        "3,PAYMENT,5.0\r,C1,1,1,M2,0,0,0,0",
        "3,PAYMENT,5.0,C1,1,1,M2,0,0,0,0\r\r",
    ]
    rows = [(100 + i, "a.csv", i + 1, T0, line) for i, line in enumerate(a)]
    rows += [(200 + i, "a.csv", i + 1, T0 + dt.timedelta(days=1), line) for i, line in enumerate(a)]
    rows += [(300, "b.csv", 1, T0, "3,CASH_OUT,5.0,C7,5.0,0.0,C8,0.0,5.0,0,0")]
    return _lines(spark, rows)


def _transfer_rows(spark, ids, day):
    rows = []
    for i in ids:
        ts = dt.datetime(2026, 3, day, 1, 0, 0)
        rows.append((i, 1, "CASH_OUT", 10.0, f"C{i}", 10.0, 0.0, "C9", 0.0, 10.0, 0, 0, ts, ts + dt.timedelta(hours=1)))
    return spark.createDataFrame(rows, TRANSFERS)


def test_report_partitions_are_replaced(spark, tmp_path):
    out = str(tmp_path / "reports")
    write_partitioned(spark.createDataFrame([(0, 1.0), (1, 2.0)], "run_id int, v double"), out, ["run_id"])
    write_partitioned(spark.createDataFrame([(1, 5.0)], "run_id int, v double"), out, ["run_id"])
    got = {r["run_id"]: r["v"] for r in spark.read.parquet(out).collect()}
    assert got == {0: 1.0, 1: 5.0}


def _land(df, landing, name, mtime):
    path = os.path.join(landing, name)
    df.coalesce(1).write.parquet(path + "_dir")
    part = [p for p in os.listdir(path + "_dir") if p.endswith(".parquet")][0]
    os.link(os.path.join(path + "_dir", part), path + ".parquet")
    os.utime(path + ".parquet", (mtime, mtime))


def test_full_covariance_density_does_not_depend_on_units(spark):
    values = np.random.default_rng(0).normal(size=(60, 3))
    train = spark.createDataFrame((values * [1e-3, 1.0, 1e9]).tolist(), ["a", "b", "c"])
    found = gaussian.score_density_full_cov(train, train, ["a", "b", "c"]).toPandas()
    off, cov = values - values.mean(0), np.cov(values.T, bias=True)
    right = -0.5 * (np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov), off) + np.linalg.slogdet(cov)[1] + 3 * np.log(2 * np.pi)) - 6 * np.log(10)
    np.testing.assert_allclose(np.sort(found.log_density), np.sort(right), rtol=1e-6)
    # A mean that is huge beside the spread costs no accuracy.
    far = spark.createDataFrame((values + 1e8).tolist(), ["a", "b", "c"])
    found = gaussian.score_density_full_cov(far, far, ["a", "b", "c"]).toPandas()
    np.testing.assert_allclose(np.sort(found.log_density), np.sort(right + 6 * np.log(10)), rtol=1e-6)
    dependent = train.withColumn("c", F.col("a") * 5)
    assert gaussian.score_density_full_cov(dependent, dependent, ["a", "b", "c"]).where("log_density is not null").isEmpty()


def test_quick_threshold_without_frauds(spark):
    rows = spark.createDataFrame([(0.5, 0), (1.5, 0)], "score double, is_fraud int")
    assert threshold.approx_best_threshold(rows).first().asDict() == {"epsilon": 0.5, "f1": 0.0}
