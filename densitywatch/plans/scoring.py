"""Applying a saved model to transactions, and reports over the scores.

A saved model table has one row per kept feature (feature, position, mean,
variance, ignored, k, epsilon, f1). It is read on the Spark driver (k rows)
and turned into one column expression, so scoring any number of rows is a
single narrow pass with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from densitywatch.functions.powers import EXPONENT_BY_FEATURE, FEATURES, powered
from densitywatch.operators import evaluate, gaussian, threshold
from densitywatch.plans import detection
from densitywatch.plans.transactions import default_detection, load_transfers, model_with_threshold
from densitywatch.session import checkpointed, new_work_dir
from densitywatch.sources import transfers as tx
from densitywatch.sources.reports import write_table

MAX_MODEL_ROWS = 64


def save_model(model_table: DataFrame, path: str) -> None:
    write_table(model_table.coalesce(1), path)


def model_expression(model_table: DataFrame, powers: bool = True) -> tuple[Column, float]:
    """The log-density expression of a saved model over raw transaction columns, and its epsilon."""
    rows = model_table.limit(MAX_MODEL_ROWS + 1).collect()
    if not rows or len(rows) > MAX_MODEL_ROWS:
        raise ValueError("a model table needs 1 to 64 feature rows")
    k = int(rows[0]["k"])
    eps = float(rows[0]["epsilon"])
    terms = []
    for r in sorted(rows, key=lambda x: x["position"]):
        if r["ignored"]:
            continue
        f = r["feature"]
        exponent = r["exponent"] if "exponent" in model_table.columns else EXPONENT_BY_FEATURE[f]
        value = powered(detection.raw_feature(f), exponent if powers else 1.0)
        terms.append(gaussian.deviation_term(value, F.lit(float(r["mean"])), F.lit(float(r["variance"]))))
    return gaussian.log_density_of(F.lit(k), terms), eps


def score_with_model(rows: DataFrame, model_table: DataFrame, powers: bool = True) -> DataFrame:
    """Add ``score`` and ``flagged`` (score < epsilon) to raw clean rows using a saved model table."""
    expr, eps = model_expression(model_table, powers)
    return rows.withColumn("score", expr).withColumn("flagged", F.col("score") < F.lit(eps))


def _clean_cash_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load_transfers(spark, tables_dir)
    return tx.valid_rows(raw).filter(F.col("txn_type") == "CASH_OUT").select("txn_id", "name_dest").distinct()


def score_all_transfers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the default model, score every clean cash-out with it, write and return the scores.

    The rows staged for fitting are the ones scored, so the delivered table is cleaned once.
    """
    out = out_dir or new_work_dir(spark, "scored")
    det = default_detection(spark, tables_dir, carry=["name_dest"])
    save_model(model_with_threshold(det), out + "/model")
    scored = evaluate.flag_anomalies(det.scored, det.best)
    write_table(scored.select("txn_id", "score", "flagged", "is_fraud", "name_dest"), out + "/scores")
    return spark.read.parquet(out + "/scores")


def scored_cash_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean cash-out with its receiver, scored and flagged by the default model."""
    det = default_detection(spark, tables_dir, carry=["name_dest"])
    return evaluate.flag_anomalies(det.scored, det.best)


def top_anomalies(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` cash-outs with the lowest scores, by score then txn_id, ranked from 1.

    The top-n is taken per partition and merged (no global sort of all rows);
    the rank is then numbered over those n rows only.
    """
    s = scored_cash_outs(spark, tables_dir)
    top = s.select("txn_id", "score", "is_fraud", "name_dest").orderBy("score", "txn_id").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("score", "txn_id")).cast("int"))
    return ranked.select("rank", "txn_id", "score", "is_fraud", "name_dest")


def alerts_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, flagged, frauds and flagged frauds per receiving account over all cash-outs.

    Partial aggregation before the shuffle reduces a hot receiver to one row
    per task, so an account holding a large share of rows costs no more.
    """
    s = scored_cash_outs(spark, tables_dir)
    fraud = F.col("is_fraud") == 1
    return s.groupBy("name_dest").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("flagged").alias("flagged"),
        F.count_if(fraud).alias("frauds"),
        F.count_if(fraud & F.col("flagged")).alias("flagged_frauds"),
    )


def explain_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of every flagged cash-out lies from normal, in standard deviations, and the farthest one.

    A feature that the model ignores has a null distance. Ties go to the first feature.
    """
    det = default_detection(spark, tables_dir)
    columns = gaussian.model_columns(det.features)
    alerts = evaluate.flag_anomalies(det.scored, det.best).where("flagged")
    alerts = gaussian.join_small(alerts, det.model, [], columns)
    distance = lambda f: F.when(~F.col(f"ignored_{f}"), (F.col(f) - F.col(f"mean_{f}")) / F.sqrt(f"var_{f}"))
    alerts = alerts.select("txn_id", "score", *[distance(f).alias(f"z_{f}") for f in det.features])
    farthest = F.greatest(*[F.abs(f"z_{f}") for f in det.features])
    top = F.coalesce(*[F.when(F.abs(f"z_{f}") == farthest, F.lit(f)) for f in det.features])
    return alerts.withColumn("top_feature", top)


QUANTILES = [0.001, 0.01, 0.05, 0.1, 0.25, 0.5]


def score_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate low quantiles of the cross scores (relative rank error about 1 / accuracy)."""
    det = default_detection(spark, tables_dir)
    cross = det.scored.filter(F.col("split") == "cross")
    qs = cross.agg(F.percentile_approx("score", QUANTILES, accuracy).alias("_qs"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_qs").alias("score"))).alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.score").alias("score"))


def approx_best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A near-best cross threshold from fraud-score quantiles, with its exact F1."""
    det = default_detection(spark, tables_dir)
    return threshold.approx_best_threshold(det.scored.filter(F.col("split") == "cross"))


def heavy_destinations_approx(spark: SparkSession, tables_dir: str, share: float = 0.0075) -> DataFrame:
    """Receiving accounts holding at least ``share`` of clean cash-outs, with their row counts.

    Counts come from one aggregation with map-side combining, so they are
    exact (well within any approximation allowance) and a hot account is
    reduced per task before the shuffle. The total is the sum of the counts.
    """
    counts = checkpointed(_clean_cash_outs(spark, tables_dir).groupBy("name_dest").agg(F.count(F.lit(1)).alias("rows_est")))
    out = gaussian.join_small(counts, counts.agg(F.sum("rows_est").alias("_n")), []).filter(F.col("rows_est") >= F.lit(share) * F.col("_n"))
    return out.select("name_dest", "rows_est")


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, class and form (raw or powered): n, mean, sample variance, min, max and skewness.

    All 9 x 2 feature forms are aggregated in one pass grouped by class; the
    small result is then unpivoted, so rows are never multiplied.
    """
    raw_rows = tx.valid_rows(load_transfers(spark, tables_dir))
    encoded = raw_rows.select(
        "txn_id", "is_fraud", *[detection.raw_feature(f).alias(f) for f in FEATURES]
    ).dropDuplicates(["txn_id"])
    cols = []
    for f in FEATURES:
        cols.append(F.col(f).alias(f"r__{f}"))
        cols.append(F.pow(F.col(f), F.lit(EXPONENT_BY_FEATURE[f])).alias(f"p__{f}"))
    wide = encoded.select("is_fraud", *cols)
    aggs = []
    for f in FEATURES:
        for form in ("r", "p"):
            c = f"{form}__{f}"
            aggs += [
                F.count(c).alias(f"n__{c}"),
                F.avg(c).alias(f"mean__{c}"),
                F.var_samp(c).alias(f"var__{c}"),
                F.min(c).alias(f"min__{c}"),
                F.max(c).alias(f"max__{c}"),
                F.skewness(c).alias(f"skew__{c}"),
            ]
    g = wide.groupBy("is_fraud").agg(*aggs)
    structs = []
    for f in FEATURES:
        for form in ("r", "p"):
            c = f"{form}__{f}"
            structs.append(
                F.struct(
                    F.lit(f).alias("feature"),
                    F.lit(form == "p").alias("powered"),
                    F.col(f"n__{c}").alias("n"),
                    F.col(f"mean__{c}").alias("mean"),
                    F.col(f"var__{c}").alias("variance"),
                    F.col(f"min__{c}").alias("min"),
                    F.col(f"max__{c}").alias("max"),
                    F.col(f"skew__{c}").alias("skewness"),
                )
            )
    long = g.select("is_fraud", F.explode(F.array(*structs)).alias("_s"))
    return long.select(
        "_s.feature", "is_fraud", "_s.powered", "_s.n", "_s.mean", "_s.variance", "_s.min", "_s.max", "_s.skewness"
    )


def review_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frauds, and their amounts, among the first 1 %, 2 %, ... 100 % of the test cash-outs in review order."""
    det = default_detection(spark, tables_dir, carry=["amount"])
    return caught_by_review(det.scored.filter(F.col("split") == "test"))


def caught_by_review(rows: DataFrame) -> DataFrame:
    """What reviewing each whole percentage of ``rows`` catches, the lowest score first (ties: the lowest txn_id).

    Rows are sorted over many tasks, and a row's rank is its place in its part of the order after the sizes
    of the parts before it. Rows are then only counted by percentage.
    """
    ordered = rows.select("score", "txn_id", "is_fraud", "amount").repartitionByRange("score", "txn_id").sortWithinPartitions("score", "txn_id")
    # The id numbers the rows of a partition from 0 in its lower 33 bits and has the partition above them.
    place = F.monotonically_increasing_id()
    ordered = checkpointed(ordered.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place")), "review")
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"), F.sum("size").over(Window.partitionBy()).alias("total"))
    fraud = F.col("is_fraud") == 1
    percent = F.floor((F.col("before") + F.col("place")) * 100 / F.col("total")).cast("int") + 1
    counts = gaussian.join_small(ordered, parts, ["part"]).groupBy(percent.alias("percent")).agg(
        F.first("total").alias("total"),
        F.max("score").alias("score_limit"),
        F.count_if(fraud).alias("frauds"),
        F.sum(F.when(fraud, F.col("amount")).otherwise(0.0)).alias("fraud_amount"),
    )
    every = counts.groupBy().agg(F.max("total").alias("total")).filter("total > 0").select("total", F.explode(F.sequence(F.lit(1), F.lit(100))).alias("percent"))
    upto = Window.orderBy("percent")
    whole = Window.partitionBy()
    curve = every.join(counts.drop("total"), "percent", "left").select(
        "percent",
        F.ceil(F.col("percent") * F.col("total") / 100).cast("long").alias("reviewed"),
        F.max("score_limit").over(upto).alias("score_limit"),
        F.coalesce(F.sum("frauds").over(upto), F.lit(0)).alias("frauds"),
        F.coalesce(F.sum("fraud_amount").over(upto), F.lit(0.0)).alias("fraud_amount"),
    )
    return curve.select(
        "percent",
        "reviewed",
        "score_limit",
        "frauds",
        F.try_divide("frauds", F.max("frauds").over(whole)).alias("recall"),
        "fraud_amount",
        F.try_divide("fraud_amount", F.max("fraud_amount").over(whole)).alias("amount_recall"),
    )
