"""Flagging rows, counting what was caught and missed, and labelling outcomes.

Comparisons follow the detector's conventions: the threshold is tuned with
``score <= epsilon`` but rows are flagged with ``score < epsilon``, and a
fraud counts as missed only when ``score > epsilon``. A fraud exactly at the
threshold is therefore neither found nor missed; ``frauds_at_threshold``
counts those rows so the totals add up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from densitywatch.operators.gaussian import join_small
from densitywatch.session import bounded_collect


def flag_anomalies(scored: DataFrame, best: DataFrame, keys: Sequence[str] = (), score: str = "score") -> DataFrame:
    """Add ``epsilon`` of the group and ``flagged`` = score < epsilon (a score equal to epsilon is not flagged)."""
    d = join_small(scored, best, keys, ["epsilon"])
    return d.withColumn("flagged", F.coalesce(F.col(score) < F.col("epsilon"), F.lit(False)))


def _all_splits(groups: DataFrame, keys: Sequence[str], splits: Sequence[str]) -> DataFrame:
    return groups.select(*keys, F.explode(F.array(*[F.lit(s) for s in splits])).alias("split"))


COUNT_COLUMNS = ["rows", "frauds", "found", "flagged", "missed", "frauds_at_threshold"]


def detection_counts(
    scored: DataFrame,
    best: DataFrame,
    keys: Sequence[str] = (),
    splits: Sequence[str] = ("cross", "test"),
    score: str = "score",
    label: str = "is_fraud",
) -> DataFrame:
    """Per group and split: rows, frauds, found, flagged, missed and frauds_at_threshold.

    One aggregate over the scored rows; every split in ``splits`` gets a row
    for every group in ``best`` (zeros when empty). The result has at most
    groups x splits rows and is assembled on the Spark driver.
    """
    keys = list(keys)
    d = join_small(scored.filter(F.col("split").isin(list(splits))), best, keys, ["epsilon"])
    fraud = F.col(label) == 1
    s, e = F.col(score), F.col("epsilon")
    counts = d.groupBy(*keys, "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fraud).alias("frauds"),
        F.count_if(fraud & (s < e)).alias("found"),
        F.count_if(s < e).alias("flagged"),
        F.count_if(fraud & (s > e)).alias("missed"),
        F.count_if(fraud & (s == e)).alias("frauds_at_threshold"),
    )
    got = {(tuple(r[k] for k in keys), r["split"]): r for r in bounded_collect(counts)}
    best_rows = getattr(best, "_bounded_rows", None) or bounded_collect(best)
    groups = [tuple(r[k] for k in keys) for r in best_rows] if keys else [()]
    rows = []
    for g in groups:
        for sp in splits:
            r = got.get((g, sp))
            rows.append((*g, sp, *[int(r[c]) if r is not None else 0 for c in COUNT_COLUMNS]))
    schema = T.StructType(
        [best.schema[k] for k in keys]
        + [T.StructField("split", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    )
    return scored.sparkSession.createDataFrame(rows, schema)


def split_sizes(split_rows: DataFrame, keys: Sequence[str] = (), label: str = "is_fraud", groups=None) -> DataFrame:
    """Per group and split (train, cross, test, zeros when empty): normal, fraud and rows."""
    keys = list(keys)
    counts = split_rows.groupBy(*keys, "split").agg(
        F.count_if(F.col(label) != 1).alias("normal"),
        F.count_if(F.col(label) == 1).alias("fraud"),
        F.count(F.lit(1)).alias("rows"),
    )
    if groups is None:
        groups = split_rows.select(*keys).distinct() if keys else split_rows.sparkSession.range(1).select()
    frame = _all_splits(groups, keys, ["train", "cross", "test"])
    out = frame.join(counts, keys + ["split"], "left")
    return out.select(*keys, "split", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["normal", "fraud", "rows"]])


# Outcome names and codes of density detection, in code order.
OUTCOMES = {"false_alarm": 1, "missed": 2, "regular": 3, "found": 4}


def classify_outcomes(flagged: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Add ``outcome`` and ``outcome_code`` from ``split``, the label and ``flagged``.

    Held-out rows: normal and flagged is a false alarm (1), fraud and not
    flagged is missed (2), normal and not flagged is regular (3), fraud and
    flagged is found (4). Training rows: normal is regular whatever its score;
    a fraud left in training is ``train_fraud`` with no code.
    """
    fraud = F.col(label) == 1
    train = F.col("split") == "train"
    outcome = (
        F.when(train & fraud, F.lit("train_fraud"))
        .when(train, F.lit("regular"))
        .when(~fraud & F.col("flagged"), F.lit("false_alarm"))
        .when(fraud & ~F.col("flagged"), F.lit("missed"))
        .when(~fraud, F.lit("regular"))
        .otherwise(F.lit("found"))
    )
    code = F.create_map(*[x for name, c in OUTCOMES.items() for x in (F.lit(name), F.lit(c))])
    return flagged.withColumn("outcome", outcome).withColumn(
        "outcome_code", F.try_element_at(code, F.col("outcome")).cast("int")
    )


def outcome_reconciliation(outcomes: DataFrame) -> DataFrame:
    """Totals of each outcome, flagged, input rows and diff = flagged + missed + regular - input rows."""
    o = F.col("outcome")
    t = outcomes.agg(
        F.count_if(o == "false_alarm").alias("false_alarms"),
        F.count_if(o == "missed").alias("missed"),
        F.count_if(o == "regular").alias("regular"),
        F.count_if(o == "found").alias("found"),
        F.count(F.lit(1)).alias("input_rows"),
    )
    t = t.withColumn("flagged", F.col("false_alarms") + F.col("found"))
    t = t.withColumn("diff", F.col("flagged") + F.col("missed") + F.col("regular") - F.col("input_rows"))
    return t.select("false_alarms", "missed", "regular", "found", "flagged", "input_rows", "diff")
