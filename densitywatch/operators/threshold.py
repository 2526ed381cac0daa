"""Choosing the alert threshold epsilon by F1 on the cross-validation split.

Candidates are ``lo + i x step`` with ``step = (hi - lo) / 1000`` over the
range of cross scores. A row counts as positive at candidate i when its score
is <= epsilon_i. Rather than comparing every row with every candidate, each
row is given the index of the first candidate that covers it; counts per
index (one aggregate) and running sums over the at most 1,001 candidates give
tp and fp for all of them in two passes over the scores (range, then counts),
whatever the grid size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from densitywatch.operators.gaussian import join_small
from densitywatch.session import bounded_collect, small_table

GRID_STEPS = 1000
# Counts per run: one for each candidate, and one for rows that none covers.
MAX_COUNTS_PER_GROUP = GRID_STEPS + 2


def score_range(df: DataFrame, keys: Sequence[str] = (), score: str = "score", label: str = "is_fraud") -> DataFrame:
    """lo, hi and rows of the scores per group, plus ``frauds`` (rows with label 1)."""
    return df.groupBy(*keys).agg(
        F.min(score).alias("lo"),
        F.max(score).alias("hi"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("frauds"),
    )


def _grid_size(n_candidates: int) -> Column:
    return F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(n_candidates))


def _epsilon(i: Column) -> Column:
    step = (F.col("hi") - F.col("lo")) / F.lit(float(GRID_STEPS))
    return F.col("lo") + i.cast("double") * step


def threshold_grid(rng: DataFrame, keys: Sequence[str] = (), inclusive: bool = False) -> DataFrame:
    """One row per candidate: i and epsilon = lo + i x (hi - lo) / 1000.

    i runs to 999, or to 1000 when ``inclusive``; equal lo and hi give the
    single candidate lo.
    """
    n = GRID_STEPS + 1 if inclusive else GRID_STEPS
    g = rng.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(0), _grid_size(n) - 1)).alias("i"))
    return g.select(*keys, F.col("i").cast("int").alias("i"), _epsilon(F.col("i")).alias("epsilon"))


def _first_covering(score: Column) -> Column:
    """Index of the first candidate epsilon_i with score <= epsilon_i, computed as the grid computes epsilon."""
    step = (F.col("hi") - F.col("lo")) / F.lit(float(GRID_STEPS))
    raw = F.when(step > 0, F.ceil((score - F.col("lo")) / step)).otherwise(F.lit(0))
    j = F.greatest(raw.cast("long"), F.lit(0))
    j = F.when((j > 0) & (score <= _epsilon(j - 1)), j - 1).otherwise(j)
    j = F.when((j > 0) & (score <= _epsilon(j - 1)), j - 1).otherwise(j)
    j = F.when(score > _epsilon(j), j + 1).otherwise(j)
    j = F.when(score > _epsilon(j), j + 1).otherwise(j)
    return j


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    """F1 = 2tp / (2tp + fp + fn); 0 when tp is 0."""
    return F.when(tp == 0, F.lit(0.0)).otherwise((F.lit(2.0) * tp) / (F.lit(2.0) * tp + fp + fn))


CURVE_SCHEMA = T.StructType(
    [
        T.StructField("i", T.IntegerType()),
        T.StructField("epsilon", T.DoubleType()),
        T.StructField("tp", T.LongType()),
        T.StructField("fp", T.LongType()),
        T.StructField("fn", T.LongType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
    ]
)
BEST_FIELDS = ["best_i", "epsilon", "f1", "tp", "fp", "fn"]


def _f1(tp: int, fp: int, fn: int) -> float:
    return 0.0 if tp == 0 else (2.0 * tp) / (2.0 * tp + fp + fn)


def threshold_sweep(
    df: DataFrame,
    keys: Sequence[str] = (),
    score: str = "score",
    label: str = "is_fraud",
    inclusive: bool = False,
    rng: DataFrame | None = None,
    tie: str = "last",
) -> tuple[DataFrame, DataFrame]:
    """The threshold curve and the best candidate of every group, as two small local tables.

    One Spark aggregate counts positives and negatives per (group, first
    covering candidate) over all rows; that table has at most 1,001 rows per
    group, so the running sums over the grid and the choice of the best
    candidate are done on the Spark driver, with the same double arithmetic
    as :func:`threshold_grid`. ``rng`` may pass an already computed
    :func:`score_range`.
    """
    keys = list(keys)
    spark = df.sparkSession
    rng = small_table(score_range(df, keys, score, label)) if rng is None else rng
    ranges = getattr(rng, "_bounded_rows", None) or bounded_collect(rng)
    idx = join_small(df.select(*keys, score, label), rng, keys, ["lo", "hi"])
    idx = idx.withColumn("_j", _first_covering(F.col(score)))
    counts = bounded_collect(
        idx.groupBy(*keys, "_j").agg(
            F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
        ),
        limit=MAX_COUNTS_PER_GROUP * (len(ranges) + 1),
    )
    per_group: dict = {}
    for r in counts:
        per_group.setdefault(tuple(r[k] for k in keys), {})[r["_j"]] = (r["_pos"], r["_neg"])
    n_cand = GRID_STEPS + 1 if inclusive else GRID_STEPS
    key_fields = [rng.schema[k] for k in keys]
    curve_rows, best_rows = [], []
    for g in ranges:
        gk = tuple(g[k] for k in keys)
        lo, hi, frauds = g["lo"], g["hi"], g["frauds"]
        size = 1 if hi == lo else n_cand
        step = (hi - lo) / float(GRID_STEPS)
        buckets = per_group.get(gk, {})
        tp = fp = 0
        best = None
        for i in range(size):
            pos, neg = buckets.get(i, (0, 0))
            tp += pos
            fp += neg
            fn = frauds - tp
            eps = lo + float(i) * step
            f1 = _f1(tp, fp, fn)
            prec = tp / (tp + fp) if tp + fp else None
            rec = tp / (tp + fn) if tp + fn else None
            curve_rows.append((*gk, i, eps, tp, fp, fn, prec, rec, f1))
            better = best is None or f1 > best[2] or (f1 == best[2] and tie == "last")
            if better:
                best = (i, eps, f1, tp, fp, fn)
        best_rows.append((*gk, *best))
    curve = spark.createDataFrame(curve_rows, T.StructType(key_fields + list(CURVE_SCHEMA.fields)))
    curve._bounded_rows = None
    best_schema = T.StructType(
        key_fields
        + [
            T.StructField("best_i", T.IntegerType()),
            T.StructField("epsilon", T.DoubleType()),
            T.StructField("f1", T.DoubleType()),
            T.StructField("tp", T.LongType()),
            T.StructField("fp", T.LongType()),
            T.StructField("fn", T.LongType()),
        ]
    )
    best = spark.createDataFrame(best_rows, best_schema)
    best._bounded_rows = [dict(zip(best_schema.names, r)) for r in best_rows]
    return curve, best


def threshold_curve(
    df: DataFrame,
    keys: Sequence[str] = (),
    score: str = "score",
    label: str = "is_fraud",
    inclusive: bool = False,
    rng: DataFrame | None = None,
) -> DataFrame:
    """For every candidate: tp, fp (score <= epsilon), fn (frauds above it), precision, recall, F1."""
    return threshold_sweep(df, keys, score, label, inclusive, rng)[0]


def best_threshold(curve: DataFrame, keys: Sequence[str] = (), tie: str = "last") -> DataFrame:
    """The candidate with the largest F1 per group; ties go to the largest i (``last``) or smallest (``first``)."""
    order = F.struct("f1", F.col("i") if tie == "last" else -F.col("i"))
    best = curve.groupBy(*keys).agg(F.max_by(F.struct("i", "epsilon", "f1", "tp", "fp", "fn"), order).alias("_b"))
    return best.select(
        *keys,
        F.col("_b.i").alias("best_i"),
        F.col("_b.epsilon").alias("epsilon"),
        F.col("_b.f1").alias("f1"),
        F.col("_b.tp").alias("tp"),
        F.col("_b.fp").alias("fp"),
        F.col("_b.fn").alias("fn"),
    )


def approx_best_threshold(
    df: DataFrame, keys: Sequence[str] = (), score: str = "score", label: str = "is_fraud", accuracy: int = 10000
) -> DataFrame:
    """A near-best threshold without the full sweep, with its exact F1.

    Candidates are approximate 401 evenly spaced quantiles of the fraud scores
    (one mergeable sketch per group, bounded by ``accuracy``). Each row is
    given the index of the first candidate that covers it by a lookup in the
    sorted candidate array, so rows are never paired with candidates; counts
    per index and running sums then give the exact F1 of every candidate.
    """
    keys = list(keys)
    probs = [i / 400.0 for i in range(0, 401)]
    cands = small_table(
        df.filter(F.col(label) == 1)
        .groupBy(*keys)
        .agg(F.array_sort(F.array_distinct(F.percentile_approx(score, probs, accuracy))).alias("_c"))
    )
    if keys:
        idx = join_small(df.select(*keys, score, label), cands, keys).withColumn(
            "i", F.size(F.filter("_c", lambda c: c < F.col(score)))
        )
    else:
        sorted_c = list(cands._bounded_rows[0]["_c"] or []) if cands._bounded_rows else []
        if not sorted_c:  # no frauds to find: no threshold is better than another
            return df.agg(F.min(score).alias("epsilon"), F.lit(0.0).alias("f1"))
        idx = df.select(score, label, count_below(F.col(score), sorted_c).alias("i"))
    counts = idx.groupBy(*keys, "i").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    grid = cands.select(*keys, F.posexplode("_c").alias("i", "epsilon"))
    totals = df.groupBy(*keys).agg(F.count_if(F.col(label) == 1).alias("frauds"))
    curve = join_small(grid.join(counts, keys + ["i"], "left"), totals, keys)
    running = Window.partitionBy(*keys).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    curve = curve.withColumn("tp", F.sum(F.coalesce("_pos", F.lit(0))).over(running)).withColumn(
        "fp", F.sum(F.coalesce("_neg", F.lit(0))).over(running)
    )
    curve = curve.withColumn("f1", f1_expr(F.col("tp"), F.col("fp"), F.col("frauds") - F.col("tp")))
    best = curve.groupBy(*keys).agg(F.max_by(F.struct("epsilon", "f1"), F.struct("f1", "i")).alias("_b"))
    return best.select(*keys, F.col("_b.epsilon").alias("epsilon"), F.col("_b.f1").alias("f1"))


def count_below(value: Column, candidates: list[float]) -> Column:
    """Number of sorted ``candidates`` strictly below ``value``, by a balanced tree of comparisons.

    Each row takes about log2(n) comparisons against literal values, with no
    per-row array or lambda; it is the index of the first candidate covering
    the value.
    """

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value > F.lit(float(candidates[mid])), tree(mid + 1, hi)).otherwise(tree(lo, mid))

    return tree(0, len(candidates))


def repeated_addition_grid(lo: float, hi: float, steps: int = GRID_STEPS) -> list[float]:
    """Candidates lo, lo + step, lo + step + step, ... while below hi, each made by adding step to the last.

    Rounding makes this 1,000 or 1,001 values; equal lo and hi give none.
    """
    step = (hi - lo) / float(steps)
    out = []
    eps = lo
    while eps < hi:
        out.append(eps)
        eps = eps + step
    return out


def f1_with_nan(tp: int, fp: int, fn: int) -> float:
    """F1 from precision and recall as floating-point ratios: NaN when nothing is caught."""
    prec = tp / (tp + fp) if tp + fp else math.nan
    rec = tp / (tp + fn) if tp + fn else math.nan
    if math.isnan(prec) or math.isnan(rec) or prec + rec == 0:
        return math.nan
    return 2 * (prec * rec) / (prec + rec)


def reduce_keep_right(candidates: list[tuple[float, float]]) -> tuple[float, float] | None:
    """Fold (epsilon, f1) pairs left to right, keeping the left one only when its F1 is strictly larger.

    Ties, and any comparison with NaN, keep the right operand.
    """
    acc = None
    for c in candidates:
        acc = c if acc is None or not (acc[1] > c[1]) else acc
    return acc


def sweep_candidates(df: DataFrame, candidates: list[float], score: str = "score", label: str = "is_fraud"):
    """tp, fp and fn over all rows of ``df`` for each value of a sorted candidate list.

    Each row gets the number of candidates below its score (the index of the
    first candidate that covers it) from :func:`count_below`; one aggregate
    counts rows per index and running sums on the Spark driver give the
    counts for every candidate (at most a few thousand).
    """
    idx = df.select(count_below(F.col(score), candidates).alias("_j"), label)
    counts = {
        r["_j"]: (r["_pos"], r["_neg"])
        for r in bounded_collect(
            idx.groupBy("_j").agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
        )
    }
    frauds = sum(p for p, _ in counts.values())
    out, tp, fp = [], 0, 0
    for i, c in enumerate(candidates):
        pos, neg = counts.get(i, (0, 0))
        tp, fp = tp + pos, fp + neg
        out.append((i, c, tp, fp, frauds - tp))
    return out
