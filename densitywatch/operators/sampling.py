"""Reproducible stratified sampling and train / cross-validation / test splits.

Rows are ordered per class by :func:`densitywatch.functions.hashing.hash_order`.
Exact-size draws ("the first n rows in hash order") would naively need a
window over each whole class, which puts a class into one task. Instead:

1. count rows per (group, first four hex digits of the hash): at most 65,536
   buckets per group, pre-aggregated map-side;
2. running sums over that small table locate the bucket holding each cut
   rank and the rank inside it;
3. only the rows of those few buckets are ranked, which yields the exact
   (hash, key) of the row at each cut;
4. every row is labelled by comparing its (hash, key) with the cut keys,
   which are broadcast (one small row per group).

No step shuffles or sorts whole classes, so a class holding most of the rows
costs no more than any other, and the result equals the full ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from densitywatch.functions.hashing import hash_order, uniform_draw
from densitywatch.session import attach, bounded_collect

SPLITS = ["train", "cross", "test"]
_BUCKET_DIGITS = 4


def _after_cut(j: int) -> Column:
    """True when the row lies after cut ``j`` in (hash, key) order."""
    kind = F.col(f"_kind{j}")
    later = (F.col("_h") > F.col(f"_kh{j}")) | (
        (F.col("_h") == F.col(f"_kh{j}")) & (F.col("_key") > F.col(f"_kk{j}"))
    )
    return F.when(kind == "none", True).when(kind == "all", False).otherwise(later)


def rank_labels(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    seed: int | Column,
    cuts: Sequence[Column],
    labels: Sequence[str],
    out: str = "split",
) -> DataFrame:
    """Label rows by their 1-based rank ``r`` in hash order within each group.

    ``cuts`` are non-decreasing rank limits, written over the group columns
    and ``n`` (the group's row count). A row gets ``labels[i]`` where ``i`` is
    the number of cuts with ``r > cut``. ``seed`` may be a column that is
    constant within a group. A cut may use ``F.raise_error`` to reject a group.

    ``df`` is read three times (histogram, cut buckets, labelling); callers
    should pass a materialised table. Two small jobs run here: one returns
    the cut buckets, one the cut keys, both bounded by groups x cuts rows;
    the per-group cut table is assembled from them on the Spark driver.
    """
    group_cols = list(group_cols)
    d = df.withColumn("_h", hash_order(key, seed)).withColumn("_key", F.col(key))
    d = d.withColumn("_b", F.substring("_h", 1, _BUCKET_DIGITS))

    hist = d.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn("n", F.sum("_c").over(whole))
    hist = hist.select("*", *[c.cast("long").alias(f"_cut{j}") for j, c in enumerate(cuts)])

    # Per group: n and the cut ranks; per cut: the bucket holding it and the rank inside.
    ncut = len(cuts)
    located = hist.select(
        *group_cols,
        "n",
        *[F.col(f"_cut{j}") for j in range(ncut)],
        "_b",
        F.posexplode(
            F.array(
                *[
                    F.when(
                        (F.col("_cum") - F.col("_c") < F.col(f"_cut{j}")) & (F.col(f"_cut{j}") <= F.col("_cum")),
                        F.col(f"_cut{j}") - (F.col("_cum") - F.col("_c")),
                    )
                    for j in range(ncut)
                ]
            )
        ).alias("_j", "_inner"),
    ).filter(F.col("_inner").isNotNull() | (F.col("_j") == 0) & (F.col("_cum") == F.col("n")))
    loc_rows = bounded_collect(located)
    schema = d.select(*group_cols).schema

    groups = {}
    targets = []
    for r in loc_rows:
        g = tuple(r[c] for c in group_cols)
        groups[g] = (r["n"], [r[f"_cut{j}"] for j in range(ncut)])
        if r["_inner"] is not None:
            targets.append((*g, r["_b"], r["_j"], r["_inner"]))

    # Rank only the rows of the located buckets to find the key at each cut.
    found = {}
    if targets:
        per_bucket = {}
        for *g, b, j, inner in targets:
            per_bucket.setdefault((*g, b), []).append((j, inner))
        bschema = T.StructType(
            list(schema.fields)
            + [
                T.StructField("_b", T.StringType()),
                T.StructField("_js", T.ArrayType(T.IntegerType())),
                T.StructField("_inners", T.ArrayType(T.LongType())),
            ]
        )
        brows = [(*k, [j for j, _ in v], [i for _, i in v]) for k, v in per_bucket.items()]
        in_bucket = attach(d.select(*group_cols, "_b", "_h", "_key"), (bschema, brows), group_cols + ["_b"])
        in_bucket = in_bucket.select(
            *group_cols, "_h", "_key", F.explode(F.arrays_zip("_js", "_inners")).alias("_t")
        ).select(*group_cols, "_h", "_key", F.col("_t._js").alias("_j"), F.col("_t._inners").alias("_inner"))
        order = Window.partitionBy(*group_cols, "_j").orderBy("_h", "_key")
        keys = in_bucket.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == F.col("_inner"))
        for r in bounded_collect(keys.select(*group_cols, "_j", "_h", "_key")):
            found[(tuple(r[c] for c in group_cols), r["_j"])] = (r["_h"], r["_key"])

    # One row per group: for each cut, "none" (nothing before it), "all" or the key at the cut.
    key_type = d.schema["_key"].dataType
    fields = list(schema.fields)
    for j in range(ncut):
        fields += [
            T.StructField(f"_kind{j}", T.StringType()),
            T.StructField(f"_kh{j}", T.StringType()),
            T.StructField(f"_kk{j}", key_type),
        ]
    table_rows = []
    for g, (n, cut_vals) in groups.items():
        row = list(g)
        for j, c in enumerate(cut_vals):
            if c <= 0:
                row += ["none", None, None]
            elif c >= n:
                row += ["all", None, None]
            else:
                h, k = found[(g, j)]
                row += ["key", h, k]
        table_rows.append(row)
    keep = [f.name for f in fields[len(schema.fields):]]
    labelled = attach(d, (T.StructType(fields), table_rows), group_cols)
    passed = sum((_after_cut(j).cast("int") for j in range(ncut)), F.lit(0))
    label_arr = F.array(*[F.lit(x) for x in labels])
    labelled = labelled.withColumn(out, F.element_at(label_arr, passed + 1))
    return labelled.drop("_h", "_key", "_b", *keep)


def _class_share(shares: dict[int, float], label: str) -> Column:
    return F.when(F.col(label) == 1, F.lit(float(shares.get(1, 0.0)))).otherwise(F.lit(float(shares.get(0, 0.0))))


def split_by_fraction(
    df: DataFrame,
    train: dict[int, float] | None = None,
    cross: dict[int, float] | None = None,
    key: str = "txn_id",
    label: str = "is_fraud",
    seed: int = 42,
    exact: bool = True,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``split`` (train, cross, test) by per-class shares, reproducibly.

    ``exact``: per class of N rows, train takes the first floor(p*N) rows in
    hash order, cross the next floor(q*N), test the rest. Otherwise each row
    falls by its own draw ``u``: train if u < p, cross if u < p + q, else test.
    ``keys`` are extra grouping columns (for example a run id).
    """
    train = {0: 0.6, 1: 0.0} if train is None else train
    cross = {0: 0.2, 1: 0.7} if cross is None else cross
    for c in (0, 1):
        p, q = train.get(c, 0.0), cross.get(c, 0.0)
        if p < 0 or q < 0 or p + q > 1:
            raise ValueError(f"shares for class {c} must be >= 0 and add up to at most 1")
    d = df.withColumn("_p", _class_share(train, label)).withColumn("_q", _class_share(cross, label))
    if exact:
        a = F.floor(F.col("_p") * F.col("n"))
        b = F.floor(F.col("_q") * F.col("n"))
        d = rank_labels(d, list(keys) + [label, "_p", "_q"], key, seed, [a, a + b], SPLITS)
    else:
        u = uniform_draw(key, seed)
        d = d.withColumn(
            "split",
            F.when(u < F.col("_p"), "train").when(u < F.col("_p") + F.col("_q"), "cross").otherwise("test"),
        )
    return d.drop("_p", "_q")


def split_by_count(
    df: DataFrame,
    cross: dict[int, int],
    test: dict[int, int],
    key: str = "row_id",
    label: str = "is_fraud",
    seed: int = 42,
) -> DataFrame:
    """Add ``split``: per class, the first c rows in hash order are cross, the next t test, the rest train.

    Train therefore keeps any frauds not drawn. A class with fewer than c + t
    rows fails the job.
    """
    d = df.withColumn("_cls", F.col(label).cast("int"))
    d = d.withColumn("_ncross", F.when(F.col("_cls") == 1, F.lit(cross.get(1, 0))).otherwise(F.lit(cross.get(0, 0))))
    d = d.withColumn("_ntest", F.when(F.col("_cls") == 1, F.lit(test.get(1, 0))).otherwise(F.lit(test.get(0, 0))))
    need = F.col("_ncross") + F.col("_ntest")
    c1 = F.when(
        F.col("n") < need, F.raise_error(F.lit("split_by_count: a class has fewer rows than requested"))
    ).otherwise(F.col("_ncross"))
    d = rank_labels(d, ["_cls", "_ncross", "_ntest"], key, seed, [c1, need], ["cross", "test", "train"])
    return d.drop("_cls", "_ncross", "_ntest")


def stratified_sample_exact(
    df: DataFrame,
    counts: dict[int, int] | None = None,
    key: str = "txn_id",
    label: str = "is_fraud",
    seed: int = 42,
    normal_share: float = 0.2,
    fraud_share: float = 0.7,
) -> DataFrame:
    """Add ``sampled``: true for the first n rows of each class in hash order.

    ``counts`` maps class to n; by default n is floor(share x class size). A
    count above the class size fails the job.
    """
    d = df.withColumn("_cls", F.col(label).cast("int"))
    if counts is None:
        share = F.when(F.col("_cls") == 1, F.lit(fraud_share)).otherwise(F.lit(normal_share))
        d = d.withColumn("_s", share).withColumn("_want", F.lit(-1).cast("long"))
        n_expr = F.floor(F.col("_s") * F.col("n"))
    else:
        want = F.when(F.col("_cls") == 1, F.lit(counts.get(1, 0))).otherwise(F.lit(counts.get(0, 0)))
        d = d.withColumn("_s", F.lit(0.0)).withColumn("_want", want.cast("long"))
        n_expr = F.when(
            F.col("_want") > F.col("n"), F.raise_error(F.lit("stratified_sample_exact: count above class size"))
        ).otherwise(F.col("_want"))
    d = rank_labels(d, ["_cls", "_s", "_want"], key, seed, [n_expr], ["in", "out"], out="_side")
    return d.withColumn("sampled", F.col("_side") == "in").drop("_cls", "_s", "_want", "_side")


def stratified_sample_bernoulli(
    df: DataFrame,
    counts: dict[int, int] | None = None,
    key: str = "txn_id",
    label: str = "is_fraud",
    seed: int = 42,
    normal_share: float = 0.2,
    fraud_share: float = 0.7,
) -> DataFrame:
    """Keep each row with probability n / class size, decided by its own hash draw.

    With default counts n = floor(share x class size). Class sizes come from
    one small aggregate joined back by class.
    """
    d = df.withColumn("_cls", F.col(label).cast("int"))
    sizes = d.groupBy("_cls").agg(F.count(F.lit(1)).alias("_n"))
    if counts is None:
        share = F.when(F.col("_cls") == 1, F.lit(fraud_share)).otherwise(F.lit(normal_share))
        sizes = sizes.withColumn("_want", F.floor(share * F.col("_n")))
    else:
        want = F.when(F.col("_cls") == 1, F.lit(counts.get(1, 0))).otherwise(F.lit(counts.get(0, 0)))
        sizes = sizes.withColumn("_want", want)
    sizes = sizes.withColumn("_frac", F.col("_want").cast("double") / F.col("_n"))
    d = d.join(F.broadcast(sizes.select("_cls", "_frac")), "_cls")
    return d.filter(uniform_draw(key, seed) < F.col("_frac")).drop("_cls", "_frac")
