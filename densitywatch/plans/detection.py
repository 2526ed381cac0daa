"""Gaussian log-density detection runs over clean transaction rows.

A *run request* fixes the transaction types, kept features, per-class train
and cross-validation shares, powers, split style and seed. Any number of
requests (and repeated runs of each) are evaluated together in one Spark job:
the clean rows are staged once, whatever the number of runs, and joined to the
broadcast request table by type while they are read, and every aggregate groups by the run key. The
request table is built on the Spark driver from a bounded list, so its size
is known before it is broadcast.

Per run: split (exact hash-rank or hash-draw), fit mean and sample variance
on train, score every row by log density, sweep 1,000 thresholds over the
cross scores, keep the best F1 (ties to the larger threshold), then count
what each split catches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from densitywatch.functions.codes import RECORD_TYPES, TYPE_CODES, account_code, type_code
from densitywatch.functions.hashing import DRAW_DIGITS, draw_limit, hash_order
from densitywatch.functions.powers import DEFAULT_SKIP, EXPONENT_BY_FEATURE, FEATURES, kept_positions, powered
from densitywatch.operators import evaluate, gaussian, sampling, threshold
from densitywatch.session import checkpointed, small_table
from densitywatch.sources.transfers import valid_rows

MAX_RUN_GROUPS = 10_000

def raw_feature(name: str) -> Column:
    """The raw (unpowered) double value of a feature, computed from the record's columns."""
    if name == "type_code":
        return type_code("txn_type").cast("double")
    if name in ("name_orig", "name_dest"):
        return account_code(name)
    return F.col(name).cast("double")




@dataclass(frozen=True)
class RunRequest:
    """Settings of one detection run; the defaults are the standard cash-out run."""

    types: tuple[str, ...] = ("CASH_OUT",)
    skip: tuple[int, ...] = tuple(DEFAULT_SKIP)
    train_normal: float = 0.6
    train_fraud: float = 0.0
    cross_normal: float = 0.2
    cross_fraud: float = 0.7
    powers: bool = True
    exact: bool = True
    seed: int = 42
    runs: int = 1
    # Numbers of the repeated runs to compute; all of them when None.
    only_runs: tuple[int, ...] | None = None
    labels: dict = field(default_factory=dict, compare=False, hash=False)

    def kept(self) -> list[int]:
        return kept_positions(list(self.skip))

    def run_ids(self) -> Sequence[int]:
        return range(self.runs) if self.only_runs is None else self.only_runs

    def record_types(self) -> list[str]:
        return list(RECORD_TYPES) if "ALL" in self.types else [t for t in RECORD_TYPES if t in self.types]


@dataclass
class Detection:
    """Lazy results of a batch of runs; every table carries the run key columns ``keys``."""

    keys: list[str]
    features: list[str]
    split_rows: DataFrame
    model: DataFrame
    scored: DataFrame
    curve: DataFrame
    best: DataFrame
    counts: DataFrame
    requests: DataFrame
    # Exponents used instead of the fixed ones, by feature.
    exponents: dict[str, float]

    def report(self) -> DataFrame:
        """Per run and split: counts plus the chosen best_i, epsilon and cross F1."""
        b = self.best.select(*self.keys, "best_i", "epsilon", F.col("f1").alias("cross_f1"))
        out = gaussian.join_small(self.counts, b, self.keys)
        return out.select(*self.keys, "split", *evaluate.COUNT_COLUMNS, "best_i", "epsilon", "cross_f1")


def clean_for_runs(transfers: DataFrame, requests: Sequence[RunRequest], extra: Sequence[str] = ()) -> DataFrame:
    """Valid, de-duplicated rows of the requested types, encoded as numbers, with only the columns the runs use.

    The type filter, projection and encoding run before the de-duplicating
    shuffle (copies share every value, so this is exact). Every column is then
    fixed-width, so the de-duplication is a hash aggregation with map-side
    combining, and the shuffle carries only the rows and columns that matter.
    Feature columns hold raw numeric values (type and account codes included).
    """
    types = sorted({t for r in requests for t in r.record_types()})
    feats = union_features(requests)
    rows = valid_rows(transfers).filter(F.col("txn_type").isin(types))
    cols = [F.col("txn_id"), type_code("txn_type").alias("type_code"), F.col("is_fraud")]
    cols += [raw_feature(f).alias(f) for f in feats if f != "type_code"]
    cols += [F.col(c) for c in extra]
    return rows.select(*cols).distinct()


def union_features(requests: Sequence[RunRequest]) -> list[str]:
    kept = sorted({p for r in requests for p in r.kept()})
    return [FEATURES[p] for p in kept]


def request_table(spark, requests: Sequence[tuple[dict, RunRequest]], keys: Sequence[str]) -> DataFrame:
    """One row per (run, record type) with the run's key values and settings.

    ``requests`` pairs each request with its key values (without ``run_id``,
    which is added per repeated run when ``run_id`` is a key).
    """
    feats = union_features([r for _, r in requests])
    own_keys = [k for k in keys if k != "txn_type"]
    places = {t: {seed: i for i, seed in enumerate(seeds)} for t, seeds in draw_seeds([r for _, r in requests]).items()}
    rows = []
    for key_vals, r in requests:
        kept = {FEATURES[p] for p in r.kept()}
        for run in r.run_ids():
            base = dict(key_vals)
            if "run_id" in keys:
                base["run_id"] = run
            for t in r.record_types():
                row = [base[k] for k in own_keys] + [
                    t,
                    TYPE_CODES[t],
                    int(r.seed + run),
                    float(r.train_normal),
                    float(r.train_fraud),
                    float(r.cross_normal),
                    float(r.cross_fraud),
                    bool(r.powers),
                    bool(r.exact),
                    None if r.exact else places[t][r.seed + run],
                ] + [f in kept for f in feats]
                rows.append(row)
    if len(rows) > MAX_RUN_GROUPS * len(RECORD_TYPES):
        raise ValueError(f"too many runs in one batch: {len(rows)} request rows")
    key_types = {"run_id": T.IntegerType(), "config_id": T.IntegerType()}
    schema = T.StructType(
        [T.StructField(k, key_types.get(k, T.StringType())) for k in own_keys]
        + [
            T.StructField("txn_type", T.StringType()),
            T.StructField("_type_code", T.IntegerType()),
            T.StructField("_seed", T.LongType()),
            T.StructField("_tn", T.DoubleType()),
            T.StructField("_tf", T.DoubleType()),
            T.StructField("_cn", T.DoubleType()),
            T.StructField("_cf", T.DoubleType()),
            T.StructField("_powers", T.BooleanType()),
            T.StructField("_exact", T.BooleanType()),
            T.StructField("_place", T.IntegerType()),
        ]
        + [T.StructField(f"keep_{f}", T.BooleanType()) for f in feats]
    )
    return spark.createDataFrame(rows, schema)


def draw_seeds(requests: Sequence[RunRequest]) -> dict[str, list[int]]:
    """For each record type, the different seeds of the runs that use it and have a sampled split."""
    seeds: dict[str, set[int]] = {}
    for r in requests:
        for t in r.record_types() if not r.exact else []:
            seeds.setdefault(t, set()).update(r.seed + run for run in r.run_ids())
    return {t: sorted(found) for t, found in seeds.items()}


def with_draws(clean: DataFrame, requests: Sequence[RunRequest]) -> DataFrame:
    """Add ``_draws``: the digits that decide a row's sampled split, one text for each seed of :func:`draw_seeds`.

    A row is hashed once for each seed, however many runs share the seed and however many steps read the split.
    """
    by_type = draw_seeds(requests)
    if not by_type:
        return clean
    seeds = F.lit(None).cast("array<bigint>")
    for t, found in by_type.items():
        seeds = F.when(F.col("type_code") == TYPE_CODES[t], F.array(*[F.lit(s).cast("bigint") for s in found])).otherwise(seeds)
    return clean.withColumn("_draws", F.transform(seeds, lambda s: F.substring(hash_order("txn_id", s), 1, DRAW_DIGITS)))


def expand_runs(clean: DataFrame, spec: DataFrame) -> DataFrame:
    """Each row once per run that uses its type, with that run's settings.

    The request table is broadcast: its size is limited when it is built.
    """
    return clean.join(F.broadcast(spec), clean["type_code"] == spec["_type_code"]).drop("_type_code")


def with_powers(clean: DataFrame, requests: Sequence[RunRequest], exponents: dict[str, float] | None = None) -> DataFrame:
    """Add ``pow_<f>``, the value raised to its exponent, for each feature ``f`` that a run with powers keeps.

    This happens once for each clean row, not once for each run that uses it. Raw values stay where a run without powers keeps them.
    """
    used = EXPONENT_BY_FEATURE | (exponents or {})
    in_powers, raw = union_features([r for r in requests if r.powers]), union_features([r for r in requests if not r.powers])
    unused = [f for f in in_powers if f not in raw and f != "type_code"]
    return clean.withColumns({f"pow_{f}": powered(F.col(f), used[f]) for f in in_powers}).drop(*unused)


def run_value(rows: DataFrame, feature: str) -> Column:
    """The value of a feature as the run of each row uses it; ``rows`` are those of :func:`with_powers`, once per run."""
    if f"pow_{feature}" not in rows.columns:
        return F.col(feature).cast("double")
    if feature == "type_code" or feature in rows.columns:
        return F.when(F.col("_powers"), F.col(f"pow_{feature}")).otherwise(F.col(feature).cast("double"))
    return F.col(f"pow_{feature}")


def with_features(
    rows: DataFrame,
    features: Sequence[str],
    powers: Column | bool = True,
    encoded: bool = False,
    exponents: dict[str, float] | None = None,
) -> DataFrame:
    """Add one double column per feature: the raw value, raised to its exponent when ``powers``.

    With ``encoded`` the rows already hold raw numeric feature values (as
    :func:`clean_for_runs` gives them); otherwise they are computed from the
    record's columns. ``exponents`` replace the fixed exponents of the features they name.
    """
    used = EXPONENT_BY_FEATURE | (exponents or {})
    p = F.lit(powers) if isinstance(powers, bool) else powers
    exprs = {}
    for f in features:
        raw = F.col(f).cast("double") if encoded else raw_feature(f)
        exprs[f] = F.when(p, powered(raw, used[f])).otherwise(raw)
    return rows.withColumns(exprs)


def assign_splits(rows: DataFrame, keys: Sequence[str], exact: bool) -> DataFrame:
    """Add ``split`` per the run settings carried on each row (``_tn`` .. ``_cf``, ``_seed``), for runs that all split alike.

    Sampled splits compare the row's draw for the run's seed, from :func:`with_draws`, with the limits that
    :func:`draw_limits` adds to the request table.
    """
    fraud = F.col("is_fraud") == 1
    if exact:
        d = rows.withColumn("_p", F.when(fraud, F.col("_tf")).otherwise(F.col("_tn")))
        d = d.withColumn("_q", F.when(fraud, F.col("_cf")).otherwise(F.col("_cn")))
        a = F.floor(F.col("_p") * F.col("n"))
        b = F.floor(F.col("_q") * F.col("n"))
        d = sampling.rank_labels(d, [*keys, "is_fraud", "_p", "_q", "_seed"], "txn_id", F.col("_seed"), [a, a + b], sampling.SPLITS)
        return d.drop("_p", "_q")
    draw = F.get("_draws", F.col("_place"))
    train, cross = [F.when(fraud, F.col(f"_{s}_fraud")).otherwise(F.col(f"_{s}_normal")) for s in ("train", "cross")]
    return rows.withColumn("split", F.when(draw < train, "train").when(draw < cross, "cross").otherwise("test"))


def draw_limits(spec: DataFrame) -> DataFrame:
    """The request table with the hashes at which each class's train and cross rows end, for runs with a sampled split."""
    return spec.withColumns(
        {
            "_train_normal": draw_limit(F.col("_tn")),
            "_train_fraud": draw_limit(F.col("_tf")),
            "_cross_normal": draw_limit(F.col("_tn") + F.col("_cn")),
            "_cross_fraud": draw_limit(F.col("_tf") + F.col("_cf")),
        }
    )


def detect(
    clean: DataFrame,
    requests: Sequence[tuple[dict, RunRequest]],
    keys: Sequence[str] = (),
    tie: str = "last",
    materialize=True,
    carry: Sequence[str] = (),
    exponents: dict[str, float] | None = None,
) -> Detection:
    """Evaluate a batch of run requests over clean rows; see the module docstring.

    ``keys`` name the run key columns (``run_id``, ``config_id``, ``txn_type``
    or any key given in the request key values). ``carry`` names columns of
    ``clean`` to keep on every row (for example ``name_dest``). ``exponents``
    replace the fixed exponents of the features they name, in all runs.

    The clean rows, which every later step reads, are checkpointed to the session's checkpoint folder (one eager write)
    unless ``materialize`` is false or a callable to use instead; this cuts
    the lineage so later passes neither repeat the de-duplicating shuffle nor
    depend on executors that may be lost. The per-run results that later
    steps attach to rows (cut keys, model, score range, best threshold) are
    bounded by the number of runs; each is computed once by a small job and
    kept as a local table, so the plans that read rows stay shallow.
    """
    keys = list(keys)
    spark = clean.sparkSession
    reqs = [r for _, r in requests]
    feats = union_features(reqs)
    spec = request_table(spark, requests, keys)
    clean = with_draws(with_powers(clean, reqs, exponents), reqs)
    if materialize is True:
        clean = checkpointed(clean)
    elif materialize:
        clean = materialize(clean)
    keep_cols = [f"keep_{f}" for f in feats]
    parts = []
    for exact in sorted({r.exact for r in reqs}):
        rows = expand_runs(clean, draw_limits(spec.filter(F.col("_exact") == exact)))
        rows = assign_splits(rows, keys, exact)
        values = [run_value(rows, f).alias(f) for f in feats]
        parts.append(rows.select(*keys, "txn_id", "is_fraud", *carry, *values, *keep_cols, "split"))
    split_rows = reduce(DataFrame.unionByName, parts)

    model = small_table(
        gaussian.fit_gaussian(
            split_rows.filter(F.col("split") == "train"),
            feats,
            keys + keep_cols,
            ddof=1,
            keep={f: F.col(f"keep_{f}") for f in feats},
        )
    )
    scored = gaussian.score_log_density(split_rows.drop(*keep_cols), model, feats, keys)
    cross = scored.filter(F.col("split") == "cross")
    rng = small_table(threshold.score_range(cross, keys))
    curve, best = threshold.threshold_sweep(cross, keys, rng=rng, tie=tie)
    counts = evaluate.detection_counts(scored, best, keys, splits=("train", "cross", "test"))
    return Detection(keys, feats, split_rows, model, scored, curve, best, counts, spec, exponents or {})


def run_summary(det: Detection, types_by_key: DataFrame | None = None) -> DataFrame:
    """One record per run: class sizes, split sizes, pooled cross+test counts, ratios, epsilon, mu, sigma.

    success_ratio and fail_ratio divide found and missed (cross plus test) by
    all frauds of the run's input, training frauds included; test_recall uses
    the test split alone.
    """
    k = det.keys
    c = det.counts

    def pick(split: str, col: str) -> Column:
        return F.sum(F.when(F.col("split") == split, F.col(col)).otherwise(F.lit(0)))

    held = F.col("split").isin("cross", "test")
    agg = c.groupBy(*k).agg(
        *[pick(s, "rows").alias(f"{s}_rows") for s in ("train", "cross", "test")],
        *[pick(s, "frauds").alias(f"{s}_fraud") for s in ("train", "cross", "test")],
        F.sum(F.when(held, F.col("found")).otherwise(0)).alias("found"),
        F.sum(F.when(held, F.col("flagged")).otherwise(0)).alias("flagged"),
        F.sum(F.when(held, F.col("missed")).otherwise(0)).alias("missed"),
        pick("test", "found").alias("_test_found"),
    )
    for s in ("train", "cross", "test"):
        agg = agg.withColumn(f"{s}_normal", F.col(f"{s}_rows") - F.col(f"{s}_fraud"))
    agg = agg.withColumn("total_fraud", F.col("train_fraud") + F.col("cross_fraud") + F.col("test_fraud"))
    agg = agg.withColumn("total_normal", F.col("train_normal") + F.col("cross_normal") + F.col("test_normal"))
    tf = F.col("total_fraud").cast("double")
    agg = agg.withColumn("success_ratio", F.try_divide(F.col("found").cast("double"), tf))
    agg = agg.withColumn("fail_ratio", F.try_divide(F.col("missed").cast("double"), tf))
    agg = agg.withColumn("test_recall", F.try_divide(F.col("_test_found").cast("double"), F.col("test_fraud").cast("double")))

    f = det.features

    def kept_values(prefix: str) -> Column:
        arr = F.array(*[F.struct(F.col(f"keep_{x}").alias("k"), F.col(f"{prefix}_{x}").alias("v")) for x in f])
        return F.transform(F.filter(arr, lambda s: s["k"]), lambda s: s["v"])

    model = det.model.select(*k, kept_values("mean").alias("mu"), kept_values("var").alias("sigma"))
    eps = det.best.select(*k, "epsilon")
    types = det.requests.groupBy(*k).agg(F.array_sort(F.collect_set("txn_type")).alias("types"))
    if types_by_key is not None:
        types = types_by_key
    out = gaussian.join_small(gaussian.join_small(gaussian.join_small(agg, model, k), eps, k), types, k)
    cols = [
        "types",
        "total_normal",
        "total_fraud",
        *[f"{s}_{m}" for s in ("train", "cross", "test") for m in ("rows", "normal", "fraud")],
        "found",
        "flagged",
        "missed",
        "success_ratio",
        "fail_ratio",
        "test_recall",
        "epsilon",
        "mu",
        "sigma",
    ]
    return out.select(*k, *[F.col(x).cast("long") if x.endswith(("_rows", "_normal", "_fraud")) or x in ("found", "flagged", "missed") else F.col(x) for x in cols])
