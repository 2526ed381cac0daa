"""Quality rules for texts, and robust outlier detection over their statistics.

Texts of one language and source are compared with each other: the minimum covariance determinant
estimate describes the densest half of their statistics, and a text far from that half, by
Mahalanobis distance, is rejected. Few bad texts in a source therefore cannot pull the estimate
towards themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from densitywatch.llm.corpus import WORD_GAP, read_corpus, text_or_empty
from densitywatch.session import checkpointed

LEAST_WORDS = 50
MOST_REPEATED_PCT = 50
SYMBOLS = "[#*$%&|<>]"

# Squared distance that one in a million normal vectors of four dimensions exceeds.
FARTHEST = 33.4
# Symbols for each character in words from which a text is rejected in a source without symbols. Menus and tables of
# words with a sign between them have one for every five to fifteen letters; running text has far fewer.
MOST_SYMBOLS = 0.05

# Transformed statistics that are compared, with the least standard deviation each is taken to have.
# Texts of a clean source can agree almost exactly in a statistic; without a floor, tiny deviations would reject them.
STATISTICS = {"symbol_share": (MOST_SYMBOLS / FARTHEST) ** 0.5, "word_length": 0.12, "repeated_lines": 0.12, "repeated_words": 0.12}
# Concentration steps, each of which moves the estimate to the half of the texts nearest to it.
STEPS = 3
# A covariance of the nearest half is too small for the whole: the factor for normal data in four dimensions.
HALF_TO_WHOLE = 2.1
# Squared distances are counted in bins, so many to a factor of two.
BINS = 4


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the word and line counts of each text; a null text counts as empty. Existing columns of these names are replaced.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words inside
    three-word windows that the text holds twice or more).
    """
    body = text_or_empty(text)
    added = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    split = df.select(
        *[c for c in df.columns if c.lower() not in added],
        F.array_remove(F.split(body, WORD_GAP), "").alias("__words"),
        F.filter(F.split(body, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("__lines"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    window = lambda i: F.struct(F.xxhash64(F.get("__words", i), F.get("__words", i + 1), F.get("__words", i + 2)).alias("window"), i.alias("at"))
    windows = F.when(F.size("__words") < 3, F.array()).otherwise(F.transform(F.sequence(F.lit(0), F.size("__words") - 3), window))
    counted = split.select(
        "*",
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("__windows"),
    )
    # Equal windows are neighbours in the sorted array.
    same = lambda w, i: w["window"].eqNullSafe(F.get("__windows", i)["window"])
    repeated = F.filter("__windows", lambda w, i: same(w, i - 1) | same(w, i + 1))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    return counted.withColumn("n_repeat_words", F.size(covered).cast("long")).drop("__words", "__lines", "__windows")


def breaks_rules() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PCT * F.col("n_words"))


def statistic_vector() -> dict[str, Column]:
    """Shares as square roots, which spreads small ones, and word length as a logarithm."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


NAMES = list(STATISTICS)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]


def moments() -> list[Column]:
    """Counts, sums and sums of products, from which means and covariances follow."""
    sums = [F.sum(c).alias(f"s_{c}") for c in NAMES]
    return [F.count(F.lit(1)).alias("n"), *sums, *[F.sum(F.col(NAMES[i]) * F.col(NAMES[j])).alias(f"p_{i}_{j}") for i, j in PAIRS]]


def estimate(sums: DataFrame, keys: list[str], widen: float) -> DataFrame:
    """Means and the whitening matrix (inverse Cholesky factor of the covariance) of each group."""
    mean = {i: F.col(f"s_{c}") / F.col("n") for i, c in enumerate(NAMES)}
    floor = {i: v * v for i, v in enumerate(STATISTICS.values())}
    found = sums.select(
        *keys,
        *[mean[i].alias(f"m_{i}") for i in mean],
        *[(widen * (F.col(f"p_{i}_{j}") / F.col("n") - mean[i] * mean[j]) + (floor[i] if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in PAIRS],
    )
    col = lambda kind, i, j: F.col(f"{kind}_{i}_{j}")
    total = lambda terms: reduce(add, terms, F.lit(0.0))
    for i, j in PAIRS:  # row by row: a factor needs those before it
        rest = col("c", i, j) - total(col("l", i, k) * col("l", j, k) for k in range(j))
        found = found.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / col("l", j, j))
    for i, j in sorted(PAIRS, key=lambda p: p[0] - p[1]):  # diagonal first
        inverse = 1 / col("l", i, i) if i == j else -total(col("l", i, k) * col("w", k, j) for k in range(j, i)) / col("l", i, i)
        found = found.withColumn(f"w_{i}_{j}", inverse)
    return found.select(*keys, *[f"m_{i}" for i in range(len(NAMES))], *[f"w_{i}_{j}" for i, j in PAIRS])


def distance() -> Column:
    """Squared Mahalanobis distance of a row from the estimate joined to it."""
    off = [F.col(c) - F.col(f"m_{i}") for i, c in enumerate(NAMES)]
    rows = [reduce(add, [F.col(f"w_{i}_{j}") * off[j] for j in range(i + 1)]) for i in range(len(NAMES))]
    return reduce(add, [r * r for r in rows])


def with_distances(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``distance``: each row's squared robust distance from its group. ``df`` holds the statistics and is read repeatedly."""
    # Small bins at small distances; the last one takes everything beyond any sensible distance.
    nearness = F.least(F.lit(40 * BINS), F.floor(BINS * F.log2(1 + 64 * F.col("distance")))).cast("int")
    model = estimate(df.groupBy(*keys).agg(*moments()), keys, 1.0)
    attach = lambda params: df.join(params, keys).withColumn("distance", distance())
    for _ in range(STEPS):
        binned = attach(model).groupBy(*keys, nearness.alias("bin")).agg(*moments())
        nearer = F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        half = binned.withColumn("nearer", nearer).withColumn("all", F.sum("n").over(Window.partitionBy(*keys))).where(2 * F.col("nearer") < F.col("all"))
        sums = half.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in binned.columns if c not in (*keys, "bin")])
        model = checkpointed(estimate(sums, keys, HALF_TO_WHOLE), "estimate")
    return attach(model)


def judge(df: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Statistics and verdicts of each text: the other columns of ``df`` without the text, plus ``base_failed`` and ``kept``.

    Texts that break the fixed rules are not kept and do not shape the estimates. A null language or
    source is a group of its own. In a group of few texts the floors of ``STATISTICS`` decide. Existing
    columns named like the new ones are replaced.
    """
    counted = text_statistics(df, text).drop(text, "kept").withColumn("base_failed", breaks_rules())
    keys = [f"__{g}" for g in groups]
    values = [v.alias(k) for k, v in statistic_vector().items()]
    named = [F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")).alias(k) for g, k in zip(groups, keys)]
    staged = checkpointed(counted.select(F.struct(*counted.columns).alias("row"), *named, *values), "statistics")
    sound = staged.where(~F.col("row.base_failed"))
    judged = with_distances(sound, keys).select("row.*", (F.col("distance") <= FARTHEST).alias("kept"))
    return judged.unionByName(staged.where("row.base_failed").select("row.*", F.lit(False).alias("kept")))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(docs).select(*shown)
