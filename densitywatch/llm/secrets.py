"""Find secrets in texts through a trigram index, and mask them.

Each rule is a regular expression. From it follows which trigrams a matching text must hold; posting
lists of those trigrams are intersected and united to find the candidate texts, and only these are
searched with the expression itself. A rule that needs no certain trigram is searched in every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.llm.corpus import read_corpus, text_or_empty, unused_name


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its group ``value`` has ``least`` characters or more."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", least=39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]
BASE_KINDS = ("assign", "access", "hex")
MASK = "[secret]"
# Texts whose posting lists share one row of the index.
TEXTS_PER_BLOCK = 20_000
# A character class or a set of alternatives with more members than this counts as unknown text.
MOST_STRINGS = 32


def required_trigrams(pattern: str) -> list[set[frozenset[str]]]:
    """Clauses that a matching text fulfils, all of them: each asks for all trigrams of one of its sets.

    Letters are taken in lower case. No clause means that the pattern requires no trigram.
    """
    clauses: list[set[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        """End a stretch of known text: whatever follows it can be anything."""
        if all(len(s) >= 3 for s in strings):
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append({some for some in sets if not any(other < some for other in sets)})

    def known(item) -> set[str] | None:
        """The strings that a part of the pattern can match, null if they are too many."""
        kind, value = item
        if kind is syntax.LITERAL:
            return {chr(value).lower()}
        if kind is syntax.IN and all(k is syntax.LITERAL for k, _ in value):
            return {chr(c).lower() for _, c in value}
        if kind is syntax.SUBPATTERN:
            return joined(value[3])
        if kind is syntax.BRANCH:
            found = [joined(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if kind is syntax.MAX_REPEAT and value[1] == 1:
            inner = joined(value[2])
            return inner if inner is None or value[0] else inner | {""}
        return None

    def joined(items) -> set[str] | None:
        strings = {""}
        for item in items:
            more = known(item)
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                return None
            strings = {a + b for a, b in product(strings, more)}
        return strings

    strings = {""}
    for item in regex_parser.parse(pattern):
        more = known(item)
        if more is not None and len(strings) * len(more) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, more)}
        else:
            close(strings)
            strings = more if more is not None and len(more) <= MOST_STRINGS else {""}
    close(strings)
    return clauses


def candidates(texts: DataFrame, text: str, key: str, rules: list[Rule]) -> DataFrame:
    """(``key``, ``kinds``): the kinds of secret that the texts with this key may hold by their trigrams.

    The index covers every text and the trigrams that the rules ask for. Its posting lists are arrays
    of keys without repeats, kept in blocks of about ``TEXTS_PER_BLOCK`` texts.
    """
    wanted = {r.kind: clauses for r in rules if (clauses := required_trigrams(r.pattern))}
    trigrams = sorted({t for clauses in wanted.values() for clause in clauses for some in clause for t in some})
    postings = {t: f"texts_{i}" for i, t in enumerate(trigrams)}
    blocks = texts.count() // TEXTS_PER_BLOCK + 1
    low = texts.select(F.col(key).alias("key"), F.lower(text).alias("low"))
    index = low.groupBy(F.pmod("key", F.lit(blocks)).alias("block")).agg(
        *[F.collect_set(F.when(F.contains("low", F.lit(t)), F.col("key"))).alias(name) for t, name in postings.items()]
    )

    def holding(clause: set[frozenset[str]]) -> Column:
        return reduce(F.array_union, [reduce(F.array_intersect, [F.col(postings[t]) for t in sorted(some)]) for some in sorted(clause, key=sorted)])

    def possible(kind: str) -> Column:
        keys = reduce(F.array_intersect, map(holding, wanted[kind]))
        return F.transform(keys, lambda k: F.struct(k.alias("key"), F.lit(kind).alias("kind")))

    return index.select(F.inline(F.concat(*map(possible, wanted)))).groupBy(F.col("key").alias(key)).agg(F.collect_set("kind").alias("kinds"))


def no_spans() -> Column:
    return F.expr("cast(array() as array<struct<start: int, order: int, end: int, kind: string>>)")


def matches(text: Column, rule: Rule, order: int) -> Column:
    """The matches of one rule in a text as (start, order, end, kind), in code points, end exclusive.

    Splitting the text at the matches gives the text between them, and with it their places.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.value)).alias("value"),
    )
    none = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))

    def step(seen, part):
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.coalesce(F.length(part["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.array_append(seen["found"], span)).otherwise(seen["found"]).alias("found"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(parts, none, step, lambda seen: seen["found"])).otherwise(no_spans())


def find_secrets(df: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Add ``secrets`` to each row: an array of (start, order, end, kind), by start and then the order of the rules.

    Places are in code points, end exclusive. A null text has no secrets; every row is kept, and an
    existing column ``secrets`` is replaced.
    """
    rules = rules or RULES
    key, body, kinds = (unused_name(df, name) for name in ("text_key", "text_body", "text_kinds"))
    keyed = df.withColumn(body, text_or_empty(text)).withColumn(key, F.xxhash64(body))
    possible = candidates(keyed, body, key, rules).withColumnRenamed("kinds", kinds)
    found = [
        F.when(F.array_contains(kinds, r.kind), matches(F.col(body), r, i)).otherwise(no_spans()) if required_trigrams(r.pattern) else matches(F.col(body), r, i)
        for i, r in enumerate(rules)
    ]
    return keyed.join(possible, key, "left").withColumn("secrets", F.array_sort(F.concat(*found))).select(
        *[c for c in df.columns if c.lower() != "secrets"], "secrets"
    )


def mask_secrets(df: DataFrame, text: str = "text", mask: str = MASK) -> DataFrame:
    """Replace every span of ``secrets`` in the text by ``mask``; overlapping spans become one. Null texts stay null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(seen, span):
        between = F.substring(F.col(text), seen["at"] + 1, span["start"] - seen["at"])
        masked = F.concat(seen["done"], between, F.lit(mask))
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), F.when(span["start"] >= seen["at"], masked).otherwise(seen["done"]).alias("done"))

    masked = F.aggregate("secrets", start, step, lambda seen: F.concat(seen["done"], F.substring(F.col(text), seen["at"] + 1, F.length(text))))
    return df.withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(F.col(text)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document; report counts and places of the common kinds, and the places of all kinds."""
    found = find_secrets(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    common = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(spans_text(common), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans")
    )
