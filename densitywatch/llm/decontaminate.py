"""Find benchmark passages in training texts with a Wu-Manber search over words.

All benchmark windows of one length are searched together. The last two words under the search
window decide how far it may jump: a pair that no benchmark window holds skips nearly a whole
window. Where the pair may end a window, the last words select a bucket of benchmark positions,
and comparing the words themselves confirms or refutes each of them.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.llm.corpus import read_corpus, text_or_empty
from densitywatch.session import checkpointed

WINDOW = 13
# Words of a window's end that select its bucket.
SUFFIX = 4
# Characters of benchmark text that one set of search tables holds; more text is searched in several sets.
BLOCK_CHARS = 4_000_000
# Sets of search tables that are broadcast at a time. Items beyond them are searched in further passes over the texts.
BLOCKS_HELD = 4

# Letters A-Z become lower case; every other ASCII character but letters and digits separates words.
FOLD = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def folded_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class WindowSearch:
    """Search tables for the windows of some benchmark items, one set for each window length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.items = items
        self.window = window
        self.words = [folded_words(text) for _, text in items]
        self.tables = []
        for length in sorted({min(window, len(w)) for w in self.words if w}):
            jumps: dict[tuple, int] = {}
            buckets: dict[tuple, list] = defaultdict(list)
            block = min(2, length)
            for item, words in enumerate(self.words):
                if min(window, len(words)) != length:
                    continue
                for end in range(block, len(words) + 1):
                    key = tuple(words[end - block : end])
                    jumps[key] = min(jumps.get(key, length), max(0, length - end))
                    if end >= length:
                        buckets[tuple(words[max(end - SUFFIX, end - length) : end])].append((item, end))
            self.tables.append((length, block, jumps, dict(buckets)))

    def __reduce__(self):
        return WindowSearch, (self.items, self.window)

    def occurrences(self, words: list[bytes]) -> list[tuple[str | None, int, int]]:
        """Item id, first word and end of each stretch of ``words`` that an item's windows cover."""
        covered: dict[int, list[list[int]]] = {}
        n = len(words)
        for length, block, jumps, buckets in self.tables:
            end, far, suffix = length, length - block + 1, min(SUFFIX, length)
            while end <= n:
                jump = jumps.get(tuple(words[end - block : end]), far)
                if jump:
                    end += jump
                    continue
                for item, at in buckets.get(tuple(words[end - suffix : end]), ()):
                    if self.words[item][at - length : at] == words[end - length : end]:
                        spans = covered.setdefault(item, [])
                        if spans and spans[-1][1] >= end - length:
                            spans[-1][1] = end
                        else:
                            spans.append([end - length, end])
                end += 1
        return [(self.items[i][0], start, end) for i, spans in covered.items() for start, end in spans]


KIND = pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def search(block, text: Column) -> Column:
    """The number of words of a text, and its matches with the items of a broadcast set of search tables."""

    @F.arrow_udf("n_words long, matches array<struct<item: string, start: int, end: int>>")
    def matches(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for t in texts:
            words = folded_words(t.as_py())
            counts.append(len(words))
            found.append([dict(zip(("item", "start", "end"), m)) for m in block.value.occurrences(words)])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, pa.list_(KIND))], ["n_words", "matches"])

    return matches(text)


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Add ``n_words`` and ``matches`` to each text: the stretches of words that occur in the items.

    A match is (item, start, end) in words, end exclusive: a stretch of the text covered by windows
    of ``window`` consecutive words of one item. An item with fewer words is one window. Nulls and
    texts without words match nothing; items without an id match with a null id. Existing columns
    named ``n_words`` or ``matches`` are replaced.

    At most ``BLOCKS_HELD`` sets of search tables are held at a time. With more items, the matches of
    all but the last are written down, by a digest of the text, before the next are searched.
    """
    spark, whole = docs.sparkSession, text_or_empty(text)
    items = items.select(F.col(item_id).cast("string").alias("item"), text_or_empty(item_text).alias("words"))
    blocks = (items.agg(F.sum(F.length("words"))).first()[0] or 0) // BLOCK_CHARS + 1
    held, written = [], []
    for k in range(blocks):
        if len(held) == BLOCKS_HELD:
            parts = [search(b, whole)["matches"].alias(f"part_{i}") for i, b in enumerate(held)]
            found = docs.select(F.md5(whole).alias("digest"), *parts)
            found = found.select("digest", F.concat(*[f"part_{i}" for i in range(len(held))]).alias("matches"))
            written.append(checkpointed(found.where(F.size("matches") > 0), "matches"))
            for b in held:
                b.destroy()
            held = []
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == k).distinct().collect()
        held.append(spark.sparkContext.broadcast(WindowSearch([tuple(r) for r in rows], window)))

    kept = [c for c in docs.columns if c.lower() not in ("n_words", "matches")]
    parts = [f"__block_{k}" for k in range(len(held))]
    found = docs.select(*kept, *[search(b, whole).alias(p) for b, p in zip(held, parts)])
    matches = [F.col(f"{p}.matches") for p in parts]
    for k, earlier in enumerate(written):
        earlier = earlier.groupBy(F.col("digest").alias(f"__digest_{k}")).agg(F.first("matches").alias(f"__earlier_{k}"))
        found = found.join(earlier, F.md5(whole) == F.col(f"__digest_{k}"), "left")
        matches.append(F.coalesce(f"__earlier_{k}", F.array().cast("array<struct<item: string, start: int, end: int>>")))
    return found.select(*kept, F.col(f"{parts[0]}.n_words").alias("n_words"), F.concat(*matches).alias("matches"))


def covered_words(matches: str) -> Column:
    """How many words lie inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    none = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans,
        none,
        lambda seen, m: F.struct(
            (seen["hit"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], seen["upto"]))).alias("hit"),
            F.greatest(seen["upto"], m["end"]).alias("upto"),
        ),
        lambda seen: seen["hit"].cast("long"),
    )


def judge(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``find_items`` with ``n_hit``, the item ids found and the verdict: at least a twentieth of the words are hit."""
    found = find_items(docs, items, text).withColumn("n_hit", covered_words("matches"))
    ids = F.array_sort(F.array_distinct(F.array_compact(F.col("matches.item"))))
    return found.withColumn("items", ids).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document against every benchmark item."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judge(docs, read_corpus(spark, tables_dir, "benchmark"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
