"""Find near copies of texts with HyperMinHash: small registers of their word sequences, compared in bands.

The hashes of a text's shingles are dealt to buckets by their first bits. A bucket's register holds its least hash as
the number of leading zeros and the bits that follow the first one, a byte in all. Texts whose registers
agree in a whole band meet. How far all their registers agree, less what agrees by accident, estimates
their similarity, and pairs that may be near copies are confirmed on all their shingles.

Links only matter between texts that are not connected yet. So those that meet are first compared with the
most typical text among them, which connects most groups of copies. Then every two texts that met and are
still apart are looked at: components with pairs that may be near copies form families, and the texts of a
family are compared in blocks, by all their shingles. Tasks hand on which components they connect, not pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.llm.corpus import map_slices, read_corpus
from densitywatch.llm.fingerprints import Sequences, mixed, word_hashes
from densitywatch.llm.graph import components
from densitywatch.session import checkpointed

SHINGLE, SIMILARITY = 5, 0.85
BUCKETS, BUCKET_BITS = 128, 7
# A band agrees with probability 0.44 at similarity 0.85, and none of them does once in two million pairs.
BANDS, BAND = 25, 5
ZEROS, BITS = 15, 4
# The estimate has a deviation of 0.03 to 0.045 at similarity 0.85; pairs four and a half below it are not confirmed.
MARGIN = 0.2
# Texts that are compared with each other at a time.
PART = 1000
NO_ID = -(2**63)

# An empty bucket takes the register of the first filled one in its own fixed order of buckets, which it heads itself.
ORDERS = np.random.default_rng(11).permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
ORDERS = np.concatenate([np.arange(BUCKETS)[:, None], ORDERS], axis=1)
LIMITS = np.arange(1, BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The different shingles of a text with A-Z in lower case, as sorted hashes; a shorter text is one shingle."""
    words = word_hashes((text or "").encode().lower().split())
    return np.unique(Sequences(words).grams(min(size, max(1, len(words)))))


def registers(found: np.ndarray) -> np.ndarray:
    """The registers of a text from its sorted shingle hashes."""
    starts = np.concatenate([[0], np.searchsorted(found, LIMITS)])
    filled = np.diff(starts, append=len(found)) > 0
    least = found[np.minimum(starts, len(found) - 1)] << np.uint64(BUCKET_BITS)
    zeros = np.minimum(52 - np.frexp((least >> np.uint64(12)).astype(float))[1], ZEROS)
    # The first one is left out, for it is known; after the most zeros it may be a zero.
    rest = (least << (zeros + (zeros < ZEROS)).astype(np.uint64)) >> np.uint64(64 - BITS)
    values = (zeros.astype(np.uint64) << np.uint64(BITS) | rest).astype(np.uint8)
    return values[ORDERS[np.arange(BUCKETS), filled[ORDERS].argmax(axis=1)]]


def accidents() -> np.ndarray:
    """The probability that two registers of different hashes are equal, by twice the binary logarithm of both buckets' sizes."""
    steps = np.arange(2**BITS + 1) / 2**BITS
    ends = np.concatenate([[2.0 ** -(z + 1) * (1 + steps) for z in range(ZEROS)], [2.0**-ZEROS * steps]])
    above = np.array([(1 - ends) ** size for size in 2.0 ** (np.arange(48) / 2)])
    found = (above[:, :, :-1] - above[:, :, 1:]).reshape(len(above), -1)
    return found @ found.T


ACCIDENTS = accidents()


def estimates(rows: np.ndarray, sizes: np.ndarray, other: np.ndarray, other_size: int) -> np.ndarray:
    """The similarity of each of ``rows`` to another text, without the registers that agree by accident."""
    level = lambda n: np.log2(np.maximum(n / BUCKETS, 1) ** 2).astype(int)
    accident = ACCIDENTS[level(sizes), level(np.array(other_size))]
    return ((rows == other).mean(axis=1) - accident) / (1 - accident)


def describe(size: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Number of shingles, a hash of all of them and the registers of each text; the last two are null without words."""
    sizes, contents, values = [], [], []
    for text in rows.column("text").to_pylist():
        found = shingles(text, size)
        sizes.append(len(found))
        contents.append(content(found) if len(found) else None)
        values.append(registers(found).tobytes() if len(found) else None)
    return pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.int64()), pa.array(values, pa.binary())], ["id", "size", "content", "registers"])


def content(found: np.ndarray) -> int:
    return int((mixed(np.array([found.sum(dtype=np.uint64)])) + np.uint64(len(found))).view(np.int64)[0])


def unpacked(members: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = np.frombuffer(b"".join(m["registers"] for m in members), np.uint8).reshape(-1, BUCKETS)
    return np.array([m["content"] for m in members]), np.array([m["size"] for m in members]), values


def pair_batch(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def compare_with_typical(least: float, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Pairs of the most typical text of each group with the others that may be near copies of it."""
    pairs = []
    for members in rows.column("members").to_pylist():
        ids, sizes, values = unpacked(members)
        typical = 0
        if len(ids) > 2:
            common = np.array([np.bincount(column).argmax() for column in values.T])
            agreeing = (values == common).sum(axis=1)
            typical = np.lexsort((ids, -agreeing))[0]
        near = estimates(values, sizes, values[typical], sizes[typical]) >= least
        near[typical] = False
        pairs.append((np.full(near.sum(), ids[typical]), ids[near]))
    return pair_batch(pairs)


def connections(roots: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """A tree of the components that the pairs (``roots``, ``others``) connect."""
    top, tree = {}, []

    def find(node: int) -> int:
        while top.setdefault(node, node) != node:
            top[node] = node = top[top[node]]
        return node

    for a, b in np.unique(np.stack([roots, others], axis=1), axis=0).tolist():
        x, y = find(a), find(b)
        if x != y:
            top[x] = y
            tree.append((a, b))
    return tree


def root_batch(tree: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([t[k] for t in tree], pa.int64()) for k in (0, 1)], ["a", "b"])


def may_connect(least: float, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Components with texts that met and may be near copies, of each group's ``askers`` and ``members``."""
    tree = []
    for members, askers in zip(rows.column("members").to_pylist(), rows.column("askers").to_pylist()):
        _, sizes, values = unpacked(members)
        root, pairs = np.array([m["root"] for m in members]), []
        for asker in askers:
            near = estimates(values, sizes, np.frombuffer(asker["registers"], np.uint8), asker["size"]) >= least
            found = np.unique(root[near & (root != asker["root"])])
            pairs.append(np.stack([np.full(len(found), asker["root"]), found]))
        tree += connections(*np.concatenate(pairs, axis=1)) if pairs else []
    return root_batch(tree)


# Columns of shingles that are compared at a time.
COLUMNS = 4096


def connect(similarity: float, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Components that near copies connect, from comparing each block's askers with its members by all shingles."""
    tree = []
    for texts in rows.column("texts").to_pylist():
        sets = [unpack_shingles(t["shingles"]) for t in texts]
        sizes, root = np.array([len(x) for x in sets]), np.array([t["root"] for t in texts])
        asks, own = (np.flatnonzero([t[c] for t in texts]) for c in ("asks", "own"))
        if not len(asks) or not len(own):
            continue
        _, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        text = np.repeat(np.arange(len(sets)), sizes)
        shared = np.flatnonzero(held[token] > 1)
        shared = shared[np.argsort(token[shared], kind="stable")]
        text, token = text[shared], np.unique(token[shared], return_inverse=True)[1]
        common = np.zeros((len(asks), len(own)), np.float32)
        for first in range(0, int(token.max(initial=-1)) + 1, COLUMNS):
            start, end = np.searchsorted(token, [first, first + COLUMNS])
            holds = np.zeros((len(sets), COLUMNS), np.float32)
            holds[text[start:end], token[start:end] - first] = 1
            common += holds[asks] @ holds[own].T
        either = sizes[asks][:, None] + sizes[own][None, :] - common.astype(float)
        a, b = np.nonzero((common / either >= similarity - 1e-12) & (root[asks][:, None] != root[own][None, :]))
        tree += connections(root[asks][a], root[own][b])
    return root_batch(tree)


def pack_shingles(size: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """The first 48 bits of each shingle hash of a text, beside the hash of them all."""
    found = [shingles(text, size) for text in rows.column("text").to_pylist()]
    packed = [f.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for f in found]
    return pa.RecordBatch.from_arrays([pa.array([content(f) for f in found], pa.int64()), pa.array(packed, pa.binary())], ["content", "shingles"])


def unpack_shingles(packed: bytes) -> np.ndarray:
    full = np.zeros((len(packed) // 6, 8), np.uint8)
    full[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return full.view("<u8").ravel()


def confirm(similarity: float, rows: pa.RecordBatch) -> pa.RecordBatch:
    """The pairs whose sets of shingles are similar enough."""
    keep = []
    for a, b in zip(rows.column("set_a").to_pylist(), rows.column("set_b").to_pylist()):
        both = np.sort(np.concatenate([unpack_shingles(a), unpack_shingles(b)]), kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        keep.append(shared / (len(both) - shared) >= similarity - 1e-12)
    return rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def packed_sets(used: DataFrame, unique: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``content`` and the packed shingles of the texts that ``used`` names."""
    texts = docs.join(unique.join(used, "content", "left_semi").select("id"), "id", "left_semi").select("text")
    return checkpointed(map_slices(texts, partial(pack_shingles, size), "content long, shingles binary").dropDuplicates(["content"]), "shingles")


def typical_links(met: DataFrame, unique: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links of the texts that met with the most typical ones among them."""
    members = met.join(unique, "content").groupBy("band", "part").agg(F.collect_list(F.struct("content", "size", "registers")).alias("members"))
    pairs = map_slices(members.where(F.size("members") > 1), partial(compare_with_typical, similarity - MARGIN), "a long, b long")
    pairs = checkpointed(pairs.distinct(), "pairs")
    sets = packed_sets(pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct(), unique, docs, size)
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return checkpointed(map_slices(both, partial(confirm, similarity), "a long, b long"), "links")


def with_main(rows: DataFrame, group: str) -> DataFrame:
    """The ``rows`` of groups with several roots; ``asks`` marks those outside the group's largest component.

    Also adds the numbers of the group's rows, ``n``, and of those that ask, ``n_asks``.
    """
    counts = rows.groupBy(group, "root").agg(F.count(F.lit(1)).alias("n"))
    mains = counts.groupBy(group).agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("roots"))
    mains = mains.where("roots > 1").select(group, "main.root", "n", (F.col("n") - F.col("main.n")).alias("n_asks")).withColumnRenamed("root", "main")
    return rows.join(mains, group).withColumn("asks", F.col("root") != F.col("main")).drop("main")


def in_blocks(rows: DataFrame, group: str, block: int) -> DataFrame:
    """Copy the ``rows`` of :func:`with_main` so that each block of those that ask meets each block of all rows.

    In each pair of blocks (``group``, ``ask_block``, ``own_block``), ``asks`` marks the first and ``own`` the second.
    """
    blocks, ask_blocks = F.ceil(F.col("n") / block), F.ceil(F.col("n_asks") / block)
    home, ask_home = (F.pmod(F.xxhash64("content", group), n) for n in (blocks, ask_blocks))
    meets = F.transform(F.sequence(F.lit(0), ask_blocks - 1), lambda i: F.struct(i.cast("long").alias("ask_block"), home.alias("own_block")))
    asked = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(ask_home.alias("ask_block"), i.cast("long").alias("own_block")))
    placed = rows.withColumns({"home": home, "ask_home": ask_home}).select("*", F.inline(F.when(F.col("asks"), F.array_union(meets, asked)).otherwise(meets)))
    return placed.withColumns({"asks": F.col("asks") & (F.col("ask_home") == F.col("ask_block")), "own": F.col("home") == F.col("own_block")})


def links_across(met: DataFrame, rooted: DataFrame, unique: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The links that are left between components (``rooted`` has the ``root`` of each text)."""
    apart = in_blocks(with_main(met.select("content", "band").join(rooted, "content"), "band"), "band", PART)
    member = F.struct("content", "size", "registers", "root")
    groups = apart.join(unique, "content").groupBy("band", "ask_block", "own_block").agg(
        F.collect_list(F.when(F.col("own"), member)).alias("members"), F.collect_list(F.when(F.col("asks"), member)).alias("askers")
    )
    groups = groups.where((F.size("members") > 0) & (F.size("askers") > 0))
    families = components(checkpointed(map_slices(groups, partial(may_connect, similarity - MARGIN), "a long, b long").distinct(), "families"))
    families = families.select(F.col("id").alias("root"), F.col("root").alias("family"))
    relatives = checkpointed(rooted.join(families, "root"), "relatives")
    sets = packed_sets(relatives.select("content"), unique, docs, size)
    blocks = in_blocks(with_main(relatives, "family"), "family", PART).join(sets, "content").groupBy("family", "ask_block", "own_block")
    texts = blocks.agg(F.collect_list(F.struct("root", "asks", "own", "shingles")).alias("texts"))
    return checkpointed(map_slices(texts.select("texts"), partial(connect, similarity), "a long, b long"), "links")


def near_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """Each text's component of near copies: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their sets of ``size``-word shingles have a Jaccard similarity of ``similarity`` or more.
    ``component_id`` is the smallest id among the texts connected by links, and ``kept`` marks the text that has
    it. Texts without words, nulls included, are linked with nothing. Ids are whole numbers; null ids count
    as one smallest id. Every row is judged by its own text, also where ids repeat. Other columns are ignored.
    """
    docs = df.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).cast("string").alias("text"))
    sets = checkpointed(map_slices(docs, partial(describe, size), "id long, size long, content long, registers binary"), "registers")
    # Texts with equal sets are one from here on.
    unique = sets.where("size > 0").groupBy("content").agg(F.min(F.struct("id", "size", "registers")).alias("one"))
    unique = checkpointed(unique.select("content", "one.*"), "unique")

    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("registers", b * BAND + 1, BAND)) for b in range(BANDS)])
    placed = unique.select("content", F.explode(bands).alias("band"))
    sizes = placed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = checkpointed(placed.join(sizes, "band").withColumn("part", F.pmod(F.xxhash64("content", "band"), F.ceil(F.col("n") / PART))), "met")

    def rooted(linked: DataFrame) -> DataFrame:
        roots = components(linked).withColumnRenamed("id", "content")
        return unique.select("content").join(roots, "content", "left").select("content", F.coalesce("root", "content").alias("root"))

    linked = typical_links(met, unique, docs, size, similarity)
    linked = linked.union(links_across(met, checkpointed(rooted(linked), "roots"), unique, docs, size, similarity))
    roots = rooted(linked).join(unique.select("content", "id"), "content")
    named = roots.join(roots.groupBy("root").agg(F.min("id").alias("component")), "root").select("content", "component")
    component = F.coalesce("component", "id")
    return sets.join(named, "content", "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(doc_id), F.col("size").alias("n_shingles"),
        F.when(component != NO_ID, component).alias("component_id"), (component == F.col("id")).alias("kept"),
    )


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near copies over all documents."""
    return near_copies(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
