"""Find texts that share most of their word sequences: a Jaccard join over five-word shingles.

Sets are split on shared tokens along sampled paths. In each run, every set samples one of its
shingles by hash, and sets with the same choice stay together; groups that are still large are split
on a second and a third choice. Sets meet in a run with a probability near their similarity, so
several independent runs find practically all pairs. Groups of sets that meet are then compared
exactly, set by set, in blocks of bounded size.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.llm.corpus import map_slices, read_corpus, text_or_empty
from densitywatch.llm.fingerprints import Sequences, mixed, split_words, word_hashes
from densitywatch.llm.graph import components
from densitywatch.session import checkpointed

SHINGLE = 5
SIMILARITY = 0.8
# Choices on the longest path, and the share of pairs at the limit that no run may bring together.
DEPTH, MISSED = 3, 0.001
# Hashed choices kept of each set; agreement of two sketches estimates similarity within about 0.06.
SKETCH = 48
# Sets in a group that is not split further, and in a block that is compared at once.
GROUP, BLOCK = 500, 500


def runs_for(similarity: float) -> int:
    """Independent runs that find practically all pairs: sets share all choices of a run with probability ``similarity ** DEPTH``."""
    return math.ceil(math.log(MISSED) / math.log1p(-min(similarity, 0.999) ** DEPTH))


def least_agreement(similarity: float) -> float:
    """Sketches that agree less belong to sets that are not compared: over four deviations below the limit."""
    return similarity - 4.33 * math.sqrt(similarity * (1 - similarity) / SKETCH)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The different shingles of a text; one with fewer words is a single shingle, one without words has none."""
    words = word_hashes(split_words(text))
    return np.unique(Sequences(words).grams(min(size, max(1, len(words)))))


SETS = "id long, content long, paths array<long>, sketch binary"


def describe(size: int, runs: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Fingerprint, sampled paths (by run, then depth) and sketch of each text that has words."""
    out = []
    factors = (mixed(np.arange(1, max(SKETCH, runs * DEPTH) + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
    for i, text in zip(rows.column("id").to_pylist(), rows.column("text").to_pylist()):
        found = shingles(text, size)
        if not len(found):
            continue
        choice = np.full(len(factors), 2**64 - 1, np.uint64)
        for part in np.array_split(found, -(-len(found) // 4000)):
            choice = np.minimum(choice, (part * factors).min(axis=1))
        paths, path = [], np.arange(runs, dtype=np.uint64)
        for depth in range(DEPTH):
            path = mixed(path + choice[depth * runs : (depth + 1) * runs])
            paths.append(path)
        content = mixed(np.array([found.sum(dtype=np.uint64)])) + np.uint64(len(found))
        out.append((i, int(content.view(np.int64)[0]), np.stack(paths, axis=1).ravel().view(np.int64).tolist(), (mixed(choice[:SKETCH]) & np.uint64(255)).astype(np.uint8).tobytes()))
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, kinds)], ["id", "content", "paths", "sketch"])


def roots(linked, n: int) -> list[int]:
    """The first member of each member's connected group; ``linked(i)`` marks the members linked to ``i``."""
    root = np.full(n, -1)
    for first in range(n):
        if root[first] < 0:
            root[first], waiting = first, [first]
            while waiting:
                new = np.flatnonzero(linked(waiting.pop()) & (root < 0))
                root[new] = first
                waiting.extend(new.tolist())
    return root.tolist()


def link_group(agreement: float, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Links between the sets of each group whose sketches agree, as a tree."""
    a, b = [], []
    for members in rows.column("members").to_pylist():
        ids = [m["id"] for m in members]
        sketches = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint8).reshape(len(ids), SKETCH)
        for i, r in enumerate(roots(lambda k: (sketches == sketches[k]).mean(axis=1) >= agreement, len(ids))):
            if r != i:
                a.append(ids[i])
                b.append(ids[r])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def meet(sets: DataFrame, similarity: float) -> DataFrame:
    """Edges between sets that meet in a run and whose sketches agree."""
    rows = sets.select("id", F.explode(F.sequence(F.lit(0), F.lit(runs_for(similarity) - 1))).alias("run"), "paths")
    rows = rows.select("id", "run", *[F.get("paths", F.col("run") * DEPTH + d).alias(f"path_{d}") for d in range(DEPTH)])
    groups = []
    for depth in range(DEPTH):
        path = f"path_{depth}"
        sizes = rows.groupBy(path).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sized = rows.join(sizes, path)
        if depth < DEPTH - 1:
            groups.append(sized.where(F.col("n") <= GROUP).select("id", F.col(path).alias("place")))
            rows = checkpointed(sized.where(F.col("n") > GROUP).drop("n"), "large")
        else:
            # What no choice splits is dealt out at random, differently in each run.
            part = F.pmod(F.xxhash64("id", "run"), F.ceil(F.col("n") / GROUP))
            groups.append(sized.select("id", F.xxhash64(path, part).alias("place")))
    placed = groups[0]
    for more in groups[1:]:
        placed = placed.union(more)
    members = placed.join(sets.select("id", "sketch"), "id").groupBy("place").agg(F.collect_list(F.struct("id", "sketch")).alias("members"))
    return map_slices(members.where(F.size("members") > 1).select("members"), partial(link_group, least_agreement(similarity)), "a long, b long")


def compare(similarity: float, table: pa.Table) -> pa.Table:
    """Compare all sets of each pair of blocks; count each set's links and name the first set it is connected with."""
    out = []
    order = sorted(table.to_pylist(), key=lambda r: (r["root"], r["low"], r["high"], r["id"]))
    keys = [(r["root"], r["low"], r["high"]) for r in order]
    bounds = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
    for start, end in zip(bounds, bounds[1:]):
        rows = order[start:end]
        sets = [np.frombuffer(r["shingles"], np.uint32) for r in rows]
        sizes, copies, block = (np.array(x) for x in ([len(s) for s in sets], [r["copies"] for r in rows], [r["block"] for r in rows]))
        _, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        member = np.repeat(np.arange(len(rows)), sizes)
        shared = held[token] > 1
        _, token = np.unique(token[shared], return_inverse=True)
        member, common = member[shared], np.zeros((len(rows), len(rows)), np.float32)
        for first in range(0, int(token.max(initial=-1)) + 1, 4096):
            part = (token >= first) & (token < first + 4096)
            holds = np.zeros((len(rows), 4096), np.float32)
            holds[member[part], token[part] - first] = 1
            common += holds @ holds.T
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if rows[0]["low"] != rows[0]["high"]:  # pairs within a block are compared where it meets itself
            linked &= block[:, None] != block[None, :]
        links = (linked * copies[None, :]).sum(axis=1)
        out += [(r["id"], rows[k]["id"], int(n)) for r, k, n in zip(rows, roots(lambda k: linked[k], len(rows)), links)]
    return pa.table([pa.array(c, pa.int64()) for c in (list(zip(*out)) or [()] * 3)], ["a", "b", "links"])


def add_shingles(size: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    packed = [np.unique((shingles(t, size) >> np.uint64(32)).astype(np.uint32)).tobytes() for t in rows.column("text").to_pylist()]
    return pa.RecordBatch.from_arrays([*[rows.column(c) for c in ("id", "copies", "root", "block", "blocks")], pa.array(packed, pa.binary())], ["id", "copies", "root", "block", "blocks", "shingles"])


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """The class and the links of every text: ``doc_id``, ``class_id``, ``n_links``.

    ``n_links`` counts the other texts whose sets of ``size``-word shingles have a Jaccard similarity
    of ``similarity`` or more, equal texts included. Texts connected by links form a class, named by
    its smallest id. Texts without words, nulls included, have no links. Ids are whole numbers and
    must differ; of rows with equal ids each counts as a copy, and null ids as one smallest id.
    """
    docs = df.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("id"), text_or_empty(text).alias("text"))
    sets = checkpointed(map_slices(docs, partial(describe, size, runs_for(similarity)), SETS), "sets")
    # Equal sets are joined first: only one of them is compared with others.
    classes = checkpointed(sets.groupBy("content").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "equal")
    different = checkpointed(sets.join(classes.select("id", "content"), ["id", "content"]).dropDuplicates(["id"]), "different")
    groups = components(checkpointed(meet(different, similarity), "met"))

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    members = groups.join(sizes, "root").join(classes.select("id", "copies"), "id").select(
        "id", "copies", "root", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), blocks.alias("blocks")
    )
    rows = docs.join(members.dropDuplicates(["id"]), "id").select("id", "copies", "root", "block", "blocks", "text")
    rows = checkpointed(map_slices(rows, partial(add_shingles, size), "id long, copies long, root long, block int, blocks int, shingles binary").dropDuplicates(["id"]), "members")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = rows.select("*", other.alias("other")).select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    # A row is copied to each pair of blocks it is in, and a task takes a bounded number of copies.
    tasks = (rows.agg(F.sum("blocks")).first()[0] or 0) // (4 * BLOCK) + 1
    compared = pairs.groupBy(F.pmod(F.xxhash64("root", "low", "high"), F.lit(tasks))).applyInArrow(lambda t: compare(similarity, t), "a long, b long, links long")
    compared = checkpointed(compared, "compared")
    linked = compared.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links")).join(components(compared), "id")

    named = classes.join(linked, "id", "left").select("content", F.coalesce("root", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = sets.select("id", "content").join(named, "content").select("id", "class_id", "n_links").dropDuplicates(["id"])
    return docs.select("id").join(known, "id", "left").select(F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
