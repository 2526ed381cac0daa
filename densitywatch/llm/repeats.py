"""Remove passages that a corpus already holds, by parsing texts into factors copied from earlier ones.

Every text is cut into blocks at places that its own words select, so that a copied passage is cut
alike wherever it stands. The first occurrence of each block is the reference, and later blocks with
the same content are found by its hash. A passage may also end inside a block; so in blocks
without such a copy each window of words is looked up among the windows of the other blocks
cut at the same words.

Each text is then parsed from left to right. A factor follows one earlier text for as long as that
is the first to hold the words, across blocks and into their parts; of the factors that can go on
from a place, the one that reaches furthest is taken.
"""

from __future__ import annotations

from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from densitywatch.llm.corpus import WORD_GAP, map_slices, read_corpus, text_or_empty
from densitywatch.llm.fingerprints import Sequences, least_places, split_words, word_hashes
from densitywatch.session import checkpointed

# Words of the shortest passage that counts.
WIDTH = 20
# Words that select a cut; fewer make cuts rarer but select common phrases.
CUT_WORDS = 8
# Stands for a null id, and comes before all others.
NO_ID = -(2**63)


def cut_blocks(text: str | None, width: int) -> tuple[np.ndarray, ...]:
    """The blocks of a text: hash of the selecting words, hash of the content, first window, number of windows.

    Each window of ``width`` words belongs to the block of its smallest hash of ``CUT_WORDS`` words,
    so equal windows belong to blocks with equal selecting words.
    """
    sequences = Sequences(word_hashes(split_words(text)))
    grams = sequences.grams(min(CUT_WORDS, width))
    places = least_places(grams, width - min(CUT_WORDS, width) + 1)
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    counts = np.diff(starts, append=len(places))
    return grams[places[starts]].view(np.int64), sequences.hashes(starts, starts + counts + width - 1).view(np.int64), starts, counts


BLOCKS = "cut long, content long, id long, start int, windows int, again array<struct<id: long, start: int, windows: int>>"


def blocks_of(width: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each different block in some texts, with its first occurrence and, in ``again``, the others."""
    found = [(i, *cut_blocks(t, width)) for i, t in zip(rows.column("id").to_pylist(), rows.column("text").to_pylist())]
    cut, content, start, windows = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (1, 2, 3, 4))
    ids = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
    order = np.lexsort((start, ids, content))
    cut, content, start, windows, ids = (a[order] for a in (cut, content, start.astype(np.int32), windows.astype(np.int32), ids))
    first = np.diff(content, prepend=content[:1] - 1) != 0
    offsets = np.concatenate([[0], np.cumsum(~first)])[np.append(np.flatnonzero(first), len(first))]
    places = pa.StructArray.from_arrays([pa.array(a[~first]) for a in (ids, start, windows)], ["id", "start", "windows"])
    again = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), places)
    return pa.RecordBatch.from_arrays([*[pa.array(a[first]) for a in (cut, content, ids, start, windows)], again], ["cut", "content", "id", "start", "windows", "again"])


def windows_to_check(width: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """The hash and place of each window in the blocks that are checked window by window."""
    out = [[], [], []]
    for i, text, blocks in zip(*(rows.column(c).to_pylist() for c in ("id", "text", "blocks"))):
        grams = Sequences(word_hashes(split_words(text))).grams(width)
        at = [k for b in blocks if b["place"] is None for k in range(b["start"], min(b["start"] + b["windows"], len(grams)))]
        out[0].append(grams[at].view(np.int64))
        out[1].append(np.full(len(at), i, np.int64))
        out[2].append(np.array(at, np.int32))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)) if a else pa.array([], t) for a, t in zip(out, (pa.int64(), pa.int64(), pa.int32()))], ["window", "id", "start"])


def parse(copies: list[tuple[int, int, int, int]], n_words: int, width: int) -> list[tuple[int, int, int, int]]:
    """The factors of a text from left to right, as first word, end, source text and place there.

    ``copies`` has the runs of windows that an earlier text holds: first window, number of windows,
    source text and place there. Factors do not overlap, and cover every word of those windows.
    """
    runs = []
    for start, windows, source, place in sorted(copies):
        end = min(start + windows + width - 1, n_words)
        if runs and runs[-1][2:] == (source, place - start) and start < runs[-1][1] - width + 2:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]), source, place - start)
        else:
            runs.append((start, end, source, place - start))
    factors, at, k = [], 0, 0
    while k < len(runs):
        at, furthest = max(at, runs[k][0]), runs[k]
        while k < len(runs) and runs[k][0] <= at:
            furthest, k = max(furthest, runs[k], key=itemgetter(1)), k + 1
        _, end, source, shift = furthest
        if end > at:
            factors.append((at, end, source, at + shift))
            at = end
    return factors


REPEATS = "array<struct<start: int, end: int, source: long, source_start: int>>"


def cut_out(width: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Parse some texts and remove the words of their factors."""
    out = []
    for i, text, blocks, more in zip(*(rows.column(c).to_pylist() for c in ("id", "text", "blocks", "later"))):
        words = split_words(text)
        copies = [(b["start"], b["windows"], b["source"], b["place"]) for b in blocks if b["place"] is not None]
        factors = parse(copies + [(w["start"], 1, w["source"], w["place"]) for w in more or ()], len(words), width)
        ends = [0, *(f[1] for f in factors)]
        kept = [w for end, start in zip(ends, [*(f[0] for f in factors), len(words)]) for w in words[end:start]]
        repeats = [{"start": a, "end": b, "source": None if source == NO_ID else source, "source_start": place} for a, b, source, place in factors]
        out.append((i, repeats, len(words) - len(kept), b" ".join(kept).decode()))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())]))
    columns = list(zip(*out)) or [(), (), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), spans, pa.int64(), pa.string()))], ["id", "repeats", "n_removed", "kept"])


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """The texts that lose words: ``id``, ``repeats``, ``n_removed`` and the ``kept`` text.

    ``repeats`` has the copied spans of words, each with the text and the place where its words stand first.
    A word goes if it lies in a window of ``width`` words that also starts earlier: in a text with a
    smaller id, or further up in the same text. Ids are whole numbers; a null id counts as the
    smallest. Rows with equal ids count as one text and lose words at the same places. Null, empty
    and short texts lose nothing, and texts that lose nothing are not returned. Kept words are joined
    by single spaces.
    """
    docs = df.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), text_or_empty(text).alias("text"))
    blocks = map_slices(docs, partial(blocks_of, width), BLOCKS)
    # Rows of a very common block were joined above, within each slice of texts, before they meet here.
    cut = Window.partitionBy("cut")
    content = Window.partitionBy("cut", "content").orderBy("id", "start")
    placed = blocks.withColumn("alone", F.min("content").over(cut) == F.max("content").over(cut)).withColumn("first", F.first(F.struct("id", "start")).over(content))
    copied = F.struct("id", "start") != F.col("first")
    # Blocks without a source are looked up window by window.
    own = F.struct("id", "start", "windows", F.when(copied, F.col("first.id")).alias("source"), F.when(copied, F.col("first.start")).alias("place"))
    # A row that is there twice has its blocks at the same places again; those copy nothing.
    elsewhere = F.filter("again", lambda b: (b["id"] != F.col("first.id")) | (b["start"] != F.col("first.start")))
    others = F.transform(
        elsewhere, lambda b: F.struct(b["id"].alias("id"), b["start"].alias("start"), b["windows"].alias("windows"), F.col("first.id").alias("source"), F.col("first.start").alias("place"))
    )
    marked = placed.select(F.inline(F.concat(F.when(copied | ~F.col("alone"), F.array(own)).otherwise(F.array()), others)))
    per_text = marked.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "source", "place")).alias("blocks"))
    touched = checkpointed(docs.join(per_text, "id"), "touched")

    windows = checkpointed(map_slices(touched, partial(windows_to_check, width), "window long, id long, start int"), "windows")
    firsts = windows.groupBy("window").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = F.struct("start", F.col("first.id").alias("source"), F.col("first.start").alias("place"))
    later = windows.join(firsts, "window").where(F.struct("id", "start") != F.col("first")).groupBy("id").agg(F.collect_list(found).alias("later"))
    return map_slices(touched.join(later, "id", "left"), partial(cut_out, width), f"id long, repeats {REPEATS}, n_removed long, kept string").where("n_removed > 0")


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all documents; describe what is left of each."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    changed = remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_removed", F.sha2("kept", 256).alias("changed_sha256"))
    words = F.array_remove(F.split(text_or_empty("text"), WORD_GAP), "")
    whole = docs.select("doc_id", F.size(words).cast("long").alias("n_words"), F.sha2(F.array_join(words, " "), 256).alias("whole_sha256"))
    return whole.join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("changed_sha256", "whole_sha256").alias("kept_sha256")
    )
