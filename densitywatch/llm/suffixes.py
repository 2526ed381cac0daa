"""Find passages that a corpus holds more than once, with a sparse suffix array.

Only the suffixes at places that the text itself selects are kept: the smallest hash of ``HEAD``
words in every stretch, so that copies of a passage keep the same suffixes. Kept suffixes that start
alike are sorted by how they go on, compared with each other, and extended to the left and to the
right. Where too many start alike to compare them all, as in a common notice, each window of words
around them is looked up by its hash instead, which finds the same passages.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.llm.corpus import map_slices, read_corpus, text_or_empty
from densitywatch.llm.fingerprints import Sequences, least_places, split_words, word_hashes
from densitywatch.session import checkpointed

# Words of the shortest passage that counts, and of the stretch that selects a suffix.
LEAST, HEAD = 50, 20
# Most suffixes with the same head that are compared pair by pair.
FEW = 9


def selected_suffixes(sequences: Sequences, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the head at each place, and the place of the suffix that each window of ``least`` words keeps."""
    grams = sequences.grams(HEAD)
    return grams.view(np.int64), least_places(grams, least - HEAD + 1)


def suffix_heads(least: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    found = []
    for text in rows.column("text").to_pylist():
        heads, selected = selected_suffixes(Sequences(word_hashes(split_words(text))), least)
        found.append(heads[np.unique(selected)])
    ids = np.repeat(rows.column("id").to_numpy(), [len(h) for h in found])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *found])), pa.array(ids)], ["head", "id"])


KEYED = "key long, id long, place int, right binary, left binary"


def keyed_places(least: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """The kept suffixes whose head a ``few`` share, by head, and the windows that keep one of ``many``, by content.

    A suffix has 31 bits of every word around it: ``right`` has the next ``least`` words, ``left`` the
    words before in reverse order; code 0 marks the end of the text. A window has neither.
    """
    windows, suffixes, codes_right, codes_left = [], [], [np.zeros((0, least), np.uint32)], [np.zeros((0, least), np.uint32)]
    end = np.zeros(least, np.uint32)
    for i, text, few, many in zip(*(rows.column(c).to_pylist() for c in ("id", "text", "few", "many"))):
        words = word_hashes(split_words(text))
        sequences = Sequences(words)
        heads, selected = selected_suffixes(sequences, least)
        if many:
            starts = np.flatnonzero(np.isin(heads[selected], many))
            windows.append((sequences.hashes(starts, starts + least).view(np.int64), np.full(len(starts), i), starts))
        if few:
            places = np.unique(selected)
            places = places[np.isin(heads[places], few)]
            suffixes.append((heads[places], np.full(len(places), i), places))
            codes = np.concatenate([end, (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1), end])
            around = np.lib.stride_tricks.sliding_window_view(codes, least)
            codes_right.append(around[places + least])
            codes_left.append(around[places][:, ::-1])
    key, ids, place = (np.concatenate([np.zeros(0, np.int64), *a]) for a in (list(zip(*windows, *suffixes)) or [()] * 3))

    def binary(codes: list[np.ndarray]) -> pa.Array:
        table = np.concatenate(codes)
        full = pa.Array.from_buffers(pa.binary(4 * least), len(table), [None, pa.py_buffer(table.tobytes())])
        return pa.concat_arrays([pa.nulls(len(key) - len(table), pa.binary()), full.cast(pa.binary())])

    columns = [pa.array(key), pa.array(ids), pa.array(place.astype(np.int32)), binary(codes_right), binary(codes_left)]
    return pa.RecordBatch.from_arrays(columns, ["key", "id", "place", "right", "left"])


def common_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading codes two rows share, up to the end of either text."""
    same = (a == b) & (a > 0)
    return np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1))


def compare_suffixes(least: int, batches):
    """Spans of words around sorted suffixes that another with the same head shares; ``later`` if that one comes earlier in the corpus."""
    before = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([before, table]).combine_chunks() if before is not None else table
        # All that the next batch can still have to be compared with.
        before = table.slice(max(0, table.num_rows - FEW + 1))
        n = table.num_rows
        head, ids, place = (table.column(c).to_numpy() for c in ("key", "id", "place"))
        right, left = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint32).reshape(n, least) for c in ("right", "left"))
        reach = {later: np.zeros((2, n), np.int64) for later in (False, True)}
        for step in range(1, min(FEW, n)):
            a = np.flatnonzero(head[:-step] == head[step:])
            b = a + step
            to_right, to_left = common_length(right[a], right[b]), common_length(left[a], left[b])
            long = to_right + to_left >= least
            a, b, lengths = a[long], b[long], np.stack([to_left[long], to_right[long]])
            a_first = (ids[a] < ids[b]) | ((ids[a] == ids[b]) & (place[a] < place[b]))
            b_first = (ids[b] < ids[a]) | ((ids[a] == ids[b]) & (place[b] < place[a]))
            for rows, later in ((a, b_first), (b, a_first)):
                reach[False][:, rows] = np.maximum(reach[False][:, rows], lengths)
                reach[True][:, rows[later]] = np.maximum(reach[True][:, rows[later]], lengths[:, later])
        for later, (to_left, to_right) in reach.items():
            found = to_right > 0
            spans = [ids[found], (place - to_left)[found].astype(np.int32), (place + to_right)[found].astype(np.int32), np.full(found.sum(), later)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in spans], ["id", "start", "end", "later"])


def joined(spans: pa.ListArray) -> pa.ListArray:
    """The spans of each row in order, with those that touch or overlap joined."""
    # Each row's places lie beyond all those of the row before.
    shift = np.repeat(np.arange(len(spans)) << 32, spans.value_lengths().to_numpy())
    start, end = (a.to_numpy() + shift for a in spans.flatten().flatten())
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    first = start > np.append(-1, end[:-1])
    start, end = start[first], end[np.append(first[1:], True)[: len(first)]]
    offsets = np.searchsorted(start, np.arange(len(spans) + 1) << 32).astype(np.int32)
    places = [pa.array((a & 0xFFFFFFFF).astype(np.int32)) for a in (start, end)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(places, ["start", "end"]))


def join_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([rows.column("id"), joined(rows.column("repeats")), joined(rows.column("later"))], ["id", "repeats", "later"])


def repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """The texts that hold a passage of ``least`` words or more that the corpus holds elsewhere too.

    Returns ``doc_id``, ``repeats`` (all such spans of words, end exclusive) and ``later`` (those with
    an earlier copy: in a text with a smaller id, or further up in the same text); removing ``later``
    leaves one copy. Ids are whole numbers; a null id counts as the smallest, and rows with equal ids
    share their spans. Null, empty and short texts have no passages.
    """
    docs = df.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("id"), text_or_empty(text).alias("text"))
    heads = checkpointed(map_slices(docs, partial(suffix_heads, least), "head long, id long"), "heads")
    common = heads.groupBy("head").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = lambda kind: F.collect_set(F.when(kind, F.col("head")))
    per_text = heads.join(common, "head").groupBy("id").agg(shared(F.col("n") <= FEW).alias("few"), shared(F.col("n") > FEW).alias("many"))
    keyed = checkpointed(map_slices(docs.join(per_text, "id"), partial(keyed_places, least), KEYED), "suffixes")

    ordered = keyed.where("right IS NOT NULL").repartition("key").sortWithinPartitions("key", "right", "left", "id", "place")
    compared = ordered.mapInArrow(partial(compare_suffixes, least), "id long, start int, end int, later boolean")
    windows = keyed.where("right IS NULL").select("key", "id", "place")
    firsts = windows.groupBy("key").agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = F.struct("id", "place") > F.col("first")
    looked_up = windows.join(firsts, "key").select("id", F.col("place").alias("start"), (F.col("place") + least).alias("end"), later.alias("later"))
    spans = compared.unionByName(looked_up)
    span = F.struct("start", "end")
    found = spans.groupBy("id").agg(F.collect_list(span).alias("repeats"), F.collect_list(F.when(F.col("later"), span)).alias("later"))
    spans = "array<struct<start: int, end: int>>"
    return map_slices(found, join_spans, f"id long, repeats {spans}, later {spans}").withColumnRenamed("id", doc_id)


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents, with the number of words in them."""
    found = repeated_passages(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    words = lambda spans: F.aggregate(spans, F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select("doc_id", words("repeats").alias("n_repeated"), words("later").alias("n_later"), "repeats", "later")
