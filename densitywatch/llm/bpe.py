"""Byte-level BPE: texts to token ids and back.

A word's tokens are found with two parallel arrays: its parts and, for each pair of adjacent parts,
the rank of their merge. The smallest rank is merged, its boundary is deleted and only the
neighbouring ranks are looked up again. Rescanning is cheapest for short words; words above
``LONG_WORD`` bytes take their merges from a heap, so that one endless word costs n log n.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from densitywatch.llm.corpus import map_slices, read_corpus, text_or_empty, unused_name

# How byte-level BPE cuts a text into words before merging.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
LONG_WORD = 200
CACHED_WORDS = 150_000
NO_MERGE = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, mapped back to the byte.

    Printable Latin-1 bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file (JSON with ``model.vocab``, ``model.merges``, ``added_tokens``)."""

    def __init__(self, definition: str):
        self.definition = definition
        found = json.loads(definition)
        letters = byte_letters()
        vocab = found["model"]["vocab"]
        self.id_of_byte = [0] * 256
        for letter, byte in letters.items():
            self.id_of_byte[byte] = vocab[letter]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if all(c in letters for c in token)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in found["model"]["merges"]]
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in found.get("added_tokens", [])}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.packed_word = lru_cache(CACHED_WORDS)(self._packed_word)

    def __reduce__(self):
        return ByteBpe, (self.definition,)

    def _packed_word(self, word: str) -> bytes:
        parts = [self.id_of_byte[b] for b in word.encode()]
        parts = self.merge_short(parts) if len(parts) <= LONG_WORD else self.merge_long(parts)
        return np.array(parts, "<u4").tobytes()

    def merge_short(self, parts: list[int]) -> list[int]:
        """Merge by scanning the array of adjacent ranks for its minimum until nothing merges."""
        rank = self.rank
        ranks = [rank.get(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank.get((parts[i - 1], parts[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank.get((parts[i], parts[i + 1]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, in the same order, from a heap over a linked list of parts."""
        rank, n = self.rank, len(parts)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = [(rank[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in rank]
        heapq.heapify(heap)
        while heap:
            least, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j < 0 or rank.get((parts[i], parts[j])) != least:
                continue
            parts[i], parts[j] = self.merged[least], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (r := rank.get((parts[k], parts[after[k]]))) is not None:
                    heapq.heappush(heap, (r, k))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return b"".join(map(self.packed_word, WORD.findall(text)))
        pieces = self.special_pattern.split(text)
        return b"".join(
            self.special[p].to_bytes(4, "little") if i % 2 else b"".join(map(self.packed_word, WORD.findall(p)))
            for i, p in enumerate(pieces)
        )

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_vocabulary(spark: SparkSession, path: str | None = None):
    """Read a vocabulary file once, on the driver, and hand it to every worker (a few megabytes at most)."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(ByteBpe(file.read()))


def encode_texts(df: DataFrame, vocabulary, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add column ``ids``: each text's token ids as little-endian unsigned 32-bit integers.

    This is the layout that training readers map into memory. With ``decoded``, a column of that name
    gets the text of the ids, to check the round trip. A null text has no tokens; columns that already
    have these names are replaced. Special tokens' strings in a text become those tokens.
    """
    added = [T.StructField(ids, T.BinaryType())] + ([T.StructField(decoded, T.StringType())] if decoded else [])
    kept = [f for f in df.schema if f.name.lower() not in {a.name.lower() for a in added}]
    body = unused_name(df, "text_body")

    def encode(rows: pa.RecordBatch) -> pa.RecordBatch:
        packed = [vocabulary.value.encode(t.as_py()) for t in rows.column(body)]
        new = [pa.array(packed, pa.binary())] + ([pa.array(map(vocabulary.value.decode, packed), pa.string())] if decoded else [])
        return pa.RecordBatch.from_arrays([*[rows.column(f.name) for f in kept], *new], [f.name for f in [*kept, *added]])

    rows = df.select(*[f.name for f in kept], text_or_empty(text).alias(body))
    return map_slices(rows, encode, T.StructType([*kept, *added]))


def decode_ids(df: DataFrame, vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text`` with the text of the packed token ids in ``ids``; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array([vocabulary.value.decode(p.as_py()) for p in packed], pa.string())

    return df.withColumn(text, decode(F.coalesce(F.col(ids), F.lit(b""))))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the token count and digests of both."""
    vocabulary = load_vocabulary(spark)
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary, decoded="text").select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
