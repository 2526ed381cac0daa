"""Place rows in shards through a lookup table that the shards fill by turns.

Each shard has its own preference order of the table's slots, a permutation of them. The shards
take turns and claim their next preferred slot that is still free, so every shard gets the same
number of slots, give or take one, and adding or removing a shard moves few rows between the others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from densitywatch.llm.corpus import read_corpus, unused_name

# Slots of the lookup table: a prime, so that each step size visits every slot.
SLOTS = 65_537
SHARDS = 128


def digest(shard: str, use: str) -> int:
    return int.from_bytes(hashlib.sha256(f"{use}:{shard}".encode()).digest()[:8], "big")


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot. ``slots`` must be a prime above the number of shards."""
    if not 0 < len(set(shards)) == len(shards) < slots:
        raise ValueError("shard names must be distinct, at least one, and fewer than the slots")
    offsets = [digest(s, "offset") % slots for s in shards]
    steps = [digest(s, "step") % (slots - 1) + 1 for s in shards]
    owner, claimed = [-1] * slots, 0
    while claimed < slots:
        for k, step in enumerate(steps):
            while owner[offsets[k]] >= 0:
                offsets[k] = (offsets[k] + step) % slots
            owner[offsets[k]] = k
            claimed += 1
            if claimed == slots:
                break
    return owner


def assign_shards(df: DataFrame, key: str, shards: list[str], slots: int = SLOTS, shard: str = "shard") -> DataFrame:
    """Add column ``shard``: the name of the shard that holds the row's key.

    Equal keys share a shard; rows with a null key share one too. A column already named ``shard``
    is replaced. The lookup table has ``slots`` rows whatever the size of ``df``, so it is broadcast.
    """
    slot, name = unused_name(df, "slot"), unused_name(df, "shard_name")
    rows = [(i, shards[k]) for i, k in enumerate(fill_slots(shards, slots))]
    table = df.sparkSession.createDataFrame(rows, f"`{slot}` int, `{name}` string")
    placed = df.withColumn(slot, F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), slot, "left").drop(slot).withColumn(shard, F.col(name)).drop(name)


def shard_names(n: int = SHARDS) -> list[str]:
    return [f"shard-{k:05d}" for k in range(n)]


def place_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document by its id."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id")
    return assign_shards(docs, "doc_id", shard_names())
