"""Even shards, stable placement, and few moves when the shards change."""

from collections import Counter

import pytest

from densitywatch.llm import sharding


def test_slots_are_shared_evenly_and_move_little():
    names = sharding.shard_names(20)
    owner = sharding.fill_slots(names, 10_007)
    sizes = Counter(owner)
    assert len(sizes) == 20 and max(sizes.values()) - min(sizes.values()) <= 1
    fewer = sharding.fill_slots(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(owner, fewer) if a != 19)
    assert moved < 0.15 * len(owner)


def test_placement_keeps_every_row(spark):
    rows = [(k % 900, "x") for k in range(2000)] + [(None, "y"), (None, "z")]
    df = spark.createDataFrame(rows, "id long, slot string")
    placed = sharding.assign_shards(df, "id", sharding.shard_names(4), 251)
    assert placed.columns == ["id", "slot", "shard"] and placed.count() == len(rows)
    owners = placed.groupBy("id").agg(sharding.F.count_distinct("shard").alias("n")).collect()
    assert {r.n for r in owners} == {1}
    sizes = Counter(r.shard for r in placed.collect())
    assert min(sizes.values()) > 0.7 * len(rows) / 4
    assert sharding.assign_shards(df.limit(0), "id", ["a"], 251).count() == 0


def test_bad_shard_lists():
    for names in ([], ["a", "a"], ["a", "b", "c"]):
        with pytest.raises(ValueError):
            sharding.fill_slots(names, 3)
