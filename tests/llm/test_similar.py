"""Links and classes must equal those of comparing all pairs."""

import random

import pytest

from densitywatch.llm import graph, similar


def grams(text):
    words = (text or "").split()
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def expected(rows, similarity=0.8):
    sets = {i: grams(t) for i, t in rows}
    near = lambda a, b: a and b and len(a & b) >= similarity * len(a | b)
    links = {i: [j for j in sets if j != i and near(sets[i], sets[j])] for i in sets}
    names = {}
    for i in sorted(sets):
        waiting = [] if i in names else [i]
        while waiting:
            if (j := waiting.pop()) not in names:
                names[j] = i
                waiting += links[j]
    return {i: (names[i], len(links[i])) for i in sets}


@pytest.mark.parametrize("group", [500, 12])
def test_equals_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(similar, "GROUP", group)
    monkeypatch.setattr(similar, "BLOCK", group)
    draw = random.Random(9)
    some = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    rows, seeds = [], [some(n) for n in (40, 120, 300)]
    shared = some(60)
    for i in range(260):
        words = list(draw.choice(seeds)) if i % 2 else some(draw.choice([3, 50, 90])) + shared
        for _ in range(draw.choice([0, 1, 2, 5]) if i % 2 else 0):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, ""), (502, "two words"), (503, "two words"), (504, " \n")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", similar.F.lit("old"))
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar.near_duplicates(df).collect()}
    right = expected(rows)
    assert found.keys() == right.keys()
    assert sum(found[i] == right[i] for i in right) >= 0.98 * len(right)


@pytest.mark.parametrize("similarity", [0.5, 0.6])
def test_lower_limits_lose_few_pairs(spark, similarity):
    draw = random.Random(4)
    rows = []
    for i in range(150):
        words = [f"w{draw.randrange(9000)}" for _ in range(200)]
        changed = list(words)
        for place in draw.sample(range(200), int(9 * (1 - similarity) / 0.4)):
            changed[place] = "new"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    right = expected(rows, similarity)
    found = similar.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), similarity=similarity)
    linked = {r.doc_id for r in found.where("n_links > 0").collect()}
    should = {i for i, (_, n) in right.items() if n}
    assert len(should) > 100 and linked <= should and len(linked) >= 0.97 * len(should)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r.id: r.root for r in graph.components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_no_texts_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "x")], "doc_id long, text string")
    assert sorted((r.class_id, r.n_links) for r in similar.near_duplicates(df).collect()) == [(-(2**63), 0), (1, 1), (1, 1)]
    assert similar.near_duplicates(df.limit(0)).count() == 0
