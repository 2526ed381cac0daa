"""Components of near copies against a comparison of every two texts."""

import random

import numpy as np
import pytest

from densitywatch.llm import copies


def sets_of(texts, size=5):
    out = []
    for t in texts:
        w = (t or "").encode().lower().split()
        out.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    return out


def expected_components(ids, texts, percent=85):
    sets = sets_of(texts)
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for k in range(i):
            shared = len(a & sets[k])
            if shared and 100 * shared >= percent * (len(a) + len(sets[k]) - shared):
                root[find(i)] = find(k)
    least = {}
    for i, d in enumerate(ids):
        least[find(i)] = min(d, least.get(find(i), d))
    return {(d, len(sets[i]), least[find(i)]) for i, d in enumerate(ids)}


def invented_texts(seed=1, groups=40, most=14):
    """Made-up texts: originals with copies that have some words changed, and a passage that many share."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(900)]
    passage = rng.choices(words, k=40)
    texts = []
    for g in range(groups):
        original = rng.choices(words, k=rng.choice([3, 9, 30, 120, 600])) + (passage if g % 3 == 0 else [])
        for _ in range(rng.randint(1, most)):
            copy = list(original)
            for _ in range(rng.randint(0, max(1, len(copy) // 50))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    return texts


@pytest.mark.parametrize("part", [1000, 3])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(copies, "PART", part)  # with small parts, texts meet across them
    texts = invented_texts() + ["", None, " \t", "one", "ONE", "one two", "É x", "é x", "a b c d e", "A b c d E"]
    texts += ["long " * 3 + " ".join(map(str, range(200_000)))] * 2
    ids = random.Random(2).sample(range(10_000), len(texts))
    df = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, root int")
    got = copies.near_copies(df.repartition(5)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == expected_components(ids, texts)
    assert len(got) == len(ids) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_with_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (None, "a b c d e f"), (None, None), (7, "g h i j k l"), (7, "g h i j k l")]
    got = copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in got) == [(0, 0, 0), (0, 0, 2), (1, 0, 2), (1, 1, 2), (7, 1, 2), (7, 1, 2)]
    assert copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_registers_estimate_similarity():
    rng = np.random.default_rng(0)
    for size in (7, 100, 5000):
        for similarity in (0.0, 0.5, 0.85):
            shared = int(round(2 * size * similarity / (1 + similarity)))
            errors = []
            for _ in range(150):
                hashes = rng.integers(0, 2**64, 2 * size - shared, dtype=np.uint64)
                a, b = np.unique(hashes[:size]), np.unique(hashes[size - shared :])
                found = copies.estimates(copies.registers(a)[None], np.array([size]), copies.registers(b), size)[0]
                errors.append(found - shared / (2 * size - shared))
            assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07
            if similarity == 0.85:
                assert min(errors) > -copies.MARGIN
