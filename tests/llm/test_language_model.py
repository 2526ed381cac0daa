"""Scores must equal plain counts, and the model must predict texts it has not seen better than single words do."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from densitywatch.llm import language_model


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_monotone_sequence_finds_every_value():
    draw = np.random.default_rng(0)
    for top in (50, 10**6, 2**64 - 1):
        values = np.unique(draw.integers(0, top, 3000, np.uint64, endpoint=True))
        asked = np.concatenate([values, draw.integers(0, top, 3000, np.uint64, endpoint=True)])
        places = {v: i for i, v in enumerate(values.tolist())}
        assert language_model.Monotone(values).find(asked).tolist() == [places.get(v, -1) for v in asked.tolist()]
    assert language_model.Monotone(np.zeros(0, np.uint64)).find(np.arange(3, dtype=np.uint64)).tolist() == [-1] * 3


@pytest.mark.parametrize("shard_tokens, common_share", [(10**6, 1e-5), (3000, 0.0025), (3000, 1.0)])
def test_scores_equal_plain_counts(spark, monkeypatch, shard_tokens, common_share):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(language_model, "COMMON_SHARE", common_share)
    draw = random.Random(4)
    names = [f"Wörd{i}" for i in range(400)]

    def chain(n):
        at, out = draw.randrange(400), []
        for _ in range(n):
            out.append(names[at])
            at = (at * 7 + draw.choice([1, 2])) % 400
        return " ".join(out)

    rows = [(i, chain(draw.choice([1, 30, 200])), i % 5 > 0) for i in range(300)] + [(300, None, True), (301, "", False), (302, "new words\x1conly", False), (None, names[1], True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("id", language_model.F.lit("old"))
    found = {r.doc_id: r for r in language_model.score_texts(df, language_model.F.col("learn"), priors=(50.0, 5.0)).collect()}
    assert len(found) == len(rows)

    single, pair, triple, first = Counter(), Counter(), Counter(), 0
    for _, text, learn in rows:
        if learn:
            own = tokens(text)
            single.update(own)
            pair.update(zip([0, *own], own))
            triple.update(zip([0, 0, *own], [0, *own], own))
            first += 1
    total = sum(single.values()) + len(single) + 1
    gain = 0.0

    def probability(v, u, t):
        short = (pair[u, t] + 50 * (single[t] + 1) / total) / ((first if u == 0 else single[u]) + 50)
        common = single[u] > common_share * sum(single.values())
        return (triple[v, u, t] + 5 * short) / (pair[v, u] + 5) if common else short

    for doc_id, text, learn in rows:
        own, row = tokens(text), found[doc_id]
        base = sum(math.log10((single[t] + 1) / total) for t in own)
        score = sum(math.log10(probability(*words)) for words in zip([0, 0, *own], [0, *own], own))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(single[t] > 0 for t in own), sum(single.values()))
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.score == pytest.approx(score, abs=0.001 * len(own))
        gain += 0 if learn else row.score - row.base_score
    assert gain > 1000


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(none, language_model.F.lit(True)).count() == 0


def test_two_words_before_predict_better_than_one(spark, monkeypatch):
    draw = random.Random(5)
    # "the" follows every name and says nothing about the next word; the name does.
    phrases = [f"name{i} the thing{i}" for i in range(40)]
    rows = [(i, " ".join(draw.choice(phrases) for _ in range(40)), i % 4 > 0) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    held_out = lambda: language_model.score_texts(df, language_model.F.col("learn")).where("doc_id % 4 = 0").agg({"score": "sum"}).first()[0]
    long = held_out()
    monkeypatch.setattr(language_model, "COMMON_SHARE", 1.0)
    assert long > held_out() + 50 * 40


def test_a_very_long_text(spark):
    df = spark.createDataFrame([(1, "one two " * 400_000, True), (2, "one two", False)], "doc_id long, text string, learn boolean")
    found = {r.doc_id: r for r in language_model.score_texts(df, language_model.F.col("learn")).collect()}
    assert (found[1].n_tokens, found[2].n_tokens, found[2].n_known, found[2].train_tokens) == (800_001, 3, 3, 800_001)
    assert found[2].score > found[2].base_score
