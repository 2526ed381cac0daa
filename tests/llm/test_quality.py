"""Statistics must equal plain Python counts; only texts unlike their source may be rejected."""

import random
import re

import numpy as np

from densitywatch.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    twice = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(twice))


def test_statistics_equal_plain_counts(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice(["a", "b", "é🙂", "#", " ", " ", "\n", "\t", " ", "\x1c", "\r"]) for _ in range(draw.choice([2, 20, 300]))) for _ in range(80)]
    df = spark.createDataFrame([*enumerate([*texts, None, "", " \n ", "a b", "a b c", "a a a a"])], "doc_id long, text string").withColumn("n_words", quality.F.lit("old"))
    rows = quality.text_statistics(df).collect()
    assert len(rows) == 86
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(r.text), repr(r.text)


def test_junk_is_rejected_and_clean_texts_stay(spark):
    draw = random.Random(2)
    clean = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9))) for _ in range(n))
    rows = [(i, clean(draw.choice([60, 200, 900])), "en", "big") for i in range(150)]
    rows += [(1000 + i, re.sub(" ", "### ", clean(80)), "en", "big") for i in range(30)]
    rows += [(2000, clean(70), None, None), (2001, clean(70), "en", None), (2002, None, "en", "big"), (2003, "a b", "en", "big"), (2000, clean(70), None, None)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(judged) == len(rows)
    for r in judged:
        assert r.kept == (r.doc_id < 1000 or r.doc_id in (2000, 2001)), r
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_menus_and_tables_are_rejected(spark):
    draw = random.Random(3)
    words = lambda n: ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 9))) for _ in range(n)]
    rows = [(i, " ".join(words(200))) for i in range(150)]
    rows += [(i, " | ".join(words(80)) + "\n" + " ".join(words(40))) for i in range(1000, 1030)]
    # A few symbols are no reason to reject a text.
    rows += [(i, " ".join(words(100)) + " 5 % & $ 20 " + " ".join(words(100))) for i in range(150, 160)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'shop' AS source", "'old' AS kept")
    judged = quality.judge(df).collect()
    assert {r.doc_id for r in judged if r.kept} == {*range(160)}


def test_distance_is_mahalanobis(spark):
    values = np.random.default_rng(0).random((40, 4))
    df = spark.createDataFrame([("g", *map(float, v)) for v in values], ["k", *quality.NAMES])
    model = quality.estimate(df.groupBy("k").agg(*quality.moments()), ["k"], 1.0)
    found = [r.d for r in df.join(model, "k").select(*quality.NAMES, quality.distance().alias("d")).orderBy(*quality.NAMES).collect()]
    cov = np.cov(values.T, bias=True) + np.diag([v * v for v in quality.STATISTICS.values()])
    off = np.array(sorted(map(tuple, values))) - values.mean(0)
    np.testing.assert_allclose(found, np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov), off), rtol=1e-6)
