"""Passages must be those that comparing all windows finds."""

import random
from collections import defaultdict

from densitywatch.llm import suffixes


def expected(rows, least=50):
    places, words = defaultdict(list), {i: (t or "").split() for i, t in rows}
    for i in sorted(words):
        for at in range(len(words[i]) - least + 1):
            places[tuple(words[i][at : at + least])].append((i, at))
    found = {}
    for same in places.values():
        for k, (i, at) in enumerate(same if len(same) > 1 else ()):
            every, later = found.setdefault(i, (set(), set()))
            every.update(range(at, at + least))
            later.update(range(at, at + least) if k else ())
    return found


def covered(df):
    cover = lambda spans: {w for s in spans for w in range(s.start, s.end)}
    return {r.doc_id: (cover(r.repeats), cover(r.later)) for r in suffixes.repeated_passages(df).collect()}


def test_equals_all_windows(spark):
    draw = random.Random(11)
    some = lambda n: [f"w{draw.randrange(9000)}" for _ in range(n)]
    passages = [some(n) for n in (49, 50, 51, 80, 200)]
    rows = []
    for i in range(200):
        words = some(draw.choice([3, 30, 120]))
        for _ in range(draw.choice([0, 0, 1, 2])):
            at = draw.randrange(len(words))
            words[at:at] = passages[draw.randrange(5)]
        rows.append((i, " ".join(words)))
    rows += [(300, rows[3][1]), (301, None), (302, ""), (303, " ".join(["same"] * 49))]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("head", suffixes.F.lit("old"))
    assert covered(df) == expected(rows)


def test_passages_that_end_in_a_common_notice(spark):
    draw = random.Random(12)
    some = lambda n: [f"w{draw.randrange(9000)}" for _ in range(n)]
    notice = some(45)
    rows = []
    for i in range(0, 400, 2):
        shared = some(10)
        rows += [(k, " ".join([*some(30), *shared, *notice, *some(draw.choice([0, 3]))])) for k in (i, i + 1)]
    # One passage in many texts has one first copy.
    rows += [(k, " ".join([*some(5), *notice, *notice, *some(5)])) for k in range(400, 460)]
    assert covered(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_repeated_rows_and_no_texts(spark):
    long = " ".join(f"w{i}" for i in range(70))
    df = spark.createDataFrame([(None, long), (1, long), (2, "short")], "doc_id long, text string")
    found = {r.doc_id: (len(r.repeats), len(r.later)) for r in suffixes.repeated_passages(df).collect()}
    assert found == {-(2**63): (1, 0), 1: (1, 1)}
    assert suffixes.repeated_passages(df.limit(0)).count() == 0


def test_one_copy_stays_of_a_passage_in_very_many_texts(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    df = spark.range(60_000).select(suffixes.F.col("id").alias("doc_id"), suffixes.F.lit(passage).alias("text"))
    found = suffixes.repeated_passages(df)
    assert found.count() == 60_000
    assert [r.doc_id for r in found.where("size(later) = 0").collect()] == [0]
