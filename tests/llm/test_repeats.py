"""Removal must equal comparing every window with all earlier ones."""

import random

from densitywatch.llm import repeats


def expected(rows, width):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words, gone = (text or "").split(" ") if text else [], set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            gone |= {*range(i, i + width)} if window in seen else set()
            seen.add(window)
        if gone:
            kept[doc_id] = (len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return kept


def test_equals_brute_force(spark):
    draw = random.Random(7)
    some = lambda n, of=5000: [f"w{draw.randrange(of)}" for _ in range(n)]
    passages = [some(n) for n in (20, 21, 27, 40, 90)]
    rows = []
    for i in range(300):
        words = some(draw.choice([3, 19, 60, 150]))
        for _ in range(draw.choice([0, 0, 1, 3])):
            p, at = draw.choice(passages), draw.randrange(len(words))
            a = draw.randrange(len(p) // 2)
            words[at:at] = p[a : a + draw.choice([19, 20, 25, 90])]
        rows.append((i, " ".join(words)))
    rows += [(300, rows[5][1]), (301, None), (302, ""), (303, " ".join(["a"] * 50)), (304, " ".join(some(400, 2))), (305, " ".join(some(400, 2)))]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", repeats.F.lit("old")).repartition(5)
    found = repeats.remove_repeats(df).collect()
    assert {r.id: (r.n_removed, r.kept) for r in found} == expected(rows, 20)
    words = {i: (text or "").split() for i, text in rows}
    for r in found:
        assert sum(s.end - s.start for s in r.repeats) == r.n_removed
        assert all(a.end <= b.start for a, b in zip(r.repeats, r.repeats[1:]))
        for s in r.repeats:
            assert (s.source, s.source_start) < (r.id, s.start)
            assert words[s.source][s.source_start : s.source_start + s.end - s.start] == words[r.id][s.start : s.end]


def test_factors_follow_one_text_and_reach_furthest():
    # Windows of 3 words. Text 1 holds the windows at 0 to 3; text 2 those at 4 and 5; text 3 that at 6.
    copies = [(0, 2, 1, 10), (2, 2, 1, 12), (5, 1, 2, 31), (4, 1, 2, 30), (6, 1, 3, 0)]
    assert repeats.parse(copies, 20, 3) == [(0, 6, 1, 10), (6, 9, 3, 0)]
    assert repeats.parse([(0, 1, 1, 0), (3, 1, 1, 3)], 20, 3) == [(0, 3, 1, 0), (3, 6, 1, 3)]
    assert repeats.parse([], 20, 3) == []


def test_a_passage_copied_whole_is_one_factor(spark):
    draw = random.Random(3)
    some = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passage = some(400)
    df = spark.createDataFrame([(1, " ".join(some(50) + passage + some(30))), (2, " ".join(some(7) + passage[5:395] + some(9)))], "doc_id long, text string")
    (row,) = repeats.remove_repeats(df).collect()
    assert (row.id, [tuple(s) for s in row.repeats]) == (2, [(7, 397, 1, 55)])


def test_repeated_rows_copy_nothing_from_themselves(spark):
    long = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(1, long), (1, long)], "doc_id long, text string")
    assert repeats.remove_repeats(df.coalesce(1)).count() == 0
    assert repeats.remove_repeats(df.repartition(2)).count() == 0


def test_nulls_repeated_ids_and_no_texts(spark):
    long = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(None, long), (1, long), (1, long), (2, "short")], "doc_id long, text string")
    assert [(r.id, r.kept) for r in repeats.remove_repeats(df).collect()] == [(1, ""), (1, "")]
    assert repeats.remove_repeats(df.limit(0)).count() == 0
