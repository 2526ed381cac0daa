"""The search must find what comparing every window with every position finds."""

import random
import re

from densitywatch.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == own[i : i + n]:
                    hit |= {*range(j, j + n)}
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def test_equals_brute_force(spark):
    draw = random.Random(5)
    some = lambda n, of="ab": " ".join(draw.choice(of) for _ in range(n))
    items = [(1, some(30)), (2, some(13)), (3, "A-b"), (4, None), (5, ""), (6, "É b, é"), (7, some(14)), (7, some(14)), (8, "?!"), (9, "zz")]
    texts = [some(400), some(12), None, "", "..", "x É B é x", items[0][1].upper() + " q", "q " + items[1][1], " ".join(["zz"] * 9), some(3000)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("n_words", decontaminate.F.lit("old"))
    judged = decontaminate.judge(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(judged) == len(texts)
    for row in judged:
        n, hit, found = expected(row.text, items)
        assert (row.n_words, row.n_hit, row["items"]) == (n, hit, found)
        assert row.contaminated == (hit > 0 and 20 * hit >= n)


def test_several_blocks_find_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(k, f"w{k} w{k + 1} w{k + 2}") for k in range(40)], "item_id long, text string")
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (3, "w1 w2 w3 x")], "doc_id long, text string")
    verdicts = lambda: sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontaminate.judge(docs, items).collect())
    whole = decontaminate.judge(docs, items).where("doc_id = 1").first()
    together = verdicts()
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 100)
    for held in (4, 2, 1):  # from one pass over the texts to one for each block
        monkeypatch.setattr(decontaminate, "BLOCKS_HELD", held)
        assert verdicts() == together
    assert whole.n_hit == 42


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert decontaminate.judge(docs, none).first().contaminated is False
    assert decontaminate.judge(docs.limit(0), none).count() == 0
