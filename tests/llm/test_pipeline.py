"""Each stage must act on the documents it is there for, and keep the clean ones."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(6)
    clean = lambda n: " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9))) for _ in range(n))
    item = clean(20)
    texts = {i: clean(80) for i in range(40)}
    # Made up: a copy, a near copy, a benchmark leak, a credential, junk, and odd rows.
    texts |= {50: texts[1], 51: texts[2] + " end", 52: clean(60) + " " + item, 53: clean(60) + " password=hunter2hunter2", 54: "a b", 55: None}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found.keys() == {*range(40), 53}
    assert "hunter2" not in found[53].text and found[53].text.endswith("[secret]")
    assert all(found[i].text == texts[i] and found[i].n_tokens > 0 for i in range(40))


def test_other_columns_and_empty_tables(spark, tmp_path):
    names = ["row_key", "n_words", "matches", "n_hit", "items", "contaminated", "secrets", "kept", "packed"]
    text = " ".join(f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ri", "so", "tu") for b in ("ba", "de", "fi", "go", "hu", "ja", "ke", "li"))
    docs = spark.createDataFrame([(1, text, "en", "web", 3)], "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.selectExpr("*", *[f"'own' AS {n}" for n in names])
    spark.createDataFrame([(1, "other words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            done = stage(spark, rows, str(tmp_path))
            assert done.schema.simpleString() == rows.schema.simpleString()
            assert [tuple(r)[:4] + tuple(r)[5:] for r in done.collect()] == [tuple(r)[:4] + tuple(r)[5:] for r in rows.collect()]
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_copies_are_dropped_row_by_row(spark):
    text = lambda stem: " ".join(f"{stem}{i}" for i in range(60))
    rows = [(5, text("a")), (1, text("a")), (7, text("b")), (7, text("a")), (8, text("c")), (8, text("c")), (None, text("d")), (None, text("d")), (None, text("e")), (9, None), (9, "")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    right = [(1, text("a")), (7, text("b")), (8, text("c")), (None, text("d")), (None, text("e")), (9, None), (9, "")]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, right))
