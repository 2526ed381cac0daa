"""Spelling variants against a comparison of every two words."""

import random

from densitywatch.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def invented_words(seed, n, letters="abé", lengths=(0, 9)):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(n)})


def test_sorted_scan_finds_every_pair():
    for seed in range(30):
        words = invented_words(seed, 60, lengths=(0, 5))
        expected = [(i, k) for i in range(len(words)) for k in range(i + 1, len(words)) if one_edit(words[i], words[k])]
        assert spelling.one_edit_apart(words) == expected


def brute_force(counts, factor):
    out = {}
    for w, n in counts.items():
        near = [x for x in counts if one_edit(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        if best is not None and counts[best] < factor * n:
            best = None
        out[w] = (best, n, len(near), counts.get(best))
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w] = (out[w][0], root, *out[w][1:])
    return out


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    words = invented_words(1, 900, lengths=(5, 11)) + ["ababababab" * 900, "ababababab" * 900 + "a"]
    counts = {w: int(3 * 2 ** rng.uniform(0, 6)) for w in words}
    counts |= {"aaabbb": 4000, "aaabb": 70, "aaabbbb": 700, "aaabbbbb": 90}
    bag = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(bag)
    # Made-up texts: capitals, digits and signs between words, empty and missing texts, a repeated row and a clashing column name.
    texts = [" 1, ".join(w.upper() if "é" not in w and k % 3 == 0 else w for k, w in enumerate(bag[i::40])) for i in range(40)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, "", None, "zzzzzz zzzzzz", "zzzzzz zzzzzz", "zzzzzz"])], "doc_id long, text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(df.repartition(7)).collect()}
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6} | {"zzzzzz": 5}
    assert got == brute_force(kept, 5)
    assert got["aaabbbbb"][:2] == ("aaabbbb", "aaabbb")


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(empty).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling.group_variants(empty).count() == 0
