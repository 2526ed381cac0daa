"""Group spelling variants: words of a corpus that differ by one letter, with the much commoner word as their form.

Words are compared by dynamic programming over sorted lists. A word is compared with the ones behind it
in its list, letter by letter, in a band of the edit matrix; rows of letters that a word shares with the
one before it are reused, and all words that start with letters already two edits away are skipped.

Lists are short. One edit leaves two thirds of a word as they were, so a word is put into one list for
each two thirds it may share, and only the letters of the last third are compared.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from densitywatch.llm.corpus import SLICE
from densitywatch.session import checkpointed

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 6, 5
# A form is at least so many times as frequent as its variant.
FACTOR = 5
# Different words that a task counts before it hands them on.
HELD = 200_000
FAR, LAST = 9, "\U0010ffff"


def count_words(df: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in the texts, with A-Z in lower case."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches):
        counts = Counter()
        for rows in batches:
            for start in range(0, rows.num_rows, SLICE):
                for value in rows.column(0).slice(start, SLICE).to_pylist():
                    counts.update(runs.findall((value or "").encode().lower().decode()))
                if len(counts) > HELD:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)

    return df.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def next_row(row: tuple[int, int, int], query: str, depth: int, letter: str) -> tuple[int, int, int]:
    """The band of the edit matrix one letter on: distances to the query's first ``depth``, ``depth + 1`` and ``depth + 2`` letters."""
    before, level, after = row
    size = len(query)
    first = min(before + (query[depth - 1] != letter), level + 1) if 0 < depth <= size else level + 1 if depth == 0 else FAR
    second = min(level + (query[depth] != letter), after + 1, first + 1) if depth < size else FAR
    third = min(after + (query[depth + 1] != letter), second + 1) if depth + 1 < size else FAR
    return first, second, third


def one_edit_apart(words: list[str]) -> list[tuple[int, int]]:
    """The pairs of places in a sorted list whose different words are one inserted, deleted or replaced letter apart."""
    shared = [0] + [len(commonprefix(pair)) for pair in zip(words, words[1:])]
    found = []
    for i, query in enumerate(words):
        rows = [(FAR, 0, 1 if query else FAR)]
        place = i + 1
        while place < len(words):
            word = words[place]
            del rows[shared[place] + 1 :]
            for depth in range(len(rows) - 1, len(word)):
                rows.append(next_row(rows[-1], query, depth, word[depth]))
                if min(rows[-1]) > 1:
                    place = bisect_left(words, word[: depth + 1] + LAST, place)
                    break
            else:
                cell = len(query) - len(word) + 1
                if 0 <= cell <= 2 and rows[-1][cell] == 1:
                    found.append((i, place))
                place += 1
    return found


def compare_lists(batches):
    """Pairs of near words, in both directions, from lists of words that share two thirds of their letters."""
    for rows in batches:
        out = []
        for members in rows.column(0).to_pylist():
            members.sort(key=lambda m: m["rest"])
            for i, k in one_edit_apart([m["rest"] for m in members]):
                for a, b in ((members[i], members[k]), (members[k], members[i])):
                    out.append((a["word"], b["word"], b["n"]))
        columns = list(zip(*out)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two of ``words`` (``word``, ``n``) that are one edit apart."""
    size = F.length("word")
    lists = []
    # A pair meets in the lists of its shorter word's length, which hold words of that length and one more.
    for shorter in (size, size - 1):
        third = F.floor((shorter + 1) / 3).cast("int")
        start, end = shorter - third, size - (shorter - third)
        part = lambda first, length: F.substring(F.col("word"), first + 1, length)
        for kind, same, rest in (
            ("start", part(F.lit(0), start), part(start, third + 1)),
            ("end", part(end, start), part(F.lit(0), end)),
            ("both", F.concat(part(F.lit(0), third), part(size - third, third)), part(third, size - 2 * third)),
        ):
            lists.append(F.struct(shorter.alias("shorter"), F.lit(kind).alias("kind"), same.alias("same"), rest.alias("rest")))
    placed = words.select("word", "n", F.inline(F.array(*lists)))
    members = placed.groupBy("shorter", "kind", "same").agg(F.collect_list(F.struct("rest", "word", "n")).alias("members"))
    return members.where(F.size("members") > 1).select("members").mapInArrow(compare_lists, "word string, near string, near_n long").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """The last word that ``word`` leads to over ``root``, found by jumps of doubled length."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        forms = checkpointed(jumped, "forms")
        if forms.where("moved").isEmpty():
            return forms.select("word", "root")
        forms = forms.drop("moved")


def group_variants(df: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, factor: int = FACTOR) -> DataFrame:
    """The frequent words of all texts with their spelling variants: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    A word's form is the most frequent word one edit away (the first in code-point order of equals) if it
    is at least ``factor`` times as frequent; else it is null. ``root`` is the end of the chain of forms, the
    word itself without one. ``n_near`` counts the words one edit away. Null and empty texts have no
    words; repeated rows count again; other columns are ignored.
    """
    words = checkpointed(count_words(df, text, min_length).where(F.col("n") >= min_count), "words")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    chosen = (-F.col("best.order")) >= factor * F.col("n")
    named = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.order")).alias("form_n")
    )
    named = checkpointed(named, "variants")
    roots = follow(named.where("form is not null").select("word", F.col("form").alias("root")))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
