"""Repaired conversations against a search over all edits, on made-up turns."""

import hashlib
import random
import re
from functools import cache

import pytest

from densitywatch.llm import conversations

GAP = " \t\n\x0b\f\r"


def expected_repair(turns):
    """Report and hash for one conversation's (turn, role, text), in order."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    faults, seen = [], set()
    for _, role, text in rows:
        kind = "blank" if not text.strip(GAP) else "duplicate" if (role, text) in seen else "" if text.rstrip(GAP)[-1] in ".!?" else "truncated"
        faults.append(kind)
        seen.add((role, text))

    @cache
    def best(i, kept):
        """Least (cost, audit, lines) from row ``i`` on, after rows with the initials ``kept`` (only the last two matter)."""
        ways = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", kept):
            ways.append((0, "", ()))
        state = lambda x: "" if not x else "s" if x == "s" else "u" if x[-1] == "u" else "ua"
        allowed = lambda x: re.fullmatch("s?(ua)*u?", x)
        if i < len(rows):
            _, role, text = rows[i]
            options = [("D", 2, kept, ())]
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                options += [("K", extra, kept + (role[:1] or "-"), (f"{role}:{text}",))]
                options += [("R", extra + 1, kept + new[0], (f"{new}:{text}",)) for new in ("user", "assistant")]
            for letter, cost, after, lines in options:
                if allowed(after):
                    rest = best(i + 1, state(after))
                    ways.append((cost + rest[0], letter + rest[1], lines + rest[2]))
        if len(kept) < 40:
            ways += [w for w in inserted(i, kept, state) if w]
        return min(ways, default=(10**9, "", ()))

    def inserted(i, kept, state):
        # At most a pair is worth inserting at one place.
        for new in (("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")):
            after = kept + "".join(n[0] for n in new)
            if re.fullmatch("s?(ua)*u?", after):
                rest = following(i, state(after))
                yield (5 * len(new) + rest[0], "I" * len(new) + rest[1], tuple(f"{n}:" for n in new) + rest[2])

    @cache
    def following(i, kept):
        """As ``best``, but the next edit is no insertion."""
        ways = [(0, "", ())] if i == len(rows) and re.fullmatch("(s?(ua)+)?", kept) else []
        if i < len(rows):
            _, role, text = rows[i]
            options = [("D", 2, kept, ())]
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                options += [("K", extra, kept + (role[:1] or "-"), (f"{role}:{text}",))]
                options += [("R", extra + 1, kept + new[0], (f"{new}:{text}",)) for new in ("user", "assistant")]
            for letter, cost, after, lines in options:
                if re.fullmatch("s?(ua)*u?", after):
                    rest = best(i + 1, "" if not after else "s" if after == "s" else "u" if after[-1] == "u" else "ua")
                    ways.append((cost + rest[0], letter + rest[1], lines + rest[2]))
        return min(ways, default=(10**9, "", ()))

    cost, audit, lines = best(0, "")
    known = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return (
        max(known) - min(known) + 1 - len(known) if known else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def invented_conversations():
    rng = random.Random(8)
    texts = ["Yes.", "No!", "And then", "Why?", "", " \t\n", None, "Ça va ?\n", "So. it", "Right. "]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    found = {}
    for conv in range(300):
        length = rng.choice([1, 2, 3, 5, 8, 13])
        turns = sorted(rng.sample(range(length + 3), length))
        found[conv] = [(t, rng.choice(roles[: rng.choice([4, 5, 8])]), rng.choice(texts)) for t in turns]
        if rng.random() < 0.3:
            k = rng.randrange(length)
            found[conv].insert(k, found[conv][k])
        if rng.random() < 0.1:
            found[conv][0] = (None, *found[conv][0][1:])
    found[None] = [(0, "user", "Hello."), (None, None, None)][::-1]
    found[1000] = [(k, ["user", "assistant"][k % 2], f"Line {k}." + "x" * 3000 * (k == 7) + "!") for k in range(90)] + [(90, "user", "Line 0.!")] * 400
    return found


@pytest.mark.parametrize("bits", [14, 1])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)  # blocks of two rows: a conversation is put together from many
    found = invented_conversations()
    rows = [(c, *t, 1) for c, turns in found.items() for t in turns]
    random.Random(bits).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_digests(df).collect()}
    assert set(got) == set(found)
    for conv, turns in found.items():
        assert got[conv] == expected_repair(turns), turns


def test_repaired_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello!"), (1, 2, "user", "Bye.")]
    report, repaired = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert [(r.cost, r.audit) for r in report.collect()] == [(3, "DKR")]
    assert [(r.role, r.text) for r in repaired.orderBy("block", "number").collect()] == [("user", "Hello!"), ("assistant", "Bye.")]


def test_no_conversations(spark):
    assert conversations.repair_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
