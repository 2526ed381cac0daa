"""Repair conversations so that an optional system turn is followed by pairs of a user and an assistant turn.

The cheapest edits are found by dynamic programming over a conversation's rows and the state that the
kept rows have reached. The edits that lie on a cheapest repair form a graph. They are ranked by their
audits, the initials of the edits that follow, of 1, 2, 4, ... edits; the first edit of least rank starts
the least audit, and pointers of doubled length list it.

Rows are taken in blocks of bounded size. A block is first reduced to the costs between its states, then
solved for each state it may be entered in once the costs behind it are known, and at last the states
that the repair passes through are chosen. So a conversation of any length is shared by many tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from densitywatch.session import checkpointed

# Costs of the edits. A row that breaks off costs more unless it is deleted.
DELETE, INSERT, REROLE, BROKEN = 2, 5, 1, 5
EDITS = "DIKR"
INITIALS = "sua"
# States: nothing kept yet, or the last row kept was a system, user or assistant turn.
STATES, START = 4, 0
# The state after a row with initial s, u, a or another is kept in each state; -1 where it must not follow.
KEPT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
# The state after an inserted or re-roled row, which becomes the user or assistant turn that is due.
DUE = np.array([2, 2, 3, 2])
ROLE = {2: "user", 3: "assistant"}
# What it costs to end a conversation in each state: pairs left open are filled by insertion.
ENDINGS = np.array([0, 2 * INSERT, INSERT, 0])
IMPOSSIBLE = 1 << 40
# The lower bits of a row's place are its number within a block.
BLOCK_BITS = 14
# Items of lists that a task turns into Python objects at a time.
PORTION = 50_000
NO_ID = -(2**63)

GAP = " \t\n\x0b\f\r"


def keyed(df: DataFrame) -> DataFrame:
    """The rows with ``conv``, ``turn``, ``role``, ``text`` and ``content``, a hash of role and text, without nulls."""
    rows = df.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_ID)).alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    return rows.withColumn("content", F.xxhash64("role", "text"))


def placed_rows(rows: DataFrame) -> DataFrame:
    """Equal rows as one, in order: ``kind`` is 1 for a row to keep, 2 for one that breaks off, and 0 if all go.

    ``n`` counts the equal rows and ``forced`` those that must be deleted. ``place`` numbers the rows of all
    conversations in order.
    """
    written = F.rtrim("text", F.lit(GAP))
    facts = rows.select(
        "conv", "turn", "role", F.substring("text", 1, 32).alias("head"), "content",
        (written == "").alias("blank"), F.substring(written, -1, 1).isin(".", "!", "?").alias("ended"),
    )
    lines = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("n"))
    first = lines.where(~F.col("blank")).groupBy("conv", "content").agg(F.min("turn").alias("turn"), F.lit(True).alias("first"))
    lines = lines.join(first, ["conv", "content", "turn"], "left")
    kind = F.when(F.col("first").isNull(), 0).when(F.col("ended"), 1).otherwise(2)
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1
    lines = lines.select("conv", "turn", "role", "head", "content", "blank", "n", kind.alias("kind"), F.when((initial < 0) | (F.col("role") == ""), 3).otherwise(initial).alias("initial"))
    order = ["conv", "turn", "role", "head", "content"]
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpointed(ordered.select("conv", "turn", "content", "blank", "n", "kind", "initial", F.monotonically_increasing_id().alias("place")), "lines")


class Blocks:
    """The rows of several blocks one after the other, each block followed by a node for its end."""

    def __init__(self, blocks: list[list[dict]]):
        self.sizes = np.array([len(b) for b in blocks])
        self.first = np.concatenate([[0], np.cumsum(self.sizes + 1)[:-1]]).astype(int)
        self.end = self.first + self.sizes
        nodes = int((self.sizes + 1).sum())
        self.rows = np.zeros(nodes, object)
        self.rows[np.setdiff1d(np.arange(nodes), self.end)] = [r for b in blocks for r in b]
        kind, initial, self.forced = (np.array([r[c] if r else 0 for r in self.rows]) for c in ("kind", "initial", "forced"))
        # Cost and next state of each edit of a row, by state: delete, insert, keep, re-role.
        cost = np.full((nodes, STATES, 4), IMPOSSIBLE)
        self.after = np.tile(np.stack([np.arange(STATES), DUE, DUE, DUE], axis=1), (nodes, 1, 1))
        kept = KEPT.T[initial]
        self.after[:, :, 2] = np.maximum(kept, 0)
        stays, broken = kind > 0, BROKEN * (kind == 2)[:, None]
        cost[:, :, 0] = np.where(stays, DELETE, 0)[:, None]
        cost[:, :, 2] = np.where(stays[:, None] & (kept >= 0), broken, IMPOSSIBLE)
        cost[:, :, 3] = np.where(stays[:, None], REROLE + broken, IMPOSSIBLE)
        self.cost = cost + DELETE * self.forced[:, None, None]
        self.cost[:, :, 1] = INSERT

    def distances(self, goals: np.ndarray) -> np.ndarray:
        """The least cost from each row and state to the end of its block, for goals (block, any number, state)."""
        dist = np.full((len(self.rows), goals.shape[1], STATES), IMPOSSIBLE)
        dist[self.end] = goals
        order = np.argsort(-self.sizes, kind="stable")
        longest = self.sizes[order]
        for back in range(1, int(longest.max(initial=0)) + 1):
            node = self.end[order[: np.searchsorted(-longest, -back, side="right")]] - back
            here = np.full((len(node), goals.shape[1], STATES), IMPOSSIBLE)
            for edit in (0, 2, 3):
                behind = np.take_along_axis(dist[node + 1], np.broadcast_to(self.after[node, None, :, edit], here.shape), axis=2)
                here = np.minimum(here, behind + self.cost[node, None, :, edit])
            for _ in range(2):  # at most a pair is inserted at one place
                here = np.minimum(here, here[:, :, DUE] + INSERT)
            dist[node] = np.minimum(here, IMPOSSIBLE)
        return dist

    def least_audits(self, goals: np.ndarray, last: np.ndarray, starts: np.ndarray, states: np.ndarray):
        """The edits of the least cheapest repair from each start (block, state): owner, node, state, edit and state after.

        Edits leave a state in different directions, so equal audits from one state are the same repair.
        """
        dist = self.distances(goals[:, None, :])[:, 0]
        nodes = len(self.rows)
        ends = np.zeros(nodes, bool)
        ends[self.end] = True
        filled = np.zeros(nodes, bool)  # ends of conversations, where missing turns may be inserted
        filled[self.end[last]] = True
        step = np.where(np.arange(4) == 1, 0, 1)
        head = np.minimum(np.arange(nodes)[:, None, None] + step, nodes - 1) * STATES + self.after
        total = self.cost + dist.ravel()[head]
        best = (total == dist[:, :, None]) & (dist[:, :, None] < IMPOSSIBLE)
        best[ends] &= (np.arange(4) == 1) & filled[ends, None, None]
        node, state, edit = np.nonzero(best)
        # The first edit of each state in the list has the least initial; the last entry stands for the end.
        first = np.full(nodes * STATES, len(node))
        np.minimum.at(first, node * STATES + state, np.arange(len(node)))
        head = head[node, state, edit]
        jump = np.append(first[head], len(node))
        rank, length = np.append(edit + 1, 0), np.append(np.ones(len(node), int), 0)
        jumps = [jump]
        while (jump < len(node)).any():
            rank = np.unique(rank * (len(node) + 6) + rank[jump], return_inverse=True)[1]
            length = length + length[jump]
            jump = jump[jump]
            jumps.append(jump)
        # The edits that leave a start are next to each other in the list.
        least = first[self.first[starts] * STATES + states]
        for _ in range(3):
            other = np.minimum(least + 1, len(node))
            same = (other < len(node)) & (least < len(node))
            same &= np.append(node * STATES + state, -1)[other] == np.append(node * STATES + state, -2)[least]
            least = np.where(same & (rank[other] < rank[least]), other, least)
        owner = np.repeat(np.arange(len(starts)), length[least])
        number = np.arange(len(owner)) - np.repeat(np.cumsum(length[least]) - length[least], length[least])
        place = least[owner]
        for level, jump in enumerate(jumps):
            place = np.where(number >> level & 1, jump[place], place)
        return owner, node[place], state[place], edit[place], head[place] % STATES


def portions(batches, column: str):
    """The rows of the batches, in slices whose lists in ``column`` have about ``PORTION`` items at most."""
    for rows in batches:
        ends = np.cumsum(pc.list_value_length(rows.column(column)).to_numpy(zero_copy_only=False)) // PORTION
        for part in np.unique(ends):
            start, end = np.searchsorted(ends, [part, part + 1])
            yield rows.slice(start, end - start)


def reduce_blocks(batches):
    """The costs between the states of each block, and the pairs of its rows whose roles must not follow each other."""
    unit = np.where(np.eye(STATES, dtype=bool), 0, IMPOSSIBLE)
    for rows in portions(batches, "lines"):
        lines = rows.column("lines").to_pylist()
        blocks = Blocks(lines)
        costs = blocks.distances(np.tile(unit, (len(lines), 1, 1)))[blocks.first]
        wrong = [sum(r["forced"] + (r["kind"] > 0) - 1 for r in b) + sum(breaks(x["initial"], y["initial"]) for x, y in zip(b, b[1:])) for b in lines]
        columns = [pa.array([c.ravel().tolist() for c in costs], pa.list_(pa.int64())), pa.array(wrong, pa.int64())]
        columns += [pa.array([b[k]["initial"] for b in lines], pa.int32()) for k in (0, -1)]
        yield pa.RecordBatch.from_arrays([rows.column("conv"), rows.column("block"), *columns], ["conv", "block", "costs", "wrong", "opens", "closes"])


def breaks(before: int, after: int) -> bool:
    return (before, after) not in ((0, 1), (1, 2), (2, 1))


def chain_goals(batches):
    """Per block of a conversation: the cost of what follows it, by state; and the conversation's cost and wrong pairs."""
    for rows in portions(batches, "blocks"):
        out = []
        for conv, blocks in zip(rows.column("conv").to_pylist(), rows.column("blocks").to_pylist()):
            goal, goals = ENDINGS, []
            for b in reversed(blocks):
                goals.append(goal.tolist())
                goal = (np.array(b["costs"]).reshape(STATES, STATES) + goal[:, None]).min(axis=0)
            wrong = sum(b["wrong"] for b in blocks) + sum(breaks(x["closes"], y["opens"]) for x, y in zip(blocks, blocks[1:]))
            for k, (b, g) in enumerate(zip(blocks, reversed(goals))):
                out.append((conv, b["block"], g, k == 0, k == len(blocks) - 1, int(goal[START]), wrong))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.bool_(), pa.bool_(), pa.int64(), pa.int64())
        names = ["conv", "block", "goal", "is_first", "is_last", "cost", "illegal"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 7, kinds)], names)


SOLVED = "conv long, block long, entry int, exit int, audit string, edits array<struct<number int, role string, turn long, content long>>"


def solve_blocks(batches):
    """The least cheapest repair of each block for each state it may be entered in: audit, state reached and rows left."""
    for rows in portions(batches, "lines"):
        lines, is_first = rows.column("lines").to_pylist(), rows.column("is_first").to_pylist()
        starts, states = np.array([(k, s) for k, f in enumerate(is_first) for s in range(STATES) if s == START or not f]).reshape(-1, 2).T
        blocks = Blocks(lines)
        last = np.flatnonzero(rows.column("is_last").to_numpy(zero_copy_only=False))
        owner, node, _, edit, after = blocks.least_audits(np.array(rows.column("goal").to_pylist()), last, starts, states)
        audits, edits, exits = [[] for _ in starts], [[] for _ in starts], states.tolist()
        for o, n, e, state in zip(owner.tolist(), node.tolist(), edit.tolist(), after.tolist()):
            row, exits[o] = blocks.rows[n], state
            if e == 1:
                audits[o].append("I")
                edits[o].append((len(edits[o]), ROLE[state], None, None))
                continue
            audits[o].append((EDITS[e] if row["kind"] else "") + "D" * row["forced"])
            if e > 1:
                edits[o].append((len(edits[o]), ROLE[state] if e == 3 else None, row["turn"], row["content"]))
        conv, block = rows.column("conv").to_pylist(), rows.column("block").to_pylist()
        edit_type = pa.struct([("number", pa.int32()), ("role", pa.string()), ("turn", pa.int64()), ("content", pa.int64())])
        edits = [[dict(zip(("number", "role", "turn", "content"), e)) for e in found] for found in edits]
        columns = [
            pa.array([conv[k] for k in starts], pa.int64()), pa.array([block[k] for k in starts], pa.int64()), pa.array(states, pa.int32()),
            pa.array(exits, pa.int32()), pa.array(["".join(a) for a in audits], pa.string()), pa.array(edits, pa.list_(edit_type)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["conv", "block", "entry", "exit", "audit", "edits"])


def choose_entries(batches):
    """The state in which a conversation's repair enters each of its blocks."""
    for rows in portions(batches, "ways"):
        out = []
        for conv, ways in zip(rows.column("conv").to_pylist(), rows.column("ways").to_pylist()):
            exits = {(w["block"], w["entry"]): w["exit"] for w in ways}
            state = START
            for block in sorted({w["block"] for w in ways}):
                out.append((conv, block, state))
                state = exits[block, state]
        kinds = (pa.int64(), pa.int64(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 3, kinds)], ["conv", "block", "entry"])


def original(column: str) -> Column:
    return F.when(F.col(column) != NO_ID, F.col(column))


def repair(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations of ``df`` (``conv_id``, ``turn``, ``role``, ``text``); returns a report and the repaired rows.

    Rows are taken by turn, nulls first; rows of one turn by role and text. A row is blank if it has nothing
    but white space, a duplicate if an earlier row has its role and text, and truncated if it does not end
    in a full stop, exclamation or question mark. The first that holds counts. Blank rows and duplicates are
    deleted. The others may be kept (cost 0), re-roled (1) or deleted (2), empty user and assistant rows
    inserted (5), and truncated rows that stay cost 5 more. Of the cheapest repairs, the one whose audit,
    the initials of its edits in order, sorts first is made.

    The report has one row per conversation: ``conv_id``, ``gaps`` (turns missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring rows whose roles must not follow each
    other), ``cost`` and ``audit``. The repaired rows have ``conv_id``, ``block`` and ``number``, which give their
    order, ``role`` and ``text``. Missing roles and texts are read as one space; rows without ``conv_id`` form one
    conversation. Other columns are ignored. Ids and turns are whole numbers.
    """
    rows = keyed(df)
    lines = placed_rows(rows)
    stays = (F.col("kind") > 0).cast("long")
    counted = lines.groupBy("conv").agg(
        (F.max(original("turn")) - F.min(original("turn")) + 1 - F.count_distinct(original("turn"))).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("n") - stays).otherwise(0)).alias("duplicate"),
        F.count_if(F.col("kind") == 2).alias("truncated"),
    )
    line = F.struct("place", "kind", "initial", (F.col("n") - stays).alias("forced"), "turn", "content")
    blocks = lines.groupBy("conv", F.shiftright("place", BLOCK_BITS).alias("block")).agg(F.array_sort(F.collect_list(line)).alias("lines"))
    reduced = blocks.mapInArrow(reduce_blocks, "conv long, block long, costs array<long>, wrong long, opens int, closes int")
    chains = reduced.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "costs", "wrong", "opens", "closes"))).alias("blocks"))
    goals = checkpointed(chains.mapInArrow(chain_goals, "conv long, block long, goal array<long>, is_first boolean, is_last boolean, cost long, illegal long"), "goals")
    solved = checkpointed(blocks.join(goals, ["conv", "block"]).mapInArrow(solve_blocks, SOLVED), "repairs")
    ways = solved.groupBy("conv").agg(F.collect_list(F.struct("block", "entry", "exit")).alias("ways"))
    chosen = solved.join(ways.mapInArrow(choose_entries, "conv long, block long, entry int"), ["conv", "block", "entry"])

    audits = chosen.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", "audit"))).alias("audits"))
    report = counted.join(goals.where("is_first").select("conv", "cost", "illegal"), "conv").join(audits, "conv").select(
        original("conv").alias("conv_id"), F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("audits.audit", "").alias("audit")
    )

    edits = chosen.select("conv", "block", F.inline("edits"))
    texts = rows.groupBy("conv", "turn", "content").agg(F.first(F.struct(F.col("role").alias("old_role"), "text")).alias("row"))
    kept = edits.where("content is not null").join(texts, ["conv", "turn", "content"]).select("conv", "block", "number", F.coalesce("role", "row.old_role").alias("role"), "row.text")
    added = edits.where("content is null").select("conv", "block", "number", "role", F.lit("").alias("text"))
    return report, kept.union(added).select(original("conv").alias("conv_id"), "block", "number", "role", "text")


def hash_conversations(batches):
    """SHA-256 of each conversation's lines, which come in order; only one hash is held at a time."""
    current, digest = None, None

    def batch(done):
        columns = list(zip(*done)) or [()] * 2
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string())], ["conv", "repaired_sha256"])

    for rows in batches:
        done = []
        for conv, line in zip(rows.column("conv").to_pylist(), rows.column("line").to_pylist()):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield batch(done)
    yield batch([] if digest is None else [(current, digest.hexdigest())])


def repair_digests(df: DataFrame) -> DataFrame:
    """The report of :func:`repair` with ``repaired_sha256``, the hash of the repaired ``role:text`` lines."""
    report, repaired = repair(df)
    lines = repaired.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv"), "block", "number", F.concat_ws(":", "role", "text").alias("line"))
    hashes = lines.repartition("conv").sortWithinPartitions("conv", "block", "number").mapInArrow(hash_conversations, "conv long, repaired_sha256 string")
    joined = report.withColumn("conv", F.coalesce("conv_id", F.lit(NO_ID))).join(hashes, "conv", "left")
    return joined.select(*report.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
