"""Repair of the structure of conversations, with the cheapest edits.

A conversation should open with a system turn or none, and then alternate
between user and assistant, the last word being the assistant's.  Turns without
text and repeated ones have to go; others can stay, change their role or go, and
empty turns can be put in.

What the edits cost from a turn on depends on the role before it only, so a
conversation is priced from its end.  These prices are kept at every so many
turns, the square root of their number, and are worked out again, stretch by
stretch, on the way forward that picks the edits.  One byte describes a turn, so
this holds far less than the texts; they are joined with their edits afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.runtime import store

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5  # what edits cost, and what a turn costs that breaks off
# States: 0 at the start, 1 after the system, 2 after the user, 3 after the assistant.
AT_END = (0, 2 * INSERT, INSERT, 0)
NEXT = (2, 2, 3, 2)  # the state after a turn that is put in or changes its role
AFTER_ROLE = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = "sua-"
ADJACENT = {"su", "ua", "au"}
BLANKS = " \t\n\x0b\x0c\r"
PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
EDITS = "conv_id long, turn long, content string, place long, role string, edit string"


def _edits(turn: int, after: tuple[int, ...], state: int) -> dict[str, tuple[int, int]]:
    """What can be done with a turn: the cost from there on, and the next state."""
    role, fault = ROLES[turn // 3], turn % 3
    edits = {"D": (DELETE + after[state], state)}
    if fault < 2:
        if role in AFTER_ROLE[state]:
            edits["K"] = (CUT_OFF * fault + after[AFTER_ROLE[state][role]], AFTER_ROLE[state][role])
        edits["R"] = (REROLE + CUT_OFF * fault + after[NEXT[state]], NEXT[state])
    return edits


@lru_cache(1 << 16)
def _before(turn: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """The costs by state before a turn, less the least of them, and that."""
    costs = [min(cost for cost, _ in _edits(turn, after, state).values()) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(1 << 16)
def _cheapest(turn: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits up to a turn, first in the alphabet among the cheapest, and the next state."""
    costs, least = _before(turn, after)
    edits = _edits(turn, after, state)
    if edits["D"][0] > costs[state] + least and costs[state] == INSERT + costs[NEXT[state]]:
        more, state = _cheapest(turn, after, NEXT[state])
        return "I" + more, state
    name = min(name for name, (cost, _) in edits.items() if cost == costs[state] + least)
    return name, edits[name][1]


def repair_plan(turns: bytes) -> tuple[int, str]:
    """The least cost of a repair, and its edits: Keep, Rerole, Delete and Insert, by their initials.

    A turn is 3 times its role's place in ``ROLES``, plus 1 if it breaks off, or 2 if it has to go.
    """
    stretch, after, total, marks = isqrt(len(turns)) + 1, AT_END, 0, {}
    for i in range(len(turns) - 1, -1, -1):
        after, least = _before(turns[i], after)
        total += least
        if i % stretch == 0:
            marks[i] = after
    total, state, audit = total + after[0], 0, []
    for start in range(0, len(turns), stretch):
        own = turns[start : start + stretch]
        later = [marks.get(start + stretch, AT_END)]
        for turn in own[:0:-1]:
            later.append(_before(turn, later[-1])[0])
        for turn in own:
            edits, state = _cheapest(turn, later.pop(), state)
            audit.append(edits)
    return total, "".join(audit) + "I" * (AT_END[state] // INSERT)


def _turns(rows: DataFrame) -> DataFrame:
    """The turns with fixed names and types; null roles and texts are a space."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    turns = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    return turns.withColumn("content", F.md5(F.concat_ws("\0", "role", "text").cast("binary")))


def _described(rows: DataFrame) -> DataFrame:
    """conv_id, turn, content and what repair_plan needs of every turn."""
    words = F.btrim("text", F.lit(BLANKS))
    cut = (~F.right(words, F.lit(1)).isin(".", "!", "?")).cast("int")
    initial = F.left("role", F.lit(1))
    turns = _turns(rows).select(
        "conv_id", "turn", "content", (words == "").alias("blank"), cut.alias("cut"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("role"),
    )
    seen = F.expr("row_number() OVER (PARTITION BY conv_id, content ORDER BY turn)") > 1
    fault = F.when(F.col("blank"), 2).when(F.col("seen"), 3).otherwise(F.col("cut"))
    return store(turns.withColumn("seen", seen).select("conv_id", "turn", "content", "role", fault.alias("fault")), "turns")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cost and edits of its cheapest repair."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, own, faults, illegal, conv, last, first, distinct = [], bytearray(), [0] * 4, 0, None, None, None, 0

        def finished() -> tuple:
            gaps = last - first + 1 - distinct if distinct else 0
            return conv, gaps, faults[2], faults[3], faults[1], illegal, *repair_plan(bytes(own))

        for batch in batches:
            for conv_id, turn, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault")), strict=True):
                if own and conv_id != conv:
                    done.append(finished())
                    own, faults, illegal, last, first, distinct = bytearray(), [0] * 4, 0, None, None, 0
                conv = conv_id
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += bool(own) and ROLES[own[-1] // 3] + ROLES[role] not in ADJACENT
                faults[fault] += 1
                own.append(3 * role + min(fault, 2))
            yield _table(done, PLAN)
            done = []
        if own:
            yield _table([finished()], PLAN)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    return store(ordered.mapInArrow(plan, PLAN), "repair-plans")


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [c.split() for c in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    types = [pa.int64() if kind == "long" else pa.string() for _, kind in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [n for n, _ in names])


def _edited(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain or are put in, with their place, and their role where it is new."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place, conv, rows = "", 0, 0, 0, None, []

        def put_in() -> None:
            nonlocal at, state, place
            while audit[at : at + 1] == "I":
                state = NEXT[state]
                rows.append((conv, None, None, place, "user" if state == 2 else "assistant", "I"))
                at, place = at + 1, place + 1

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "turn", "content", "role", "audit"))
            for conv_id, turn, content, role, plan in zip(*columns, strict=True):
                if plan is not None:
                    put_in()
                    audit, at, state, place, conv = plan, 0, 0, 0, conv_id
                    continue
                put_in()
                edit, at = audit[at], at + 1
                if edit == "D":
                    continue
                state = AFTER_ROLE[state][ROLES[role]] if edit == "K" else NEXT[state]
                rows.append((conv, turn, content, place, ("user" if state == 2 else "assistant") if edit == "R" else None, edit))
                place += 1
            yield _table(rows, EDITS)
            rows = []
        put_in()
        yield _table(rows, EDITS)

    first = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("content"), F.lit(0).alias("role"), "audit", F.lit(0).alias("part"))
    both = first.union(turns.select("conv_id", "turn", "content", "role", F.lit(None).cast("string"), F.lit(1)))
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "content").mapInArrow(walk, EDITS)


def _row_key() -> Column:
    """Names a turn of a conversation by all that it holds, nulls included."""
    return F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.coalesce(F.col("turn").cast("string"), F.lit("-")), "content").cast("binary"))


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``rows`` (conv_id, turn, role, text) with the cheapest edits.

    Returns two tables.  The first has one row for each conversation: gaps in
    its turn numbers, blank, duplicate and truncated turns (each counts for the
    first of these faults that it has), illegal pairs of roles, and cost and
    audit of the repair.  The audit has the initials of the edits Keep, Rerole,
    Delete and Insert in order; of equally cheap repairs it is the first in the
    alphabet.  The second has the repaired turns: conv_id, place (from 0), turn,
    role, text and edit.

    Turns are ordered by number, nulls first; those with the same number by a
    digest of role and text.  Rows without a conv_id are one conversation.  Null
    roles and texts are a space.  Other columns are not read.  The turns of one
    conversation are described by one task, without their texts.
    """
    turns = _described(rows)
    plans = plan_repairs(turns)
    edits = store(_edited(turns, plans), "edits")
    kept = edits.where("edit <> 'I'").withColumn("_row", _row_key()).select("_row", "place", "edit", F.col("role").alias("_role"))
    texts = _turns(rows).withColumn("_row", _row_key()).drop("content")
    # Of repeated rows one at most is kept.
    kept = texts.join(kept, "_row").dropDuplicates(["_row"]).select("conv_id", "place", "turn", F.coalesce("_role", "role").alias("role"), "text", "edit")
    return plans, kept.union(edits.where("edit = 'I'").select("conv_id", "place", "turn", "role", F.lit("").alias("text"), "edit"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text`` in order of place, joined by line feeds: conv_id, sha256.

    Tasks hash turn by turn, without holding a conversation.
    """
    schema = "conv_id long, sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, done = None, None, []
        for batch in batches:
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if state is None or conv_id != conv:
                    if state is not None:
                        done.append((conv, state.hexdigest()))
                    conv, state = conv_id, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield _table(done, schema)
            done = []
        if state is not None:
            yield _table([(conv, state.hexdigest())], schema)

    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(digest, schema)
