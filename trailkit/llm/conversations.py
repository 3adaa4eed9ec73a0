"""Repairing the turn structure of conversations at the least cost.

A training conversation has an optional system turn, then user and assistant turns by turns, and ends
with an assistant turn. Blank and repeated turns must go. Each turn can be kept, deleted or given
another role, and empty turns can be inserted; the cheapest edits are found by dynamic programming over
what the last turn left was.

The costs to finish a conversation, one for each such state, form a vector. Less their minimum, only few
vectors occur, so tables hold what every block of ``BLOCK`` turns makes of every vector (the method of
the Four Russians). A conversation is processed from its end, a block a lookup; then each block is
expanded backward to the costs before each of its turns, by which the edits are traced from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.llm.common import BLANKS, stored
from trailkit.operators.sequence import CHUNK, with_previous

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
#: What was left last: nothing, a system, a user or an assistant turn. A conversation ends after the first or last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn, whichever may come, is put after each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A turn's symbol is 2 r + 1, plus 1 if it is cut short, for r = 0 to 3: system, user, assistant, another role.
NO_TURN, MUST_GO = 0, 9
#: Turns that one lookup covers.
BLOCK = 4


def edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """The edits of a turn after ``state``: initial, cost, next state."""
    if symbol == NO_TURN:
        return [("", 0, state)]
    found = [("D", DELETE, state)]
    if symbol != MUST_GO:
        role, extra = (symbol - 1) // 2, CUT_SHORT * ((symbol - 1) % 2)
        if (role == 0 and state == NOTHING) or (role in (1, 2) and NEXT[state] == role + 1):
            found.append(("K", KEEP + extra, role + 1))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs if empty turns may be inserted first."""
    for _ in range(3):
        costs = [min(own, INSERT + costs[NEXT[state]]) for state, own in enumerate(costs)]
    return tuple(costs)


def before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs to finish before a turn, from those after it."""
    return with_inserts([min(cost + after[to] for _, cost, to in edits(symbol, state)) for state in range(4)])


AT_END = with_inserts([0, 10**6, 10**6, 0])


class Tables:
    """Blocks of turns as moves between cost vectors."""

    def __init__(self):
        self.vectors, place, step = [AT_END], {AT_END: 0}, []
        for vector in self.vectors:  # grows while it is read
            row = []
            for symbol in range(10):
                costs = before(symbol, vector)
                least = min(costs)
                to = tuple(c - least for c in costs)
                if to not in place:
                    place[to] = len(self.vectors)
                    self.vectors.append(to)
                row.append((place[to], least))
            step.append(row)
        one = np.array(step)
        to, added = one[..., 0], one[..., 1]
        for _ in range(BLOCK - 1):  # one more turn in front of the blocks so far
            added = (one[..., 1][to] + added[..., None]).swapaxes(1, 2).reshape(len(step), -1)
            to = one[..., 0][to].swapaxes(1, 2).reshape(len(step), -1)
        self.to, self.added = to.tolist(), added.tolist()
        self.traced: dict[tuple[int, int, int], tuple[str, int]] = {}

    def trace(self, block: int, end: int, state: int) -> tuple[str, int]:
        """The cheapest edits of a block after ``state``, the first in ASCII order, and the state after them."""
        known = self.traced.get((block, end, state))
        if known:
            return known
        symbols = [int(c) for c in str(block).zfill(BLOCK)]
        costs = [self.vectors[end]]
        for symbol in reversed(symbols):
            costs.append(before(symbol, costs[-1]))
        costs.reverse()
        start, audit = state, ""
        for symbol, here, after in zip(symbols, costs, costs[1:]):
            while symbol != NO_TURN:
                cheapest = {initial: to for initial, cost, to in edits(symbol, state) if cost + after[to] == here[state]}
                if INSERT + here[NEXT[state]] == here[state]:
                    cheapest["I"] = NEXT[state]
                initial = min(cheapest)
                state = cheapest[initial]
                audit += initial
                if initial != "I":
                    break
        self.traced[block, end, start] = audit, state
        return audit, state

    def repair(self, symbols: str) -> tuple[int, str]:
        """The least cost of a conversation and the initials of its edits."""
        symbols = "0" * (-len(symbols) % BLOCK) + symbols
        blocks = [int(symbols[i : i + BLOCK]) for i in range(0, len(symbols), BLOCK)]
        ends, vector, cost = [], 0, 0
        for block in reversed(blocks):
            ends.append(vector)
            cost += self.added[vector][block]
            vector = self.to[vector][block]
        cost += self.vectors[vector][NOTHING]
        state, audit = NOTHING, []
        for block, end in zip(blocks, reversed(ends)):
            own, state = self.trace(block, end, state)
            audit.append(own)
        while state in (SYSTEM, USER):
            audit.append("I")
            state = NEXT[state]
        return cost, "".join(audit)


#: The order of a conversation's turns, as columns of :func:`_place`.
ORDER = ["place", "role", "begin", "key"]


def _place():
    """Turns in order, those without a number first; the same turn by role and text, so that copies are adjacent."""
    return (F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("place"), "role",
            F.substring(F.coalesce("text", F.lit("")), 1, 64).alias("begin"), F.xxhash64("text").alias("key"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Find each conversation's faults and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by
    number (NULL first), equal ones by role, the first 64 characters of the
    text, and a hash of it. NULL roles and texts count as empty, and a
    NULL ``conv_id`` is a conversation too. A turn's first fault counts: blank, duplicate (role and text came
    before), truncated (it does not end with ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours that may not follow each other), ``cost`` and ``audit``, the initials of the edits in order: Keep,
    Rerole, Delete, Insert. Equally cheap repairs are settled by ASCII order.

    Copies of a turn and long conversations are split among tasks. What meets in one row is a character for each
    turn, as in ``audit``.
    """
    last = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), -1, 1)
    rows = turns.withColumn("role", F.coalesce("role", F.lit(""))).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *_place(), F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    seen = with_previous(rows, ["conv_id", "role", "key"], ["place"], [], has_prev="seen")
    blank, cut = F.col("last") == "", ~F.col("last").isin(".", "!", "?")
    role = F.when(F.col("initial") == "s", 1).when(F.col("initial") == "u", 3).when(F.col("initial") == "a", 5).otherwise(7)
    marked = seen.withColumn("fault", F.when(blank, "blank").when(F.col("seen"), "duplicate").when(cut, "truncated").otherwise("none"))
    marked = marked.withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
                               .otherwise(role + (F.col("fault") == "truncated").cast("int")).cast("string")).drop("seen", "last")
    ordered = with_previous(marked, ["conv_id"], ORDER, ["turn", "initial"], keep_chunk=True)

    def joined(*order: str, value: str):
        listed = F.array_sort(F.collect_list(F.struct(*order, value)))
        return F.array_join(F.transform(listed, lambda x: x[value]), "").alias("symbol")

    legal = F.concat("prev_initial", "initial").isin("su", "ua", "au")
    counts = {name: F.col("fault") == name for name in ("blank", "duplicate", "truncated")}
    counts |= {"illegal": F.col("has_prev") & ~legal, "numbers": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("prev_turn"))}
    parts = ordered.groupBy("conv_id", CHUNK).agg(
        joined(*ORDER, value="symbol"), F.min("turn").alias("least"), F.max("turn").alias("most"),
        *[F.count(F.when(test, 1)).alias(name) for name, test in counts.items()])
    whole = parts.groupBy("conv_id").agg(joined(CHUNK, value="symbol"), F.min("least").alias("least"), F.max("most").alias("most"),
                                         *[F.sum(name).alias(name) for name in counts])

    @F.pandas_udf("cost long, audit string")
    def repaired(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = Tables()
        for symbols in batches:
            yield pd.DataFrame([tables.repair(s) for s in symbols], columns=["cost", "audit"])

    gaps = F.coalesce(F.col("most") - F.col("least") + 1 - F.col("numbers"), F.lit(0))
    return whole.withColumn("repair", repaired("symbol")).select(
        "conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    ``plans`` is what :func:`plan_repairs` found for ``turns``. Tasks stream over the turns and hold none of
    them; a conversation's turns leave one task next to each other and in order.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    rows = rows.select("conv_id", F.lit(1).alias("turns"), *_place(), "text")
    heads = plans.select("conv_id", F.lit(0), F.lit(0), F.lit(""), F.lit(""), F.lit(0), "audit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, audit, at, place, state = None, "", 0, 0, NOTHING
        out: list[tuple] = []

        def put(role: str | None, text: str) -> None:
            nonlocal place, state
            state = NEXT[state] if role is None or role[:1] != "s" else SYSTEM
            out.append((name, place, role or ROLES[state], text))
            place += 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                put(None, "")
                at += 1

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*out)) if out else [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["conv_id", "place", "role", "text"])

        for batch in batches:
            kinds = batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()
            columns = (batch.column(i).to_pylist() for i in (0, 1, 3, 6))
            for conv, is_turn, role, text in zip(*columns):
                if not is_turn:
                    insert()
                    name, audit, at, place, state = conv, text, 0, 0, NOTHING
                    continue
                insert()
                if audit[at] != "D":
                    put(role if audit[at] == "K" else None, text)
                at += 1
            yield flushed()
        if name is not None or audit:
            insert()
            yield flushed()

    return (rows.unionAll(heads).repartition("conv_id").sortWithinPartitions("conv_id", "turns", *ORDER)
            .mapInArrow(run, f"conv_id {kind}, place long, role string, text string"))


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation written as ``role:text`` lines, from what :func:`apply_repairs` returns."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        name, state, kinds = None, None, None
        for batch in batches:
            kinds, found = (batch.schema.field(0).type, pa.string()), []
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if state:
                        found.append((name, state.hexdigest()))
                    name, state = conv, sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(kinds)], names=["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((name, state.hexdigest()), kinds)], names=["conv_id", "sha256"])

    return repaired.mapInArrow(run, f"conv_id {kind}, sha256 string")


def repair(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its faults, its repair and ``repaired_sha256``.

    Conversations without turns have no faults and an empty repair.
    """
    plans = stored(plan_repairs(turns), "repairs")
    done = digests(apply_repairs(turns, plans)).toDF("done_id", "repaired_sha256")
    names = conversations.select(F.col("conv_id").alias("name")).distinct()
    found = (names.join(plans, F.col("name").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
             .join(done, F.col("name").eqNullSafe(F.col("done_id")), "left"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(F.col("name").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
