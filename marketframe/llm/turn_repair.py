"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  Each turn is kept (K), given another role
(R) or deleted (D), and empty turns can be inserted (I).  The cheapest edits are
found by iterative-deepening A*: depth-first searches that try edits in ASCII
order under growing cost bounds, so the first repair found is the cheapest one
whose edits come first in ASCII order.

The search needs one character a turn, not the texts.  These meet their edits
in a second step that reads a conversation turn by turn, so no conversation has
to fit into memory with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.llm.groups import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: What may follow: at the start, after a system or an assistant's turn, and after a user's turn.
START, USER_NEXT, ASSISTANT_NEXT, AFTER_SYSTEM = range(4)
ROLES = {START: "user", USER_NEXT: "user", AFTER_SYSTEM: "user", ASSISTANT_NEXT: "assistant"}
AFTER = {"u": ASSISTANT_NEXT, "a": USER_NEXT}


def moves(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in ASCII order, each with its cost and the state after it.

    ``turn`` is a role's initial, then ``x`` for a turn that must go or ``t``
    for a truncated one.  An insertion leaves the turn for the next edit.
    """
    wanted = ROLES[state][0]
    if turn:
        yield "D", DELETE, state
    yield "I", INSERT, AFTER[wanted]
    if turn and turn[1] != "x":
        extra = TRUNCATED if turn[1] == "t" else 0
        if turn[0] == wanted:
            yield "K", KEEP + extra, AFTER[wanted]
        elif turn[0] == "s" and state == START:
            yield "K", KEEP + extra, AFTER_SYSTEM
        if turn[0] != wanted:
            yield "R", REROLE + extra, AFTER[wanted]


#: All edits by turn and state; a turn of any other role is edited like one with the initial ``?``.
MOVES = {(turn, state): list(moves(turn, state)) for turn in ["", *(r + f for r in "uas?" for f in "-xt")] for state in range(4)}


def least_costs(turns: list[str]) -> list[list[int]]:
    """For each place and state a cost that no repair of the rest undercuts: that of a rest which may end with any role."""
    costs = [[0] * 4]
    for turn in reversed(turns):
        after = costs[-1]
        plain = [min(cost + after[then] for edit, cost, then in MOVES[turn, state] if edit != "I") for state in range(4)]
        costs.append([min(plain[state], INSERT + plain[AFTER[ROLES[state][0]]]) for state in range(4)])
    return costs[::-1]


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """Cost and edits of the repair.

    Where a search fails, the least cost that would have been needed from there
    is kept for all later searches, which then turn back at once.  The bound
    rises to the least cost that exceeded it, so it never passes the optimum.
    """
    needs = least_costs(turns)
    n, bound = len(turns), needs[0][START]
    while True:
        # Each entry: place, state, cost so far, edits still to try, least cost needed from here, edit that led here.
        path = [[0, START, 0, iter(MOVES[turns[0] if n else "", START]), 1 << 60, "", 0]]
        while path:
            top = path[-1]
            place, state, cost = top[:3]
            if place == n and state in (START, USER_NEXT):
                return cost, "".join(step[5] for step in path)
            for edit, own, then in top[3]:
                to = place if edit == "I" else place + 1
                if cost + own + needs[to][then] <= bound:
                    path.append([to, then, cost + own, iter(MOVES[turns[to] if to < n else "", then]), 1 << 60, edit, own])
                    break
                top[4] = min(top[4], own + needs[to][then])
            else:
                path.pop()
                needs[place][state] = max(needs[place][state], top[4])
                if path:
                    path[-1][4] = min(path[-1][4], top[6] + needs[place][state])
        bound = needs[0][START]


@lru_cache(maxsize=50_000)
def _short_edits(codes: str) -> tuple[int, str]:
    return cheapest_edits([codes[i:i + 2] for i in range(0, len(codes), 2)])


def edits_of(codes: str) -> tuple[int, str]:
    """``cheapest_edits`` of a string of two characters a turn; those of short conversations are remembered."""
    return _short_edits(codes) if len(codes) <= 64 else _short_edits.__wrapped__(codes)


def _ordered(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Turns with null roles and texts as empty ones and a key for equal texts, and the order of a conversation's turns."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.md5("text"))
    return rows, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_key")]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest edits.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken by ``turn``, null first, ties by role and
    text.  Null roles and texts count as empty, a null ``conv_id`` is a
    conversation of its own.  A turn counts for its first fault only: blank,
    duplicate (role and text came before) or truncated (its last character that
    is no white space ends no sentence).

    ``gaps`` missing turn numbers; ``blank``, ``duplicate``, ``truncated``
    turns with that fault; ``illegal`` neighbours whose roles don't follow each
    other; ``cost`` and ``audit``, the edits' initials.
    """
    rows, order = _ordered(turns)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())) > 1
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    truncated = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    coded = (rows.select("conv_id", "turn", "role", "text_key", F.substring("role", 1, 1).alias("initial"), blank.alias("blank"),
                         truncated.alias("cut"))
             .select("conv_id", "turn", "role", "text_key", "initial",
                     F.when(F.col("blank"), "b").when(seen, "d").when(F.col("cut"), "t").otherwise("-").alias("fault")))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in names], ("audit", pa.string())])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> tuple:
            cost, audit = edits_of("".join(codes))
            gaps = last - first + 1 - distinct if first is not None else 0
            return (conv, gaps, faults["b"], faults["d"], faults["t"], illegal, cost, audit)

        conv, codes, out = None, [], []
        for batch in batches:
            for own, turn, initial, fault in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if not codes or own != conv:
                    if codes:
                        out.append(finish())
                    conv, codes, faults, illegal = own, [], {"b": 0, "d": 0, "t": 0, "-": 0}, 0
                    first = last = None
                    distinct, before = 0, None
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                faults[fault] += 1
                codes.append((initial if initial and initial in "uas" else "?") + ("x" if fault in "bd" else fault))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
                out = []
        if codes:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(finish(), schema.types)], schema=schema)

    return (coded.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "initial", "fault")
            .mapInArrow(plan, "conv_id long, " + ", ".join(f"{name} long" for name in names) + ", audit string"))


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` from 0, ``turn`` (null if inserted), ``role``, ``text``, ``edit``, ``sha256``.

    A conversation's last row carries the SHA-256 of all its ``role:text``
    joined by line feeds; a conversation that loses all its turns has no row.
    """
    rows, order = _ordered(turns)
    both = (rows.withColumn("audit", F.lit(None).cast("string"))
            .unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True))
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.large_string()),
                        ("text", pa.large_string()), ("edit", pa.string()), ("sha256", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[list] = []
        conv = position = at = state = 0
        audit, digest = "", hashlib.sha256()

        def emit(turn, role: str, text: str, edit: str) -> None:
            nonlocal position, state
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            out.append([conv, position, turn, role, text, edit, None])
            position += 1
            state = AFTER_SYSTEM if role[:1] == "s" else AFTER[role[:1]]

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                emit(None, ROLES[state], "", "I")
                at += 1

        def close() -> None:
            insert()
            if position:
                out[-1][6] = digest.hexdigest()

        def ready(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        for batch in batches:
            for own, turn, role, text, plan in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if plan is not None:  # a conversation's edits come before its turns
                    close()
                    conv, audit, at, position, state, digest = own, plan, 0, 0, START, hashlib.sha256()
                    continue
                insert()
                edit = audit[at]
                at += 1
                if edit != "D":
                    emit(turn, role if edit == "K" else ROLES[state], text, edit)
            if len(out) > 1:  # the last row may still get its conversation's digest
                yield ready(out[:-1])
                del out[:-1]
        close()
        if out:
            yield ready(out)

    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
            .select("conv_id", "turn", "role", "text", "audit")
            .mapInArrow(repair, "conv_id long, position long, turn long, role string, text string, edit string, sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edits and the repaired text's digest (``repaired_sha256``) for each ``conv_id`` of ``conversations``.

    Those without turns have zeros, no edits and the digest of an empty text.
    """
    plans = stored(plan_repairs(turns), "repair-plans")
    digests = apply_repairs(turns, plans).filter("sha256 IS NOT NULL").select("conv_id", "sha256")
    keyed = lambda df, name: df.withColumnRenamed("conv_id", name)
    asked = conversations.select("conv_id").distinct()
    joined = (asked.join(keyed(plans, "planned"), F.col("conv_id").eqNullSafe(F.col("planned")), "left")
              .join(keyed(digests, "digested"), F.col("conv_id").eqNullSafe(F.col("digested")), "left"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
