"""Repair the structure of damaged conversations with as few changes as possible.

A sound conversation has a system turn or none, then user and assistant turns in alternation, the last
one by the assistant.  The cheapest edits that make a conversation so are found by iterative-deepening A*: a
depth-first search under a bound on the cost, which grows until a path is accepted.  Edits are tried
in the order of their letters, so that path is also the first one in that order.

1. Each turn is reduced to its role's initial, a digest and two flags.  These few bytes a turn come
   together by conversation, and the search runs over them.  Long conversations are searched in stretches,
   for each state that a stretch can begin and end in.
2. The texts are shuffled once, in order, next to their conversation's edits, and changed as they stream by.
   They are never held together, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tminus.llm.staging import staged

#: What edits cost; they are named by their initials: Delete, Insert, Keep, Rerole.
DELETE, INSERT, KEEP, REROLE = 4, 3, 0, 3
#: Added for a turn that breaks off and stays.
CUT_OFF = 3
#: Turns searched at once.
STRETCH = 32

#: Where a conversation can stand: at its start, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_COMPLETE = (START, ASSISTANT)

_SPACE = " \t\n\v\f\r"

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _open(at: int, leave: tuple[int, ...]) -> bool:
    """Whether some edits lead from one state to one of others."""
    return at in leave or USER in leave or ASSISTANT in leave or (at == START and SYSTEM in leave)


def search(turns: list[tuple[str, str]], enter: int, leave: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``turns`` from one state to one of others; the first in order of several.

    A turn is its role's initial and its fault: ``blank`` or ``duplicate`` (to be deleted), ``truncated`` or none.
    """
    n, path = len(turns), []
    # What the turns from each one on cost at least.
    rest = [0] * (n + 1)
    for k in range(n - 1, -1, -1):
        fault = turns[k][1]
        rest[k] = rest[k + 1] + (0 if not fault else min(CUT_OFF, DELETE) if fault == "truncated" else DELETE)
    bound, beyond, failed = rest[0], None, {}

    def reach(k: int, at: int, cost: int) -> bool:
        nonlocal beyond
        if not _open(at, leave):
            return False
        if cost + rest[k] > bound:
            beyond = cost + rest[k] if beyond is None else min(beyond, cost + rest[k])
            return False
        if k == n and at in leave:
            return True
        if failed.get((k, at), cost + 1) <= cost:
            return False
        due = _DUE[at]
        steps = [("I", k, due, INSERT)]
        if k < n:
            initial, fault = turns[k]
            steps.insert(0, ("D", k + 1, at, DELETE))
            if fault in ("", "truncated"):
                more = CUT_OFF if fault else 0
                if initial in _FOLLOWS[at]:
                    steps.append(("K", k + 1, _FOLLOWS[at][initial], KEEP + more))
                steps.append(("R", k + 1, due, REROLE + more))
        for letter, then, state, price in steps:
            if reach(then, state, cost + price):
                path.append(letter)
                return True
        failed[k, at] = cost
        return False

    while not reach(0, enter, 0):
        if beyond is None:
            return None
        bound, beyond = beyond, None
        failed.clear()
    return bound, "".join(reversed(path))


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound; the first in order of several.

    Stretches are joined by the state between them.  Edits of equal cost are never each other's beginning, so
    the first way to reach a state stays the first whatever follows.
    """
    done, best = [], {START: (0, "")}
    for k in range(0, max(len(turns), 1), STRETCH):
        part, reached = turns[k : k + STRETCH], {}
        leaves = [(s,) for s in _FOLLOWS] if k + STRETCH < len(turns) else [_COMPLETE]
        for enter, (cost, letters) in best.items():
            for leave in leaves:
                if _open(enter, leave) and (found := search(part, enter, leave)):
                    way = cost + found[0], letters + found[1]
                    reached[leave[0]] = min(reached.get(leave[0], way), way)
        # What all ways have in common is settled.
        settled = commonprefix([letters for _, letters in reached.values()])
        done.append(settled)
        best = {s: (cost, letters[len(settled) :]) for s, (cost, letters) in reached.items()}
    [(cost, letters)] = best.values()
    return cost, "".join(done) + letters


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Rows that come in order, by ``conv_id``, one at a time."""
    rows = (row for batch in batches for part in range(0, len(batch), 1024) for row in batch.slice(part, 1024).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = []
    for conv_id, rows in _by_conversation(batches):
        seen, numbers, turns = set(), set(), []
        for row in rows:
            fault = "blank" if row["blank"] else "duplicate" if row["digest"] in seen else "truncated" if row["cut_off"] else ""
            seen.add(row["digest"])
            turns.append((row["initial"], fault))
            if row["turn"] is not None:
                numbers.add(row["turn"])
        cost, edits = cheapest_edits(turns)
        faults = [sum(t[1] == fault for t in turns) for fault in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out.append(dict(zip(["conv_id", *COUNTS, "edits"], [conv_id, gaps, *faults, illegal, cost, edits])))
        if len(out) == 4096:
            yield pa.RecordBatch.from_pylist(out, PLAN_ARROW)
            out = []
    yield pa.RecordBatch.from_pylist(out, PLAN_ARROW)


PLAN_ARROW = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("edits", pa.string())])
PLAN = ", ".join(["conv_id long", *(f"{c} long" for c in COUNTS), "edits string"])


def _clean(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(role, F.lit("\n"), text).cast("binary")))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"), digest.alias("digest"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Conversations together, in the order of their turns; rows of one turn by role and text."""
    order: list[Column | str] = ["conv_id", *first, F.col("turn").asc_nulls_first(), "role", "digest"]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns count in the order of ``turn``, nulls first.  The first fault of each counts: ``blank`` (no text), ``duplicate``
    (role and text came before) or ``truncated`` (the last character is not one of ``.!?``).  ``gaps`` are missing numbers
    between the first and the last turn, and ``illegal`` neighbours that may not follow each other.  ``edits`` has
    a letter for each edit in order: Delete, Insert, Keep, Rerole.  A null role or text counts as empty; an empty or
    unknown role fits nowhere.  Turns without a ``conv_id`` are one conversation.
    """
    end = F.rtrim("text", F.lit(_SPACE))
    small = _clean(turns).select(
        "conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).alias("cut_off"),
    )
    return _in_order(small).drop("role").mapInArrow(_plan, PLAN)


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, size = [], 0
    for conv_id, rows in _by_conversation(batches):
        edits, at, k, position = next(rows)["edits"], START, 0, 0
        for row in rows:
            while edits[k] == "I":
                at, k = _DUE[at], k + 1
                out.append((conv_id, position, _NAMES[at], ""))
                position += 1
            if edits[k] != "D":
                at = _DUE[at] if edits[k] == "R" else _FOLLOWS[at][row["role"][:1]]
                out.append((conv_id, position, _NAMES[at] if edits[k] == "R" else row["role"], row["text"]))
                position, size = position + 1, size + len(row["text"])
            k += 1
            if size > 1 << 22 or len(out) > 1 << 14:
                yield _turns(out)
                out, size = [], 0
        for _ in edits[k:]:
            at = _DUE[at]
            out.append((conv_id, position, _NAMES[at], ""))
            position += 1
    yield _turns(out)


def _turns(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "turn", "role", "text"])


def repaired(turns: DataFrame, planned: DataFrame) -> DataFrame:
    """``turns`` after the edits of :func:`plans`, numbered from 0; inserted turns have an empty text.

    The turns of a conversation come together and in order.
    """
    edits = planned.selectExpr("conv_id", "0 as kind", "cast(null as long) as turn", "'' as role", "'' as text", "cast('' as binary) as digest", "edits")
    rows = _clean(turns).withColumns({"turn": F.col("turn").cast("long"), "kind": F.lit(1), "edits": F.lit(None).cast("string")})
    rows = _in_order(edits.unionByName(rows), "kind")
    return rows.select("conv_id", "role", "text", "edits").mapInArrow(_rebuild, "conv_id long, turn long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []
    for conv_id, rows in _by_conversation(batches):
        held = hashlib.sha256()
        for row in rows:
            held.update(f"{chr(10) if row['turn'] else ''}{row['role']}:{row['text']}".encode())
        found.append((conv_id, held.hexdigest()))
    ids, digests = zip(*found) if found else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["id", "repaired_sha256"])


def repair_audit(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` in ``conversations``: the faults found, the edits, and a digest of the repaired turns.

    The digest is taken of ``role:text`` of every turn, joined by line breaks.  A conversation without
    turns has zeros, no edits and the digest of an empty text.
    """
    planned = staged(plans(turns), "conversations")
    digests = repaired(turns, planned).mapInArrow(_digest, "id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    planned = planned.withColumnRenamed("conv_id", "of")
    rows = ids.join(planned, F.col("conv_id").eqNullSafe(F.col("of")), "left").join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return rows.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS), F.coalesce("edits", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
