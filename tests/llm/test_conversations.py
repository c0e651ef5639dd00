"""Edits equal the first of the cheapest among all; repaired turns equal those edits applied by hand.

All turns here are made up for the test, faults included.
"""

import hashlib
import heapq
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tminus.llm import conversations as cv


def brute(turns):
    """Cheapest edits by trying all of them in order of cost, then letters."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, k, roles = heapq.heappop(heap)
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        heapq.heappush(heap, (cost + 3, edits + "I", k, roles + "u"))
        heapq.heappush(heap, (cost + 3, edits + "I", k, roles + "a"))
        if k < len(turns):
            initial, fault = turns[k]
            heapq.heappush(heap, (cost + 4, edits + "D", k + 1, roles))
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                heapq.heappush(heap, (cost + more, edits + "K", k + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + more + 3, edits + "R", k + 1, roles + role))


TURN = st.tuples(st.sampled_from(["u", "a", "s", "x", ""]), st.sampled_from(["", "", "", "truncated", "blank", "duplicate"]))


@settings(max_examples=300, deadline=None)
@given(st.lists(TURN, max_size=6))
def test_edits(turns):
    assert cv.cheapest_edits(turns) == brute(turns)


@settings(max_examples=200, deadline=None)
@given(st.lists(TURN, max_size=14), st.integers(1, 5))
def test_stretches_make_no_difference(turns, stretch):
    held = cv.STRETCH
    try:
        cv.STRETCH = 100
        whole = cv.cheapest_edits(turns)
        cv.STRETCH = stretch
        assert cv.cheapest_edits(turns) == whole
    finally:
        cv.STRETCH = held


def audit(rows):
    """What the audit returns for turns in order, except for rows of different texts with one number."""
    seen, turns = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, edits = brute(turns)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    out, k, last = [], 0, ""
    for letter in edits:
        due = "assistant" if last[:1] == "u" else "user"
        if letter == "I":
            out.append((due, ""))
        else:
            _, role, text = rows[k]
            k += 1
            if letter != "D":
                out.append((due if letter == "R" else role, text or ""))
        last = out[-1][0] if out else ""
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, *(sum(t[1] == f for t in turns) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


def test_audit(spark):
    rng = random.Random(4)
    talks = {None: [(0, "user", "Hi."), (1, "assistant", "Yes?")], 900: [(None, "user", None), (None, None, "Hm.")]}
    for conv_id in range(60):
        turns, number = [], 0
        for _ in range(rng.randrange(1, 6)):
            number += rng.choice([1, 1, 1, 2])
            role = rng.choice(["user", "assistant", "assistant", "system", "tool", None])
            row = (number, role, rng.choice(["Fine.", "So it is!", "cut off é", " \n", "", None, "Why?\t", f"No {number}."]))
            turns += [row] * rng.choice([1, 1, 1, 2])
        talks[conv_id] = turns
    rows = [(c, *turn, "own") for c, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*talks, 901, 901]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in cv.repair_audit(turns, ids).collect()}
    # Turns without numbers are ordered by role.
    talks[900].sort(key=lambda r: r[1] or "")
    expected = {c: audit(t) for c, t in talks.items()} | {901: (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())}
    assert got == expected
    assert cv.repair_audit(turns.limit(0), ids.limit(0)).count() == 0


def test_a_long_conversation(spark):
    rows = [(1, k, ["user", "assistant"][k % 2], f"Turn {k}.") for k in range(20_001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    planned = cv.plans(turns)
    assert planned.first().edits == "K" * 20_001 + "I"
    assert cv.repaired(turns, planned).count() == 20_002
