"""Repairs against a search over all edits; conversations are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from quarry.llm.conversation_repair import TURN_KINDS, cheapest_edits, edit_steps, repair_report

LEGAL = re.compile(r"(s?(ua)+)?")


def best_repair(turns):
    """(cost, edits, roles) of the cheapest and then alphabetically first repair, by trying edits in order of cost.

    ``turns`` are (initial, must be deleted, truncated).
    """
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, edits, roles
        shape = (at, roles[-1:])  # what may follow depends on the last role only
        if shape in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add(shape)
        for r in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + r))
        if at < len(turns):
            initial, bad, truncated = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if not bad:
                heapq.heappush(queue, (cost + 3 * truncated, edits + "K", at + 1, roles + initial))
                for r in "ua":
                    heapq.heappush(queue, (cost + 3 + 3 * truncated, edits + "R", at + 1, roles + r))


def code(turn):
    initial, bad, truncated = turn
    return 2 * TURN_KINDS.index("x" if bad else initial) + (truncated and not bad)


def check(turns):
    cost, edits, roles = best_repair(turns)
    steps = list(edit_steps(bytes(map(code, turns))))
    assert "".join(e for _, e, _ in steps) == edits, turns
    got = [role[0] if role else turns[n - 1][0] for n, e, role in steps if e != "D"]
    assert "".join(got) == roles


KINDS = [(i, False, t) for i in "sua-" for t in (False, True)] + [("u", True, False)]


def test_every_short_conversation():
    for n in range(5):
        for turns in itertools.product(KINDS, repeat=n):
            check(turns)


def test_long_conversations():
    rng = random.Random(5)
    for _ in range(300):
        check(rng.choices(KINDS, weights=[1, 1, 6, 2, 6, 2, 1, 1, rng.choice([1, 20])], k=rng.randrange(5, 60)))
    assert len(cheapest_edits(bytes(rng.choices(range(9), k=200_000)))) == 200_000


def expected(turns):
    """The report of one conversation (turn, role, text), straight from its rules."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen, marked = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        marked.append((role[0] if role[0] in "sua" else "-", fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, roles = best_repair(marked)
    roles, left, out = iter(roles), iter(rows), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            initial = next(roles)
            out.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[initial]}:{text}")
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_report(spark):
    rng = random.Random(1)
    texts = ["Yes.", "No!", "cut off", "", None, " \t\n", " ", "Why?  ", "é.", "x" * 50_000 + "."]
    rows = []
    for conv in range(80):
        for _ in range(rng.randrange(1, 12)):
            row = (conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(200, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3_000)]
    df = spark.createDataFrame([*((*r, "x") for r in rows), (None, 1, "user", "Hi.", "x")], "conv_id long, turn long, role string, text string, fault string")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(df.repartition(5)).collect()}
    by_conv = {}
    for conv, *turn in rows:
        by_conv.setdefault(conv, []).append(tuple(turn))
    assert got == {conv: expected(turns) for conv, turns in by_conv.items()}


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_no_conversation(spark, rows):
    assert repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect() == []
