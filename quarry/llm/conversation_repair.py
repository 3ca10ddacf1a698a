"""Damaged conversations brought back to legal turns at the least cost.

A legal conversation is empty, or holds an optional system turn followed by
pairs of a user and an assistant turn.  Every turn may be kept, given another
role or deleted, and empty turns may be inserted; each edit has a cost.  While a
conversation is read, only the last kept role matters, which is one of four
states.

The cheapest edits are rebuilt by divide and conquer: costs run forward from the
start and backward from the end to the middle turn, the cheapest state there
splits the conversation in two, and each half is treated alike, the first one
with the costs that follow it.  So memory holds
one byte for each turn and a few costs, however long the conversation is.

Of equally cheap repairs the one counts whose edits, written as letters, come
first in the alphabet.  A prefix of edits ends with the turn that it handles, so
no prefix starts with another one, and it is enough to carry the alphabetical
order of the four best prefixes along with their costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.sources.tables import checkpoint_table

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3  # keeping a turn costs nothing; UNFINISHED comes on top for a kept truncated one
START, SYSTEM, USER, ASSISTANT = range(4)  # states: nothing kept yet, or the role kept last
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ENDING = (0, 2 * INSERT, INSERT, 0)  # cost of the insertions that complete a conversation in each state
FAR = 7  # from any state, this much buys whatever another state could go on to do
TURN_KINDS = "sua-x"  # by initial of the role: system, user, assistant, others; x must be deleted

Reached = tuple[tuple[int, int] | None, ...]  # by state: cost and alphabetical order of the best prefix


@cache
def moves(turn: int) -> list[tuple[int, str, int, int]]:
    """(state before, edits, state behind, cost) of all that can happen at a turn, insertions before it included."""
    kind, unfinished = TURN_KINDS[turn >> 1], UNFINISHED * (turn & 1)
    out = []
    for before in range(4):
        starts = [("", before, 0), *(("I", FOLLOWS[r][before], INSERT) for r in "ua" if before in FOLLOWS[r])]
        for edits, state, cost in starts:
            out.append((before, edits + "D", state, cost + DELETE))
            for role in "sua" if kind != "x" else "":
                if state in FOLLOWS[role] and (role == kind or role != "s"):
                    edit, price = ("K", 0) if role == kind else ("R", REROLE)
                    out.append((before, edits + edit, FOLLOWS[role][state], cost + price + unfinished))
    return out


@cache
def forward(reached: Reached, turn: int) -> tuple[int, Reached]:
    """States behind the turn, their costs less the least one, which is returned first."""
    best: dict[int, tuple[int, int, str]] = {}
    for before, edits, state, cost in moves(turn):
        if reached[before]:
            found = (reached[before][0] + cost, reached[before][1], edits)
            best[state] = min(best.get(state, found), found)
    least = min(b[0] for b in best.values())
    order = sorted(best, key=lambda s: best[s][1:])
    return least, tuple((best[s][0] - least, order.index(s)) if s in best and best[s][0] - least <= FAR else None for s in range(4))


@cache
def backward(costs: tuple[int, ...], turn: int) -> tuple[int, ...]:
    """Cost from each state before the turn to the end, less the least one."""
    before = [min(cost + costs[state] for b, _, state, cost in moves(turn) if b == s) for s in range(4)]
    return tuple(c - min(before) for c in before)


def cheapest_edits(turns: bytes, state: int = START, ending: tuple[int, ...] = ENDING) -> list[str]:
    """The edits at each turn, from ``state`` to an end that costs ``ending`` by state."""
    if len(turns) < 2:
        return [min((cost + ending[s], edits) for b, edits, s, cost in moves(t) if b == state)[1] for t in turns]
    middle = len(turns) // 2
    reached: Reached = tuple((0, 0) if s == state else None for s in range(4))
    for turn in turns[:middle]:
        reached = forward(reached, turn)[1]
    costs = ending
    for turn in reversed(turns[middle:]):
        costs = backward(costs, turn)
    crossing = min((reached[s][0] + costs[s], reached[s][1], s) for s in range(4) if reached[s])[2]
    return cheapest_edits(turns[:middle], state, costs) + cheapest_edits(turns[middle:], crossing, ending)


def edit_steps(turns: bytes) -> Iterator[tuple[int | None, str, str | None]]:
    """(turn number from 1, edit, new role) for each edit in order; insertions have no turn, and keeping and deleting no role."""
    state = START
    for number, edits in enumerate([*cheapest_edits(turns), None], 1):
        if edits is None:  # what completes the conversation
            edits = "I" * (ENDING[state] // INSERT)
        for edit in edits:
            role = "a" if state == USER else "u"
            if edit == "K":
                role = TURN_KINDS[turns[number - 1] >> 1]
            if edit != "D":
                state = FOLLOWS[role][state]
            yield None if edit == "I" else number, edit, {"a": "assistant", "u": "user"}[role] if edit in "IR" else None


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def as_batches(rows: Iterator[tuple], schema: T.StructType, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(schema)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def mark_faults(rows: DataFrame) -> DataFrame:
    """The turns of each conversation in order, each with its first fault.

    Returns conv_id, pos (from 1), turn, role, text, fault (blank, duplicate,
    truncated or null), illegal (whether its role may not follow the one
    before) and new_turn (whether its turn number is given and new).
    """
    c = F.col
    space = r"\x20\x09-\x0D"
    text_or_space = lambda name: F.coalesce(c(name), F.lit(" ")).alias(name)
    rows = rows.filter("conv_id is not null").select("conv_id", "turn", text_or_space("role"), text_or_space("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initials = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    rows = rows.withColumns({
        "pos": F.row_number().over(order),
        "illegal": F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)),
        "new_turn": c("turn").isNotNull() & ~c("turn").eqNullSafe(F.lag("turn").over(order)),
    })
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("pos")
    fault = (
        F.when(~c("text").rlike(f"[^{space}]"), "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~c("text").rlike(f"[.!?][{space}]*\\z"), "truncated")
    )
    return rows.select("conv_id", "pos", "turn", "role", "text", fault.alias("fault"), "illegal", "new_turn")


def repair_turns(marked: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of ``mark_faults``, one row per edit.

    Returns conv_id, step (from 1), edit (K keep, R other role, D delete, I
    insert), turn, role, text and cost.  Without the rows of edit D they are
    the repaired conversation; inserted turns have no turn number and no text.
    """
    c = F.col
    initial = F.left("role", F.lit(1))
    kind = F.when(c("fault").isin("blank", "duplicate"), TURN_KINDS.index("x")).otherwise(
        F.coalesce(*[F.when(initial == k, TURN_KINDS.index(k)) for k in "sua"], F.lit(TURN_KINDS.index("-")))
    )
    turn = 2 * kind + F.coalesce(c("fault") == "truncated", F.lit(False)).cast("int")
    codes = marked.select("conv_id", "pos", turn.cast("int").alias("code")).repartition("conv_id").sortWithinPartitions("conv_id", "pos")
    schema = T.StructType.fromDDL("step int, pos int, edit string, new_role string")
    schema = T.StructType([T.StructField("conv_id", marked.schema["conv_id"].dataType), *schema])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = (
            (conv, step, *edit)
            for conv, own in groupby(rows_of(batches), lambda r: r[0])
            for step, edit in enumerate(edit_steps(bytes(code for _, _, code in own)), 1)
        )
        return as_batches(out, schema)

    price = F.when(c("edit") == "K", 0).when(c("edit") == "D", DELETE).when(c("edit") == "R", REROLE).otherwise(INSERT)
    kept_unfinished = F.when((c("edit") != "D") & (c("fault") == "truncated"), UNFINISHED).otherwise(0)
    return codes.mapInArrow(edits, schema).join(marked, ["conv_id", "pos"], "left").select(
        "conv_id",
        "step",
        "edit",
        "turn",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        (price + kept_unfinished).cast("long").alias("cost"),
    )


def digest_repairs(steps: DataFrame) -> DataFrame:
    """Per conversation: the cost of ``repair_turns``, its edits as one string and the SHA-256 of the repaired turns.

    Turns are hashed as ``role:text``, joined by line feeds, while they stream
    by, so no conversation's text is held as a whole.
    """

    schema = T.StructType.fromDDL("cost long, audit string, repaired_sha256 string")
    schema = T.StructType([T.StructField("conv_id", steps.schema["conv_id"].dataType), *schema])

    def digest(own: Iterator[tuple]) -> tuple[int, str, str]:
        cost, audit, sha, between = 0, [], hashlib.sha256(), b""
        for _, _, edit, role, text, price in own:
            cost += price
            audit.append(edit)
            if edit != "D":
                sha.update(between + f"{role}:{text}".encode())
                between = b"\n"
        return cost, "".join(audit), sha.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return as_batches(((conv, *digest(own)) for conv, own in groupby(rows_of(batches), lambda r: r[0])), schema)

    ordered = steps.select("conv_id", "step", "edit", "role", "text", "cost").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(digests, schema)


def repair_report(rows: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``rows`` (conv_id, turn, role, text) and how it was repaired.

    Turns are taken by turn number, those without one first, equal numbers by
    role and text.  A turn's first fault counts: blank (no visible character),
    duplicate (role and text seen earlier) or truncated (its last visible
    character ends no sentence).  Blank and duplicate turns are always deleted.

    Returns conv_id; gaps (turn numbers missing between the first and the
    last); blank, duplicate, truncated and illegal (roles that may not follow
    the one before), as counts; cost; audit (the edits' letters) and
    repaired_sha256.  A null role or text counts as one space.  Rows without a
    conv_id belong to no conversation and are left out; other columns are ignored.
    """
    c = F.col
    marked = checkpoint_table(mark_faults(rows))
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(c("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    return faults.join(digest_repairs(repair_turns(marked)), "conv_id")
