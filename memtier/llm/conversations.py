"""Repairing the order of speakers in conversations at the least cost.

A conversation is whole if it is empty or made of an optional system turn and
then pairs of a user's and an assistant's turn. Four edits lead there: keep a
turn (K, free), give it the role that fits (R, 1), delete it (D, 2) and insert
an empty turn (I, 5). Blank and repeated turns must be deleted; a truncated turn
that stays costs 5 more.

A turn acts on the four states between turns (nothing yet, after the system,
after the user, after the assistant) as a min-plus matrix that depends only on
its role and fault. Equal turns in a row are one run, passed by cached binary
powers of that matrix, from the last run to the first. The costs found on the
way then tell the edits from the first turn on.

Costs are planned on rows without text. Turns of a conversation come in order of
``turn``, nulls first, then of role, then of a hash of the text. Tasks read them
as a sorted stream and hold one byte a turn, so a very long conversation needs
no more memory than the edits it returns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
NEVER = 1 << 60
STATES = range(4)
# The state that a turn of each role leads to, from the states in which it may come.
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
FITTING = {q: role for role in "ua" for q in AFTER[role]}
NAMES = {"u": "user", "a": "assistant"}

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, place long, role string, text string"


def _through(matrix: Matrix, costs: Vector) -> Vector:
    return tuple(min(step + cost for step, cost in zip(row, costs, strict=True)) for row in matrix)


def _product(a: Matrix, b: Matrix) -> Matrix:
    columns = [_through(a, column) for column in zip(*b, strict=True)]
    return tuple(zip(*columns, strict=True))


def _matrix(moves: dict[tuple[int, int], int]) -> Matrix:
    return tuple(tuple(moves.get((q, p), NEVER) for p in STATES) for q in STATES)


def _inserts() -> Matrix:
    """The cost of inserting turns until a state is reached; three lead from any state to any that can be reached."""
    one = _matrix({(q, q): 0 for q in STATES} | {(q, AFTER[role][q]): INSERT for q, role in FITTING.items()})
    return _product(one, _product(one, one))


INSERTS = _inserts()
END = _through(INSERTS, (0, NEVER, NEVER, 0))


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) for a turn, told by its role's initial and the initial of its fault."""
    role, fault = symbol
    yield "D", DELETE, state
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if state in AFTER.get(role, ()):
            yield "K", KEEP + extra, AFTER[role][state]
        if state in FITTING:
            yield "R", REROLE + extra, AFTER[FITTING[state]][state]


@lru_cache(maxsize=1 << 12)
def _power(symbol: str, doublings: int) -> Matrix:
    """The matrix of 2 ** doublings equal turns."""
    if doublings:
        half = _power(symbol, doublings - 1)
        return _product(half, half)
    moves: dict[tuple[int, int], int] = {}
    for q in STATES:
        for _, cost, p in _edits(symbol, q):
            moves[q, p] = min(cost, moves.get((q, p), NEVER))
    return _product(INSERTS, _matrix(moves))


@lru_cache(maxsize=1 << 14)
def _before(symbol: str, length: int, costs: Vector) -> Vector:
    """Costs before a run of equal turns, from those after it."""
    for doublings in range(length.bit_length()):
        if length >> doublings & 1:
            costs = _through(_power(symbol, doublings), costs)
    return costs


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """The least cost of making a conversation whole and its edits, the first in ASCII order among equally cheap ones.

    Takes runs (symbol, length); a symbol is the initial of a role (s, u, a or
    another) and that of a fault (b, d, t or another).
    """
    ends = [END]
    for symbol, length in reversed(runs):
        ends.append(_before(symbol, length, ends[-1]))
    cost, state, audit = ends[-1][0], 0, []

    def insert(costs: Vector) -> bool:
        nonlocal state
        following = AFTER[FITTING[state]][state]
        if INSERT + costs[following] != costs[state]:
            return False
        state = following
        audit.append("I")
        return True

    for (symbol, length), after in zip(runs, reversed(ends[:-1]), strict=True):
        here = _before(symbol, length, after)
        for left in range(length - 1, -1, -1):
            rest = _before(symbol, left, after)
            while True:
                fits = {e: p for e, c, p in _edits(symbol, state) if c + rest[p] == here[state]}
                if "D" not in fits and insert(here):
                    continue
                edit = min(fits)
                break
            audit.append(edit)
            state, here = fits[edit], rest
    while END[state] and insert(END):
        pass
    return cost, "".join(audit)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """The rows of each conversation of a sorted stream, one after the other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size, whatever the length of their texts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[-1] or "")
        if size > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports() -> Iterator[tuple]:
        for conv_id, turns in _by_conversation(batches):
            runs, faults, illegal, previous = [], dict.fromkeys("bdt", 0), 0, None
            first = last = None
            distinct = 0
            for _, turn, role, fault in turns:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                if fault in faults:
                    faults[fault] += 1
                illegal += previous is not None and previous + role not in ("su", "ua", "au")
                previous = role
                if runs and runs[-1][0] == role + fault:
                    runs[-1][1] += 1
                else:
                    runs.append([role + fault, 1])
            gaps = last - first + 1 - distinct if distinct else 0
            yield conv_id, gaps, *faults.values(), illegal, *cheapest_edits([(s, n) for s, n in runs])

    return _batches(reports(), _arrow(REPORT))


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns that order and judge turns; null roles and texts are read as one space."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that make it whole.

    Takes conv_id (long), turn (long), role and text; other columns are
    ignored. Returns conv_id, gaps (turn numbers missing between the first and
    the last), blank, duplicate, truncated (turns by their first fault),
    illegal (neighbours that may not follow each other), cost and audit, the
    initials of the edits. A turn is blank without a character other than ASCII
    white space, a duplicate if its role and text came before in the
    conversation, and truncated if its last such character is none of ``.!?``.
    Null roles and texts count as one space, null turns come first and make no
    gaps; roles that begin with none of s, u, a fit nowhere. An empty table
    gives no rows.
    """
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    blank, whole = (F.col("text").rlike(p) for p in (r"\A[\x20\x09-\x0D]*\z", r"[.!?][\x20\x09-\x0D]*\z"))
    judged = _ordered(turns).select("conv_id", "turn", "role", "digest", blank.alias("blank"), whole.alias("whole"))
    fault = F.when(F.col("blank"), "b").when(F.col("copy") > 1, "d").when(~F.col("whole"), "t").otherwise("-")
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    return (
        judged.withColumn("copy", F.row_number().over(same))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "digest", "copy")
        .select("conv_id", "turn", initial.alias("role"), fault.alias("fault"))
        .mapInArrow(_report, REPORT)
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repaired() -> Iterator[tuple]:
        for conv_id, rows in _by_conversation(batches):
            audit = next(rows)[1]
            state = place = 0
            for edit in audit:
                role, text = next(rows)[2:] if edit != "I" else (None, "")
                if edit == "D":
                    continue
                role = role if edit == "K" else NAMES[FITTING[state]]
                state = AFTER[role[0]][state]
                yield conv_id, place, role, text
                place += 1

    return _batches(repaired(), _arrow(TURNS))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits that ``plan_repairs`` found for these turns.

    Returns conv_id, place (from 0), role and text. The turns of a conversation
    come one after the other, in order, within one task. One left without turns
    has no rows.
    """
    edits = plans.select("conv_id", "audit", F.lit(0).alias("part"))
    rows = _ordered(turns).withColumn("part", F.lit(1))
    return (
        edits.unionByName(rows, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "digest")
        .select("conv_id", "audit", "role", "text")
        .mapInArrow(_apply, TURNS)
    )
