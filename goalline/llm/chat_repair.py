"""Repair of conversations whose turns are missing, damaged or in the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. A generalised LR parser reads the turns and may at any
place delete a turn, give it another role or insert an empty one, each at a price.
All ways to read them grow together in one stack: ways with the same top share what
follows, so only the cheapest of them goes on. That leaves at most four ways,
however long the conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}  # that turns can be given
SPACE = " \t\n\v\f\r"

# The parser's table: the top of the stack after reading a role's initial. An
# assistant turn completes a pair, which is reduced together with the pairs before it.
SHIFT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "pairs",
         ("pairs", "u"): "user"}
ACCEPTED = ("start", "pairs")


class Way(NamedTuple):
    """One way to read the turns so far. Ways share their earlier steps."""

    cost: int
    edits: str
    steps: tuple | None  # (index of a turn or None for a new one, new role or None), steps before


def _offer(tops: dict[str, Way], top: str | None, way: Way) -> bool:
    """Keep the way if it is the cheapest with this top, and of equal ones the first by its edits."""
    if top is None or top in tops and tops[top][:2] <= way[:2]:
        return False
    tops[top] = way
    return True


def _insert(tops: dict[str, Way]) -> dict[str, Way]:
    """Add the tops that new turns lead to."""
    waiting = [*tops]
    while waiting:
        top = waiting.pop()
        cost, edits, steps = tops[top]
        for initial, role in ROLES.items():
            after = SHIFT.get((top, initial))
            if _offer(tops, after, Way(cost + INSERT_COST, edits + INSERT, ((None, role), steps))):
                waiting.append(after)
    return tops


def repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """The cheapest edits for turns given as (role's initial, fault): cost, edits and resulting turns.

    A fault is ``blank``, ``duplicate``, ``truncated`` or empty; the first two must
    be deleted. Each resulting turn is the index of a given one, or None if it is
    new, with its new role, or None if it keeps its own.
    """
    tops = _insert({"start": Way(0, "", None)})
    for i, (initial, fault) in enumerate(turns):
        after: dict[str, Way] = {}
        for top, (cost, edits, steps) in tops.items():
            _offer(after, top, Way(cost + DELETE_COST, edits + DELETE, steps))
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST if fault else 0
            _offer(after, SHIFT.get((top, initial)), Way(cost, edits + KEEP, ((i, None), steps)))
            for new, role in ROLES.items():
                _offer(after, SHIFT.get((top, new)), Way(cost + REROLE_COST, edits + REROLE, ((i, role), steps)))
        tops = _insert(after)
    cost, edits, steps = min(tops[top] for top in ACCEPTED if top in tops)
    result = []
    while steps:
        step, steps = steps
        result.append(step)
    return cost, edits, result[::-1]


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text), or an empty string."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def _report(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, edits, steps = repair([*zip(initials, found, strict=True)])
    known = {n for n in numbers if n is not None}
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits,
            "turns": [{"role": role or turns[i][0], "text": "" if i is None else turns[i][1]} for i, role in steps]}


NUMBERS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = pa.struct([*((name, pa.int64()) for name in NUMBERS), ("audit", pa.string()),
                    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair_conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of each conversation, given as rows of ``turn``, ``role`` and ``text``.

    Returns one row per id: gaps in the turn numbers; the numbers of blank, duplicate
    and truncated turns (each turn counts for its first fault) and of illegal
    neighbours; the repair's cost; ``audit``, the initials of its edits in order; and
    the repaired ``turns``. Among repairs of equal cost the first audit in ASCII order wins.

    Turns are taken by number, those without one first, then by role and text. A null
    role or text counts as one space, other columns are left out, and an empty table
    gives an empty result. All turns of one conversation meet in one task, as they do
    in the row returned for it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [_report([t["turn"] for t in turns], [(t["role"], t["text"]) for t in turns])
                         for turns in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), *pa.array(found, REPORT).flatten()],
                                                 ["id", *REPORT.names])

    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                    F.coalesce("text", F.lit(" ")).alias("text"))
    grouped = rows.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    kind = rows.schema[id_col].dataType.simpleString()
    report = ", ".join(f"{name} long" for name in NUMBERS) + ", audit string, turns array<struct<role: string, text: string>>"
    return grouped.mapInArrow(run, f"id {kind}, {report}").withColumnRenamed("id", id_col)
