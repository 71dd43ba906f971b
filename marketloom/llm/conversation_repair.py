"""Find faults in conversations and the cheapest edits that mend their structure.

A well-formed conversation is empty, or has an optional system turn and then
user and assistant turns in pairs. Edits keep a turn (K), give it the role user
or assistant (R), delete it (D) or insert an empty user or assistant turn (I).
Blank and repeated turns must go; a truncated turn costs extra if it stays.

Rows are dealt by conversation and sorted by turn, and one pass over the sorted
rows carries the state of a dynamic programme from one Arrow batch to the next:
for each role that may stand last, the least cost, the rank of its edits among
equals, and the checksum of the repaired text. No text is held. The way back to
the edits takes two bytes a turn; a giant conversation hands it on in blocks,
as rows that Spark keeps, so a task's memory doesn't grow with it.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Turns whose way back is held by a task.
BLOCK_TURNS = 1 << 22

# What stands last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_START = {NOTHING: (0, 0)}
_FOLLOWS = {
    "s": {NOTHING: SYSTEM},
    "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
# The only turn that may be inserted, or made from another role, after each state.
_NEXT = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
_NAME = {USER: b"user:", ASSISTANT: b"assistant:"}
# Turns to insert at the end after each state.
_MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
_LEGAL = {"su", "ua", "au"}
# From any state, what is left can be done for so much more than from any other.
_LEAD = 7

FAULTS = ("blank", "duplicate", "truncated", "illegal")
REPORT = f"gaps long, {', '.join(f'{name} long' for name in FAULTS)}, cost long"
_WAY = "array<struct<state:int,edits:string>>"
_ROWS = f"conv_id long, {REPORT}, state int, audit string, repaired_sha256 string, block int, way {_WAY}"


class Step(NamedTuple):
    """How a state is reached over one turn: from where, after how many
    insertions, and by which edit."""

    origin: int
    inserted: int
    edit: str


def _choices(state: int, initial: str, truncated: bool, must_go: bool) -> Iterator[tuple[int, int, Step]]:
    """States after a turn, with the cost of getting there."""
    yield state, DELETE, Step(state, 0, "D")
    if must_go:
        return
    for inserted, at in enumerate((state, _NEXT[state])):
        cost = INSERT * inserted + TRUNCATED * truncated
        kept = _FOLLOWS.get(initial, {}).get(at)
        if kept is not None:
            yield kept, cost, Step(state, inserted, "K")
        yield _NEXT[at], cost + REROLE, Step(state, inserted, "R")


@functools.cache
def _advance(states: tuple, initial: str, truncated: bool, must_go: bool) -> tuple[tuple, int, dict[int, Step]]:
    """States after one turn, what their least cost grew by, and how each was
    reached. ``states`` holds (state, (cost above the least, rank)); there are
    few such tuples, so nearly all turns find theirs worked out."""
    best: dict[int, tuple] = {}
    for state, (cost, rank) in states:
        for reached, more, step in _choices(state, initial, truncated, must_go):
            found = (cost + more, rank, "I" * step.inserted + step.edit, step)
            if reached not in best or found < best[reached]:
                best[reached] = found
    least = min(found[0] for found in best.values())
    # States that can't catch up any more are dropped.
    best = {state: found for state, found in best.items() if found[0] <= least + _LEAD}
    order = sorted(best, key=lambda state: best[state][1:3])
    after = tuple((state, (best[state][0] - least, order.index(state))) for state in sorted(best))
    return after, least, {state: found[3] for state, found in best.items()}


class _Conversation:
    """One conversation while its turns pass by."""

    def __init__(self, conv_id: int, steps: list[dict[int, Step]], numbers: dict[int, int]):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(FAULTS, 0)
        self.states, self.cost = tuple(_START.items()), 0
        self.sums = {NOTHING: hashlib.sha256()}
        self.first = self.last = None
        self.turns, self.initial = 0, None
        self.steps, self.numbers = steps, numbers
        self.way, self.blocks = array("H"), 0

    def add(self, turn: int | None, role: bytes, initial: str, text: bytes, seen: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.initial is not None and self.initial + initial not in _LEGAL:
            self.counts["illegal"] += 1
        self.initial = initial
        end = text.rstrip()[-1:]
        truncated = bool(end) and not seen and end not in b".!?"
        if not end or seen or truncated:
            self.counts["blank" if not end else "duplicate" if seen else "truncated"] += 1

        self.states, more, steps = _advance(self.states, initial if initial in _FOLLOWS else "", truncated, not end or seen)
        self.cost += more
        number = self.numbers.get(id(steps))
        if number is None:
            number = self.numbers[id(steps)] = len(self.steps)
            self.steps.append(steps)
        self.way.append(number)
        self.sums = {state: self._summed(step, role, text) for state, step in steps.items()}

    def _summed(self, step: Step, role: bytes, text: bytes) -> hashlib._Hash:
        """The checksum of the repaired text after a step."""
        before = self.sums[step.origin]
        if step.edit == "D":
            return before
        made, at = before.copy(), step.origin
        for _ in range(step.inserted):
            made.update(b"\n" * (at != NOTHING) + _NAME[at := _NEXT[at]])
        made.update(b"\n" * (at != NOTHING) + (role + b":" if step.edit == "K" else _NAME[_NEXT[at]]))
        made.update(text)
        return made

    def back(self, state: int) -> tuple[int, str]:
        """The edits held that lead to a state, and the state they start from."""
        edits = []
        for number in reversed(self.way):
            step = self.steps[number][state]
            edits.append("I" * step.inserted + step.edit)
            state = step.origin
        return state, "".join(reversed(edits))

    def block(self) -> dict[str, object]:
        """Hand on the way back that is held, for every state it may end in."""
        alive = dict(self.states)
        way = [dict(zip(("state", "edits"), self.back(state))) if state in alive else None for state in range(4)]
        self.way, self.blocks = array("H"), self.blocks + 1
        return {"conv_id": self.conv_id, "block": self.blocks, "way": way}

    def result(self) -> dict[str, object]:
        cost, _, end = min((cost + INSERT * _MISSING[state], rank, state) for state, (cost, rank) in self.states)
        total, at = self.sums[end], end
        for _ in range(_MISSING[end]):
            total.update(b"\n" + _NAME[at := _NEXT[at]])
        state, audit = self.back(end)
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.turns
        return {
            "conv_id": self.conv_id,
            "gaps": gaps,
            **self.counts,
            "cost": self.cost + cost,
            "state": state,
            "audit": audit + "I" * _MISSING[end],
            "repaired_sha256": total.hexdigest(),
        }


def _pass(batches: Iterator[pa.RecordBatch], schema: pa.Schema, block_turns: int) -> Iterator[pa.RecordBatch]:
    steps: list[dict[int, Step]] = []
    numbers: dict[int, int] = {}
    current = None
    for batch in batches:
        rows = []
        for conv_id, turn, role, text, seen in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    rows.append(current.result())
                current = _Conversation(conv_id, steps, numbers)
            current.add(turn, role.encode(), role[:1], text, seen)
            if len(current.way) >= block_turns:
                rows.append(current.block())
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
    if current is not None:
        yield pa.RecordBatch.from_pylist([current.result()], schema=schema)


def _whole_audit(blocks: Column, state: Column, audit: Column) -> Column:
    """Edits of all blocks, followed back from the last one."""

    def earlier(later: Column, block: Column) -> Column:
        way = F.get(block["way"], later["state"])
        return F.struct(way["state"].alias("state"), F.concat(way["edits"], later["audit"]).alias("audit"))

    return F.aggregate(F.reverse(F.array_sort(blocks)), F.struct(state.alias("state"), audit.alias("audit")), earlier)["audit"]


def repair(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for every conversation of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``):

    - ``gaps``: missing turn numbers between the first and the last one;
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault. A
      blank turn holds white space at most, a duplicate has the role and text
      of an earlier turn, a truncated one doesn't end in ``.``, ``!`` or ``?``;
    - ``illegal``: neighbours whose roles may not follow each other;
    - ``cost`` and ``audit``: the cheapest edits, one letter each, the first in
      order of letters among equals;
    - ``repaired_sha256``: checksum of the repaired ``role:text`` lines.

    Rows without a turn number come first and count in no gap; rows of one turn
    are taken in order of role and text. A NULL role or text is empty, rows
    without a ``conv_id`` are left out, other columns aren't read, and an empty
    table gives no rows. Texts and conversations may have any length.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    # Dealt once: the search for repeats and the pass both need whole conversations.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.repartition("conv_id").withColumn("seen", F.row_number().over(earlier) > 1)
    ordered = marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen")
    types = turns.sparkSession.createDataFrame([], _ROWS).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        return _pass(batches, to_arrow_schema(types), block_turns)

    read = ordered.select("conv_id", "turn", "role", F.col("text").cast("binary").alias("text"), "seen")
    made = read.mapInArrow(run, _ROWS)
    single = [name for name in types.names if name not in ("conv_id", "block", "way")]
    block = F.when(F.col("block").isNotNull(), F.struct("block", "way"))
    whole = made.groupBy("conv_id").agg(*(F.max(name).alias(name) for name in single), F.collect_list(block).alias("blocks"))
    return whole.withColumn("audit", _whole_audit(F.col("blocks"), F.col("state"), F.col("audit"))).select(
        "conv_id", "gaps", *FAULTS, "cost", "audit", "repaired_sha256"
    )
