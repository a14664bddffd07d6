"""Repair of damaged conversations at the lowest total cost.

A conversation should read: at most one system turn, then pairs of a user and an
assistant turn. Each turn is kept, given another role or deleted, and empty turns
are inserted where one is missing. The edits form a path through a graph whose
nodes are the role of the last turn so far; the path of least weight is the repair.

A weight is one integer that settles cost and ties at once: its high digits are the
cost, its low digits spell the edits' initials. Every turn owns three digits, room for
at most two insertions before it and the turn's own edit, filled from the left and
padded with zeros. An edit of a turn is never ``I``, so no spelling is the beginning
of another one, and comparing digits is comparing the whole strings.

Null roles and texts count as one space, null turn numbers come first, turns with one
number are ordered by role and text. A conversation's turns are read as one sorted
stream by one task, since its audit and its text are single values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
#: Digits in the ASCII order of the edits; zero ends a spelling.
LETTERS = ["", DELETE, INSERT, KEEP, REROLE]
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
DIGIT_BITS, TURN_DIGITS = 3, 3
TURN_BITS = DIGIT_BITS * TURN_DIGITS
#: Turns whose edits are spelled in one integer before they are written out.
STRETCH = 256

BLANKS = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
#: The role that may follow each role; both finished states are START and ASSISTANT.
NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>")
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_REPAIRED = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                       ("audit", pa.string()), ("repaired", pa.list_(_TURN))])


def _steps(fault: str, role: str) -> list[tuple[str, str, int, str]]:
    """All ways past one turn: role before, role after, cost and edits, with up to
    two insertions first. More would pass a role twice and only cost more."""
    steps = []
    for before in NEXT_ROLE:
        state, inserted = before, ""
        for _ in range(3):
            cost = COST[INSERT] * len(inserted)
            steps.append((before, state, cost + COST[DELETE], inserted + DELETE))
            if fault not in ("blank", "duplicate"):
                extra = cost + (TRUNCATED_COST if fault == "truncated" else 0)
                if role == NEXT_ROLE[state] or (role == SYSTEM and state == START):
                    steps.append((before, role, extra + COST[KEEP], inserted + KEEP))
                steps.append((before, NEXT_ROLE[state], extra + COST[REROLE], inserted + REROLE))
            state, inserted = NEXT_ROLE[state], inserted + INSERT
    return steps


def _digits(edits: str) -> int:
    value = 0
    for letter in edits.ljust(TURN_DIGITS):
        value = value << DIGIT_BITS | (LETTERS.index(letter) if letter != " " else 0)
    return value


#: (role before, role after, cost, digits) for each fault and kind of role.
STEPS = {(fault, role): [(a, b, cost, _digits(edits)) for a, b, cost, edits in _steps(fault, role)]
         for fault in ("", "blank", "duplicate", "truncated") for role in (SYSTEM, USER, ASSISTANT, START)}
#: Insertions after the last turn.
ENDINGS = {START: "", ASSISTANT: "", USER: INSERT, SYSTEM: INSERT * 2}


class CheapestEdits:
    """Finds the edits of least weight while the turns pass by.

    After every stretch the edits so far are written out, and the paths keep only
    their cost and their rank among each other, so integers stay short.
    """

    def __init__(self) -> None:
        self.weights = {START: 0}
        self.spelled = {START: ""}
        self.turns = 0

    def add(self, fault: str, role: str) -> None:
        if self.turns == STRETCH:
            self._write_out()
        self.turns += 1
        bits = TURN_BITS * (STRETCH - self.turns)
        best: dict[str, int] = {}
        came_from = {}
        for before, after, cost, digits in STEPS[fault, role if role in ROLE_NAMES or role == SYSTEM else START]:
            if before in self.weights:
                weight = self.weights[before] + (cost << COST_SHIFT) + (digits << bits)
                if after not in best or weight < best[after]:
                    best[after], came_from[after] = weight, before
        self.weights = best
        self.spelled = {after: self.spelled[before] for after, before in came_from.items()}

    def _letters(self, weight: int) -> str:
        digits = weight & ((1 << TURN_BITS * STRETCH) - 1)
        shifts = range(TURN_BITS * STRETCH - DIGIT_BITS, -1, -DIGIT_BITS)
        return "".join([LETTERS[digits >> shift & (1 << DIGIT_BITS) - 1] for shift in shifts])

    def _write_out(self) -> None:
        self.spelled = {state: (self.spelled[state], self._letters(weight)) for state, weight in self.weights.items()}
        ranked = sorted(self.weights, key=lambda state: self.weights[state] & (1 << COST_SHIFT) - 1)
        self.weights = {state: (self.weights[state] >> COST_SHIFT << COST_SHIFT) + (rank << RANK_SHIFT) for rank, state in enumerate(ranked)}
        self.turns = 0

    def finish(self) -> tuple[int, str]:
        """Cost and spelling of the best complete repair."""
        if self.turns == STRETCH:
            self._write_out()
        bits = TURN_BITS * (STRETCH - self.turns - 1)
        ends = {}
        for state, weight in self.weights.items():
            ending = ENDINGS[state]
            ends[state] = weight + (COST[INSERT] * len(ending) << COST_SHIFT) + (_digits(ending) << bits)
        best = min(ends, key=ends.get)
        pieces, spelled = [self._letters(ends[best])], self.spelled[best]
        while spelled:
            spelled, piece = spelled
            pieces.append(piece)
        return ends[best] >> COST_SHIFT, "".join(reversed(pieces))


#: Bit places of the paths' rank before this stretch and of the cost.
RANK_SHIFT = TURN_BITS * STRETCH
COST_SHIFT = RANK_SHIFT + DIGIT_BITS


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns that ``audit`` describes."""
    repaired: list[tuple[str, str]] = []
    last, rest = START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLE_NAMES[NEXT_ROLE[last]]
        repaired.append((role, text))
        last = role[:1]
    return repaired


@dataclass
class Conversation:
    """One conversation while its turns are read in order."""

    conv_id: int | None
    turns: list[tuple[str, str]] = field(default_factory=list)
    numbers: list[int] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)
    faults: dict[str, int] = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0})
    illegal: int = 0
    edits: CheapestEdits = field(default_factory=CheapestEdits)

    def add(self, number: int | None, role: str, text: str) -> None:
        shown = text.rstrip(BLANKS)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not shown else "duplicate" if digest in self.seen else "truncated" if shown[-1] not in ".!?" else ""
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        if self.turns and self.turns[-1][0][:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        if number is not None and (not self.numbers or self.numbers[-1] != number):
            self.numbers.append(number)
        self.turns.append((role, text))
        self.edits.add(fault, role[:1])

    def row(self) -> pa.RecordBatch:
        cost, audit = self.edits.finish()
        gaps = self.numbers[-1] - self.numbers[0] + 1 - len(self.numbers) if self.numbers else 0
        repaired = [{"role": role, "text": text} for role, text in apply_edits(self.turns, audit)]
        values = (self.conv_id, gaps, *self.faults.values(), self.illegal, cost, audit, repaired)
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _REPAIRED)], schema=_REPAIRED)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, done, size = None, [], 0
    for batch in batches:
        for conv_id, number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.row())
                    size += done[-1].nbytes
                if size > 4_000_000:
                    yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
                    done, size = [], 0
                current = Conversation(conv_id)
            current.add(number, role, text)
    if current:
        yield pa.Table.from_batches([*done, current.row()]).combine_chunks().to_batches()[0]


def repair(turns: DataFrame) -> DataFrame:
    """One row for each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count each
    turn's first fault; ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` spells the cheapest edits (Delete, Insert, Keep, Rerole), ``repaired`` holds the turns after them.
    """
    space = F.lit(" ")
    columns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), space).alias("role"),
                           F.coalesce(F.col("text").cast("string"), space).alias("text"))
    ordered = columns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair, REPAIRED)
