"""Repair the turn structure of conversations with as few edits as possible.

A well-formed conversation starts with at most one system turn, and then user and assistant take turns, the
assistant last. The cheapest edits that lead there are found by dynamic programming over the turns. Its state
is small (the cost from each of four positions in the pattern), so conversations stream through a task in
turn order and none is ever held whole.

Spark brings each conversation to one task and sorts it there, every turn twice: first without texts, last turn
first, then whole and in order. The first pass adds up costs and keeps one byte for each turn, the best edit
from each position. The second reads these bytes backwards and applies the edits. The bytes of a very
long conversation go to a temporary file of the task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
#: Edits in order of preference where costs are equal, and what each costs.
EDITS = {"delete": 3, "insert": 2, "keep": 0, "rerole": 2}
#: Extra cost of leaving a turn in place that breaks off in the middle of a sentence.
TRUNCATED_COST = 1
NAMES = list(EDITS)
FAULTS = ["blank", "duplicate", "truncated"]
ROLES = ["system", "user", "assistant"]
#: Roles of neighbouring turns in a well-formed conversation.
FOLLOWS = {("system", "user"), ("user", "assistant"), ("assistant", "user")}

# Positions in the pattern, by what came last. The values are the role that comes next and the position after it.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: Cost to finish the pattern from each position after the last turn.
AT_END = (0, 2 * EDITS["insert"], EDITS["insert"], 0)
#: Bytes of edits that a conversation keeps in memory.
IN_MEMORY = 1 << 20


def _after(position: int, role: str | None) -> int | None:
    """The position after a turn of this role that stays as it is, or None where it does not fit."""
    if role == "system":
        return SYSTEM if position == START else None
    expected, then = NEXT[position]
    return then if role == expected else None


@cache
def _step(costs: tuple[int, ...], role: str | None, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs from each position before a turn, given those after it, and the best edits, two bits for each position."""
    options = []
    for position in range(4):
        found = {"delete": EDITS["delete"] + costs[position]}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            found["rerole"] = EDITS["rerole"] + extra + costs[NEXT[position][1]]
            if (then := _after(position, role)) is not None:
                found["keep"] = EDITS["keep"] + extra + costs[then]
        options.append(found)
    for _ in range(3):  # several turns may be inserted in a row
        for position, found in enumerate(options):
            found["insert"] = EDITS["insert"] + min(options[NEXT[position][1]].values())
    best = [min(found, key=lambda edit: (found[edit], edit)) for found in options]
    return (tuple(found[edit] for found, edit in zip(options, best)),
            sum(NAMES.index(edit) << 2 * position for position, edit in enumerate(best)))


def _backwards(file: SpooledTemporaryFile, block: int = 1 << 16) -> Iterator[int]:
    """The bytes of a file, last byte first."""
    file.seek(0, os.SEEK_END)
    end = file.tell()
    while end:
        start = max(0, end - block)
        file.seek(start)
        yield from reversed(file.read(end - start))
        end = start


class _Conversation:
    """Costs and best edits of the conversation that a task is reading."""

    def __init__(self):
        self.costs, self.edits = AT_END, SpooledTemporaryFile(IN_MEMORY)
        self.position, self.best = START, None

    def scout(self, role: str | None, fault: str | None) -> None:
        least = min(self.costs)  # differences between costs are small and recur, so steps are remembered
        costs, edits = _step(tuple(cost - least for cost in self.costs), role if role in ROLES else None, fault)
        self.costs = tuple(cost + least for cost in costs)
        self.edits.write(bytes([edits]))

    def apply(self, role: str | None) -> Iterator[tuple[str, str | None]]:
        """Edits up to and including that of the next turn, each with the role that it leaves."""
        self.best = self.best or _backwards(self.edits)
        edits = next(self.best)
        while (edit := NAMES[edits >> 2 * self.position & 3]) == "insert":
            yield edit, self._move()
        if edit == "keep":
            self.position = _after(self.position, role)
        yield edit, self._move() if edit == "rerole" else role

    def finish(self) -> Iterator[tuple[str, str]]:
        """Edits after the last turn."""
        while AT_END[self.position]:
            yield "insert", self._move()

    def _move(self) -> str:
        role, self.position = NEXT[self.position]
        return role


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, in order: conv_id, turn, edit, fault, old_role, role, text.

    `turns` has conv_id, turn, role and text; other columns are not read. Turns are taken in the order of `turn`,
    nulls first, ties by role and text. `fault` is the first that applies: blank (no text but white space),
    duplicate (role and text seen earlier in the conversation) or truncated (no full stop, exclamation or question
    mark at the end). Blank and duplicate turns are deleted. A turn is kept, deleted, given the other role, or
    has turns with empty texts inserted before it; the total cost is the least possible, and of equal solutions the
    one whose edits come first in the alphabet is taken. Deleted turns are listed with the edit `delete`, so the
    repaired conversation is what remains without them. A null or unknown role never stays.

    Rows with a null conv_id are one conversation. Each conversation is in one partition, in order and in one stretch.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    ended = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    fault = (F.when(ended == "", "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated"))
    faults = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
              .withColumn("place", F.row_number().over(order)).withColumn("nth", F.row_number().over(same))
              .withColumn("fault", fault))
    whole = F.explode(F.array(F.lit(False), F.lit(True))).alias("whole")
    passes = faults.select("conv_id", "turn", "role", "fault", "text", "place", whole).select(
        "conv_id", "turn", "role", "fault", "whole", F.when(F.col("whole"), F.col("text")).alias("text"),
        F.when(F.col("whole"), F.col("place")).otherwise(-F.col("place")).alias("place"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key, scouting = None, None, False
        for batch in batches:
            kinds, rows = [batch.schema.field(name).type for name in ("conv_id", "turn")], []
            for conv_id, turn, role, fault, whole, text, _ in zip(*[column.to_pylist() for column in batch.columns]):
                if whole:
                    scouting = False
                    rows += [(key, None, edit, None, None, new, "") if edit == "insert" else (key, turn, edit, fault, role, new, text)
                             for edit, new in current.apply(role)]
                    continue
                if not scouting:
                    rows += _inserted_last(key, current)
                    current, key, scouting = _Conversation(), conv_id, True
                current.scout(role, fault)
            yield _as_batch(rows, kinds)
        if current:
            yield _as_batch(_inserted_last(key, current), kinds)

    conv_id, turn = (turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn"))
    return passes.sortWithinPartitions("conv_id", "whole", "place").mapInArrow(
        repair, f"conv_id {conv_id}, turn {turn}, edit string, fault string, old_role string, role string, text string")


def _inserted_last(key: object, current: _Conversation | None) -> list[tuple]:
    return [(key, None, edit, None, None, new, "") for edit, new in current.finish()] if current else []


def _as_batch(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 7
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds + [pa.string()] * 5)],
                                      ["conv_id", "turn", "edit", "fault", "old_role", "role", "text"])


class _Report:
    """Figures of the conversation that a task is reading."""

    def __init__(self, key: object):
        self.key, self.turns, self.first, self.last, self.before = key, 0, None, None, None
        self.faults, self.illegal, self.cost, self.audit, self.digest = dict.fromkeys(FAULTS, 0), 0, 0, bytearray(), None

    def add(self, turn: int | None, edit: str, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit += edit[:1].upper().encode()
        self.cost += EDITS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "delete" else 0)
        if fault:
            self.faults[fault] += 1
        if edit != "insert":
            self.illegal += self.before is not None and (self.before[0], old_role) not in FOLLOWS
            self.before = (old_role,)
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if edit != "delete":
            if self.digest:
                self.digest.update(b"\n")
            self.digest = self.digest or hashlib.sha256()
            self.digest.update(f"{role}:{text}".encode())

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(),
                (self.digest or hashlib.sha256()).hexdigest())


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of `repair_conversations`, read in the order that it leaves.

    gaps (turn numbers missing between the first and the last), blank, duplicate, truncated (turns with that fault),
    illegal (neighbouring turns whose roles do not follow each other), cost, audit (the initial of every edit) and
    repaired_sha256, over `role:text` of the remaining turns, joined by line feeds.
    """
    counts = ["gaps", *FAULTS, "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind = None, None

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, *[pa.int64()] * len(counts), pa.string(), pa.string()]
            columns = zip(*rows) if rows else [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                              ["conv_id", *counts, "audit", "repaired_sha256"])

        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv_id, *edit in zip(*[column.to_pylist() for column in batch.columns]):
                if current is None or conv_id != current.key:
                    done += [current.row()] if current else []
                    current = _Report(conv_id)
                current.add(*edit)
            yield as_batch(done)
        if current:
            yield as_batch([current.row()])

    conv_id = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(
        report, f"conv_id {conv_id}, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string")
