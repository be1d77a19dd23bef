"""Repair of conversations with missing, repeated, empty, cut or misattributed turns.

A sound conversation may begin with a system turn and then alternates between user and
assistant, ending with the assistant; an empty one is sound too. The cheapest edits that make a
conversation sound are found by dynamic programming over its turns, from the last one back to
the first. Rows are sorted that way within each conversation and stream through the tasks, which
carry four costs from row to row. Each row leaves one byte, its best edits, on a stack together with its
text. At the first turn the stack is unwound in the order of time. A stack that grows too large
continues in a temporary file of its task, so a giant conversation needs no more memory.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK_CHARS = r"\x20\x09-\x0D"

# Where a conversation can stand, named by the role before: nothing yet, system, user, assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# Where a user or assistant turn leads that is put in or takes another role.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NEW_ROLE = ("user", "user", "assistant", "user")
# Where a kept turn leads, by the first letter of its role.
_KEPT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_NEVER = float("inf")
_EDITS = "DIKR"  # delete, insert, keep, give another role: in the order that decides between equal costs


@dataclass(frozen=True)
class EditCosts:
    """Costs of the edits; keeping a sound turn is free."""

    delete: int = 3
    insert: int = 2
    rerole: int = 2
    truncated: int = 1  # added for every truncated turn that stays


REPAIRS = (
    "conv_id long, step long, edit string, turn long, role string, text string, original_role string, fault string, cost long"
)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their first `fault`, dealt by conversation.

    blank: only white space. duplicate: role and text occurred earlier in the conversation.
    truncated: doesn't end with `.`, `!` or `?`. Missing roles and texts count as empty, missing
    turn numbers come first, rows without `conv_id` are left out. `copy` numbers equal turns.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{BLANK_CHARS}]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{BLANK_CHARS}]*+\z"), "truncated")
    )
    return rows.repartition("conv_id").withColumn("copy", F.row_number().over(seen)).withColumn("fault", fault)


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts(), held_chars: int = 32_000_000) -> DataFrame:
    """The cheapest edits that make each conversation sound, in order, one row per edit.

    Edits are K (keep), R (give the role user or assistant), D (delete; blank and duplicate turns
    always) and I (insert an empty user or assistant turn). Between equal costs the
    alphabetically first sequence of edits counts. `role` and `text` are those after the edit, for D those
    deleted. A conversation's rows lie together and in order in one partition, see
    :func:`repair_summary`. Turns of the same number are taken by role and text.
    A task holds about `held_chars` characters of a conversation in memory.
    """
    back = (F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy"))
    ordered = with_faults(turns).sortWithinPartitions("conv_id", *back)

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, stack, ahead, out = None, None, None, _Frames()
        for frame in frames:
            for conv, turn, role, text, fault in zip(frame.conv_id, _integers(frame.turn), frame.role, frame.text, frame.fault, strict=True):
                if conv != current:
                    if stack:
                        yield from out.take(current, _edits(stack, costs))
                    current, stack = conv, _Stack(held_chars)
                    ahead = (0, 2 * costs.insert, costs.insert, 0)
                ahead, choices = _step(ahead, role[:1], fault, costs)
                stack.push((choices, turn, role, text, fault), len(text))
        if stack:
            yield from out.take(current, _edits(stack, costs))
        yield out.rest()

    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInPandas(repair, REPAIRS)


def _integers(column: pd.Series) -> list[int | None]:
    return [None if missing else int(value) for value, missing in zip(column, column.isna(), strict=True)]


def _step(ahead: tuple, initial: str, fault: str | None, costs: EditCosts) -> tuple[tuple, int]:
    """Least costs from this turn to the end for each standing, and the first edit of each in two bits."""
    extra = costs.truncated if fault == "truncated" else 0
    must_go = fault in ("blank", "duplicate")
    options = []
    for at in range(4):
        kept = _KEPT[at].get(initial)
        keep = _NEVER if must_go or kept is None else ahead[kept] + extra
        rerole = _NEVER if must_go else ahead[_NEXT[at]] + costs.rerole + extra
        options.append([ahead[at] + costs.delete, _NEVER, keep, rerole])
    without_insert = [min(option) for option in options]
    # Two insertions in a row lead back to the same standing or to one that a single one reaches.
    user = min(without_insert[_USER], costs.insert + without_insert[_ASSISTANT])
    assistant = min(without_insert[_ASSISTANT], costs.insert + without_insert[_USER])
    for at, after in ((_START, user), (_SYSTEM, user), (_USER, assistant), (_ASSISTANT, user)):
        options[at][1] = costs.insert + after
    best = tuple(min(option) for option in options)
    choices = sum(option.index(least) << 2 * at for at, (option, least) in enumerate(zip(options, best, strict=True)))
    return best, choices


class _Stack:
    """Rows taken back in reverse order; beyond a number of characters they wait in a temporary file."""

    def __init__(self, held_chars: int):
        self.held_chars, self.chars = held_chars, 0
        self.rows: list[tuple] = []
        self.file, self.starts = None, []

    def push(self, row: tuple, chars: int) -> None:
        self.rows.append(row)
        self.chars += chars + 100
        if self.chars > self.held_chars:
            self.file = self.file or tempfile.TemporaryFile()
            self.starts.append(self.file.tell())
            pickle.dump(self.rows, self.file)
            self.rows, self.chars = [], 0

    def unwind(self) -> Iterator[tuple]:
        yield from reversed(self.rows)
        for start in reversed(self.starts):
            self.file.seek(start)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


def _edits(stack: _Stack, costs: EditCosts) -> Iterator[tuple]:
    """Follow the choices from the first turn on."""
    at = _START
    for choices, turn, role, text, fault in stack.unwind():
        extra = costs.truncated if fault == "truncated" else 0
        while (edit := _EDITS[choices >> 2 * at & 3]) == "I":
            yield "I", None, _NEW_ROLE[at], "", None, None, costs.insert
            at = _NEXT[at]
        if edit == "D":
            yield "D", turn, role, text, role, fault, costs.delete
        elif edit == "K":
            yield "K", turn, role, text, role, fault, extra
            at = _KEPT[at][role[:1]]
        else:
            yield "R", turn, _NEW_ROLE[at], text, role, fault, costs.rerole + extra
            at = _NEXT[at]
    while at in (_SYSTEM, _USER):
        yield "I", None, _NEW_ROLE[at], "", None, None, costs.insert
        at = _NEXT[at]


class _Frames:
    """Edits of many conversations gathered into frames of bounded size."""

    def __init__(self, most_rows: int = 10_000, most_chars: int = 8_000_000):
        self.most_rows, self.most_chars = most_rows, most_chars
        self.rows, self.chars = [], 0

    def take(self, conv: int, edits: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        for step, edit in enumerate(edits):
            self.rows.append((conv, step, *edit))
            self.chars += len(edit[3])
            if len(self.rows) >= self.most_rows or self.chars >= self.most_chars:
                yield self.rest()

    def rest(self) -> pd.DataFrame:
        frame = pd.DataFrame(self.rows, columns=[field.split()[0] for field in REPAIRS.split(", ")])
        self.rows, self.chars = [], 0
        return frame.astype({"turn": "Int64"})


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def repair_summary(repairs: DataFrame) -> DataFrame:
    """One row per conversation from the unchanged result of :func:`repair_conversations`.

    gaps: numbers missing between the smallest and the largest turn. blank, duplicate, truncated: turns with
    that fault. illegal: neighbouring turns, before the repair, whose roles don't follow each other in a
    sound conversation. cost and audit: total cost and letters of the edits. repaired_sha256: digest of the
    repaired turns, as lines `role:text`. Rows stream through in order, nothing is shuffled.
    """

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for frame in frames:
            done = []
            columns = (frame.conv_id, frame.edit, _integers(frame.turn), frame.role, frame.text, frame.original_role, frame.fault, frame.cost)
            for conv, *edit in zip(*columns, strict=True):
                if current is None or conv != current.conv_id:
                    if current:
                        done.append(current.row())
                    current = _Summary(conv)
                current.add(*edit)
            if done:
                yield pd.DataFrame(done, columns=_SUMMARY_COLUMNS)
        if current:
            yield pd.DataFrame([current.row()], columns=_SUMMARY_COLUMNS)

    return repairs.mapInPandas(summarise, SUMMARY)


_SUMMARY_COLUMNS = [field.split()[0] for field in SUMMARY.split(", ")]


class _Summary:
    """What :func:`repair_summary` says of one conversation, built edit by edit."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.first = self.last = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit, self.digest, self.any_left = bytearray(), hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, role: str, text: str, original: str | None, fault: str | None, cost: int) -> None:
        self.audit += edit.encode()
        self.cost += cost
        if edit != "D":
            self.digest.update(f"{chr(10) if self.any_left else ''}{role}:{text}".encode())
            self.any_left = True
        if edit == "I":
            return
        if fault in self.faults:
            self.faults[fault] += 1
        if self.before is not None and self.before + original[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = original[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())
