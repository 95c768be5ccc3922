"""Repair of broken conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Faulty turns are found, and the cheapest edits that make the conversation sound are applied:

* keep a turn: 0; give it the role ``user`` or ``assistant``: 1; delete it: 2;
* insert an empty ``user`` or ``assistant`` turn: 5;
* blank and duplicate turns must be deleted; a turn that breaks off costs 5 more unless it is deleted.

Each conversation is read as a sorted stream, so its length is not bound by memory. Every turn enters the
stream twice. First come its facts without the text, from the last turn to the first: a dynamic program
finds what the rest of the conversation costs from each state, and notes one byte a turn. Then the turns
come in order, and each takes the edit noted for the state reached.
"""

from __future__ import annotations

import hashlib
import io
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"

# Edits in the order in which ties are settled.
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
EDIT_COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
SOUND_END = (True, False, False, True)
WANTED = ("user", "user", "assistant", "user")
AFTER_WANTED = (2, 2, 3, 2)

EDIT_SCHEMA = "no_id boolean, conv_id long, edit string, no_turn boolean, turn long, role string, text string, new_role string, fault string"
REPORT_SCHEMA = (
    "no_id boolean, conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
EDIT_COLUMNS, REPORT_COLUMNS = ([field.split()[0] for field in schema.split(", ")] for schema in (EDIT_SCHEMA, REPORT_SCHEMA))


class Trail:
    """Bytes taken back in reverse order; all but the newest lie in a scratch file of the running task."""

    BLOCK = 1 << 20

    def __init__(self):
        self.newest, self.file, self.blocks = bytearray(), None, 0

    def push(self, value: int) -> None:
        self.newest.append(value)
        if len(self.newest) == 2 * self.BLOCK:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(self.blocks * self.BLOCK)
            self.file.write(self.newest[: self.BLOCK])
            del self.newest[: self.BLOCK]
            self.blocks += 1

    def pop(self) -> int:
        if not self.newest:
            self.blocks -= 1
            self.file.seek(self.blocks * self.BLOCK)
            self.newest = bytearray(self.file.read(self.BLOCK))
        return self.newest.pop()


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """The costs from each state when turns may first be inserted."""
    for _ in STATES:
        costs = [min(costs[q], EDIT_COST[INSERT] + costs[AFTER_WANTED[q]]) for q in STATES]
    return tuple(costs)


END_COSTS = _with_inserts([0 if sound else float("inf") for sound in SOUND_END])


@lru_cache(maxsize=None)
def _earlier(costs: tuple[float, ...], initial: str, fault: str) -> tuple[tuple[float, ...], int]:
    """Costs before a turn, from the ``costs`` after it, and the edits to make: two bits for each state.

    Costs are relative to the least of them, so few different ones occur and most calls are look-ups.
    """
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options = []
    for q in STATES:
        found = {DELETE: EDIT_COST[DELETE] + costs[q]}
        if fault not in ("blank", "duplicate"):
            if initial == WANTED[q][0]:
                found[KEEP] = extra + costs[AFTER_WANTED[q]]
            elif initial == "s" and q == 0:
                found[KEEP] = extra + costs[1]
            found[REROLE] = EDIT_COST[REROLE] + extra + costs[AFTER_WANTED[q]]
        options.append(found)
    before = _with_inserts([min(found.values()) for found in options])
    edits = 0
    for q in STATES:
        options[q][INSERT] = EDIT_COST[INSERT] + before[AFTER_WANTED[q]]
        edit = min(edit for edit, cost in options[q].items() if cost == before[q])
        edits |= EDITS.index(edit) << 2 * q
    return tuple(cost - min(before) for cost in before), edits


class _Repair:
    """The running repair of one conversation."""

    def __init__(self, key: tuple):
        self.key, self.costs, self.trail, self.state = key, END_COSTS, Trail(), 0

    def look_ahead(self, initial: str, fault: str) -> None:
        self.costs, edits = _earlier(self.costs, initial, fault)
        self.trail.push(edits)

    def insert(self) -> tuple:
        role, self.state = WANTED[self.state], AFTER_WANTED[self.state]
        return (*self.key, INSERT, True, 0, None, None, role, None)

    def edit(self, no_turn: bool, turn: int, role: str, text: str, fault: str) -> Iterator[tuple]:
        edits = self.trail.pop()
        while (edit := EDITS[edits >> 2 * self.state & 3]) == INSERT:
            yield self.insert()
        new_role = None if edit == DELETE else role if edit == KEEP else WANTED[self.state]
        if new_role:
            self.state = 1 if new_role[0] == "s" else AFTER_WANTED[self.state]
        yield (*self.key, edit, no_turn, turn, role, text, new_role, fault or None)

    def finish(self) -> Iterator[tuple]:
        while not SOUND_END[self.state]:
            yield self.insert()


def _edit_turns(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    repair = None
    for batch in batches:
        rows = []
        for no_id, conv_id, no_turn, turn, fault, with_text, role, text in _tuples(batch):
            if repair is None or repair.key != (no_id, conv_id):
                rows += repair.finish() if repair else []
                repair = _Repair((no_id, conv_id))
            if with_text:
                rows += repair.edit(no_turn, turn, role, text, fault)
            else:
                repair.look_ahead(role, fault)
        yield pd.DataFrame(rows, columns=EDIT_COLUMNS)
    if repair:
        yield pd.DataFrame(repair.finish(), columns=EDIT_COLUMNS)


def _tuples(batch: pd.DataFrame) -> Iterator[tuple]:
    """The rows as Python values."""
    return zip(*[batch[column].tolist() for column in batch.columns], strict=True)


class _Report:
    """The running summary of one conversation's edits."""

    def __init__(self, key: tuple):
        self.key, self.faults = key, {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.digest, self.separator = io.StringIO(), hashlib.sha256(), ""

    def add(self, edit: str, no_turn: bool, turn: int, role: str, text: str, new_role: str, fault: str) -> None:
        self.audit.write(edit)
        self.cost += EDIT_COST[edit]
        if edit != INSERT:
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
            if not no_turn:
                self.first = turn if self.first is None else self.first
                self.turns += turn != self.last
                self.last = turn
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
        if edit != DELETE:
            self.digest.update(f"{self.separator}{new_role}:{text or ''}".encode("utf-8", "surrogatepass"))
            self.separator = "\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        counts = (gaps, *self.faults.values(), self.illegal, self.cost)
        return (*self.key, *counts, self.audit.getvalue(), self.digest.hexdigest())


def _report(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    report = None
    for batch in batches:
        rows = []
        for no_id, conv_id, *edit in _tuples(batch):
            if report is None or report.key != (no_id, conv_id):
                rows += [report.row()] if report else []
                report = _Report((no_id, conv_id))
            report.add(*edit)
        yield pd.DataFrame(rows, columns=REPORT_COLUMNS)
    if report:
        yield pd.DataFrame([report.row()], columns=REPORT_COLUMNS)


def _with_faults(conversations: DataFrame) -> DataFrame:
    """The turns with their first fault: blank, duplicate, truncated or none (an empty string)."""
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("repeat") > 1, "duplicate")
    fault = fault.when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    return turns.withColumn("repeat", F.row_number().over(same)).withColumn("fault", fault)


def _edited(conversations: DataFrame) -> DataFrame:
    """One row an edit, those of a conversation together and in order."""
    known_turn = F.col("turn").isNotNull().cast("long")
    place = F.array(known_turn, F.coalesce("turn", F.lit(0)), F.xxhash64("role", "text"), F.col("repeat").cast("long"))
    turns = _with_faults(conversations).withColumn("place", place)
    in_order = F.struct(F.lit(True).alias("with_text"), F.col("place").alias("at"), F.col("role"), F.col("text"))
    backwards = F.struct(
        F.lit(False).alias("with_text"),
        F.transform("place", F.bitwise_not).alias("at"),  # complements sort in reverse and cannot overflow
        F.left("role", F.lit(1)).alias("role"),
        F.lit(None).cast("string").alias("text"),
    )
    stream = turns.select(
        F.col("conv_id").isNull().alias("no_id"),
        F.coalesce("conv_id", F.lit(0)).alias("conv_id"),
        F.col("turn").isNull().alias("no_turn"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        "fault",
        F.inline(F.array(backwards, in_order)),
    )
    stream = stream.repartition("no_id", "conv_id").sortWithinPartitions("no_id", "conv_id", "with_text", "at").drop("at")
    return stream.mapInPandas(_edit_turns, EDIT_SCHEMA)


def _conversation_id() -> F.Column:
    return F.when(~F.col("no_id"), F.col("conv_id")).alias("conv_id")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The edits that make every conversation sound, one row for each turn found or inserted.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not looked at.
    Returns ``conv_id``, ``edit`` (D, I, K or R for delete, insert, keep and rerole), ``turn``, ``role`` and
    ``text`` as found, ``new_role`` (null if deleted) and ``fault``. What is not deleted, in the order of the
    rows, is the repaired conversation.

    Turns are taken in ascending order, nulls first; those that share a number have a fixed order of their
    own. Equal costs go to the edits whose letters sort first. Repeated rows are duplicates of the first one.
    A null text is blank, and a null or unknown role is never kept. Turns with a null ``conv_id`` form one
    conversation. An empty table gives no rows.
    """
    turn = F.when(~F.col("no_turn"), F.col("turn")).alias("turn")
    return _edited(conversations).select(_conversation_id(), "edit", turn, "role", "text", "new_role", "fault")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row a conversation: what was wrong with it, the edits, and a checksum of the repaired text.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` the faulty turns; ``illegal`` the neighbours whose roles may not follow each other. ``audit``
    lists the edits' letters, ``cost`` is their sum, and ``repaired_sha256`` is taken over the repaired
    ``role:text`` lines. Odd input is treated as in ``repaired_turns``.
    """
    report = _edited(conversations).mapInPandas(_report, REPORT_SCHEMA)
    return report.select(_conversation_id(), *[column for column in report.columns if column not in ("no_id", "conv_id")])
