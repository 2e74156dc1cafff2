"""Repair conversations whose turns got lost, blank, repeated, cut or mislabelled.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Keeping a turn is free, giving it another role costs 2, an
inserted empty turn 2, a deleted one 3; blank and repeated turns must go, and one
that breaks off costs 1 if it stays. The cheapest edits are found backwards.

Only a turn's role and fault matter for that, so equal turns in a row are one
run. A run takes the costs of finishing from its end to its start by a matrix of
cheapest steps (sums replace products, minima replace sums), raised to the run's
length through cached powers of two. The edits are read off forwards, again in
cached blocks of powers of two.

The edits of a conversation are planned from one byte a turn; texts only stream
past afterwards, so that a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmill.session import materialize

SPACES = " \t\n\x0b\x0c\r"
RETITLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1

# Where a repaired conversation stands: nothing yet, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the turn that an edit can add there
ROLE = {USER: "user", ASSISTANT: "assistant"}

# A turn is role * 4 + fault; roles by initial: other, s, u, a.
SOUND, TRUNCATED, BLANK, REPEATED = range(4)
GONE = 16  # any turn that must be deleted

Costs = tuple[int, ...]


def _steps(symbol: int) -> dict[int, list[tuple[str, int, int]]]:
    """The edits of one turn by standing: (letter, cost, next standing)."""
    out: dict[int, list[tuple[str, int, int]]] = {}
    for at in range(4):
        edits = [("D", DELETE, at)]
        if symbol != GONE:
            role, extra = symbol // 4, CUT_SHORT * (symbol % 4 == TRUNCATED)
            if role == AFTER[at] or (role == SYSTEM and at == START):
                edits.append(("K", extra, role))
            edits.append(("R", RETITLE + extra, AFTER[at]))
        out[at] = edits
    return out


STEPS = {s: _steps(s) for s in [*range(16), GONE]}
INFINITE = 1 << 60


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest steps of ``a`` followed by ``b``."""
    return np.minimum((a[:, :, None] + b[None, :, :]).min(axis=1), INFINITE)


def _inserts() -> np.ndarray:
    """Cheapest inserted turns from every standing to every other."""
    one = np.full((4, 4), INFINITE)
    np.fill_diagonal(one, 0)
    for at, after in AFTER.items():
        one[at, after] = INSERT
    return _then(_then(one, one), one)


INSERTS = _inserts()
# Costs of ending at each standing: a system or user turn can't come last.
ENDS: Costs = tuple(int(min(INSERTS[at, START], INSERTS[at, ASSISTANT])) for at in range(4))


@lru_cache(None)
def power(symbol: int, k: int) -> np.ndarray:
    """Cheapest steps through 2**k equal turns, with inserted turns before each."""
    if k:
        half = power(symbol, k - 1)
        return _then(half, half)
    turn = np.full((4, 4), INFINITE)
    for at, edits in STEPS[symbol].items():
        for _, cost, after in edits:
            turn[at, after] = min(turn[at, after], cost)
    return _then(INSERTS, turn)


@lru_cache(1 << 16)
def _before(symbol: int, k: int, costs: Costs) -> tuple[int, Costs]:
    """Costs of finishing before 2**k equal turns from those after them: the least, and what each has above it."""
    found = (power(symbol, k) + np.array(costs)).min(axis=1)
    return int(found.min()), tuple((found - found.min()).tolist())


def before(symbol: int, length: int, costs: Costs) -> tuple[int, Costs]:
    """As :func:`_before`, for a run of any length."""
    total = 0
    for k in range(length.bit_length()):
        if length >> k & 1:
            more, costs = _before(symbol, k, costs)
            total += more
    return total, costs


@lru_cache(1 << 16)
def _edits(symbol: int, k: int, at: int, costs: Costs) -> tuple[str, int]:
    """The cheapest edits of 2**k equal turns, the first in ASCII order among equals,
    and where they lead. ``costs`` are those of finishing after the turns."""
    if k:
        first, middle = _edits(symbol, k - 1, at, _before(symbol, k - 1, costs)[1])
        second, end = _edits(symbol, k - 1, middle, costs)
        return first + second, end
    letters = ""
    left = (power(symbol, 0) + np.array(costs)).min(axis=1)
    while True:
        options = [(letter, after, cost + costs[after]) for letter, cost, after in STEPS[symbol][at]]
        options.append(("I", AFTER[at], INSERT + int(left[AFTER[at]])))
        letter, after, _ = min(o for o in options if o[2] == left[at])
        letters, at = letters + letter, after
        if letter != "I":
            return letters, at


def plan(turns: np.ndarray) -> tuple[int, str]:
    """The cost and letters of the cheapest edits of a conversation: K(eep), R(ole), D(elete), I(nsert)."""
    turns = np.where(turns % 4 >= BLANK, GONE, turns)
    starts = np.flatnonzero(np.diff(turns, prepend=-1))
    runs = list(zip(turns[starts].tolist(), np.diff(starts, append=len(turns)).tolist()))
    costs, total, after = ENDS, 0, []
    for symbol, length in reversed(runs):
        after.append(costs)
        more, costs = before(symbol, length, costs)
        total += more
    total += costs[START]
    at, letters = START, []
    for symbol, length in runs:
        end = after.pop()
        # The run's blocks from its start on, and the costs of finishing after each.
        blocks = []
        for k in range(length.bit_length()):
            if length >> k & 1:
                blocks.append((k, end))
                end = _before(symbol, k, end)[1]
        for k, costs in reversed(blocks):
            own, at = _edits(symbol, k, at, costs)
            letters.append(own)
    while at in (SYSTEM, USER):
        letters.append("I")
        at = AFTER[at]
    return total, "".join(letters)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns))


def _out(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of some megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _plans(marks: DataFrame) -> DataFrame:
    """Per conversation its faults, cost and ``audit``, from its turns' marks in order."""
    follows = np.zeros((4, 4), dtype=bool)
    follows[SYSTEM, USER] = follows[USER, ASSISTANT] = follows[ASSISTANT, USER] = True

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for name, rows in groupby(_rows(batches), key=itemgetter(0)):
                turns = np.frombuffer(bytearray(r[2] for r in rows), dtype=np.uint8).astype(np.int8)
                fault, role = turns % 4, turns // 4
                cost, letters = plan(turns)
                counts = [int((fault == f).sum()) for f in (BLANK, REPEATED, TRUNCATED)]
                yield (name, *counts, int((~follows[role[:-1], role[1:]]).sum()), cost, letters)

        names = ["conversation", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        yield from _out(each(), names, [pa.string(), *[pa.int64()] * 5, pa.string()])

    placed = marks.repartition("conversation").sortWithinPartitions("conversation", "place")
    schema = "conversation string, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return placed.select("conversation", "place", "mark").mapInArrow(run, schema)


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The plans and the repaired turns of all conversations.

    Plans, one row per conversation: ``conversation`` (as a string), ``blank``,
    ``duplicate`` and ``truncated`` turns by their first fault, ``illegal``
    neighbours, the edits' ``cost`` and the ``audit``, one letter per edit.
    Turns: ``conversation``, ``edit``, ``role`` and ``text`` of every turn, deleted
    (D) and inserted (I) ones too. Those of a conversation come together and in
    order, as long as the rows are not moved.

    Turns are ordered by number (nulls first), then role, then text. A null role
    or text is empty; null names are one conversation. A turn repeats another of
    its conversation if role and text are the same. Other columns are ignored.
    """
    said = turns.select(
        F.col(conversation).cast("string").alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    order = ["conversation", "turn", "role", "text"]
    said = said.repartition("conversation").sortWithinPartitions(*order)
    said = materialize(said.withColumn("place", F.monotonically_increasing_id()))
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    marks = said.select("conversation", "place", F.col("role"), F.md5("text").alias("said"), end.alias("end"))
    first = F.row_number().over(Window.partitionBy("conversation", "role", "said").orderBy("place")) == 1
    fault = F.when(F.col("end") == "", BLANK).when(~first, REPEATED).when(F.col("end").isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    standing = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    plans = materialize(_plans(marks.select("conversation", "place", (standing * 4 + fault).cast("int").alias("mark"))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _out(_repaired(_rows(batches)), ["conversation", "edit", "role", "text"], [pa.string()] * 4)

    heads = plans.select("conversation", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = heads.union(said.select("conversation", "place", "role", "text"))
    both = both.repartition("conversation").sortWithinPartitions("conversation", "place")
    return plans, both.mapInArrow(run, "conversation string, edit string, role string, text string")


def _repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Apply each conversation's audit, its first row, to the turns that follow it."""
    for name, own in groupby(rows, key=itemgetter(0)):
        letters, at = iter(next(own)[3]), START
        for _, _, role, text in own:
            for letter in letters:
                if letter in "IR":
                    at = AFTER[at]
                    yield name, letter, ROLE[at], "" if letter == "I" else text
                else:
                    if letter == "K":
                        at = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    yield name, letter, role, text
                if letter != "I":
                    break
        for letter in letters:
            at = AFTER[at]
            yield name, letter, ROLE[at], ""


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """``conversation`` and ``repaired_sha256`` of its turns that stay, as ``role:text`` lines;
    for the turns of :func:`repair_conversations`, straight from there."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for name, rows in groupby(_rows(batches), key=itemgetter(0)):
                digest, gap = hashlib.sha256(), ""
                for _, edit, role, text in rows:
                    if edit != "D":
                        digest.update(f"{gap}{role}:{text}".encode())
                        gap = "\n"
                yield name, digest.hexdigest()

        yield from _out(each(), ["conversation", "repaired_sha256"], [pa.string()] * 2)

    return repaired.mapInArrow(run, "conversation string, repaired_sha256 string")
