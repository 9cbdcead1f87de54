"""The cheapest repair of conversations whose turns are out of shape.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Each turn may be kept, given the
role of user or assistant, or deleted, and empty turns may be inserted. Blank
turns and repeated ones must go; a cut-off one costs extra if it stays.

The state of a repair is what the last turn was. A turn changes it by a small
min-plus matrix: the least cost from each state to each other. Equal turns in a
row, such as a long stretch of user turns, are one run, and the run is crossed
by powers of its matrix that are kept for all conversations. The edits are then
read off from the front, each the first in the alphabet that stays cheapest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import pieces

BLANKS = " \t\n\x0b\f\r"
TRUNCATED, BLANK, DUPLICATE = 1, 2, 3
SYSTEM, USER, ASSISTANT, OTHER = range(4)
KEEP, REROLE, DELETE, INSERT, STAYS_TRUNCATED = 0, 2, 3, 2, 1

# States: nothing yet, then the role of the last turn.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STATES = range(4)
FOLLOWING = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)  # after a user or assistant turn that fits
FAR = 1 << 60
Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]


def _product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(a[x][z] + b[z][y] for z in STATES) for y in STATES) for x in STATES)


def _before(matrix: Matrix, after: Costs) -> Costs:
    """The least cost to the end from each state before some turns, given those after them."""
    return tuple(min(matrix[x][y] + after[y] for y in STATES) for x in STATES)


def _kept(symbol: int, state: int) -> int | None:
    """The state after keeping a turn, or None where its role does not fit."""
    role = symbol // 4
    if role == SYSTEM and state == NOTHING:
        return AFTER_SYSTEM
    return FOLLOWING[state] if role + 1 == FOLLOWING[state] and role != SYSTEM else None


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(initial, cost, next state) of each edit of a turn, by initial."""
    edits = [("D", DELETE, state)]
    if symbol % 4 < BLANK:
        extra = STAYS_TRUNCATED if symbol % 4 == TRUNCATED else 0
        if (kept := _kept(symbol, state)) is not None:
            edits.append(("K", KEEP + extra, kept))
        edits.append(("R", REROLE + extra, FOLLOWING[state]))
    return edits


def _inserted() -> Matrix:
    """The least cost of inserted turns between any two states."""
    one = tuple(tuple(0 if x == y else INSERT if y == FOLLOWING[x] else FAR for y in STATES) for x in STATES)
    return _product(one, _product(one, one))


INSERTED = _inserted()
AT_END = tuple(min(INSERTED[x][NOTHING], INSERTED[x][AFTER_ASSISTANT]) for x in STATES)


@lru_cache(maxsize=None)
def _power(symbol: int, k: int) -> Matrix:
    """The matrix of 2^k equal turns, with what may be inserted before each."""
    if k:
        half = _power(symbol, k - 1)
        return _product(half, half)
    edits = tuple(tuple(min([cost for _, cost, to in _edits(symbol, x) if to == y], default=FAR) for y in STATES) for x in STATES)
    return _product(INSERTED, edits)


def _across(symbol: int, count: int, after: Costs) -> Costs:
    """The least cost to the end before ``count`` equal turns."""
    for k in range(count.bit_length()):
        if count >> k & 1:
            after = _before(_power(symbol, k), after)
    return after


@lru_cache(maxsize=100_000)
def _unrolled(symbol: int, count: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of ``count`` equal turns from a state on, and the state they lead to."""
    if count > 1:
        first = 1 << ((count - 1).bit_length() - 1)
        middle = _across(symbol, count - first, after)
        edits, state = _unrolled(symbol, first, state, _level(middle))
        more, state = _unrolled(symbol, count - first, state, after)
        return edits + more, state
    before, edits = _across(symbol, 1, after), ""
    while True:
        steps = [(name, to) for name, cost, to in _edits(symbol, state) if cost + after[to] == before[state]]
        if INSERT + before[FOLLOWING[state]] == before[state] and not (steps and steps[0][0] == "D"):
            edits, state = edits + "I", FOLLOWING[state]
            continue
        return edits + steps[0][0], steps[0][1]


def _level(costs: Costs) -> Costs:
    """Costs less their least; only differences matter for a choice."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The cost of the cheapest repair and its edits' initials, the first such string by ASCII.

    A symbol is 4 times the role plus the fault.
    """
    # Whatever the role of a turn that must go, it is the same symbol.
    runs = [(s, len(list(g))) for s, g in groupby(BLANK if s % 4 >= BLANK else s for s in symbols)]
    after = [AT_END]
    for symbol, count in reversed(runs):
        after.append(_across(symbol, count, after[-1]))
    edits, state = [], NOTHING
    for (symbol, count), costs in zip(runs, reversed(after[:-1]), strict=True):
        done, state = _unrolled(symbol, count, state, _level(costs))
        edits.append(done)
    return after[-1][NOTHING], "".join(edits) + "I" * (AT_END[state] // INSERT)


@lru_cache(maxsize=100_000)
def _summary(symbols: bytes) -> tuple[int, int, int, int, int, str]:
    """Blank, duplicate, truncated and illegal turns, cost and edits."""
    codes = np.frombuffer(symbols, np.uint8)
    counts = np.bincount(codes % 4, minlength=4)
    roles = codes // 4
    legal = (roles[1:] == USER) & ((roles[:-1] == SYSTEM) | (roles[:-1] == ASSISTANT)) | (roles[1:] == ASSISTANT) & (roles[:-1] == USER)
    return int(counts[BLANK]), int(counts[DUPLICATE]), int(counts[TRUNCATED]), int((~legal).sum()), *cheapest_edits(symbols)


def _in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, with short columns that give turns of one number a fixed order."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"), F.substring(text, 1, 64).alias("head"), F.md5(text.cast("binary")).alias("digest"),
    )


ORDER = ["turn", "role", "head", "digest"]


def _symbol(seen: Column) -> Column:
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    whole = F.substring(text, -1, 1).isin(".", "!", "?")
    fault = F.when(text == "", BLANK).when(seen, DUPLICATE).when(whole, 0).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    return (4 * role + fault).cast("int")


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan for each conversation, from turns sorted by conversation and order."""
    names = [c.split()[0] for c in PLAN.split(", ")]

    def plan(conversation, held) -> tuple:
        symbols = b"".join(symbols for symbols, *_ in held)
        numbered = [h for h in held if h[1] is not None]
        gaps = numbered[-1][2] - numbered[0][1] + 1 - sum(h[3] for h in numbered) if numbered else 0
        return conversation, gaps, *_summary(symbols)

    held, current, last = [], None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, turns = batch.column("conv_id"), batch.column("turn")
        symbols = batch.column("symbol").to_numpy().astype(np.uint8)
        values, nulls = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        numbers, missing = turns.fill_null(0).to_numpy(), turns.is_null().to_numpy(zero_copy_only=False)
        borders = np.flatnonzero(np.append(True, (np.diff(values) != 0) | (np.diff(nulls) != 0))).tolist()
        done = []
        for a, b in zip(borders, [*borders[1:], len(values)], strict=True):
            own = None if nulls[a] else int(values[a])
            if held and own != current:
                done.append(plan(current, held))
                held, last = [], None
            current = own
            known = numbers[a:b][~missing[a:b]]
            first = None
            if len(known):
                first = int(known[0])
                # A number that a former batch ended with is not counted again.
                different = int((np.diff(known) != 0).sum()) + (first != last)
                last = int(known[-1])
            held.append((symbols[a:b].tobytes(), first, last, different if len(known) else 0))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), KINDS, strict=True)], names=names)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(plan(current, held), KINDS, strict=True)], names=names)


KINDS = [pa.int64()] * 7 + [pa.string()]


def repair_plans(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    Turns are taken by number, those without one first, then by role and text.
    Roles are told by their initials s, u and a. A turn's first fault counts:

    * blank: no text but white space, or none at all;
    * duplicate: an earlier turn has the same role and text;
    * truncated: the text does not end in ``.``, ``!`` or ``?``.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours that may not
    follow each other. ``audit`` has the initial of each edit in order: Keep,
    Rerole, Delete or Insert. Turns without a conv_id form one conversation.
    One task reads a conversation as one byte for each turn, without its text.
    """
    rows = _in_order(turns)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    light = rows.select("conv_id", *ORDER, _symbol(F.lit(False)).alias("symbol"))
    repeated = (F.row_number().over(same) > 1) & (F.col("symbol") % 4 != BLANK)
    marked = light.withColumn("symbol", F.when(repeated, F.col("symbol") - F.col("symbol") % 4 + DUPLICATE).otherwise(F.col("symbol")))
    # Of equal turns with one number, the duplicates come last.
    order = ["conv_id", *ORDER, F.col("symbol") % 4 == DUPLICATE]
    return marked.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "symbol").mapInArrow(_plans, PLAN)


REPAIRED = "conv_id long, position long, turn long, role string, text string, edit string"


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to turns; each conversation's edits come before its turns."""
    names = [c.split()[0] for c in REPAIRED.split(", ")]
    types = [pa.int64()] * 3 + [pa.string()] * 3
    edits, at, last, position, role = "", 0, 0, 0, ""
    for piece in pieces(batches):
        out = []
        for conversation, audit, turn, own, text in zip(*(piece.column(c).to_pylist() for c in ("conv_id", "audit", "turn", "role", "text")), strict=True):
            if audit is not None:
                edits, at, last, position, role = audit, 0, len(audit.rstrip("I")), 0, ""
                continue
            # A turn takes the inserted ones before it along, the last turn also those after it.
            while at < len(edits):
                edit = edits[at]
                at += 1
                if edit != "D":
                    role = own if edit == "K" else "assistant" if role.startswith("u") else "user"
                    out.append((conversation, position, None if edit == "I" else turn, role, "" if edit == "I" else text, edit))
                    position += 1
                if edit != "I" and at < last:
                    break
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of ``plans``: conv_id, position, turn, role, text, edit.

    Inserted turns have no number and an empty text. A partition holds whole
    conversations in order. Texts are streamed: none but the current ones are in
    memory, however long a conversation is.
    """
    none = F.lit(None)
    edits = plans.select("conv_id", "audit", *(none.cast("long" if c == "turn" else "string").alias(c) for c in [*ORDER, "text"]))
    rows = _in_order(turns).select("conv_id", none.cast("string").alias("audit"), *ORDER, "text")
    both = rows.union(edits).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return both.select("conv_id", "audit", "turn", "role", "text").mapInArrow(_replay, REPAIRED)


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of each conversation's lines ``role:text``, to tell changed exports.

    Takes turns as ``repaired_turns`` gives them: whole conversations in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for piece in pieces(batches):
            done = []
            for conversation, position, role, text in zip(*(piece.column(c).to_pylist() for c in ("conv_id", "position", "role", "text")), strict=True):
                if position == 0:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if done:
                yield _pairs(done)
        if digest is not None:
            yield _pairs([(current, digest.hexdigest())])

    return repaired.mapInArrow(run, "conv_id long, sha256 string")


def _pairs(rows: list[tuple]) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "sha256"])
