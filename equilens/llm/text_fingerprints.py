"""Short fingerprints of texts that tell how alike two texts are, word order included.

An order min-hash. Each stretch of a few characters is numbered by how many
equal ones came before it. A hash function picks the two least of these
numbered stretches; they are taken in the order in which they stand in the text
and hashed together to one mark of the fingerprint. Two texts share a mark with
the likelihood that both picks lie in what they have in common, in the same
order. So moved passages count as changes, as they do for an edit distance, and
unlike in a plain min-hash a stretch counts as often as it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import add_columns

MARKS = 64
STRETCH = 5
# Characters hashed at a time, so that a step stays in the processor's cache.
BLOCK = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _constants(marks: int) -> tuple[np.ndarray, np.ndarray]:
    """An odd factor and a mask for each hash function."""
    rng = np.random.default_rng(13)
    return rng.integers(0, 2**32, (marks, 1), np.uint32) | np.uint32(1), rng.integers(0, 2**32, (marks, 1), np.uint32)


def numbered_stretches(codes: np.ndarray, stretch: int) -> np.ndarray:
    """A 32-bit hash of each stretch of characters with its number among equal ones; a shorter text is one stretch."""
    values = _mixed(codes.astype(np.uint64) + _STEP)
    stretch = min(stretch, len(values))
    hashes = values[: len(values) - stretch + 1].copy()
    for k in range(1, stretch):
        hashes *= _STEP
        hashes += values[k : len(values) - stretch + 1 + k]
    hashes = _mixed(hashes)
    # Sorted by hash and then by place, equal stretches stand in a row.
    places = np.arange(len(hashes), dtype=np.uint64)
    keys = np.sort((hashes & np.uint64(0xFFFFFFFF00000000)) | places)
    again = np.flatnonzero(keys[1:] >> np.uint64(32) == keys[:-1] >> np.uint64(32)) + 1
    if len(again):
        opens = np.ones(len(keys), bool)
        opens[again] = False
        rank = np.arange(len(keys)) - np.maximum.accumulate(np.where(opens, np.arange(len(keys)), 0))
        at = (keys[again] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        hashes[at] = _mixed(hashes[at] + rank[again].astype(np.uint64) * _STEP)
    return (hashes >> np.uint64(32)).astype(np.uint32)


def marks_of(hashes: np.ndarray, factors: np.ndarray, masks: np.ndarray, room: np.ndarray) -> np.ndarray:
    """One 16-bit mark for each hash function, from its two least stretches in text order.

    ``room`` is scratch space for BLOCK numbers of each function.
    """
    rows = np.arange(len(factors))
    values, places = [], []
    for begin in range(0, len(hashes), BLOCK):
        block = hashes[begin : begin + BLOCK]
        tried = room[: len(factors) * len(block)].reshape(len(factors), -1)
        np.bitwise_xor(block, masks, out=tried)
        np.multiply(tried, factors, out=tried)
        for _ in range(2):
            at = tried.argmin(1)
            values.append(tried[rows, at])
            places.append(at + begin)
            tried[rows, at] = 0xFFFFFFFF
    found, place = np.stack(values, 1).astype(np.uint64), np.stack(places, 1)
    if len(values) > 2:
        least = np.argsort(found, 1, kind="stable")[:, :2]
        found, place = np.take_along_axis(found, least, 1), np.take_along_axis(place, least, 1)
    # The hashes of the picks, in text order; the same stretch is the same in every text.
    ordered = place[:, 0] <= place[:, 1]
    first, second = np.where(ordered, found[:, 0], found[:, 1]), np.where(ordered, found[:, 1], found[:, 0])
    return (_mixed(first * _STEP + second) >> np.uint64(48)).astype(">u2")


def with_fingerprint(rows: DataFrame, text: str = "text", name: str = "fingerprint", marks: int = MARKS, stretch: int = STRETCH) -> DataFrame:
    """``rows`` with a fingerprint of ``text``: four hexadecimal digits for each mark.

    Whole texts count, by code points. Equal texts have equal fingerprints; a
    null text has that of an empty one, an empty string. A column of that name is
    replaced, others stay.
    """
    factors, masks = _constants(marks)

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        found, room = [], np.empty(marks * BLOCK, np.uint32)
        for value in piece.column(text).to_pylist():
            codes = np.frombuffer((value or "").encode("utf-32-le", "surrogatepass"), np.uint32)
            found.append(marks_of(numbered_stretches(codes, stretch), factors, masks, room).tobytes().hex() if len(codes) else "")
        return [pa.array(found, pa.string())]

    return add_columns(rows, f"{name} string", compute, text, most=1 << 20)


def likeness(a: str | Column, b: str | Column, marks: int = MARKS) -> Column:
    """The share of marks that two fingerprints have in common: 1 for equal texts, near 0 for unrelated ones."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(marks - 1)), F.lit(0),
        lambda n, i: n + (F.substring(a, i * 4 + 1, 4) == F.substring(b, i * 4 + 1, 4)).cast("int"),
    )
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(same / marks)
