"""Packing tokenised documents into sequences of one length.

Only the counts of each length decide the packing, and there are no more of
those than the capacity. So the packing is worked out from that histogram, as
runs of equal sequences, whatever the number of documents; the documents then
take their places in the runs.

Martello and Toth's reduction comes first: a set of one to three lengths that
dominates every other set its longest member can be in is fixed for good. What
is left is packed best-fit, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from . import tokens
from .batches import pieces
from .ranks import group_ranks

CAPACITY = 4096

# (length, first rank among pieces of that length, count, pieces in each sequence, first sequence, offset)
Run = tuple[int, int, int, int, int, int]


class _Packing:
    """The runs so far, over a shrinking histogram."""

    def __init__(self, counts: dict[int, int]):
        self.left = {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)
        self.ranks: Counter[int] = Counter()
        self.runs: list[Run] = []
        self.sequences = 0

    def take(self, length: int, count: int) -> None:
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]
            self.lengths.pop(bisect_left(self.lengths, length))

    def place(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.ranks[length], count, each, sequence, offset))
        self.ranks[length] += count

    def largest(self, most: int, without: Counter[int]) -> int | None:
        """The largest length up to ``most`` of which any are left beside those in ``without``."""
        for i in range(bisect_right(self.lengths, most) - 1, -1, -1):
            if self.left[self.lengths[i]] > without[self.lengths[i]]:
                return self.lengths[i]
        return None

    def smallest(self, n: int, without: int) -> list[int]:
        """The ``n`` smallest lengths left, besides one piece of length ``without``."""
        found: list[int] = []
        for length in self.lengths:
            found += [length] * min(n, self.left[length] - (length == without))
            if len(found) >= n:
                return found[:n]
        return found


def _dominating(p: _Packing, longest: int, capacity: int) -> list[int] | None:
    """A set with ``longest`` that is at least as good as any other with it, if one of up to three is known."""
    rest = capacity - longest
    small = p.smallest(3, longest)
    if not small or small[0] > rest:
        return [longest]
    second = p.largest(rest, Counter([longest]))
    assert second is not None
    if second == rest or len(small) < 2 or small[0] + small[1] > rest:
        return [longest, second]
    if len(small) == 3 and sum(small) <= rest:
        return None
    third = p.largest(rest - second, Counter([longest, second]))
    if third is None:
        return None
    # The best lesser member of any pair that fits: nothing may beat the third.
    lesser = p.largest(rest // 2, Counter([longest]))
    while lesser is not None and lesser > third:
        others = Counter([longest, lesser])
        at = bisect_left(p.lengths, lesser)
        partner = next((x for x in p.lengths[at : at + 3] if p.left[x] > others[x]), None)
        if partner is not None and partner + lesser <= rest:
            return None
        lesser = p.largest(lesser - 1, Counter([longest]))
    return [longest, second, third]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Run], int]:
    """Runs that give every piece a sequence and an offset, and the number of sequences."""
    if any(not 0 < n <= capacity for n in counts):
        raise ValueError("every length must lie between 1 and the capacity")
    p = _Packing(counts)
    for longest in sorted(p.left, reverse=True):
        while longest in p.left and (chosen := _dominating(p, longest, capacity)):
            times = min(p.left[n] // k for n, k in Counter(chosen).items())
            offset = 0
            for n, k in sorted(Counter(chosen).items(), reverse=True):
                p.place(n, times * k, k, p.sequences, offset)
                p.take(n, times * k)
                offset += n * k
            p.sequences += times
    spaces: list[int] = []  # distinct room left, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, sequences)

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_:
                insort(spaces, room)
            open_.setdefault(room, []).append((first, n))

    for length in sorted(p.left, reverse=True):
        count = p.left[length]
        while count:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                room = spaces[at]
                first, n = open_[room].pop()
                if not open_[room]:
                    del open_[room]
                    spaces.pop(at)
            else:
                room, first, n = capacity, p.sequences, -(-count // (capacity // length))
                p.sequences += n
            each = room // length
            full = min(n, count // each)
            if full:
                p.place(length, full * each, each, first, capacity - room)
                leave(room - each * length, first, full)
            count -= full * each
            if full < n and count:
                p.place(length, count, count, first + full, capacity - room)
                leave(room - count * length, first + full, 1)
                count, full = 0, full + 1
            leave(room, first + full, n - full)
    return p.runs, p.sequences


def pack(rows: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows of equal length are interchangeable. An empty table stays empty.
    """
    shared_dir(rows.sparkSession)
    stored = rows.withColumn("_part", F.spark_partition_id()).checkpoint()
    runs, _ = plan({r[0]: r[1] for r in stored.groupBy(length).count().collect()}, capacity)
    by_length: dict[int, list[tuple[int, ...]]] = {}
    for n, *run in runs:
        by_length.setdefault(n, []).append(tuple(run))
    # At most one row for each length up to the capacity.
    places = rows.sparkSession.createDataFrame(
        list(by_length.items()),
        "_length long, _runs array<struct<first:long,count:long,each:long,sequence:long,offset:long>>",
    )
    ranked = group_ranks(stored, length, "_part", [F.monotonically_increasing_id()], "_rank")
    run = F.filter("_runs", lambda r: (F.col("_rank") >= r["first"]) & (F.col("_rank") < r["first"] + r["count"]))[0]
    inside = F.col("_rank") - F.col("_run.first")
    return (
        ranked.join(F.broadcast(places), F.col(length) == F.col("_length"))
        .withColumn("_run", run)
        .withColumn("sequence_id", F.expr("_run.sequence + (_rank - _run.first) div _run.each"))
        .withColumn("offset", F.col("_run.offset") + inside % F.col("_run.each") * F.col(length))
        .drop("_part", "_rank", "_length", "_runs", "_run")
    )


def token_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Each text's token ids in pieces of at most ``capacity``, described by place and checksum.

    Columns doc_id, piece, start (ids of the document before it), length and
    ids_crc32 (of the ids as little-endian 32-bit integers). A null text counts
    as empty; an empty text is one piece holding only the end id.
    """
    path = tokenizer or tokens.default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids, ends = tokens.encoder(path).encode(batch.column("text"))
            lengths = np.diff(ends, prepend=0)
            n = -(-lengths // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(capacity, lengths[row] - start)
            begin = (ends - lengths)[row] + start
            data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
            sums = [zlib.crc32(data[4 * b : 4 * (b + k)]) for b, k in zip(begin.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")
