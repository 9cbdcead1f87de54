"""Removing passages that already occur earlier in the corpus.

Each text is cut into factors by its own fingerprints, and these are looked up
in an index of all texts, whose blocks are each a task's work. Fingerprints are
the least hashes of eight words in each window of twenty, so that a passage
picks the same ones, and is cut alike, wherever it stands. A factor that occurs
earlier as a whole repeats; at the border of a repeated passage, where only part
of a factor does, its windows are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .batches import add_columns, pieces
from .words import Words, mixed

WINDOW = 20
FINGERPRINT = 8

FACTORS = "fingerprint long, factor long, doc_id long, version int, start int, windows int"


def _joined(hashes: np.ndarray, step: int, times: int) -> np.ndarray:
    """Hashes of ``times`` runs that follow each other at ``step``; wrong for the last ones, which do not fit."""
    out = hashes.copy()
    for k in range(1, times):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -k * step)
    return mixed(out)


def factors(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The factors of each text: row, start, number of windows, fingerprint and hash of all their words.

    A factor is a run of windows with the same least fingerprint.
    """
    words = Words(texts)
    counts = np.maximum(0, words.last - words.first - WINDOW + 1)
    if not counts.sum():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + words.first[row]
    fours = words.runs(4)
    prints, windows = _joined(fours, 4, FINGERPRINT // 4), _joined(fours, 4, WINDOW // 4)
    least, place = prints[at], at.copy()
    for k in range(1, WINDOW - FINGERPRINT + 1):
        other = prints[at + k]
        less = other < least
        least[less], place[less] = other[less], at[less] + k
    opens = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(row) != 0)))
    sizes = np.diff(np.append(opens, len(row)))
    first, last = at[opens], at[opens] + sizes - 1
    # Two windows that overlap tell all words of the factor.
    whole = mixed(windows[first] * np.uint64(0xD6E8FEB86659FD93) + windows[last] + sizes.astype(np.uint64))
    return row[opens], first - words.first[row[opens]], sizes, least[opens].view(np.int64), whole.view(np.int64)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in FACTORS.split(", ")]
    for piece in pieces(batches, most=2 << 20):
        row, start, sizes, prints, whole = factors(piece.column("text"))
        own = piece.select(["doc_id", "version"]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays([pa.array(prints), pa.array(whole), *own.columns, pa.array(start.astype(np.int32)), pa.array(sizes.astype(np.int32))], names=names)


FOUND = "doc_id long, version int, start int, windows int, repeated boolean"


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors that occur earlier, and those that share only their fingerprint with others.

    Takes a block of the index sorted by fingerprint, factor and place. Keeps
    no more than two rows of a fingerprint in mind.
    """
    names = [c.split()[0] for c in FOUND.split(", ")]
    # The first row of the last fingerprint and, once it has several factors, of the last of them.
    carried = np.zeros((0, 6), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([carried, np.stack([c.cast(pa.int64()).to_numpy() for c in batch.columns], 1)])
        done = np.arange(len(rows)) < (len(carried) if len(carried) == 2 else 0)
        new_print = np.append(True, rows[1:, 0] != rows[:-1, 0])
        new_factor = new_print | np.append(True, rows[1:, 1] != rows[:-1, 1])
        origin = np.maximum.accumulate(np.where(new_factor, np.arange(len(rows)), 0))
        # A row that the table repeats stands at the same place and does not repeat itself.
        repeated = (rows[:, [2, 4]] != rows[origin][:, [2, 4]]).any(1)
        group = np.cumsum(new_print) - 1
        several = np.bincount(group, new_factor) > 1
        yield _found(rows[repeated], True, names)
        yield _found(rows[~repeated & several[group] & ~done], False, names)
        opens = int(np.flatnonzero(new_print)[-1])
        carried = rows[[opens, origin[-1]]] if several[-1] else rows[[opens]]


def _found(rows: np.ndarray, repeated: bool, names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([*(pa.array(rows[:, i + 2]).cast(k) for i, k in enumerate(kinds)), pa.array(np.full(len(rows), repeated))], names=names)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of each window of the factors to look at closer."""
    for piece in pieces(batches, most=2 << 20):
        words = Words(piece.column("text"))
        hashes = _joined(words.runs(4), 4, WINDOW // 4)
        spans = piece.column("spans")
        sizes = np.diff(spans.offsets.to_numpy())
        flat = spans.flatten()
        n = flat.field("windows").to_numpy().astype(np.int64)
        start = np.repeat(flat.field("start").to_numpy().astype(np.int64), n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        row = np.repeat(np.repeat(np.arange(len(sizes)), sizes), n)
        own = piece.select(["doc_id", "version"]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays([pa.array(hashes[words.first[row] + start].view(np.int64)), *own.columns, pa.array(start.astype(np.int32))], names=["window", "doc_id", "version", "start"])


def _by_document(found: DataFrame) -> DataFrame:
    """One row per document, with all its spans; there are no more than it has windows."""
    return found.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def repeated_windows(documents: DataFrame) -> DataFrame:
    """doc_id, version (a hash of the text) and spans (start, windows) of the windows that occur earlier."""
    texts = documents.select("doc_id", "text", F.hash("text").alias("version"))
    index = texts.mapInArrow(_parse, FACTORS).repartition("fingerprint")
    found = index.sortWithinPartitions("fingerprint", "factor", "doc_id", "start").mapInArrow(_look_up, FOUND).checkpoint()
    closer = _by_document(found.where("not repeated"))
    windows = texts.join(closer, ["doc_id", "version"]).mapInArrow(_windows, "window long, doc_id long, version int, start int")
    place = F.struct("doc_id", "start")
    earliest = F.first(place).over(Window.partitionBy("window").orderBy("doc_id", "start"))
    again = windows.withColumn("first", earliest).where(place != F.col("first")).withColumn("windows", F.lit(1))
    return _by_document(found.where("repeated").drop("repeated").unionByName(again.select("doc_id", "version", "start", "windows")))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without passages of twenty words or more that start earlier in the corpus.

    Earlier is a smaller doc_id, or the same document before. Every word in
    such a window is cut from ``text``, which is otherwise unchanged; n_words
    and n_removed are added. Words are parted by ASCII white space and compared
    as they are. A null text stays null and has no words. Repeated rows of a
    document are not repeats of each other.
    """
    shared_dir(documents.sparkSession)
    spans = repeated_windows(documents).withColumnsRenamed({"doc_id": "_doc", "version": "_of", "spans": "_spans"})

    def cut(piece: pa.RecordBatch) -> list[pa.Array]:
        column = piece.column("text")
        words = Words(column)
        found, texts, removed = piece.column("_spans").to_pylist(), column.to_pylist(), []
        sizes = (words.last - words.first).tolist()
        for i, own in enumerate(found):
            if not own:
                removed.append(0)
                continue
            gone = np.zeros(sizes[i] + 1, np.int32)
            for s in own:
                gone[s["start"]] += 1
                gone[s["start"] + s["windows"] + WINDOW - 1] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            removed.append(int(gone.sum()))
            text = texts[i].encode("utf-8")
            starts = words.starts[words.first[i] : words.last[i]]
            begin = int(starts[0]) - _lead(text)
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
            at, kept = 0, []
            for a, b in edges.reshape(-1, 2).tolist():
                kept.append(text[at : int(starts[a]) - begin])
                at = int(starts[b]) - begin if b < len(starts) else len(text)
            texts[i] = b"".join([*kept, text[at:]]).decode("utf-8")
        return [pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]

    same = (F.col("doc_id") == F.col("_doc")) & (F.col("_version") == F.col("_of"))
    joined = documents.withColumn("_version", F.hash("text")).join(spans, same, "left").drop("_doc", "_of", "_version")
    return add_columns(joined, "text string, n_words long, n_removed long", cut, most=2 << 20).drop("_spans")


def _lead(text: bytes) -> int:
    """Bytes of white space before the first word."""
    return len(text) - len(text.lstrip(b" \t\n\v\f\r"))
