"""Documents whose word shingles overlap by a Jaccard similarity of 0.75 or more.

An exact set-similarity join through an inverted index. Shingles have one order,
the most frequent last; two sets that similar share a shingle among the first
quarter of each, so only those are indexed. Relations between sets are used to
skip work:

* equal sets are one set, whose links all its documents inherit;
* index lists are ordered by set size, and the block of sets too large for a
  set is skipped by position;
* in the lists of frequent shingles each set is first compared with the most
  typical one, and then only with sets outside the group it was linked to:
  within the group, the answer is known.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir, work_dir
from .batches import bounded_sample, pieces
from .links import components
from .words import Words, run_hashes

SHINGLE = 5
# Documents from which frequent shingles are told; these only set the order, so the result does not depend on them.
SAMPLE_ROWS = 20_000
FREQUENT_ROWS = 4
FREQUENT_SHINGLES = 200_000


def shingle_sets(texts: pa.Array, words: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; with fewer words, the whole sequence is one."""
    found = Words(texts, fold=True)
    runs = found.runs(words)
    return [
        np.unique(runs[a : b - words + 1]) if b - a >= words else run_hashes(found.hashes[a:b], int(b - a))[:1]
        for a, b in zip(found.first.tolist(), found.last.tolist(), strict=True)
    ]


def least_common(size: int) -> int:
    """Elements that any set with three quarters in common must share with a set of ``size``."""
    return -(-3 * size // 4)


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit id for equal sets."""
    return int(run_hashes(np.array([shingles.sum(), np.bitwise_xor.reduce(shingles), len(shingles)], np.uint64), 3)[:1].view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        sets = shingle_sets(piece.column("text"))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())],
            names=["doc_id", "n_shingles", "set_id"],
        )


def _frequent(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, sorted, and how often the sample has each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            shingles, n = np.unique(np.concatenate(shingle_sets(piece.column("text"))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    found = (
        bounded_sample(documents, "doc_id", SAMPLE_ROWS).mapInArrow(count, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT_ROWS)
        .orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas()
    )
    shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["n"].to_numpy(np.int64)[order]


def _index(frequent: Broadcast):
    """Rows (shingle, set_id, size, rare, place) for the first quarter of each set's shingles.

    ``rare`` is the number of those that are not frequent, which come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        seen: set[int] = set()  # the sets of this task: one row for each, however many documents have it
        for piece in pieces(batches):
            kept: list[tuple[int, int, int, np.ndarray]] = []
            for shingles in shingle_sets(piece.column("text")):
                if not len(shingles) or (own := _set_id(shingles)) in seen:
                    continue
                seen.add(own)
                often = np.zeros(len(shingles), bool)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    often = known[at] == shingles
                first = len(shingles) - least_common(len(shingles)) + 1
                rare = shingles[~often][:first]
                last = shingles[often][np.argsort(counts[at[often]], kind="stable")][: first - len(rare)] if often.any() else rare[:0]
                kept.append((own, len(shingles), len(rare), np.concatenate([rare, last])))
            if kept:
                n = [len(k[3]) for k in kept]
                columns = [pa.array(np.concatenate([k[3] for k in kept]).view(np.int64))]
                columns += [pa.array(np.repeat(np.array([k[i] for k in kept], np.int64), n)) for i in range(3)]
                columns.append(pa.array(np.concatenate([np.arange(k) for k in n])))
                yield pa.RecordBatch.from_arrays(columns, names=["shingle", "set_id", "size", "rare", "place"])

    return run


LISTED = "shingle long, a long, size_a long, rare_a long, place_a long, b long, size_b long, rare_b long, place_b long"


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each list of an index sorted by shingle and size.

    Sets too different in size are skipped. The list of a frequent shingle gives
    each set's pair with its most typical one, and its rows (b null) for later.
    """

    def listed(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows):  # one row for each set, whichever tasks had it
            rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))]
        alone = np.ones(len(rows), bool)
        same = rows[1:, 0] == rows[:-1, 0]
        alone[1:] &= ~same
        alone[:-1] &= ~same
        rows = rows[~alone]
        often = rows[:, 4] >= rows[:, 3]
        if often.any():
            own = rows[often]
            yield pa.RecordBatch.from_arrays([*(pa.array(own[:, i]) for i in range(5)), *[pa.nulls(len(own), pa.int64())] * 4], names=names)
            # The set with fewest rare shingles is most like all others of its list.
            order = np.lexsort((own[:, 1], own[:, 3], own[:, 0]))
            opens = np.append(True, np.diff(own[order, 0]) != 0)
            centre = own[order[opens]][np.cumsum(np.append(True, np.diff(own[:, 0]) != 0)) - 1]
            yield from paired(own, centre)
        rows = rows[~often]
        at, gap = np.arange(len(rows)), 1
        while len(at):
            at = at[at + gap < len(rows)]
            at = at[(rows[at, 0] == rows[at + gap, 0]) & (rows[at, 2] >= least_common_of(rows[at + gap, 2]))]
            yield from paired(rows[at], rows[at + gap])
            gap += 1

    def paired(a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
        swap = (a[:, 1] > b[:, 1])[:, None]
        a, b = np.where(swap, b, a)[a[:, 1] != b[:, 1]], np.where(swap, a, b)[a[:, 1] != b[:, 1]]
        if len(a):
            yield pa.RecordBatch.from_arrays([*(pa.array(a[:, i]) for i in range(5)), *(pa.array(b[:, i]) for i in range(1, 5))], names=names)

    names = [c.split()[0] for c in LISTED.split(", ")]
    held = np.zeros((0, 5), np.int64)
    for batch in batches:
        rows = np.stack([c.cast(pa.int64()).to_numpy() for c in batch.columns], 1)
        held = np.concatenate([held, rows])
        if len(held) and held[-1, 0] != held[0, 0]:
            cut = int(np.searchsorted(held[:, 0], held[-1, 0]))
            yield from listed(held[:cut])
            held = held[cut:]
    yield from listed(held)


def least_common_of(sizes: np.ndarray) -> np.ndarray:
    return -(-3 * sizes // 4)


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs a, b of sets whose texts really are that similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text_a", 1 << 20):
            same = []
            columns = [piece.column(c).to_pylist() for c in ("a", "b")]
            for a, b, x, y in zip(*columns, *(shingle_sets(piece.column(c)) for c in ("text_a", "text_b")), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                # A doc_id may repeat with another text, which is then not the one meant.
                meant = len(x) > 0 < len(y) and _set_id(x) == a and _set_id(y) == b
                same.append(meant and 100 * common >= 75 * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([piece.column("a"), piece.column("b")], names=["a", "b"]).filter(pa.array(same, pa.bool_()))

    text_a = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    text_b = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(text_a, "a").join(text_b, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _possible(pairs: DataFrame) -> DataFrame:
    """Pairs that share enough of their rare indexed shingles to be similar.

    Whatever else the two have in common lies beyond those shingles of one.
    """
    grouped = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"), *(F.first(c).alias(c) for c in ("size_a", "size_b", "rare_a", "rare_b")))
    return grouped.where("7 * (common + greatest(size_a - rare_a, size_b - rare_b)) >= 3 * (size_a + size_b)").select("a", "b")


# The first shingle that two similar sets share has room after it, in both, for all they must have in common.
EARLY = "7 * (least(size_a - place_a, size_b - place_b)) >= 3 * (size_a + size_b)"


def similar_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of each row with doc_id and text.

    component_id is the smallest doc_id reached over links between documents
    with a shingle similarity of 0.75 or more. A text that is null or has no
    word has no shingles and is linked with nothing. Rows that repeat a doc_id
    stay separate rows of one document.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    described = documents.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long").checkpoint()
    sets = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent(documents))
    index = documents.mapInArrow(_index(frequent), "shingle long, set_id long, size long, rare long, place long")
    listed = index.repartition("shingle").sortWithinPartitions("shingle", "size", "set_id").mapInArrow(_lists, LISTED).checkpoint()

    rare = _possible(listed.where("place_a < rare_a and b is not null"))
    typical = listed.where("place_a >= rare_a and b is not null").where(EARLY).select("a", "b").distinct()
    pairs = rare.union(typical).distinct().checkpoint()
    # One text for each set that may be compared, stored once for both rounds.
    wanted = pairs.select("a").union(pairs.select("b")).union(listed.where("b is null").select("a")).distinct()
    path = f"{work_dir(documents.sparkSession)}/compared-texts-{uuid.uuid4().hex}"
    wanted = wanted.join(sets, F.col("a") == F.col("set_id")).select("set_id", F.col("first_id").alias("doc_id"))
    documents.join(wanted, "doc_id").select("set_id", "text").write.parquet(path)
    texts = documents.sparkSession.read.schema("set_id long, text string").parquet(path)
    links = _verify(pairs, texts).checkpoint()
    groups = components(links)

    # The lists of frequent shingles, across the groups found so far.
    rows = listed.where("b is null").select("shingle", "a", "size_a", "place_a")
    rows = rows.join(groups.withColumnRenamed("id", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    several = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("shingle")
    rows = rows.join(several, "shingle").checkpoint()
    others = rows.select("shingle", *(F.col(c).alias(d) for c, d in (("a", "b"), ("size_a", "size_b"), ("place_a", "place_b"), ("component", "other"))))
    more = rows.join(others, "shingle").where("a < b and component != other").where(EARLY).select("a", "b").distinct()
    links = links.union(_verify(more, texts)).checkpoint()

    # Back to documents: each set stands for its smallest doc_id.
    named = sets.select(F.col("set_id").alias("a"), F.col("first_id").alias("x"))
    other = sets.select(F.col("set_id").alias("b"), F.col("first_id").alias("y"))
    joined = links.join(named, "a").join(other, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    found = components(joined)
    firsts = sets.join(found.withColumnRenamed("id", "first_id"), "first_id", "left").select("set_id", F.coalesce("component", "first_id").alias("component_id"))
    return described.join(firsts, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
