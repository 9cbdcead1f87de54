"""Nearest neighbours by Euclidean distance, through a few random projections.

A projection on Gaussian vectors is 2-stable: the squared projected distance of
two vectors, over their squared distance, follows a chi-square distribution. So
a search may walk outwards in the low-dimensional projection, verify the
vectors it meets, and stop once a nearer one would almost surely have been met.

A kd-tree over a sample of projections cuts the space into cells of bounded
size. Each cell is a task's work, with a kd-tree of its own. A query first
searches its own cell; the distance found tells which other cells can still
hold a nearer vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .batches import bounded_sample

DIMENSIONS = 8
CERTAINTY = 0.995
CELL_ROWS = 20_000
SAMPLE_ROWS = 50_000
LEAF_ROWS = 128
QUERIES_IN_A_TASK = 5_000


def chi_square_quantile(share: float, dimensions: int) -> float:
    """The chi-square value that a share of the distribution stays under; for even dimensions."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        under = 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(dimensions // 2))
        low, high = (x, high) if under < share else (low, x)
    return high


@dataclass
class Cells:
    """A random projection and a kd-tree's boxes over its space."""

    projection: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.astype(np.float64) @ self.projection

    def gaps(self, projected: np.ndarray) -> np.ndarray:
        """Squared distances from points to cells."""
        return np.stack([(np.maximum(0, np.maximum(a - projected, projected - b)) ** 2).sum(1) for a, b in zip(self.low, self.high, strict=True)], 1)

    def cell(self, projected: np.ndarray) -> np.ndarray:
        """The cell that holds each point; on a border, the first of them."""
        return np.argmin(self.gaps(projected), 1)


def split(points: np.ndarray, parts: int) -> list[np.ndarray]:
    """Rows of ``points`` in ``parts`` groups, halved along their widest side; equal points may be parted."""
    groups = [(np.arange(len(points)), parts)]
    done = []
    while groups:
        rows, n = groups.pop()
        if n <= 1 or len(rows) < 2:
            done.append(rows)
            continue
        own = points[rows]
        order = rows[np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")]
        cut = len(rows) * (n // 2) // n
        groups += [(order[:cut], n // 2), (order[cut:], n - n // 2)]
    return done


def fit_cells(sample: np.ndarray, cells: int, seed: int = 0) -> Cells:
    """Cut the projected space into boxes that each hold about as many sampled vectors."""
    projection = np.random.default_rng(seed).normal(size=(sample.shape[1], DIMENSIONS))
    points = sample.astype(np.float64) @ projection
    boxes = [(np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf), points, cells)]
    low, high = [], []
    while boxes:
        a, b, own, n = boxes.pop()
        side = int(np.argmax(np.ptp(own, axis=0))) if len(own) else 0
        at = float(np.quantile(own[:, side], (n // 2) / n)) if n > 1 and len(own) else 0.0
        if n <= 1 or not (own[:, side] > at).any():
            low.append(a)
            high.append(b)
            continue
        left_high, right_low = b.copy(), a.copy()
        left_high[side] = right_low[side] = at
        boxes += [(a, left_high, own[own[:, side] <= at], n // 2), (right_low, b, own[own[:, side] > at], n - n // 2)]
    return Cells(projection, np.array(low), np.array(high))


def search(vectors: np.ndarray, projected: np.ndarray, queries: np.ndarray, at: np.ndarray, bounds: np.ndarray, k: int, reach: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, rows of ``vectors`` and distances of the ``k`` nearest within its bound.

    The leaves of a kd-tree are visited by projected distance. The search stops
    at a leaf whose squared projected distance exceeds ``reach`` times the
    squared distance of the k-th nearest so far.
    """
    leaves = split(projected, -(-len(vectors) // LEAF_ROWS))
    low, high = (np.stack([f(projected[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    exact = vectors.astype(np.float64)
    out = []
    for query, point, bound in zip(queries.astype(np.float64), at, bounds, strict=True):
        gaps = (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(1)
        order = np.argsort(gaps)
        rows, squares, limit, i, step = np.zeros(0, np.int64), np.zeros(0), bound**2, 0, 1
        while i < len(order) and gaps[order[i]] <= reach * limit:
            new = np.concatenate([leaves[j] for j in order[i : i + step]])
            rows, squares = np.append(rows, new), np.append(squares, ((exact[new] - query) ** 2).sum(1))
            if len(rows) > k:
                # All that tie with the k-th stay.
                near = squares <= np.partition(squares, k - 1)[k - 1]
                rows, squares = rows[near], squares[near]
            if len(rows) >= k:
                limit = min(limit, float(squares.max()))
            i, step = i + step, min(16, step * 2)
        out.append((rows, np.sqrt(squares)))
    return out


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 1))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, certainty: float = CERTAINTY) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``; both have vec_id and embedding.

    Columns query_id, rank (from 1), vec_id and score, the distance in double
    precision. A query's own id is no candidate; ties go to the smaller id.
    Vectors that are null or zero, or hold a null or a non-finite number, take
    no part. Vectors are of one length. Equal vectors are searched once.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", "embedding").where(finite)
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding").where(finite)
    # Of equal vectors, k + 1 ids are enough: one may be the query's own.
    copies = usable.distinct().withColumn("_n", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("_n") <= k + 1)
    points = copies.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    total = points.count()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not total:
        return empty
    sample = np.stack([r[0] for r in bounded_sample(points.withColumn("_id", F.col("ids")[0]), "_id", SAMPLE_ROWS).select("embedding").collect()])
    cells = fit_cells(sample, -(-total // CELL_ROWS))
    reach = chi_square_quantile(certainty, DIMENSIONS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = cells.cell(cells.project(_matrix(batch.column("embedding").to_pandas())))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int32))], names=[*batch.schema.names, "cell"])

    placed = points.mapInArrow(place, "embedding array<float>, ids array<long>, cell int").checkpoint()
    # A query vector goes by one of its ids.
    asked = asked.distinct()
    search_for = asked.groupBy("embedding").agg(F.min("query_id").alias("query")).checkpoint()
    tasks = 1 + search_for.count() // QUERIES_IN_A_TASK
    first = search_for.mapInArrow(place, "embedding array<float>, query long, cell int").withColumn("bound", F.lit(float("inf")))

    def look(key: tuple, own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        held, sought = _matrix(own["embedding"]), _matrix(wanted["embedding"])
        found = search(held, cells.project(held), sought, cells.project(sought), wanted["bound"].to_numpy(), k + 1, reach)
        ids = own["ids"].to_numpy()
        return pd.DataFrame({
            "query": np.repeat(wanted["query"].to_numpy(), [len(r) for r, _ in found]),
            "ids": [ids[i] for r, _ in found for i in r],
            "score": np.concatenate([s for _, s in found]),
        })

    def in_cells(wanted: DataFrame) -> DataFrame:
        """Search each cell for its queries, not more than a task can hold at once."""
        salted = wanted.withColumn("salt", F.pmod(F.xxhash64("query"), F.lit(tasks)).cast("int"))
        parts = salted.select(F.col("cell").alias("in_cell"), F.col("salt").alias("part")).distinct()
        own = placed.join(parts, F.col("cell") == F.col("in_cell")).drop("cell")
        return own.groupBy("in_cell", "part").cogroup(salted.groupBy("cell", "salt")).applyInPandas(look, "query long, ids array<long>, score double")

    near = in_cells(first).checkpoint()
    # The distance within which k + 1 vectors are known, if there are as many.
    worst = near.groupBy("query").agg(F.when(F.count("*") >= k + 1, F.max("score")).otherwise(float("inf")).alias("bound"))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at = cells.project(_matrix(batch.column("embedding").to_pandas()))
            bounds = batch.column("bound").to_numpy()
            own, gaps = cells.cell(at), cells.gaps(at)
            rows, found = np.nonzero((gaps <= reach * bounds[:, None] ** 2) & (np.arange(gaps.shape[1]) != own[:, None]))
            yield batch.take(pa.array(rows)).append_column("cell", pa.array(found.astype(np.int32)))

    further = search_for.join(worst, "query", "left").select("embedding", "query", F.coalesce("bound", F.lit(float("inf"))).alias("bound"))
    rest = in_cells(further.mapInArrow(others, "embedding array<float>, query long, bound double, cell int"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        near.unionByName(rest)
        .join(search_for.withColumnRenamed("embedding", "_vector"), "query")
        .join(asked, F.col("_vector") == F.col("embedding"))
        .select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
