"""Linear models and correlations from one pass over the rows.

All they need is the sum of products of each two columns. Tasks add up such a
matrix for the rows they hold, and the matrices are added in a fixed order, so
that two runs agree. Its size depends on the number of columns alone. Every
penalty's weights and losses then follow without another look at the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cross_products(rows: DataFrame) -> dict[str, np.ndarray]:
    """For each ``part``, the sums of products of the columns in ``values``, with a leading column of ones.

    ``values`` is an array of finite numbers, equally long in all rows. The
    entry at [0, 0] is the number of rows.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            parts = np.array(batch.column("part").to_pylist())
            for part in np.unique(parts).tolist():
                own = values[parts == part]
                own = np.hstack([np.ones((len(own), 1)), own])
                sums[part] = sums.get(part, 0.0) + own.T @ own
        for part, matrix in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(matrix)), pa.array(range(len(matrix)), pa.int32()), pa.array(matrix.tolist(), pa.list_(pa.float64()))],
                names=["part", "line", "products"],
            )

    lines = rows.select("part", "values").mapInArrow(add_up, "part string, line int, products array<double>")
    lines = lines.groupBy("part", "line").agg(F.sort_array(F.collect_list("products")).alias("_l"))
    added = F.aggregate(F.slice("_l", 2, F.size("_l")), F.col("_l")[0], lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    found: dict[str, dict[int, list[float]]] = {}
    for r in lines.select("part", "line", added.alias("products")).collect():
        found.setdefault(r.part, {})[r.line] = r.products
    return {part: np.array([own[i] for i in range(len(own))]) for part, own in found.items()}


def covariances(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances of the columns; those of a column with one value throughout are exactly 0."""
    n = products[0, 0]
    means = products[0, 1:] / n
    squares = products[1:, 1:] / n
    found = squares - np.outer(means, means)
    flat = np.diag(found) <= 1e-13 * np.diag(squares)
    found[flat, :] = found[:, flat] = 0.0
    return means, found


def loss(products: np.ndarray, weights: np.ndarray) -> float:
    """The mean squared error of ``weights`` (the intercept first) for the last column."""
    w = np.append(weights, -1.0)
    return max(0.0, float(w @ products @ w / products[0, 0]))


@dataclass
class RidgePath:
    """The weights with the lowest validation loss, and (round, penalty, training loss, validation loss) of each round."""

    weights: np.ndarray
    history: list[tuple[int, float, float, float | None]] = field(default_factory=list)


def ridge_path(train: np.ndarray, validation: np.ndarray | None, penalties: Sequence[float], patience: int) -> RidgePath:
    """Walk from the strongest penalty to ever weaker ones, until ``patience`` rounds bring no lower validation loss.

    The target is the last column. Penalties weigh on standardised columns.
    Without validation rows the strongest penalty stays.
    """
    means, covariance = covariances(train)
    scale = np.sqrt(np.diag(covariance)[:-1])
    usable = np.flatnonzero(scale)
    spread = scale[usable]
    values, vectors = np.linalg.eigh(covariance[np.ix_(usable, usable)] / np.outer(spread, spread))
    against = vectors.T @ (covariance[usable, -1] / spread)
    found, best = RidgePath(np.append(means[-1], np.zeros(len(scale)))), None
    for i, penalty in enumerate(penalties):
        weights = np.zeros(len(scale) + 1)
        weights[1 + usable] = vectors @ (against / (np.maximum(values, 0.0) + penalty)) / spread
        weights[0] = means[-1] - weights[1:] @ means[:-1]
        lost = None if validation is None else loss(validation, weights)
        found.history.append((i, float(penalty), loss(train, weights), lost))
        if best is None or (lost is not None and lost < found.history[best][3]):
            best, found.weights = i, weights
        elif i - best >= patience:
            break
    return found


def linear(values: Column, weights: np.ndarray) -> Column:
    """The model's value for an array of columns."""
    products = F.zip_with(values, F.array(*[F.lit(float(w)) for w in weights[1:]]), lambda x, w: x * w)
    return F.aggregate(products, F.lit(float(weights[0])), lambda total, x: total + x)
