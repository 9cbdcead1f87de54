"""Consecutive numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import unused


def group_ranks(rows: DataFrame, group: str, piece: str, order: list[str | Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2... within each ``group``, by ``piece`` and then ``order``.

    A group is numbered piece by piece, each in a task of its own, and the
    pieces are put in a row by their counts, so that no task holds a whole
    group. ``rows`` are read twice and must be the same both times: pass stored
    or checkpointed rows.
    """
    g, p, earlier, own = unused(rows, "_g", "_p", "_before", "_own")
    counts = rows.groupBy(group, piece).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group).alias(g), F.col(piece).alias(p), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(earlier)
    )
    place = F.row_number().over(Window.partitionBy(group, piece).orderBy(*order)) - 1
    return (
        rows.withColumn(own, place)
        .join(offsets, (F.col(group) == F.col(g)) & (F.col(piece) == F.col(p)))
        .withColumn(name, F.col(earlier) + F.col(own))
        .drop(g, p, earlier, own)
    )
