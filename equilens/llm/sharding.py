"""A uniform shuffle of rows into shards of exact sizes.

A communication matrix says how many rows of each stored partition go to each
shard. It is drawn from the multivariate hypergeometric distribution, the one
those counts have when all rows are shuffled at once. Each partition is then
permuted and cut by its row of the matrix, the rows are exchanged, and each
shard is permuted again.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .batches import unused
from .ranks import group_ranks

ROWS_IN_A_TASK = 1_000_000


def draw(rng: np.random.Generator, good: int, total: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``total`` are among the ``good`` ones.

    Inverts the distribution around its mode, twelve deviations to each side,
    so that ``total`` may be of any size.
    """
    least, most = max(0, n - (total - good)), min(n, good)
    if least == most:
        return least
    share = good / total
    mode = (n + 1) * (good + 1) // (total + 2)
    width = 30 + int(12 * (n * share * (1 - share) * (total - n) / (total - 1)) ** 0.5)
    k = np.arange(max(least, mode - width), min(most, mode + width) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(n - k[:-1]) - np.log(k[1:]) - np.log(total - good - n + k[1:])
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return int(k[min(len(k) - 1, np.searchsorted(chances, rng.random() * chances[-1], side="right"))])


def communication_matrix(sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows from each partition to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(sizes)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for size in sizes:
        left, space, counts = size, sum(room), []
        for j in range(shards):
            counts.append(draw(rng, room[j], space, left) if left else 0)
            left, space, room[j] = left - counts[j], space - room[j], room[j] - counts[j]
        matrix.append(counts)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard).

    Every assignment of rows to slots is equally likely, whatever the rows
    hold; repeated rows are separate rows. The same stored rows, partitions and
    seed give the same result. With fewer rows than shards, some shards are empty.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    rows = rows.drop("shard", "slot")
    part, row, at, piece, p, cuts = unused(rows, "_part", "_row", "_at", "_piece", "_p", "_cuts")
    stored = rows.select("*", F.spark_partition_id().alias(part), F.monotonically_increasing_id().alias(row)).checkpoint()
    sizes = sorted((r[0], r[1]) for r in stored.groupBy(part).count().collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    ends = [{p: number, cuts: np.cumsum(counts).tolist()} for (number, _), counts in zip(sizes, matrix, strict=True)]
    # One row per stored partition.
    matrix_rows = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(ends)), f"array<struct<{p}:int,{cuts}:array<long>>>"))
    )
    first = F.row_number().over(Window.partitionBy(part).orderBy(F.xxhash64(F.lit(seed), F.lit("first"), row), row)) - 1
    tasks = 1 + sum(n for _, n in sizes) // shards // ROWS_IN_A_TASK
    dealt = (
        stored.withColumn(at, first)
        .join(F.broadcast(matrix_rows), F.col(part) == F.col(p))
        .withColumn("shard", F.size(F.filter(cuts, lambda c: c <= F.col(at))))
        .withColumn(piece, F.pmod(F.xxhash64(F.lit(seed), F.lit("piece"), row), F.lit(tasks)))
        .drop(part, at, p, cuts)
    )
    order = [F.xxhash64(F.lit(seed), F.lit("second"), row), F.col(row)]
    return group_ranks(dealt, "shard", piece, order, "slot").drop(piece, row)
