"""Arrow batches cut so that one piece of text at a time is expanded in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 20


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches into runs of rows whose texts hold about ``most`` bytes.

    A single longer text is a piece of its own; no row is dropped or cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
        # The worker lives on for other tasks, which need the memory as well.
        pa.default_memory_pool().release_unused()


def add_columns(
    rows: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], text: str = "text", most: int = PIECE_BYTES
) -> DataFrame:
    """``rows`` with the columns ``added`` (a DDL string), which ``compute`` returns for a piece of rows.

    Columns of ``rows`` that have such a name, in any case, are replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(rows.schema) if f.name.lower() not in names]
    schema = StructType([rows.schema[i] for i in kept] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text, most):
            yield pa.RecordBatch.from_arrays([piece.column(i) for i in kept] + compute(piece), names=schema.names)

    return rows.mapInArrow(run, schema)


def unused(rows: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many more underscores before it as no column of ``rows`` has in any case."""
    taken, free = {c.lower() for c in rows.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        free.append(name)
    return free


def hash_bound(most: int, n: int) -> int:
    """Of ``n`` evenly spread 64-bit hashes, about ``most`` are below this; ``n`` may be of any size."""
    return (most << 64) // n - (1 << 63)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most, picked by a hash of ``key``; all rows when there are no more."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.xxhash64(F.col(key)) < hash_bound(most, n))
