"""Earlier rows and row numbers within each stock's daily series.

Plain windows by stock. After cleaning a stock has one row per trading day,
some 260 a year, so a window holds a few thousand rows at most; the data grows
by stocks, which spread over the tasks. Steps that follow each other on the
same keys share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# So many rows can be sorted in a task's memory, however wide they become before they are stored.
TASK_ROWS = 50_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` out to, so that none spills however large the table is."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS + 1)


def with_history(
    df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], lags: int | Sequence[int], *, positions: bool = False
) -> DataFrame:
    """Add the values of ``cols`` in earlier rows of the same series.

    ``lags`` is a list of offsets, or an int n meaning 1..n. For every column
    ``c`` and offset ``j`` the result holds ``c__prev{j}``: ``c`` in the j-th
    previous row of the same keys in ``order`` (NULL when there is none).
    With ``positions`` it also holds what ``with_positions`` adds.
    """
    offsets = range(1, lags + 1) if isinstance(lags, int) else lags
    rows = with_positions(df, keys, order) if positions else df
    series = Window.partitionBy(*keys).orderBy(order)
    return rows.select("*", *[F.lag(c, j).over(series).alias(f"{c}__prev{j}") for c in cols for j in offsets])


def with_positions(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add ``_pos`` (0-based row number within keys in ``order``) and ``_count`` (rows of the keys)."""
    series = Window.partitionBy(*keys)
    return df.select(
        "*",
        (F.row_number().over(series.orderBy(order)) - 1).alias("_pos"),
        F.count(F.lit(1)).over(series).alias("_count"),
    )
