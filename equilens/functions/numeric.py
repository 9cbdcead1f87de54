"""Column expressions shared by the valuation, scoring and feature code.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Division never raises under ANSI mode: it goes through
``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def nonfinite_to_null(c: str | Column) -> Column:
    """NaN and both infinities become NULL."""
    c = as_col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def positive_zero(c: Column) -> Column:
    """Adding 0.0 turns -0.0 into 0.0 and leaves every other value alone."""
    return c + F.lit(0.0)


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(as_col(a), as_col(b))


def pct(a: str | Column, b: str | Column) -> Column:
    """a / b * 100, dividing first; NULL when b is 0."""
    return ratio(a, b) * F.lit(100.0)


def signed_ratio(a: str | Column, b: str | Column) -> Column:
    """a / b where a nonzero a over 0 is +/-infinity by a's sign and 0 / 0 is NULL.

    The F-score compares such ratios, so an infinite ratio must survive to
    the comparison instead of turning into NULL.
    """
    a, b = as_col(a), as_col(b)
    return (
        F.when(b == 0, F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF)))
        .otherwise(F.try_divide(a, b))
    )


def flag(p: Column) -> Column:
    """1 when the predicate is true, else 0 (NULL counts as false)."""
    return F.when(p, F.lit(1)).otherwise(F.lit(0))


def round_half_even(c: str | Column, places: int = 6) -> Column:
    """Round to ``places`` decimals with exact halves going to the even digit."""
    return F.bround(as_col(c), places)
