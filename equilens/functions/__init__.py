"""Column expressions: numeric helpers and the valuation ratio suite."""

from .numeric import (
    flag,
    nan_to_null,
    nonfinite_to_null,
    pct,
    positive_zero,
    ratio,
    round_half_even,
    signed_ratio,
)
from .valuation import RATIO_NAMES, enterprise_value, market_cap, named_map, ratio_columns

__all__ = [
    "RATIO_NAMES",
    "enterprise_value",
    "flag",
    "market_cap",
    "named_map",
    "nan_to_null",
    "nonfinite_to_null",
    "pct",
    "positive_zero",
    "ratio",
    "ratio_columns",
    "round_half_even",
    "signed_ratio",
]
