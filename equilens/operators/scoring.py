"""Piotroski F-score on quarterly filings.

Nine signals, each 1 when strictly true and 0 otherwise (a NULL operand is
0). Year-over-year signals compare a quarter with the fourth earlier filing of
the same ticker by report date; a missing quarter is not detected. The
accrual signal keeps the reversed test (earnings above cash flow scores 1);
``accrual="published"`` flips it to the published form.

Ratios divide with +/-infinity for a nonzero numerator over zero, so a
company reporting zero assets still scores on the sign of its earnings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import flag, signed_ratio

SIGNALS = [
    "signal_roa",
    "signal_cash_flow",
    "signal_roa_change",
    "signal_accrual",
    "signal_leverage",
    "signal_liquidity",
    "signal_shares",
    "signal_margin",
    "signal_turnover",
]


def piotroski_f_score(filings: DataFrame, accrual: str = "reversed") -> DataFrame:
    """Add the nine signals and their sum ``f_score`` to every filing row."""
    ratios = filings.select(
        "*",
        signed_ratio("net_income_common", "total_assets").alias("_roa"),
        signed_ratio("operating_cash_flow", "total_assets").alias("_cfa"),
        signed_ratio("noncurrent_liabilities", "total_assets").alias("_lev"),
        signed_ratio("current_assets", "current_liabilities").alias("_cr"),
        signed_ratio("gross_profit", "revenue").alias("_gm"),
        signed_ratio("revenue", "total_assets").alias("_at"),
        F.col("shares_diluted").alias("_sh"),
    )
    # One row per ticker and quarter end after cleaning, so a ticker's
    # filings are bounded by the calendar (a few dozen rows) and a plain
    # per-ticker window stays small whatever the skew of daily data.
    by_quarter = Window.partitionBy("ticker").orderBy("report_date")
    hist = ratios

    def prev(c: str) -> F.Column:
        return F.lag(c, 4).over(by_quarter)

    accrual_test = F.col("_roa") > F.col("_cfa") if accrual == "reversed" else F.col("_cfa") > F.col("_roa")
    signals = {
        "signal_roa": flag(F.col("_roa") > 0),
        "signal_cash_flow": flag(F.col("_cfa") > 0),
        "signal_roa_change": flag(F.col("_roa") > prev("_roa")),
        "signal_accrual": flag(accrual_test),
        "signal_leverage": flag(F.col("_lev") < prev("_lev")),
        "signal_liquidity": flag(F.col("_cr") > prev("_cr")),
        "signal_shares": flag(F.col("_sh") < prev("_sh")),
        "signal_margin": flag(F.col("_gm") > prev("_gm")),
        "signal_turnover": flag(F.col("_at") > prev("_at")),
    }
    total = sum(signals.values(), F.lit(0))
    return hist.select(
        *filings.columns,
        *[v.alias(k) for k, v in signals.items()],
        total.cast("int").alias("f_score"),
    )
