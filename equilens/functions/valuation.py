"""The valuation, yield and coverage ratio suite.

One builder serves both a single stock's row and a peer group's summed row:
a peer ratio is a ratio of the group's sums, so the same formulas apply to the
sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import as_col, pct, positive_zero, ratio

# Ratio names in their reporting order.
RATIO_NAMES = [
    "shareholder_yield_mc",
    "shareholder_yield_ev",
    "div_repurchase_yield_mc",
    "div_repurchase_yield_ev",
    "pe_ratio",
    "ev_to_earnings",
    "earnings_coverage",
    "ebit_yield_mc",
    "ebit_yield_ev",
    "ebitda_yield_mc",
    "ebitda_yield_ev",
    "revenue_yield_mc",
    "revenue_yield_ev",
    "operating_yield_mc",
    "operating_yield_ev",
    "cash_yield_mc",
]


def market_cap(close: str | Column = "close", shares: str | Column = "shares_diluted") -> Column:
    return as_col(close) * as_col(shares)


def enterprise_value(mc: Column, m=as_col) -> Column:
    """Market cap plus short- and long-term debt, less cash."""
    return mc + m("short_term_debt") + m("long_term_debt") - m("cash")


def ratio_columns(mc: Column, ev: Column, m=as_col) -> dict[str, Column]:
    """The sixteen ratios keyed by name, in reporting order.

    ``m(name)`` returns the column holding a statement measure; for peer
    groups it points at the group's sum. Outflows are stored negative, so
    buybacks, debt repaid and dividends are negated into positive value.
    """
    ni = m("net_income_common")
    shareholder_value = -m("cash_from_equity") - m("cash_from_debt") - m("dividends_paid")
    div_repurchase = -m("cash_from_equity") - m("dividends_paid")
    ebit = ni - m("interest_expense_net") - m("income_tax_net")
    ebitda = ebit + m("depreciation_amortization")
    out = {
        "shareholder_yield_mc": pct(shareholder_value, mc),
        "shareholder_yield_ev": pct(shareholder_value, ev),
        "div_repurchase_yield_mc": pct(div_repurchase, mc),
        "div_repurchase_yield_ev": pct(div_repurchase, ev),
        "pe_ratio": ratio(mc, ni),
        "ev_to_earnings": ratio(ev, ni),
        "earnings_coverage": ratio(ni, -m("dividends_paid")),
        "ebit_yield_mc": pct(ebit, mc),
        "ebit_yield_ev": pct(ebit, ev),
        "ebitda_yield_mc": pct(ebitda, mc),
        "ebitda_yield_ev": pct(ebitda, ev),
        "revenue_yield_mc": pct(m("revenue"), mc),
        "revenue_yield_ev": pct(m("revenue"), ev),
        "operating_yield_mc": pct(m("operating_cash_flow"), mc),
        "operating_yield_ev": pct(m("operating_cash_flow"), ev),
        "cash_yield_mc": pct(m("cash"), mc),
    }
    return {k: positive_zero(v) for k, v in out.items()}


def named_map(names: list[str], value=lambda n: F.col(n)) -> Column:
    """A MAP<STRING, DOUBLE> holding each name with its value, in list order."""
    parts: list[Column] = []
    for n in names:
        parts += [F.lit(n), value(n).cast("double")]
    return F.create_map(*parts)
