"""Builders of small hand-made inputs for the operator tests."""

import datetime as dt

from equilens.operators.panel import STATE_COLUMNS
from equilens.operators.statements import FILING_COLUMNS, FILING_MEASURES

FILING_SCHEMA = (
    "ticker string, report_date date, publish_date date, fiscal_year int, fiscal_period string, "
    + ", ".join(f"{m} double" for m in FILING_MEASURES)
)
KEPT_SCHEMA = (
    "ticker string, report_date date, publish_date date, sector string, industry string, f_score int, "
    + ", ".join(f"{m} double" for m in FILING_MEASURES)
)


def filing(ticker, report_date, publish_date, **values):
    row = {c: None for c in FILING_COLUMNS}
    row.update(ticker=ticker, report_date=report_date, publish_date=publish_date)
    row.update(values)
    return tuple(row[c] for c in ["ticker", "report_date", "publish_date", "fiscal_year", "fiscal_period", *FILING_MEASURES])


def kept(ticker, report_date, publish_date, sector="Technology", industry="Software", f_score=5, **values):
    row = {m: None for m in FILING_MEASURES}
    row.update(shares_diluted=100.0)
    row.update(values)
    return (ticker, report_date, publish_date, sector, industry, f_score, *[row[m] for m in FILING_MEASURES])


def d(day: int, month: int = 1, year: int = 2020) -> dt.date:
    return dt.date(year, month, day)


__all__ = ["FILING_SCHEMA", "KEPT_SCHEMA", "STATE_COLUMNS", "d", "filing", "kept"]
