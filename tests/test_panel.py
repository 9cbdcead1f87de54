import pytest
from helpers import KEPT_SCHEMA, d, kept

from equilens.operators.panel import asof_fundamentals, daily_returns

PRICES = "ticker string, company_id bigint, date date, close double, adj_close double, dividend double, volume bigint, shares_outstanding double"


def price(ticker, day, close=10.0):
    return (ticker, 1, day, close, close, None, 100, 1.0)


def test_asof_fills_column_by_column(spark):
    prices = spark.createDataFrame(
        [price("A", d(3)), price("A", d(6)), price("A", d(7)), price("B", d(3))], PRICES
    )
    filings = [
        kept("A", d(31, 12, 2019), d(4), revenue=100.0, dividends_paid=-5.0),
        kept("A", d(1, 1, 2020), d(7), revenue=120.0, dividends_paid=None),
        kept("B", d(31, 12, 2019), d(6), revenue=1.0),
    ]
    got = sorted(
        (r.ticker, r.date, r.revenue, r.dividends_paid)
        for r in asof_fundamentals(prices, spark.createDataFrame(filings, KEPT_SCHEMA)).collect()
    )
    assert got == [("A", d(6), 100.0, -5.0), ("A", d(7), 120.0, -5.0)]
    # A second filing published the same day with a later report date wins.
    filings.append(kept("A", d(2, 1, 2020), d(7), revenue=130.0))
    got = sorted(
        (r.date, r.revenue, r.dividends_paid)
        for r in asof_fundamentals(prices, spark.createDataFrame(filings, KEPT_SCHEMA)).collect()
    )
    assert got == [(d(6), 100.0, -5.0), (d(7), 130.0, -5.0)]


def test_asof_drops_incomplete_days_and_spans_months(spark):
    prices = spark.createDataFrame([price("A", d(1, m)) for m in range(1, 13)], PRICES)
    filings = spark.createDataFrame(
        [kept("A", d(1, 1), d(15, 2), revenue=1.0), kept("A", d(1, 4), d(15, 6), sector=None, revenue=2.0)],
        KEPT_SCHEMA,
    )
    got = sorted((r.date.month, r.revenue, r.sector) for r in asof_fundamentals(prices, filings).collect())
    # A NULL sector in the newer filing keeps the older value.
    assert got == [(m, 1.0 if m < 7 else 2.0, "Technology") for m in range(3, 13)]


def test_returns(spark):
    prices = spark.createDataFrame(
        [price("A", d(2), 10.0), price("A", d(3), 12.5), price("A", d(6), 10.0), price("A", d(7), 0.0), price("A", d(8), 5.0)],
        PRICES,
    )
    filings = spark.createDataFrame([kept("A", d(1, 12, 2019), d(1))], KEPT_SCHEMA)
    got = sorted((r.date, r.daily_return) for r in daily_returns(asof_fundamentals(prices, filings)).collect())
    assert [g[0] for g in got] == [d(3), d(6), d(7), d(8)]
    assert got[0][1] == pytest.approx(0.25) and got[1][1] == pytest.approx(-0.2) and got[2][1] == -1.0
    # A previous close of 0 gives NULL.
    assert got[3][1] is None
