"""Missing price days, share counts and factor quintiles, worked by hand."""

from datetime import date

import pytest

from equilens.functions.valuation import RATIO_NAMES
from equilens.operators.backtest import quintile_returns
from equilens.operators.panel import share_count_check
from equilens.operators.prices import missing_price_days


@pytest.fixture(autouse=True)
def checkpoints(spark, tmp_path):
    from equilens.session import shared_dir

    shared_dir(spark)


def test_missing_days(spark):
    day = lambda n: date(2021, 3, n)
    clean = [("A", day(1)), ("A", day(4)), *[("B", day(n)) for n in range(1, 6)], ("C", day(3)), ("D", day(5))]
    sent = [("A", day(2), 1.0), ("A", day(2), 2.0), ("A", day(3), None), ("A", day(4), 1.0), ("A", day(9), 1.0), ("C", day(1), 1.0), ("C", day(2), 1.0)]
    got = missing_price_days(spark.createDataFrame(clean, "ticker string, date date"), spark.createDataFrame(sent, "ticker string, date date, close double"))
    assert sorted(map(tuple, got.collect())) == [
        ("A", day(2), day(3), 2, "inside", 1), ("A", day(5), day(5), 1, "after", 0),
        ("C", day(1), day(2), 2, "before", 2), ("C", day(4), day(5), 2, "after", 0),
        ("D", day(1), day(4), 4, "before", 0),
    ]


def test_share_counts(spark):
    day, filed = lambda n: date(2021, 3, n), date(2020, 12, 31)
    panel = [("A", day(n), filed, 200.0) for n in (1, 2, 3)] + [("B", day(1), filed, 5.0)]
    prices = [("A", day(1), 100.0), ("A", day(2), 200.0), ("A", day(3), 0.0), ("B", day(1), None)]
    got = share_count_check(
        spark.createDataFrame(panel, "ticker string, date date, report_date date, shares_diluted double"),
        spark.createDataFrame(prices, "ticker string, date date, shares_outstanding double"),
    )
    assert sorted(map(tuple, got.collect())) == [("A", filed, day(1), day(3), 3, 2, 1.0, 2.0), ("B", filed, day(1), day(1), 1, 0, None, None)]


def test_quintiles_share_ties_and_keep_stocks_that_stop(spark):
    jan, feb, early, march = date(2021, 1, 29), date(2021, 2, 10), date(2021, 3, 2), date(2021, 3, 31)
    ratios = {n: None for n in RATIO_NAMES}
    rows = [(t, jan, 10.0, 100.0, s, ratios | {"pe_ratio": float(s)}) for t, s in zip("ABCDE", (5, 5, 7, 8, 9))]
    rows += [("F", jan, None, 1.0, 1, ratios), ("G", jan, 0.0, 1.0, 1, ratios)]
    # B stops after a day in the next period, C at once; the price of A is unknown on the last day.
    rows += [("A", early, 12.0, 300.0, 5, ratios), ("A", march, None, 300.0, 5, ratios), ("B", early, 5.0, 100.0, 5, ratios), ("E", march, 20.0, 0.0, 9, ratios)]
    frame = lambda r: spark.createDataFrame(r, "ticker string, date date, adj_close double, market_cap double, f_score int, ratios map<string,double>")
    got = {(r.factor, r.quintile): (r.rebalance_date, r.n_stocks, r.weighted_return) for r in quintile_returns(frame(rows)).collect()}
    want = {1: (2, -0.15), 3: (1, 0.0), 4: (1, 0.0), 5: (1, 1.0)}
    assert got == {(f, q): (jan, n, pytest.approx(r)) for f in ("f_score", "pe_ratio") for q, (n, r) in want.items()}
    weightless = [("A", jan, 10.0, 0.0, 5, ratios), ("A", feb, 11.0, 0.0, 5, ratios)]
    assert [(r.n_stocks, r.weighted_return) for r in quintile_returns(frame(weightless)).collect()] == [(1, None)]
