"""Properties of the fundamentals job on the smallest landed tables."""

from pyspark.sql import functions as F

from equilens.operators import classification as cls
from equilens.operators import panel as pnl
from equilens.operators import prices as prc
from equilens.operators import statements as stm
from equilens.operators.scoring import piotroski_f_score
from equilens.sources import read_landed


def _panel(spark, data, prices_filter=None, shuffle_partitions=None):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    try:
        raw_prices = read_landed(spark, data, "share_prices")
        if prices_filter is not None:
            raw_prices = raw_prices.filter(prices_filter)
        s = {n: stm.clean_statement(read_landed(spark, data, t)) for n, t in
             [("cf", "cashflow_ttm"), ("inc", "income_ttm"), ("bal", "balance_ttm")]}
        filings = cls.classified_filings(
            piotroski_f_score(stm.quarterly_filings(s["cf"], s["inc"], s["bal"])),
            cls.company_classification(read_landed(spark, data, "companies"), read_landed(spark, data, "industries")),
        )
        rows = pnl.with_returns(pnl.asof_fundamentals(prc.clean_prices(raw_prices.repartition(5)), filings))
        return sorted(tuple(r) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_partitioning_changes_nothing(spark, data_root):
    data = f"{data_root}/sf0.001"
    assert _panel(spark, data) == _panel(spark, data, shuffle_partitions=3)


def test_one_ticker_does_not_change_another(spark, data_root):
    data = f"{data_root}/odd"
    full = _panel(spark, data)
    ticker = full[0][0]
    alone = _panel(spark, data, prices_filter=F.col("ticker") == ticker)
    assert alone == [r for r in full if r[0] == ticker]


def test_later_prices_never_change_an_earlier_day(spark, data_root):
    data = f"{data_root}/sf0.001"
    full = _panel(spark, data)
    cutoff = full[len(full) // 2][1]
    early = [r for r in full if r[1] <= cutoff]
    # Prices up to the cutoff only; all filings stay.
    only_early = _panel(spark, data, prices_filter=F.col("date") <= F.lit(cutoff))
    assert only_early == early
