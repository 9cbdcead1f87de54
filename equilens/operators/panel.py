"""The daily panel: every trading day of every stock with the fundamentals
public on that day, and what is computed per stock-day from it.

The backward as-of join works in two steps, neither of which pairs a price
with every earlier filing:

1. Filings are few (one per quarter). They are forward-filled column by
   column per ticker in (publish_date, report_date) order, and the last
   state of each publish date gets a validity interval up to the next publish
   date.
2. Each interval is split into the calendar months it covers, and prices join
   it on (ticker, month) with the date inside the interval. Both sides are
   hash-partitioned on (ticker, month), so a heavily traded ticker spreads
   over many tasks, and each price row meets only the one or two states of
   its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.valuation import enterprise_value, market_cap, ratio_columns, RATIO_NAMES
from .classification import matched_only
from .series import with_history
from .statements import FILING_MEASURES

# Columns a filing carries into each day, in panel order.
STATE_COLUMNS = ["report_date", "sector", "industry", "f_score", *FILING_MEASURES]
PANEL_COLUMNS = ["ticker", "date", "close", "adj_close", "volume", *STATE_COLUMNS]
REQUIRED = ["close", "shares_diluted", "sector", "industry"]


def filing_states(filings: DataFrame) -> DataFrame:
    """One forward-filled state per (ticker, publish_date), valid from that
    publish date up to (not including) the next one."""
    order = Window.partitionBy("ticker").orderBy("publish_date", "report_date")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = filings.select(
        "ticker",
        "publish_date",
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in STATE_COLUMNS],
        F.lead("publish_date").over(order).alias("_next"),
    )
    # Of several filings published the same day, the last in order holds the
    # state of that day.
    last_of_day = F.col("_next").isNull() | (F.col("_next") != F.col("publish_date"))
    return filled.filter(last_of_day).select(
        "ticker",
        F.col("publish_date").alias("valid_from"),
        F.col("_next").alias("valid_to"),
        *STATE_COLUMNS,
    )


def asof_fundamentals(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Backward as-of join of clean prices to classified filings.

    Tickers present on one side only are removed first. Days before a
    ticker's first publish date drop out, as do days missing close, diluted
    shares, sector or industry.
    """
    prices, filings = matched_only(prices, filings)
    last_day = prices.groupBy("ticker").agg(F.max("date").alias("_last_day"))
    states = filing_states(filings).join(last_day, "ticker").filter(F.col("valid_from") <= F.col("_last_day"))
    end = F.least(F.coalesce(F.date_sub("valid_to", 1), F.col("_last_day")), F.col("_last_day"))
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    state_months = states.select("*", F.explode(months).alias("_month")).drop("_last_day")
    daily = prices.select("ticker", "date", "close", "adj_close", "volume", F.trunc("date", "month").alias("_month"))
    joined = daily.join(state_months, ["ticker", "_month"], "inner").filter(
        (F.col("date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to")))
    )
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    return joined.filter(complete).select(*PANEL_COLUMNS)


def with_returns(panel: DataFrame) -> DataFrame:
    """The panel with ``daily_return`` on the unadjusted close from the
    previous panel row of the ticker; each ticker's first row is dropped and
    a previous close of 0 gives NULL."""
    hist = with_history(panel, ["ticker"], "date", ["close"], 1)
    return hist.filter(F.col("close__prev1").isNotNull()).select(
        *panel.columns,
        (F.try_divide(F.col("close"), F.col("close__prev1")) - F.lit(1.0)).alias("daily_return"),
    )


def daily_returns(panel: DataFrame) -> DataFrame:
    return with_returns(panel).select("ticker", "date", "close", "daily_return")


def share_count_check(panel: DataFrame, prices: DataFrame) -> DataFrame:
    """Per filing in force, how its diluted shares compare with the price feed's own count.

    The ratio is the factor by which market caps differ from ones on the feed's
    count. Days on which the feed has none, or 0, are counted but not compared.
    """
    feed = prices.select("ticker", "date", "shares_outstanding")
    ratio = F.try_divide(F.col("shares_diluted"), F.col("shares_outstanding"))
    rows = panel.select("ticker", "date", "report_date", "shares_diluted").join(feed, ["ticker", "date"], "left").withColumn("_ratio", ratio)
    return rows.groupBy("ticker", "report_date").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_days"),
        F.count("_ratio").alias("n_compared"), F.min("_ratio").alias("min_ratio"), F.max("_ratio").alias("max_ratio"),
    )


def market_cap_daily(panel: DataFrame) -> DataFrame:
    return panel.select("ticker", "date", "close", "shares_diluted", market_cap().alias("market_cap"))


def enterprise_value_daily(panel: DataFrame) -> DataFrame:
    mc = market_cap()
    return panel.select("ticker", "date", mc.alias("market_cap"), enterprise_value(mc).alias("enterprise_value"))


def stock_valuation_ratios(panel: DataFrame) -> DataFrame:
    """Valuation, yield and coverage ratios of every stock-day."""
    mc = market_cap()
    ev = enterprise_value(mc)
    ratios = ratio_columns(mc, ev)
    return panel.select(
        "ticker",
        "date",
        mc.alias("market_cap"),
        ev.alias("enterprise_value"),
        *[ratios[n].alias(n) for n in RATIO_NAMES],
    )
