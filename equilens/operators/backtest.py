"""How stocks sorted by a factor did in the month that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.valuation import RATIO_NAMES

FACTORS = ["f_score", *RATIO_NAMES]


def quintile_returns(comparables: DataFrame) -> DataFrame:
    """Cap-weighted return of each quintile of each factor, from one month's last day to the next one's.

    Stocks with equal values share a quintile: it is one more than five times
    the share of stocks with a smaller value, rounded down. A stock that stops
    trading stays in at its last price. A (factor, day) group holds each
    stock once, so its size is the number of stocks.
    """
    month = F.trunc("date", "month")
    # One row per month; the last one opens no period.
    months = comparables.groupBy(month.alias("month")).agg(F.max("date").alias("date"))
    following = F.lead("month").over(Window.orderBy("month"))
    opened = months.select("date", following.alias("next_month")).where("next_month is not null")
    # All days after one rebalancing up to the next lie in the next listed month.
    last = comparables.where("adj_close is not null").groupBy("ticker", month.alias("next_month")).agg(F.max_by("adj_close", "date").alias("_last"))
    held = comparables.where("adj_close > 0").join(F.broadcast(opened), "date").join(last, ["ticker", "next_month"], "left")
    factors = F.array(*[F.struct(F.lit(n).alias("factor"), (F.col("f_score").cast("double") if n == "f_score" else F.col("ratios")[n]).alias("value")) for n in FACTORS])
    rows = held.select("date", "market_cap", (F.coalesce("_last", "adj_close") / F.col("adj_close") - 1).alias("_return"), F.inline(factors)).where("value is not null")
    group = Window.partitionBy("factor", "date")
    smaller = F.rank().over(group.orderBy("value")) - 1
    quintile = (1 + F.floor(5 * smaller / F.count(F.lit(1)).over(group))).cast("int")
    return rows.withColumn("quintile", quintile).groupBy("factor", F.col("date").alias("rebalance_date"), "quintile").agg(
        F.count(F.lit(1)).alias("n_stocks"),
        F.try_divide(F.sum(F.col("_return") * F.col("market_cap")), F.sum("market_cap")).alias("weighted_return"),
    )
