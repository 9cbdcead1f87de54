"""Peer groups: the universe, each sector and each industry, per day.

The comparables base (panel rows that have a daily return) is summed once, per
industry within its sector, and all three levels come from these few sums.
They hold one row per group and day, so the calendar and the list of industries
bound them: they are sent to the stocks, and the rows of stocks stay in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import positive_zero
from ..functions.valuation import RATIO_NAMES, enterprise_value, named_map, ratio_columns
from .statements import FILING_MEASURES

LEVELS = ("universe", "sector", "industry")
TOTAL_COLUMNS = ["volume", "market_cap", *FILING_MEASURES]
# Per-level values attached to each stock, in the order of its peers map.
PEER_VALUES = ["volume", "market_cap", "weighted_return", "weighted_f_score", "enterprise_value", *RATIO_NAMES]
PEER_KEYS = [f"{name}_{level}" for level in LEVELS for name in PEER_VALUES]
STOCK_COLUMNS = [
    "ticker", "date", "sector", "industry", "close", "adj_close", "volume", "f_score",
    "daily_return", "market_cap", "enterprise_value",
]


def comparables_base(returns_panel: DataFrame) -> DataFrame:
    """Panel rows with a daily return, with their market cap."""
    return returns_panel.filter(F.col("daily_return").isNotNull()).withColumn(
        "market_cap", F.col("close") * F.col("shares_diluted")
    )


def peer_aggregates(base: DataFrame) -> DataFrame:
    """Sums and weighted means per (level, peer, date) for all three levels."""
    cap = F.col("market_cap")
    terms = {"_ret_cap": F.col("daily_return") * cap, "_f_cap": F.col("f_score") * cap, "_cap": cap}
    parts = base.groupBy("sector", "industry", "date").agg(
        F.count(F.lit(1)).alias("n_stocks"),
        *[F.sum(c).alias(c) for c in TOTAL_COLUMNS],
        *[F.sum(term).alias(name) for name, term in terms.items()],
    )
    agg = parts.groupingSets(
        [["date"], ["sector", "date"], ["industry", "date"]], "sector", "industry", "date"
    ).agg(
        (F.grouping("sector") * 2 + F.grouping("industry")).alias("_gid"),
        F.sum("n_stocks").alias("n_stocks"),
        *[F.coalesce(F.sum(c), F.lit(0) if c == "volume" else F.lit(0.0)).alias(c) for c in TOTAL_COLUMNS],
        *[F.sum(name).alias(name) for name in terms],
    )
    # _gid: 2 when sector is aggregated away, plus 1 when industry is.
    level = F.when(F.col("_gid") == 3, "universe").when(F.col("_gid") == 1, "sector").otherwise("industry")
    peer = F.when(F.col("_gid") == 3, F.lit("all")).when(F.col("_gid") == 1, F.col("sector")).otherwise(
        F.col("industry")
    )
    return agg.select(
        level.alias("level"),
        peer.alias("peer"),
        "date",
        "n_stocks",
        *TOTAL_COLUMNS,
        F.try_divide("_ret_cap", "_cap").alias("weighted_return"),
        F.try_divide("_f_cap", "_cap").alias("weighted_f_score"),
    )


def peer_totals(aggregates: DataFrame) -> DataFrame:
    return aggregates.select("level", "peer", "date", "n_stocks", *TOTAL_COLUMNS)


def peer_weighted_return(aggregates: DataFrame) -> DataFrame:
    return aggregates.select("level", "peer", "date", "weighted_return")


def peer_weighted_f_score(aggregates: DataFrame) -> DataFrame:
    return aggregates.select("level", "peer", "date", "weighted_f_score")


def peer_valuation_ratios(aggregates: DataFrame) -> DataFrame:
    """The stock ratio formulas applied to each group's sums."""
    mc = F.col("market_cap")
    ev = positive_zero(enterprise_value(mc))
    ratios = ratio_columns(mc, ev)
    return aggregates.select(
        "level", "peer", "date", mc.alias("market_cap"), ev.alias("enterprise_value"),
        *[ratios[n].alias(n) for n in RATIO_NAMES],
    )


def peer_values(aggregates: DataFrame) -> DataFrame:
    """Everything a stock shows of its group, one row per (level, peer, date)."""
    mc = F.col("market_cap")
    ev = positive_zero(enterprise_value(mc))
    ratios = ratio_columns(mc, ev)
    return aggregates.select(
        "level", "peer", "date",
        F.col("volume").cast("double").alias("volume"),
        mc.alias("market_cap"),
        "weighted_return",
        "weighted_f_score",
        ev.alias("enterprise_value"),
        *[ratios[n].alias(n) for n in RATIO_NAMES],
    )


def _level_key(level: str) -> Column:
    return {"universe": F.lit("all"), "sector": F.col("sector"), "industry": F.col("industry")}[level]


def weight_contributions(base: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Each stock's market-cap weight in each of its groups, and its terms of
    the weighted return and F-score."""
    per_level = base.select(
        "ticker", "date", "market_cap", "daily_return", "f_score",
        F.explode(
            F.array(*[F.struct(F.lit(lv).alias("level"), _level_key(lv).alias("peer")) for lv in LEVELS])
        ).alias("_g"),
    ).select("ticker", "date", "market_cap", "daily_return", "f_score", "_g.level", "_g.peer")
    group_cap = aggregates.select("level", "peer", "date", F.col("market_cap").alias("_group_cap"))
    weight = F.try_divide(F.col("market_cap"), F.col("_group_cap"))
    return per_level.join(group_cap, ["level", "peer", "date"], "left").select(
        "ticker", "date", "level", "peer",
        weight.alias("weight"),
        (F.col("daily_return") * weight).alias("return_contribution"),
        (F.col("f_score") * weight).alias("f_score_contribution"),
    )


def comparables(base: DataFrame, aggregates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each stock-day beside its universe, sector and industry on that day.

    The stock's own ratios go in ``ratios`` and its groups' values in
    ``peers`` (63 keys: each peer value with a level suffix). The columns of
    ``base`` named in ``keep`` follow. Rows stay in the order they have in ``base``.
    """
    values = peer_values(aggregates)
    mc = F.col("market_cap")
    ev = enterprise_value(mc)
    ratios = ratio_columns(mc, ev)
    stock = base.select(
        "ticker", "date", "sector", "industry", "close", "adj_close", "volume", "f_score",
        "daily_return", "market_cap", ev.alias("enterprise_value"),
        F.create_map(*[x for n in RATIO_NAMES for x in (F.lit(n), ratios[n])]).alias("ratios"),
        *keep,
    )
    out = stock
    for level in LEVELS:
        lv = values.filter(F.col("level") == level).select(
            F.col("peer").alias(f"_peer_{level}"),
            F.col("date").alias(f"_date_{level}"),
            *[F.col(n).alias(f"{n}_{level}") for n in PEER_VALUES],
        )
        cond = (F.col(f"_date_{level}") == F.col("date")) & (F.col(f"_peer_{level}") == _level_key(level))
        # One row per group and day, however many stocks there are.
        out = out.join(F.broadcast(lv), cond, "left")
    return out.select(*STOCK_COLUMNS, "ratios", named_map(PEER_KEYS).alias("peers"), *keep)


def distinct_peer_keys(panel: DataFrame) -> DataFrame:
    """Peer groups present in the panel with their stock and day counts."""
    agg = panel.groupingSets([[], ["sector"], ["industry"]], "sector", "industry").agg(
        (F.grouping("sector") * 2 + F.grouping("industry")).alias("_gid"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.count_distinct("date").alias("n_days"),
    )
    level = F.when(F.col("_gid") == 3, "universe").when(F.col("_gid") == 1, "sector").otherwise("industry")
    peer = F.when(F.col("_gid") == 3, F.lit("all")).when(F.col("_gid") == 1, F.col("sector")).otherwise(
        F.col("industry")
    )
    return agg.select(level.alias("level"), peer.alias("peer"), "n_tickers", "n_days")
