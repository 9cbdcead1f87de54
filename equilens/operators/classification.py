"""Sector and industry classification, sector exclusion and ticker matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .statements import FILING_MEASURES

EXCLUDED_SECTORS = ("Financial Services", "Real Estate")


def company_classification(companies: DataFrame, industries: DataFrame) -> DataFrame:
    """Every company with the trimmed sector and industry of its industry id.

    The industry dimension has a fixed size (tens of rows), so it is
    broadcast; an unknown or NULL industry id leaves both NULL.
    """
    dims = industries.select(
        "industry_id", F.trim("sector").alias("sector"), F.trim("industry").alias("industry")
    )
    return companies.select("ticker", "company_id", "industry_id").join(
        F.broadcast(dims), "industry_id", "left"
    ).select("ticker", "company_id", "industry_id", "sector", "industry")


def exclude_sectors(df: DataFrame, sectors: Sequence[str] = EXCLUDED_SECTORS) -> DataFrame:
    """Drop rows of the listed sectors; a NULL sector passes."""
    return df.filter(F.col("sector").isNull() | ~F.col("sector").isin(*sectors))


def classified_filings(
    scored: DataFrame, classification: DataFrame, sectors: Sequence[str] = EXCLUDED_SECTORS
) -> DataFrame:
    """Scored filings of known companies with sector and industry, excluded
    sectors removed. Scoring happens before this filter."""
    joined = scored.join(classification.select("ticker", "sector", "industry"), "ticker", "inner")
    return exclude_sectors(joined, sectors).select(
        "ticker", "report_date", "publish_date", "sector", "industry", "f_score", *FILING_MEASURES
    )


def unmatched_tickers(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Tickers found on one side only: 'prices_only' or 'filings_only'."""
    p = prices.select("ticker").distinct().withColumn("_p", F.lit(True))
    f = filings.select("ticker").distinct().withColumn("_f", F.lit(True))
    both = p.join(f, "ticker", "full")
    return both.filter(F.col("_p").isNull() | F.col("_f").isNull()).select(
        "ticker", F.when(F.col("_f").isNull(), "prices_only").otherwise("filings_only").alias("side")
    )


def matched_only(prices: DataFrame, filings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prices and filings restricted to tickers present on both sides.

    The lists of tickers, one row per stock, are sent to the rows, which stay in place.
    """
    price_tickers = prices.select("ticker").distinct()
    filing_tickers = filings.select("ticker").distinct()
    return (
        prices.join(F.broadcast(filing_tickers), "ticker", "left_semi"),
        filings.join(F.broadcast(price_tickers), "ticker", "left_semi"),
    )
