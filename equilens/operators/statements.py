"""Quarterly statement cleaning, restatement handling and the filing join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATEMENT_KEYS = ["ticker", "report_date"]

CASHFLOW_FIELDS = [
    "publish_date", "fiscal_year", "fiscal_period", "shares_diluted", "depreciation_amortization",
    "operating_cash_flow", "dividends_paid", "cash_from_debt", "cash_from_equity",
]
INCOME_FIELDS = ["revenue", "gross_profit", "interest_expense_net", "income_tax_net", "net_income_common"]
BALANCE_FIELDS = [
    "cash", "current_assets", "total_assets", "short_term_debt", "current_liabilities",
    "long_term_debt", "noncurrent_liabilities",
]
# Statement measures a filing carries into the daily panel, in panel order.
FILING_MEASURES = [
    "shares_diluted", "depreciation_amortization", "operating_cash_flow", "dividends_paid",
    "cash_from_debt", "cash_from_equity", *INCOME_FIELDS, *BALANCE_FIELDS,
]
FILING_COLUMNS = ["ticker", "report_date", *CASHFLOW_FIELDS, *INCOME_FIELDS, *BALANCE_FIELDS]


def _has_keys(df: DataFrame) -> F.Column:
    return F.col("ticker").isNotNull() & F.col("report_date").isNotNull() & F.col("publish_date").isNotNull()


def statement_quarantine(raw: DataFrame) -> DataFrame:
    """Rows missing ticker, report_date or publish_date, with the reason."""
    return raw.filter(~_has_keys(raw)).withColumn("reason", F.lit("missing_key"))


def clean_statement(raw: DataFrame) -> DataFrame:
    """One row per (ticker, report_date): the latest restatement, then the
    latest publish date, then the greatest diluted share count. The other
    columns only make the pick deterministic; exact repeats collapse."""
    rest = [c for c in raw.columns if c not in {"ticker", "report_date", "restated_date", "publish_date", "shares_diluted"}]
    order = ["restated_date", "publish_date", "shares_diluted", *rest]
    return (
        raw.filter(_has_keys(raw))
        .groupBy(*STATEMENT_KEYS)
        .agg(F.max(F.struct(*order)).alias("_k"))
        .select(*[F.col(c) if c in STATEMENT_KEYS else F.col(f"_k.{c}").alias(c) for c in raw.columns])
    )


def statement_counts(raw: DataFrame, name: str) -> DataFrame:
    """What cleaning does to one statement table, as one row of counts."""
    valid = _has_keys(raw)
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (
        per_row.withColumn("_valid", valid)
        .groupBy("ticker", "report_date", "_valid")
        .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    )
    return per_key.agg(
        F.lit(name).alias("statement"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("quarantined"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_rows") - F.col("_distinct"))), F.lit(0))
        .cast("bigint")
        .alias("exact_repeats"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_distinct") - 1)), F.lit(0)).cast("bigint").alias("superseded"),
    ).withColumn(
        "rows_kept",
        F.col("rows_read") - F.col("quarantined") - F.col("exact_repeats") - F.col("superseded"),
    )


def quarterly_filings(cashflow: DataFrame, income: DataFrame, balance: DataFrame) -> DataFrame:
    """Inner join of the three clean statements on (ticker, report_date).

    Publish date, fiscal fields, shares and cash-flow items come from the
    cash-flow row. All three inputs are already hash-partitioned on the join
    keys by their cleaning aggregate, so the joins add no exchange.
    """
    return (
        cashflow.select(*STATEMENT_KEYS, *CASHFLOW_FIELDS)
        .join(income.select(*STATEMENT_KEYS, *INCOME_FIELDS), STATEMENT_KEYS, "inner")
        .join(balance.select(*STATEMENT_KEYS, *BALANCE_FIELDS), STATEMENT_KEYS, "inner")
        .select(*FILING_COLUMNS)
    )


def statement_restatements(raw: DataFrame, name: str) -> DataFrame:
    """Statement quarters delivered more than once, with their versions."""
    rows = raw.filter(F.col("ticker").isNotNull() & F.col("report_date").isNotNull())
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("ticker", "report_date")
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
            F.min("publish_date").alias("first_publish_date"),
            F.max("restated_date").alias("latest_restated_date"),
            (F.max("shares_diluted") - F.min("shares_diluted")).alias("shares_diluted_spread"),
        )
        .filter(F.col("n_rows") > 1)
        .select(
            F.lit(name).alias("statement"),
            "ticker",
            "report_date",
            "n_rows",
            "n_distinct",
            "first_publish_date",
            "latest_restated_date",
            "shares_diluted_spread",
        )
    )


def filing_publication_lag(filings: DataFrame, late_days: int = 90) -> DataFrame:
    """Per company: how long after quarter end filings become public."""
    lag = F.datediff("publish_date", "report_date")
    per_day = filings.groupBy("ticker", "publish_date").agg(F.count(F.lit(1)).alias("_same"))
    with_lag = filings.select("ticker", "publish_date", lag.alias("lag")).join(per_day, ["ticker", "publish_date"])
    return with_lag.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_filings"),
        F.min("lag").alias("min_lag"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_lag"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") > late_days, 1)).alias("n_late"),
        F.count(F.when(F.col("_same") > 1, 1)).alias("n_same_day"),
    )
