"""Declared schemas of the landed tables.

Every read names its schema, so a file that drifts from it fails loudly
instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    types = {
        "string": StringType(),
        "bigint": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "date": DateType(),
        "timestamp": TimestampType(),
        "boolean": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


STATEMENT_HEAD = (
    "ticker string, company_id bigint, currency string, fiscal_year int, fiscal_period string, "
    "report_date date, publish_date date, restated_date date, shares_basic double, shares_diluted double"
)

# Trailing-twelve-month measures of each statement, in landed order.
CASHFLOW_MEASURES = [
    "net_income_starting_line", "depreciation_amortization", "non_cash_items",
    "change_in_working_capital", "change_in_accounts_receivable", "change_in_inventories",
    "change_in_accounts_payable", "change_in_other", "operating_cash_flow",
    "change_in_fixed_assets_intangibles", "net_change_long_term_investment",
    "acquisitions_divestitures", "investing_cash_flow", "dividends_paid", "cash_from_debt",
    "cash_from_equity", "financing_cash_flow", "net_change_in_cash",
]
INCOME_MEASURES = [
    "revenue", "cost_of_revenue", "gross_profit", "operating_expenses",
    "selling_general_administrative", "research_development", "operating_income",
    "non_operating_income", "interest_expense_net", "pretax_income_adj", "abnormal_gains",
    "pretax_income", "income_tax_net", "income_continuing_ops", "extraordinary_gains",
    "net_income", "net_income_common",
]
BALANCE_MEASURES = [
    "cash", "accounts_notes_receivable", "inventories", "current_assets", "ppe_net",
    "long_term_investments_receivables", "other_long_term_assets", "noncurrent_assets",
    "total_assets", "payables_accruals", "short_term_debt", "current_liabilities",
    "long_term_debt", "noncurrent_liabilities", "total_liabilities", "share_capital_paid_in",
    "treasury_stock", "retained_earnings", "total_equity", "total_liabilities_equity",
]


def _statement(measures: list[str]) -> StructType:
    return _schema(STATEMENT_HEAD + ", " + ", ".join(f"{m} double" for m in measures))


PRICE_COLUMNS = (
    "ticker string, company_id bigint, date date, open double, low double, high double, "
    "close double, adj_close double, dividend double, volume bigint, shares_outstanding double"
)

SCHEMAS: dict[str, StructType] = {
    "share_prices": _schema(PRICE_COLUMNS),
    "price_updates": _schema("batch_id bigint, fetched_at timestamp, " + PRICE_COLUMNS),
    "cashflow_ttm": _statement(CASHFLOW_MEASURES),
    "income_ttm": _statement(INCOME_MEASURES),
    "balance_ttm": _statement(BALANCE_MEASURES),
    "companies": _schema(
        "ticker string, company_id bigint, company_name string, industry_id bigint, "
        "market_id string, fiscal_year_end_month int, employees bigint, main_currency string, "
        "business_summary string"
    ),
    "industries": _schema("industry_id bigint, sector string, industry string"),
    "markets": _schema("market_id string, market_name string, currency string"),
    "lexicon": _schema("term string, tone_id string, weight double"),
    "news_articles": _schema(
        "hit_id bigint, response_id bigint, ticker string, query string, request_from timestamp, "
        "request_to timestamp, fetched_at timestamp, total_articles bigint, position int, "
        "published_at string, title string, description string, url string, source_name string"
    ),
    "tone_responses": _schema(
        "request_id bigint, ticker string, text_date date, total_articles bigint, "
        "requested_at timestamp, status int, body string"
    ),
    "training_log": _schema(
        "model_id string, epoch int, train_loss double, val_loss double, logged_at timestamp"
    ),
}

# The statement tables by their short name.
STATEMENT_TABLES = {"cashflow": "cashflow_ttm", "income": "income_ttm", "balance": "balance_ttm"}
