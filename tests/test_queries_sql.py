"""Registered queries against their reference SQL on the smallest tables."""

import math

import duckdb
import pandas as pd
import pytest

from equilens.plans import forecast, fundamentals
from equilens.plans.oracle_sql import ORACLES

TABLES = [
    "share_prices", "price_updates", "cashflow_ttm", "income_ttm", "balance_ttm", "companies",
    "industries", "lexicon", "news_articles", "tone_responses", "training_log",
]

QUERIES = {
    "quarterly_filings": fundamentals.quarterly_filings,
    "piotroski_f_score": fundamentals.piotroski_f_score_query,
    "sector_excluded_filings": fundamentals.sector_excluded_filings,
    "asof_daily_fundamentals": fundamentals.asof_daily_fundamentals,
    "daily_returns": fundamentals.daily_returns,
    "stock_valuation_ratios": fundamentals.stock_valuation_ratios,
    "pe_vs_sector": fundamentals.pe_vs_sector,
    "peer_totals": fundamentals.peer_totals,
    "peer_valuation_ratios": fundamentals.peer_valuation_ratios,
    "weight_contributions": fundamentals.weight_contributions,
    "rounded_peer_returns": fundamentals.rounded_peer_returns,
    "loss_history_summary": forecast.loss_history_summary,
    "sector_valuation_rank": fundamentals.sector_valuation_rank,
    "f_score_signal_changes": fundamentals.f_score_signal_changes,
    "dividend_coverage_alerts": fundamentals.dividend_coverage_alerts,
}


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (int, float)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.8g}")
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return str(ts.tz_localize(None) if ts.tzinfo else ts)
    return v


def _rows(df):
    out = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, tables, name):
    path, con = tables
    got = QUERIES[name](spark, path).toPandas()
    want = con.execute(ORACLES[name]).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
