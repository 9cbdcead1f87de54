"""Reference SQL for the queries whose result SQL can state, used as
independent checks of the Spark jobs.

Each constant is a DuckDB query over the landed tables registered as views
under their own names. The formulations differ on purpose from the Spark
plans (a range join with ``arg_max`` instead of the month-split as-of join,
plain windows per ticker instead of month pieces, UNION ALL instead of
grouping sets), so the two agree only when both are right.
"""

from __future__ import annotations

from ..functions.valuation import RATIO_NAMES
from ..operators.statements import BALANCE_FIELDS, CASHFLOW_FIELDS, FILING_MEASURES, INCOME_FIELDS
from ..sources.schemas import SCHEMAS
from pyspark.sql.types import DoubleType


def _nn(table: str) -> str:
    """SELECT list of a landed table with NaN turned into NULL."""
    cols = []
    for f in SCHEMAS[table].fields:
        if isinstance(f.dataType, DoubleType):
            cols.append(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return f"SELECT {', '.join(cols)} FROM {table}"


def _clean_statement(table: str) -> str:
    names = [f.name for f in SCHEMAS[table].fields]
    rest = [c for c in names if c not in {"ticker", "report_date", "restated_date", "publish_date", "shares_diluted"}]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["restated_date", "publish_date", "shares_diluted", *rest])
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticker, report_date "
        f"ORDER BY {order}) AS rn FROM ({_nn(table)}) WHERE ticker IS NOT NULL AND report_date IS NOT NULL "
        f"AND publish_date IS NOT NULL) WHERE rn = 1"
    )


def _signed(a: str, b: str) -> str:
    return (
        f"(CASE WHEN {b} = 0 THEN (CASE WHEN {a} > 0 THEN 'inf'::DOUBLE WHEN {a} < 0 THEN '-inf'::DOUBLE END) "
        f"ELSE {a} / {b} END)"
    )


def _div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE ({a}) / ({b}) END)"


def _ratios(mc: str, ev: str, m) -> list[str]:
    """The sixteen ratio expressions, each followed by its name."""
    ni = m("net_income_common")
    sv = f"(-{m('cash_from_equity')} - {m('cash_from_debt')} - {m('dividends_paid')})"
    dr = f"(-{m('cash_from_equity')} - {m('dividends_paid')})"
    ebit = f"({ni} - {m('interest_expense_net')} - {m('income_tax_net')})"
    ebitda = f"({ebit} + {m('depreciation_amortization')})"

    def pct(a, b):
        return f"({_div(a, b)} * 100.0)"

    exprs = {
        "shareholder_yield_mc": pct(sv, mc),
        "shareholder_yield_ev": pct(sv, ev),
        "div_repurchase_yield_mc": pct(dr, mc),
        "div_repurchase_yield_ev": pct(dr, ev),
        "pe_ratio": _div(mc, ni),
        "ev_to_earnings": _div(ev, ni),
        "earnings_coverage": _div(ni, f"-{m('dividends_paid')}"),
        "ebit_yield_mc": pct(ebit, mc),
        "ebit_yield_ev": pct(ebit, ev),
        "ebitda_yield_mc": pct(ebitda, mc),
        "ebitda_yield_ev": pct(ebitda, ev),
        "revenue_yield_mc": pct(m("revenue"), mc),
        "revenue_yield_ev": pct(m("revenue"), ev),
        "operating_yield_mc": pct(m("operating_cash_flow"), mc),
        "operating_yield_ev": pct(m("operating_cash_flow"), ev),
        "cash_yield_mc": pct(m("cash"), mc),
    }
    return [f"({exprs[n]} + 0.0) AS {n}" for n in RATIO_NAMES]


_CLEAN_PRICES = (
    "clean_prices AS (SELECT ticker, company_id, date, close, adj_close, dividend, volume, shares_outstanding "
    "FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY close DESC, volume DESC NULLS LAST, "
    "adj_close DESC NULLS LAST, company_id DESC NULLS LAST, dividend DESC NULLS LAST, "
    f"shares_outstanding DESC NULLS LAST) AS rn FROM ({_nn('share_prices')}) WHERE close IS NOT NULL) WHERE rn = 1)"
)

_FILINGS = (
    f"cf AS ({_clean_statement('cashflow_ttm')}), inc AS ({_clean_statement('income_ttm')}), "
    f"bal AS ({_clean_statement('balance_ttm')}), "
    "filings AS (SELECT cf.ticker, cf.report_date, "
    + ", ".join(f"cf.{c}" for c in CASHFLOW_FIELDS)
    + ", "
    + ", ".join(f"inc.{c}" for c in INCOME_FIELDS)
    + ", "
    + ", ".join(f"bal.{c}" for c in BALANCE_FIELDS)
    + " FROM cf JOIN inc ON cf.ticker = inc.ticker AND cf.report_date = inc.report_date "
    "JOIN bal ON cf.ticker = bal.ticker AND cf.report_date = bal.report_date)"
)


def _prev4(x: str) -> str:
    return f"lag({x}, 4) OVER (PARTITION BY ticker ORDER BY report_date)"


_SCORED = (
    "ratios AS (SELECT *, "
    f"{_signed('net_income_common', 'total_assets')} AS roa, {_signed('operating_cash_flow', 'total_assets')} AS cfa, "
    f"{_signed('noncurrent_liabilities', 'total_assets')} AS lev, {_signed('current_assets', 'current_liabilities')} AS cr, "
    f"{_signed('gross_profit', 'revenue')} AS gm, {_signed('revenue', 'total_assets')} AS at_ FROM filings), "
    "lagged AS (SELECT *, "
    + ", ".join(f"{_prev4(c)} AS p_{c}" for c in ["roa", "lev", "cr", "gm", "at_", "shares_diluted"])
    + " FROM ratios), "
    "signals AS (SELECT *, "
    "CASE WHEN roa > 0 THEN 1 ELSE 0 END AS signal_roa, "
    "CASE WHEN cfa > 0 THEN 1 ELSE 0 END AS signal_cash_flow, "
    "CASE WHEN roa > p_roa THEN 1 ELSE 0 END AS signal_roa_change, "
    "CASE WHEN roa > cfa THEN 1 ELSE 0 END AS signal_accrual, "
    "CASE WHEN lev < p_lev THEN 1 ELSE 0 END AS signal_leverage, "
    "CASE WHEN cr > p_cr THEN 1 ELSE 0 END AS signal_liquidity, "
    "CASE WHEN shares_diluted < p_shares_diluted THEN 1 ELSE 0 END AS signal_shares, "
    "CASE WHEN gm > p_gm THEN 1 ELSE 0 END AS signal_margin, "
    "CASE WHEN at_ > p_at_ THEN 1 ELSE 0 END AS signal_turnover FROM lagged), "
    "scored AS (SELECT *, CAST(signal_roa + signal_cash_flow + signal_roa_change + signal_accrual + "
    "signal_leverage + signal_liquidity + signal_shares + signal_margin + signal_turnover AS INTEGER) AS f_score "
    "FROM signals)"
)

_CLASSIFIED = (
    "classification AS (SELECT c.ticker, c.company_id, c.industry_id, trim(i.sector) AS sector, "
    "trim(i.industry) AS industry FROM companies c LEFT JOIN industries i ON c.industry_id = i.industry_id), "
    "kept AS (SELECT s.ticker, s.report_date, s.publish_date, k.sector, k.industry, s.f_score, "
    + ", ".join(f"s.{c}" for c in FILING_MEASURES)
    + " FROM scored s JOIN classification k ON s.ticker = k.ticker "
    "WHERE k.sector IS NULL OR k.sector NOT IN ('Financial Services', 'Real Estate'))"
)

_STATE = ["report_date", "sector", "industry", "f_score", *FILING_MEASURES]

_PANEL = (
    "matched AS (SELECT ticker FROM clean_prices INTERSECT SELECT ticker FROM kept), "
    "pairs AS (SELECT p.ticker, p.date, p.close, p.adj_close, p.volume, f.*, "
    "strftime(f.publish_date, '%Y-%m-%d') || strftime(f.report_date, '%Y-%m-%d') AS ord "
    "FROM clean_prices p JOIN kept f ON f.ticker = p.ticker AND f.publish_date <= p.date "
    "WHERE p.ticker IN (SELECT ticker FROM matched)), "
    "filled AS (SELECT ticker, date, any_value(close) AS close, any_value(adj_close) AS adj_close, "
    "any_value(volume) AS volume, "
    + ", ".join(f"arg_max({c}, ord) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _STATE)
    + " FROM pairs GROUP BY ticker, date), "
    "panel AS (SELECT ticker, date, close, adj_close, volume, "
    + ", ".join(_STATE)
    + " FROM filled WHERE close IS NOT NULL AND shares_diluted IS NOT NULL AND sector IS NOT NULL "
    "AND industry IS NOT NULL)"
)

_RETURNS = (
    "with_prev AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close, "
    "row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM panel), "
    "returns AS (SELECT * EXCLUDE (prev_close, rn), "
    f"{_div('close', 'prev_close')} - 1 AS daily_return FROM with_prev WHERE rn > 1), "
    "base AS (SELECT *, close * shares_diluted AS market_cap FROM returns WHERE daily_return IS NOT NULL)"
)

_TOTALS = ["volume", "market_cap", *FILING_MEASURES]


def _level(level: str, key: str | None) -> str:
    sums = ", ".join(
        f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" if c == "volume" else f"coalesce(sum({c}), 0.0) AS {c}" for c in _TOTALS
    )
    peer = "'all'" if key is None else key
    group = "date" if key is None else f"{key}, date"
    return (
        f"SELECT '{level}' AS level, {peer} AS peer, date, count(*) AS n_stocks, {sums}, "
        f"{_div('sum(daily_return * market_cap)', 'sum(market_cap)')} AS weighted_return, "
        f"{_div('sum(f_score * market_cap)', 'sum(market_cap)')} AS weighted_f_score "
        f"FROM base GROUP BY {group}"
    )


_PEERS = (
    f"peers AS ({_level('universe', None)} UNION ALL {_level('sector', 'sector')} "
    f"UNION ALL {_level('industry', 'industry')})"
)

FUNDAMENTALS = f"WITH {_CLEAN_PRICES}, {_FILINGS}, {_SCORED}, {_CLASSIFIED}, {_PANEL}, {_RETURNS}, {_PEERS} "

_PANEL_COLUMNS = "ticker, date, close, adj_close, volume, " + ", ".join(_STATE)


def _stock_ratios(src: str, keys: str) -> str:
    mc = "(close * shares_diluted)"
    ev = f"({mc} + short_term_debt + long_term_debt - cash)"
    return (
        f"SELECT {keys}, {mc} AS market_cap, {ev} AS enterprise_value, "
        + ", ".join(_ratios(mc, ev, lambda n: n))
        + f" FROM {src}"
    )


def _peer_ratios() -> str:
    mc = "market_cap"
    ev = "(market_cap + short_term_debt + long_term_debt - cash)"
    return (
        f"SELECT level, peer, date, market_cap, ({ev} + 0.0) AS enterprise_value, "
        + ", ".join(_ratios(mc, ev, lambda n: n))
        + " FROM peers"
    )


_PE_VS_SECTOR = (
    "pe_rows AS (SELECT ticker, date, sector, close * shares_diluted AS market_cap, net_income_common FROM panel), "
    "sector_pe AS (SELECT sector, date, "
    f"{_div('sum(market_cap)', 'coalesce(sum(net_income_common), 0.0)')} AS pe_ratio_sector "
    "FROM pe_rows GROUP BY sector, date), "
    "pe AS (SELECT r.ticker, r.date, r.sector, r.market_cap, "
    f"{_div('r.market_cap', 'r.net_income_common')} AS pe_ratio, s.pe_ratio_sector "
    "FROM pe_rows r JOIN sector_pe s ON r.sector = s.sector AND r.date = s.date)"
)

_CLEAN_ARTICLES = (
    "articles AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hit_id) AS rn FROM news_articles) "
    "WHERE rn = 1), "
    "clean_articles AS (SELECT hit_id, response_id, upper(trim(ticker)) AS ticker, query, "
    "CAST(timezone('UTC', request_from) AS DATE) AS request_date, request_from, request_to, fetched_at, "
    "total_articles, position, published_at, title, description, url, source_name, "
    "CASE WHEN regexp_full_match(published_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(Z|[+-]\\d{2}:\\d{2})') "
    "THEN try_strptime(replace(published_at, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') "
    "WHEN regexp_full_match(published_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(published_at || '+00:00', '%Y-%m-%d %H:%M:%S%z') END AS published_ts FROM articles), "
    "flat AS (SELECT hit_id, ticker, request_from, position, total_articles, "
    "TRY_CAST(substr(published_at, 1, 10) AS DATE) AS published_date, title || ' ' || description AS text "
    "FROM clean_articles), "
    "texts AS (SELECT ticker, published_date AS text_date, total_articles, count(*) AS n_articles, "
    "string_agg(text, ' ' ORDER BY request_from, position, hit_id) AS text FROM flat "
    "WHERE text IS NOT NULL AND published_date IS NOT NULL GROUP BY ticker, published_date, total_articles)"
)

_TONES = ["joy", "analytical", "tentative", "anger", "sadness", "confident"]

_CLEAN_REPLIES = (
    "replies AS (SELECT request_id, upper(trim(ticker)) AS ticker, text_date, total_articles, requested_at, status, "
    "TRY_CAST(json_extract(TRY_CAST(body AS JSON), '$.document_tone.tones') AS "
    "STRUCT(score DOUBLE, tone_id VARCHAR, tone_name VARCHAR)[]) AS tones, "
    "json_type(TRY_CAST(body AS JSON), '$.document_tone.tones') AS tones_type FROM tone_responses), "
    "valid_replies AS (SELECT * FROM replies WHERE status = 200 AND tones_type = 'ARRAY'), "
    "clean_replies AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ticker, text_date, "
    "total_articles ORDER BY requested_at DESC, request_id DESC) AS rn FROM valid_replies) WHERE rn = 1), "
    "parsed AS (SELECT r.ticker, r.text_date, r.total_articles, r.request_id, "
    "CAST(u.pos - 1 AS INTEGER) AS pos, r.tones[u.pos].tone_id AS tone_id, r.tones[u.pos].score AS score "
    "FROM clean_replies r, LATERAL (SELECT unnest(CASE WHEN len(r.tones) = 0 THEN [NULL] "
    "ELSE range(1, len(r.tones) + 1) END) AS pos) u), "
    "pivot_tones AS (SELECT ticker, text_date, total_articles, "
    + ", ".join(f"coalesce(arg_max(score, pos) FILTER (WHERE tone_id = '{t}'), 0.0) AS {t}" for t in _TONES)
    + " FROM parsed GROUP BY ticker, text_date, total_articles), "
    "tone_table AS (SELECT t.ticker, t.text_date, t.total_articles, t.text, "
    + ", ".join(f"coalesce(p.{t}, 0.0) AS {t}" for t in _TONES)
    + ", p.ticker IS NOT NULL AS scored FROM texts t LEFT JOIN pivot_tones p ON t.ticker = p.ticker "
    "AND t.text_date = p.text_date AND t.total_articles = p.total_articles)"
)

NEWS = f"WITH {_CLEAN_ARTICLES}, {_CLEAN_REPLIES} "

_LOSS = (
    "WITH log AS (SELECT DISTINCT model_id, epoch, train_loss, "
    "CASE WHEN isnan(val_loss) THEN NULL ELSE val_loss END AS val_loss, logged_at FROM training_log), "
    "marked AS (SELECT *, CASE WHEN epoch <= lag(epoch) OVER (PARTITION BY model_id ORDER BY logged_at, epoch) "
    "THEN 1 ELSE 0 END AS restart FROM log), "
    "attempts AS (SELECT *, CAST(1 + sum(restart) OVER (PARTITION BY model_id ORDER BY logged_at, epoch "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS attempt FROM marked), "
    "last_attempt AS (SELECT * FROM attempts a WHERE attempt = (SELECT max(attempt) FROM attempts b "
    "WHERE b.model_id = a.model_id)), "
    "per_epoch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_id, epoch "
    "ORDER BY logged_at DESC) AS rn FROM last_attempt) WHERE rn = 1), "
    "best AS (SELECT *, min(struct_pack(v := val_loss, e := epoch)) FILTER (WHERE val_loss IS NOT NULL) "
    "OVER (PARTITION BY model_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b "
    "FROM per_epoch), "
    "summary AS (SELECT model_id, epoch, train_loss, val_loss, b.v AS best_val_loss, "
    "CAST(epoch - b.e AS INTEGER) AS epochs_since_best, attempt FROM best) "
)



def _statement_counts(name: str, table: str) -> str:
    cols = ", ".join(f.name for f in SCHEMAS[table].fields)
    return (
        f"SELECT '{name}' AS statement, CAST(sum(c) AS BIGINT) AS rows_read, "
        "CAST(coalesce(sum(c) FILTER (WHERE NOT ok), 0) AS BIGINT) AS quarantined, "
        "CAST(coalesce(sum(c - 1) FILTER (WHERE ok), 0) AS BIGINT) AS exact_repeats, "
        "CAST(coalesce((SELECT count(*) FROM g WHERE ok) - (SELECT count(DISTINCT (ticker, report_date)) FROM g WHERE ok), 0) "
        "AS BIGINT) AS superseded FROM g"
    ).replace("FROM g", f"FROM (SELECT {cols}, count(*) AS c, ticker IS NOT NULL AND report_date IS NOT NULL "
                        f"AND publish_date IS NOT NULL AS ok FROM ({_nn(table)}) GROUP BY ALL)")


def _restatements(name: str, table: str) -> str:
    cols = ", ".join(f.name for f in SCHEMAS[table].fields)
    return (
        f"SELECT '{name}' AS statement, ticker, report_date, CAST(sum(c) AS BIGINT) AS n_rows, "
        "count(*) AS n_distinct, min(publish_date) AS first_publish_date, max(restated_date) AS latest_restated_date, "
        "max(shares_diluted) - min(shares_diluted) AS shares_diluted_spread "
        f"FROM (SELECT {cols}, count(*) AS c FROM ({_nn(table)}) WHERE ticker IS NOT NULL AND report_date IS NOT NULL "
        "GROUP BY ALL) GROUP BY ticker, report_date HAVING sum(c) > 1"
    )


_STATEMENT_TABLES = [("cashflow", "cashflow_ttm"), ("income", "income_ttm"), ("balance", "balance_ttm")]

_UPSERT = (
    f"h AS ({_nn('share_prices')}), u AS ({_nn('price_updates')}), "
    "versions AS (SELECT ticker, date, close, adj_close, dividend, volume, shares_outstanding, batch_id, "
    "1 AS src, fetched_at FROM u WHERE close IS NOT NULL UNION ALL SELECT ticker, date, close, adj_close, "
    "dividend, volume, shares_outstanding, NULL, 0, NULL FROM h WHERE close IS NOT NULL), "
    "upserted AS (SELECT ticker, date, close, adj_close, dividend, volume, shares_outstanding, batch_id FROM ("
    "SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY src DESC, fetched_at DESC NULLS LAST, "
    "batch_id DESC NULLS LAST, close DESC, volume DESC NULLS LAST, adj_close DESC NULLS LAST, "
    "dividend DESC NULLS LAST, shares_outstanding DESC NULLS LAST) AS rn FROM versions) WHERE rn = 1)"
)

_LEXICON = (
    "lex AS (SELECT DISTINCT lower(trim(term)) AS word, tone_id, weight FROM lexicon), "
    "words AS (SELECT ticker, text_date, total_articles, unnest(regexp_extract_all(lower(text), "
    "'[\\pL\\pN'']+')) AS word FROM texts), "
    "word_counts AS (SELECT ticker, text_date, total_articles, word, count(*) AS n FROM words GROUP BY ALL), "
    "tone_sums AS (SELECT w.ticker, w.text_date, w.total_articles, l.tone_id, "
    "sum(CAST(w.n AS DECIMAL(10,0)) * CAST(l.weight AS DECIMAL(20,10))) AS s "
    "FROM word_counts w JOIN lex l ON w.word = l.word GROUP BY ALL HAVING s > 0), "
    "tone_totals AS (SELECT ticker, text_date, total_articles, sum(s) AS total FROM tone_sums GROUP BY ALL), "
    "lexicon_scores AS (SELECT t.ticker, t.text_date, t.total_articles, t.tone_id, "
    "CAST(t.s AS DOUBLE) / CAST(x.total AS DOUBLE) AS score "
    "FROM tone_sums t JOIN tone_totals x ON t.ticker = x.ticker AND t.text_date = x.text_date "
    "AND t.total_articles = x.total_articles)"
)

ORACLES: dict[str, str] = {
    "prices_ingest_validate": f"WITH {_CLEAN_PRICES} SELECT * FROM clean_prices",
    "quarterly_filings": f"WITH {_FILINGS} SELECT * FROM filings",
    "piotroski_f_score": (
        f"WITH {_FILINGS}, {_SCORED} SELECT ticker, report_date, publish_date, signal_roa, signal_cash_flow, "
        "signal_roa_change, signal_accrual, signal_leverage, signal_liquidity, signal_shares, signal_margin, "
        "signal_turnover, f_score FROM scored"
    ),
    "company_classification": (
        "SELECT c.ticker, c.company_id, c.industry_id, trim(i.sector) AS sector, trim(i.industry) AS industry "
        "FROM companies c LEFT JOIN industries i ON c.industry_id = i.industry_id"
    ),
    "sector_excluded_filings": f"WITH {_FILINGS}, {_SCORED}, {_CLASSIFIED} SELECT * FROM kept",
    "unmatched_tickers": (
        f"WITH {_CLEAN_PRICES}, {_FILINGS}, {_SCORED}, {_CLASSIFIED} "
        "SELECT ticker, 'prices_only' AS side FROM (SELECT ticker FROM clean_prices EXCEPT SELECT ticker FROM kept) "
        "UNION ALL SELECT ticker, 'filings_only' AS side FROM (SELECT ticker FROM kept EXCEPT SELECT ticker FROM clean_prices)"
    ),
    "asof_daily_fundamentals": FUNDAMENTALS + f"SELECT {_PANEL_COLUMNS} FROM panel",
    "panel_checkpoint_resume": FUNDAMENTALS + f"SELECT {_PANEL_COLUMNS} FROM panel",
    "sorted_panel_write": FUNDAMENTALS + f"SELECT {_PANEL_COLUMNS} FROM panel",
    "daily_returns": FUNDAMENTALS + "SELECT ticker, date, close, daily_return FROM returns",
    "market_cap_daily": FUNDAMENTALS
    + "SELECT ticker, date, close, shares_diluted, close * shares_diluted AS market_cap FROM panel",
    "enterprise_value_daily": FUNDAMENTALS
    + "SELECT ticker, date, close * shares_diluted AS market_cap, "
    "close * shares_diluted + short_term_debt + long_term_debt - cash AS enterprise_value FROM panel",
    "stock_valuation_ratios": FUNDAMENTALS + _stock_ratios("panel", "ticker, date"),
    "pe_vs_sector": FUNDAMENTALS + f", {_PE_VS_SECTOR} SELECT * FROM pe".replace(" , ", ", ", 1),
    "cheaper_than_sector": FUNDAMENTALS
    + f", {_PE_VS_SECTOR} SELECT *, 1 - pe_ratio / pe_ratio_sector AS discount FROM pe "
    "WHERE pe_ratio > 0 AND pe_ratio_sector > 0 AND pe_ratio < pe_ratio_sector",
    "high_f_score_screen": FUNDAMENTALS
    + f", {_PE_VS_SECTOR} SELECT p.ticker, p.date, p.sector, p.f_score, pe.pe_ratio FROM panel p "
    "JOIN pe ON p.ticker = pe.ticker AND p.date = pe.date WHERE p.f_score >= 8",
    "distinct_peer_keys": FUNDAMENTALS
    + "SELECT 'universe' AS level, 'all' AS peer, count(DISTINCT ticker) AS n_tickers, count(DISTINCT date) AS n_days "
    "FROM panel UNION ALL SELECT 'sector', sector, count(DISTINCT ticker), count(DISTINCT date) FROM panel "
    "GROUP BY sector UNION ALL SELECT 'industry', industry, count(DISTINCT ticker), count(DISTINCT date) "
    "FROM panel GROUP BY industry",
    "peer_totals": FUNDAMENTALS + "SELECT level, peer, date, n_stocks, " + ", ".join(_TOTALS) + " FROM peers",
    "peer_weighted_return": FUNDAMENTALS + "SELECT level, peer, date, weighted_return FROM peers",
    "peer_weighted_f_score": FUNDAMENTALS + "SELECT level, peer, date, weighted_f_score FROM peers",
    "peer_valuation_ratios": FUNDAMENTALS + _peer_ratios(),
    "weight_contributions": FUNDAMENTALS
    + ", levels AS (SELECT ticker, date, market_cap, daily_return, f_score, 'universe' AS level, 'all' AS peer FROM base "
    "UNION ALL SELECT ticker, date, market_cap, daily_return, f_score, 'sector', sector FROM base "
    "UNION ALL SELECT ticker, date, market_cap, daily_return, f_score, 'industry', industry FROM base) "
    f"SELECT l.ticker, l.date, l.level, l.peer, {_div('l.market_cap', 'p.market_cap')} AS weight, "
    f"l.daily_return * {_div('l.market_cap', 'p.market_cap')} AS return_contribution, "
    f"l.f_score * {_div('l.market_cap', 'p.market_cap')} AS f_score_contribution "
    "FROM levels l JOIN peers p ON l.level = p.level AND l.peer = p.peer AND l.date = p.date",
    "rounded_peer_returns": FUNDAMENTALS
    + "SELECT b.ticker, b.date, round_even(b.daily_return, 6) AS daily_return, "
    "round_even(u.weighted_return, 6) AS weighted_return_universe, "
    "round_even(s.weighted_return, 6) AS weighted_return_sector, "
    "round_even(i.weighted_return, 6) AS weighted_return_industry FROM base b "
    "LEFT JOIN peers u ON u.level = 'universe' AND u.date = b.date "
    "LEFT JOIN peers s ON s.level = 'sector' AND s.peer = b.sector AND s.date = b.date "
    "LEFT JOIN peers i ON i.level = 'industry' AND i.peer = b.industry AND i.date = b.date",
    "last_rows_per_ticker": FUNDAMENTALS
    + "SELECT ticker, date, close, market_cap, daily_return, CAST(rnk AS INTEGER) AS rank FROM ("
    "SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rnk FROM base) WHERE rnk <= 5",
    "filing_publication_lag": (
        f"WITH {_FILINGS}, lags AS (SELECT ticker, publish_date, CAST(publish_date - report_date AS INTEGER) AS lag, "
        "count(*) OVER (PARTITION BY ticker, publish_date) AS same FROM filings) "
        "SELECT ticker, count(*) AS n_filings, min(lag) AS min_lag, "
        "CAST(quantile_disc(lag, 0.5) AS INTEGER) AS median_lag, max(lag) AS max_lag, "
        "count(*) FILTER (WHERE lag > 90) AS n_late, count(*) FILTER (WHERE same > 1) AS n_same_day "
        "FROM lags GROUP BY ticker"
    ),
    "news_stream_daily_text": NEWS + "SELECT * FROM texts",
    "statements_ingest_validate": "SELECT *, rows_read - quarantined - exact_repeats - superseded AS rows_kept FROM ("
    + " UNION ALL ".join(_statement_counts(n, t) for n, t in _STATEMENT_TABLES)
    + ")",
    "statement_restatements": " UNION ALL ".join(_restatements(n, t) for n, t in _STATEMENT_TABLES),
    "price_updates_stream_upsert": f"WITH {_UPSERT} SELECT * FROM upserted",
    "early_stopping_epoch": _LOSS
    + ", imp AS (SELECT *, val_loss IS NOT NULL AND (min(val_loss) OVER (PARTITION BY model_id ORDER BY epoch "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL OR val_loss < min(val_loss) OVER (PARTITION BY "
    "model_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS improves FROM summary), "
    "li AS (SELECT *, max(CASE WHEN improves THEN epoch END) OVER (PARTITION BY model_id ORDER BY epoch "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp FROM imp), "
    "stops AS (SELECT model_id, min(epoch) FILTER (WHERE epoch - last_imp >= 30) AS ps, max(epoch) AS last_epoch "
    "FROM li GROUP BY model_id) "
    "SELECT l.model_id, count(*) AS n_epochs, "
    "CAST(max(l.epoch) FILTER (WHERE l.improves AND l.epoch <= coalesce(s.ps, s.last_epoch)) AS INTEGER) AS best_epoch, "
    "arg_max(l.val_loss, l.epoch) FILTER (WHERE l.improves AND l.epoch <= coalesce(s.ps, s.last_epoch)) AS best_val_loss, "
    "CAST(any_value(coalesce(s.ps, s.last_epoch)) AS INTEGER) AS stop_epoch, "
    "any_value(s.ps IS NOT NULL AND coalesce(s.ps, s.last_epoch) < 499) AS stopped_early, "
    "CAST(max(l.attempt) AS INTEGER) AS n_attempts FROM li l JOIN stops s ON l.model_id = s.model_id GROUP BY l.model_id",
    "sector_valuation_rank": FUNDAMENTALS
    + ", ranked AS (" + _stock_ratios("panel", "ticker, date, sector") + ") "
    "SELECT ticker, date, sector, pe_ratio, percent_rank() OVER (PARTITION BY sector, date ORDER BY pe_ratio) AS pe_rank, "
    "shareholder_yield_mc, CASE WHEN shareholder_yield_mc IS NOT NULL THEN percent_rank() OVER (PARTITION BY sector, date, "
    "shareholder_yield_mc IS NULL ORDER BY shareholder_yield_mc) END AS yield_rank "
    "FROM ranked WHERE pe_ratio > 0",
    "f_score_signal_changes": (
        f"WITH {_FILINGS}, {_SCORED} SELECT ticker, report_date, publish_date, f_score, "
        "f_score - lag(f_score) OVER w AS f_score_change, list_filter(["
        + ", ".join(f"CASE WHEN {s} <> lag({s}) OVER w THEN '{s}' END" for s in ['signal_roa', 'signal_cash_flow', 'signal_roa_change', 'signal_accrual', 'signal_leverage', 'signal_liquidity', 'signal_shares', 'signal_margin', 'signal_turnover'])
        + "], lambda x: x IS NOT NULL) AS changed_signals FROM scored WINDOW w AS (PARTITION BY ticker ORDER BY report_date)"
    ),
    "dividend_coverage_alerts": FUNDAMENTALS
    + f", cov AS (SELECT ticker, date, sector, {_div('net_income_common', '-dividends_paid')} AS earnings_coverage "
    "FROM panel), prev AS (SELECT *, lag(earnings_coverage) OVER (PARTITION BY ticker ORDER BY date) AS previous_coverage "
    "FROM cov) SELECT * FROM prev WHERE earnings_coverage < 1.5 AND previous_coverage >= 1.5",
    "loss_history_summary": _LOSS + "SELECT * FROM summary",
}
