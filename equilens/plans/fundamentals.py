"""The fundamentals job and its queries.

Raw prices, statements and company dimensions in; the daily comparables
table out: every stock-day with its valuation ratios beside those of its
universe, sector and industry.

Every function here takes ``(spark, data_dir)`` where ``data_dir`` holds the
landed tables, and returns a DataFrame. Functions whose job stores something
write it to the session's shared folder (``equilens.session``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import backtest
from ..operators import classification as cls
from ..operators import panel as pnl
from ..operators import peers as prs
from ..operators import prices as prc
from ..operators import refresh
from ..operators import statements as stm
from ..operators.scoring import SIGNALS, piotroski_f_score
from ..operators.series import tasks_for, with_history, with_positions
from ..session import shared_dir, table_store
from ..sources import STATEMENT_TABLES, read_landed, table_path


def _code_digest() -> str:
    """Digest of this library's source, so stored results of older code are not reused."""
    root = Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for f in sorted(root.rglob("*.py")):
        h.update(f.read_bytes())
    return h.hexdigest()


_CODE = _code_digest()


def run_key(data_dir: str, *parts) -> str:
    """A stable name for results derived from one input folder."""
    digest = hashlib.sha1("|".join([data_dir.rstrip("/"), *map(str, parts)]).encode()).hexdigest()
    return digest[:16]


def input_fingerprint(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """Names results by their inputs: the code version and the path, size and
    modification time of every input file. Spark lists the files and combines
    their digests; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(data_dir, t) for t in tables])
    digest = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    return run_key(data_dir, _CODE, *files.agg(F.count(F.lit(1)), F.bit_xor(digest)).first())


FUNDAMENTAL_INPUTS = ["share_prices", "cashflow_ttm", "income_ttm", "balance_ttm", "companies", "industries"]


# -- inputs ------------------------------------------------------------------

def raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "share_prices")


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prc.clean_prices(raw_prices(spark, data_dir))


def clean_statements(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: stm.clean_statement(read_landed(spark, data_dir, table))
        for name, table in STATEMENT_TABLES.items()
    }


def classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return cls.company_classification(
        read_landed(spark, data_dir, "companies"), read_landed(spark, data_dir, "industries")
    )


def filings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    s = clean_statements(spark, data_dir)
    return stm.quarterly_filings(s["cashflow"], s["income"], s["balance"])


def scored_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return piotroski_f_score(filings_table(spark, data_dir))


def kept_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cls.classified_filings(scored_filings(spark, data_dir), classification(spark, data_dir))


def build_panel(
    spark: SparkSession, data_dir: str, prices: DataFrame | None = None, statements: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The daily panel from the landed tables, or from clean prices and statements stored before.

    Prices and kept filings each feed several branches of the as-of join
    (ticker matching, price spans, the join itself); a checkpoint in the
    shared folder computes them once instead of once per branch.
    """
    shared_dir(spark)
    if prices is None:
        prices = clean_prices(spark, data_dir).checkpoint()
    s = statements or clean_statements(spark, data_dir)
    scored = piotroski_f_score(stm.quarterly_filings(s["cashflow"], s["income"], s["balance"]))
    return pnl.asof_fundamentals(prices, cls.classified_filings(scored, classification(spark, data_dir)).checkpoint())


def saved_panel(
    spark: SparkSession, data_dir: str, prices: DataFrame | None = None, statements: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The panel from its saved copy, building and saving it when no complete
    copy exists. A copy counts only once its write has committed, so a run
    stopped part way rebuilds it."""
    store = table_store(spark, "checkpoints")
    return store.read_or_build(
        f"panel_{input_fingerprint(spark, data_dir, FUNDAMENTAL_INPUTS)}",
        lambda: build_panel(spark, data_dir, prices, statements),
        cluster_by=["ticker", "date"],
        sort_within=["ticker", "date"],
    )


def returns_panel(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    return pnl.with_returns(saved_panel(spark, data_dir) if panel is None else panel)


def saved_days(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The comparables base and the peer aggregates from their saved copies,
    built from the saved panel and saved when no complete copy exists."""
    store = table_store(spark, "checkpoints")
    key = input_fingerprint(spark, data_dir, FUNDAMENTAL_INPUTS)
    base = store.read_or_build(f"stock_days_{key}", lambda: _ordered_base(saved_panel(spark, data_dir)))
    return base, store.read_or_build(f"peer_days_{key}", lambda: prs.peer_aggregates(base))


def saved_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparables of every stock, put together from saved rows.

    A group's values repeat in each of its stocks, so the saved days of stocks
    and groups are a small part of the comparables, and a reader of some days
    or values puts together only these.
    """
    return prs.comparables(*saved_days(spark, data_dir))


def _ordered_base(panel: DataFrame) -> DataFrame:
    """The comparables base in order of ticker and date.

    Ranges of tickers serve the returns, which are computed per stock, and the
    order of what is stored, so that the much wider comparables need not be
    moved or sorted.
    """
    return prs.comparables_base(pnl.with_returns(panel.repartitionByRange(tasks_for(panel), "ticker")))


def comparables_table(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None, panel: DataFrame | None = None
) -> DataFrame:
    """Stocks beside their peers, in order of ticker and date; peers always use
    every stock, and the ticker filter applies afterwards."""
    base = _ordered_base(saved_panel(spark, data_dir) if panel is None else panel)
    # The peer table is small (days x groups) and joined back three times;
    # checkpointing it computes the aggregate once.
    shared_dir(spark)
    out = prs.comparables(base, prs.peer_aggregates(base).checkpoint())
    return out if tickers is None else out.filter(F.col("ticker").isin(*tickers))


# -- queries -------------------------------------------------------------------

def prices_ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily prices; rows without a close are stored apart with their reason, beside the counts of both."""
    raw = raw_prices(spark, data_dir)
    store = table_store(spark)
    key = run_key(data_dir)
    store.replace(f"price_quarantine_{key}", prc.price_quarantine(raw))
    store.replace(f"price_counts_{key}", prc.price_counts(raw))
    return store.replace(f"clean_prices_{key}", prc.clean_prices(raw), sort_within=["ticker", "date"])


def statements_ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement table: rows read, quarantined, repeated, superseded and kept.
    The clean tables and the quarantined rows are stored."""
    store = table_store(spark)
    key = run_key(data_dir)
    counts = []
    for name, table in STATEMENT_TABLES.items():
        raw = read_landed(spark, data_dir, table)
        store.replace(f"{name}_quarantine_{key}", stm.statement_quarantine(raw))
        store.replace(f"{name}_clean_{key}", stm.clean_statement(raw))
        counts.append(stm.statement_counts(raw, name))
    out = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return store.replace(f"statement_counts_{key}", out)


def quarterly_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings_table(spark, data_dir)


def piotroski_f_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_filings(spark, data_dir).select("ticker", "report_date", "publish_date", *SIGNALS, "f_score")


def company_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification(spark, data_dir)


def sector_excluded_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_filings(spark, data_dir)


def unmatched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cls.unmatched_tickers(clean_prices(spark, data_dir), kept_filings(spark, data_dir))


def asof_daily_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_panel(spark, data_dir)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.daily_returns(saved_panel(spark, data_dir))


def market_cap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.market_cap_daily(saved_panel(spark, data_dir))


def market_cap_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.share_count_check(saved_panel(spark, data_dir), clean_prices(spark, data_dir))


def factor_quintile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns of stocks sorted into quintiles by F-score and by each valuation ratio."""
    return backtest.quintile_returns(saved_comparables(spark, data_dir))


def enterprise_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.enterprise_value_daily(saved_panel(spark, data_dir))


def stock_valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.stock_valuation_ratios(saved_panel(spark, data_dir))


def pe_vs_sector_from(panel: DataFrame) -> DataFrame:
    """Each stock-day's P/E beside its sector's, a ratio of the sector's sums."""
    mc = F.col("close") * F.col("shares_diluted")
    rows = panel.select("ticker", "date", "sector", mc.alias("market_cap"), "net_income_common")
    sector = rows.groupBy("sector", "date").agg(
        F.try_divide(F.sum("market_cap"), F.coalesce(F.sum("net_income_common"), F.lit(0.0))).alias(
            "pe_ratio_sector"
        )
    )
    return rows.join(sector, ["sector", "date"], "left").select(
        "ticker",
        "date",
        "sector",
        "market_cap",
        F.try_divide(F.col("market_cap"), F.col("net_income_common")).alias("pe_ratio"),
        "pe_ratio_sector",
    )


def pe_vs_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return pe_vs_sector_from(saved_panel(spark, data_dir))


def cheaper_than_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    pe = pe_vs_sector(spark, data_dir)
    return pe.filter(
        (F.col("pe_ratio") > 0) & (F.col("pe_ratio_sector") > 0) & (F.col("pe_ratio") < F.col("pe_ratio_sector"))
    ).withColumn("discount", F.lit(1.0) - F.col("pe_ratio") / F.col("pe_ratio_sector"))


def high_f_score_screen(spark: SparkSession, data_dir: str, min_score: int = 8) -> DataFrame:
    pe = F.try_divide(F.col("close") * F.col("shares_diluted"), F.col("net_income_common"))
    return (
        saved_panel(spark, data_dir)
        .filter(F.col("f_score") >= min_score)
        .select("ticker", "date", "sector", "f_score", pe.alias("pe_ratio"))
    )


def sector_pe_median_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median P/E of profitable stocks per sector and day, from a quantile
    sketch merged across tasks (rank error about 1/accuracy)."""
    pe = pe_vs_sector(spark, data_dir).filter(F.col("pe_ratio") > 0)
    return pe.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("n_stocks"),
        F.percentile_approx("pe_ratio", 0.5, accuracy).alias("pe_median"),
    )


def panel_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_panel(spark, data_dir)


def distinct_peer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return prs.distinct_peer_keys(saved_panel(spark, data_dir))


def _aggregates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    base = prs.comparables_base(returns_panel(spark, data_dir))
    return base, prs.peer_aggregates(base)


def peer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prs.peer_totals(_aggregates(spark, data_dir)[1])


def peer_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return prs.peer_weighted_return(_aggregates(spark, data_dir)[1])


def peer_weighted_f_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return prs.peer_weighted_f_score(_aggregates(spark, data_dir)[1])


def peer_valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return prs.peer_valuation_ratios(_aggregates(spark, data_dir)[1])


def weight_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    base, aggregates = _aggregates(spark, data_dir)
    return prs.weight_contributions(base, aggregates)


def ticker_comparables(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    comp = saved_comparables(spark, data_dir)
    return comp if tickers is None else comp.filter(F.col("ticker").isin(*tickers))


def rounded_peer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = saved_comparables(spark, data_dir)
    return comp.select(
        "ticker",
        "date",
        F.bround("daily_return", 6).alias("daily_return"),
        *[F.bround(F.col("peers")[f"weighted_return_{lv}"], 6).alias(f"weighted_return_{lv}") for lv in prs.LEVELS],
    )


def fundamentals_comparables_build(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The whole fundamentals job.

    Validates and stores clean prices and statements with their quarantines
    and counts, checkpoints the panel, computes returns, peers and ratios,
    and replaces the comparables table only after its new version is fully
    written (ordered by ticker and date). Returns the table as read back.
    """
    prices = prices_ingest_validate(spark, data_dir)
    statements_ingest_validate(spark, data_dir)
    store = table_store(spark)
    statements = {name: store.read(f"{name}_clean_{run_key(data_dir)}") for name in STATEMENT_TABLES}
    panel = saved_panel(spark, data_dir, prices, statements)
    comp = comparables_table(spark, data_dir, panel=panel)
    name = table or f"comparables_{run_key(data_dir)}"
    return store.replace(name, comp, sort_within=["ticker", "date"])


def fundamentals_trimmed_refresh(
    spark: SparkSession, data_dir: str, since: str = "2018-12-31", table: str | None = None
) -> DataFrame:
    """Rebuild from full history, deliver days from ``since`` on, and merge
    them into the stored comparables table (rows equal in every column kept
    once, maps compared entry by entry). Rows the table already holds are
    not written again; only unseen rows are appended."""
    full = comparables_table(spark, data_dir, panel=saved_panel(spark, data_dir))
    recent = F.col("date") >= F.to_date(F.lit(since))
    trimmed = full.filter(recent)
    store = table_store(spark)
    name = table or f"comparables_{run_key(data_dir)}"
    history = store.read_or_none(name)
    if history is None:
        # Later reads take the stored table for the full history, so it starts as that.
        stored = store.replace(name, full, sort_within=["ticker", "date"])
        return stored.filter(recent)
    else:
        # Equal rows have equal dates: older days need not be compared.
        store.append(name, refresh.unseen_rows(history.filter(recent), trimmed), sort_within=["ticker", "date"])
    return trimmed


def table_overwrite(
    spark: SparkSession, data_dir: str, name: str | None = None, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Replace a stored table with the current comparables of the chosen stocks."""
    name = name or f"comparables_selected_{run_key(data_dir)}"
    comp = ticker_comparables(spark, data_dir, tickers)
    return table_store(spark).replace(name, comp, cluster_by=["ticker", "date"], sort_within=["ticker", "date"])


def stored_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored comparables table, built first when missing."""
    store = table_store(spark)
    name = f"comparables_{run_key(data_dir)}"
    existing = store.read_or_none(name)
    return existing if existing is not None else fundamentals_comparables_build(spark, data_dir)


def date_range_read(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2018-03-13",
    end_date: str = "2020-03-23",
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Stored comparables of the chosen stocks between two dates, both
    included; the date and ticker filters reach the Parquet scan."""
    comp = stored_comparables(spark, data_dir)
    out = comp.filter(F.col("date").between(F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date))))
    return out if tickers is None else out.filter(F.col("ticker").isin(*tickers))


def last_rows_per_ticker(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The latest ``n`` days of every stock's comparables, ranked 1 = latest."""
    comp = saved_comparables(spark, data_dir).select("ticker", "date", "close", "market_cap", "daily_return")
    ranked = with_positions(comp, ["ticker"], "date")
    rank = (F.col("_count") - F.col("_pos")).cast("int")
    return ranked.filter(rank <= n).select("ticker", "date", "close", "market_cap", "daily_return", rank.alias("rank"))


def sorted_panel_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel range-partitioned and sorted by (ticker, date), so a
    stock's rows sit in few files in order; return it as read back."""
    name = f"panel_sorted_{run_key(data_dir)}"
    return table_store(spark).replace(
        name, saved_panel(spark, data_dir), cluster_by=["ticker", "date"], sort_within=["ticker", "date"]
    )


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        stm.statement_restatements(read_landed(spark, data_dir, table), name)
        for name, table in STATEMENT_TABLES.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def filing_publication_lag(spark: SparkSession, data_dir: str, late_days: int = 90) -> DataFrame:
    return stm.filing_publication_lag(filings_table(spark, data_dir), late_days)


def sector_valuation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profitable stock-day's percentile rank of P/E and of shareholder
    yield among the profitable stocks of its sector that day (0 = lowest).

    A (sector, day) group holds at most the sector's stocks, so the rank
    window stays small however the data grows over time.
    """
    ratios = pnl.stock_valuation_ratios(saved_panel(spark, data_dir)).select(
        "ticker", "date", "pe_ratio", "shareholder_yield_mc"
    )
    sectors = saved_panel(spark, data_dir).select("ticker", "date", "sector")
    rows = ratios.join(sectors, ["ticker", "date"]).filter(F.col("pe_ratio") > 0)
    group = Window.partitionBy("sector", "date")
    # Stocks without a yield are ranked apart and get no yield rank.
    has_yield = F.col("shareholder_yield_mc").isNotNull()
    by_yield = Window.partitionBy("sector", "date", has_yield).orderBy("shareholder_yield_mc")
    return rows.select(
        "ticker",
        "date",
        "sector",
        "pe_ratio",
        F.percent_rank().over(group.orderBy("pe_ratio")).alias("pe_rank"),
        "shareholder_yield_mc",
        F.when(has_yield, F.percent_rank().over(by_yield)).alias("yield_rank"),
    )


def f_score_signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and filing, how the F-score moved since the ticker's
    previous filing and which of the nine signals flipped."""
    scored = scored_filings(spark, data_dir)
    by_quarter = Window.partitionBy("ticker").orderBy("report_date")
    flipped = [F.when(F.col(s) != F.lag(s).over(by_quarter), F.lit(s)) for s in SIGNALS]
    return scored.select(
        "ticker",
        "report_date",
        "publish_date",
        "f_score",
        (F.col("f_score") - F.lag("f_score").over(by_quarter)).alias("f_score_change"),
        F.filter(F.array(*flipped), lambda x: x.isNotNull()).alias("changed_signals"),
    )


def dividend_coverage_alerts(spark: SparkSession, data_dir: str, threshold: float = 1.5) -> DataFrame:
    """Stock-days whose earnings coverage of dividends falls below
    ``threshold`` when it was at or above it on the stock's previous panel
    day: dividends newly at risk of not being covered by earnings."""
    panel = saved_panel(spark, data_dir)
    coverage = panel.select(
        "ticker",
        "date",
        "sector",
        F.try_divide(F.col("net_income_common"), -F.col("dividends_paid")).alias("earnings_coverage"),
    )
    hist = with_history(coverage, ["ticker"], "date", ["earnings_coverage"], 1)
    prev = F.col("earnings_coverage__prev1")
    return hist.filter((F.col("earnings_coverage") < threshold) & (prev >= threshold)).select(
        "ticker", "date", "sector", "earnings_coverage", prev.alias("previous_coverage")
    )
