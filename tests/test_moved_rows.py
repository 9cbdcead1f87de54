"""Wide rows are made where they are written or used: what is moved and sorted before is narrow."""

import re
import uuid

import pytest

from equilens.operators import features as fts
from equilens.operators import series
from equilens.operators.classification import matched_only
from equilens.operators.tones import lexicon_scores
from equilens.plans import fundamentals
from equilens.session import NAMESPACE_CONF


@pytest.fixture(autouse=True)
def large_tables(spark):
    """As with tables too large to be sent to every task unasked, and in a shared folder of its own."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(NAMESPACE_CONF, uuid.uuid4().hex)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset(NAMESPACE_CONF)


def steps(df):
    """Joins, exchanges and sorts of the plan, the last one first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"^[ :+-]*(SortMergeJoin|BroadcastHashJoin|Exchange|Sort)\b", plan, re.M)


def test_peer_values_are_attached_last(spark, data_root):
    data = f"{data_root}/sf0.001"
    comparables = fundamentals.comparables_table(spark, data)
    found = steps(comparables.sortWithinPartitions("ticker", "date"))
    assert found[:3] == ["BroadcastHashJoin"] * 3 and "SortMergeJoin" not in found and found.count("Exchange") == 1
    keys = [(r.ticker, r.date) for r in comparables.select("ticker", "date").collect()]
    assert keys == sorted(keys) and keys


def test_lagged_maps_are_made_after_sorting(spark):
    table = spark.createDataFrame([("A", 1, 2.0, {"k": 3.0}), ("A", 2, 4.0, {"k": 5.0})], "ticker string, date int, market_cap double, features map<string,double>")
    lagged = fts.lag_features(table, ["k"])
    assert sorted(map(tuple, lagged.collect())) == [("A", 1, 2.0, {"k": None}), ("A", 2, 4.0, {"k": 3.0})]
    window = next(line for line in lagged._jdf.queryExecution().executedPlan().toString().splitlines() if "Window [" in line)
    assert "lag(features" not in window


def test_only_weights_leave_the_texts(spark):
    texts = spark.createDataFrame([("A", 1, 1, "good good bad"), ("A", 1, 1, "Good other")], "ticker string, text_date int, total_articles int, text string")
    lexicon = spark.createDataFrame([("good", "joy", 1.0), ("bad", "anger", 1.0)], "term string, tone_id string, weight double")
    scores = lexicon_scores(texts, lexicon)
    assert {r.tone_id: r.score for r in scores.collect()} == {"joy": 0.75, "anger": 0.25}
    assert "SortMergeJoin" not in steps(scores)


def test_stocks_are_described_without_counting_values(spark):
    # Made-up values; one is missing.
    rows = [("A", i, 0.1, {"k": v}) for i, v in enumerate([4.0, None, 1.0, 2.0])]
    table = spark.createDataFrame(rows, "ticker string, date int, market_cap double, features map<string,double>")
    found = fts.describe(table, ["k"])
    assert "percentile" not in found._jdf.queryExecution().executedPlan().toString()
    got = {r.column_name: tuple(r[2:]) for r in found.collect()}
    assert got["k"][0] == 3 and got["k"][3:] == (1.0, 1.5, 2.0, 3.0, 4.0)
    assert got["market_cap"] == (4, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1)


def test_stock_days_are_dealt_out_by_their_number(spark, data_root, monkeypatch):
    panel = fundamentals.saved_panel(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(series, "TASK_ROWS", 50)
    plan = fundamentals.comparables_table(spark, "", panel=panel)._jdf.queryExecution().executedPlan().toString()
    assert {int(n) for n in re.findall(r"rangepartitioning\(ticker.*?, (\d+)\)", plan)} == {panel.count() // 50 + 1}


def test_prices_stay_in_place_when_tickers_are_matched(spark):
    prices = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1), (None, 1)], "ticker string, date int")
    filings = spark.createDataFrame([("A", 3), ("A", 3), ("C", 3), (None, 3)], "ticker string, publish_date int")
    kept_prices, kept_filings = matched_only(prices, filings)
    assert steps(kept_prices)[0] == steps(kept_filings)[0] == "BroadcastHashJoin"
    assert "SortMergeJoin" not in steps(kept_prices) + steps(kept_filings)
    assert sorted(map(tuple, kept_prices.collect())) == [("A", 1), ("A", 2)]
    assert sorted(map(tuple, kept_filings.collect())) == [("A", 3), ("A", 3)]
