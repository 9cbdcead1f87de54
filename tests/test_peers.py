import pytest
from helpers import d

from equilens.operators.peers import comparables, peer_aggregates, weight_contributions
from equilens.operators.statements import FILING_MEASURES

BASE = (
    "ticker string, date date, sector string, industry string, close double, adj_close double, volume bigint, "
    "f_score int, daily_return double, market_cap double, "
    + ", ".join(f"{m} double" for m in FILING_MEASURES)
)


def row(ticker, cap, ret, f, ni, sector="Tech", industry="Soft"):
    m = {x: None for x in FILING_MEASURES}
    m.update(shares_diluted=cap / 10.0, net_income_common=ni, short_term_debt=0.0, long_term_debt=0.0, cash=0.0)
    return (ticker, d(2), sector, industry, 10.0, 10.0, 1, f, ret, cap, *[m[x] for x in FILING_MEASURES])


def test_weighted_means_and_ratio_of_sums(spark):
    base = spark.createDataFrame([row("A", 100.0, 0.10, 4, 10.0), row("B", 300.0, -0.02, 8, 10.0)], BASE)
    agg = {(r.level, r.peer): r for r in peer_aggregates(base).collect()}
    assert set(agg) == {("universe", "all"), ("sector", "Tech"), ("industry", "Soft")}
    u = agg[("universe", "all")]
    assert u.weighted_return == pytest.approx(0.01)
    assert u.weighted_f_score == pytest.approx(7.0)
    comp = comparables(base, peer_aggregates(base)).collect()
    for r in comp:
        assert r.peers["pe_ratio_sector"] == pytest.approx(20.0)
        assert len(r.peers) == 63 and len(r.ratios) == 16
    weights = weight_contributions(base, peer_aggregates(base)).collect()
    for level in ["universe", "sector", "industry"]:
        rows = [w for w in weights if w.level == level]
        assert sum(w.weight for w in rows) == pytest.approx(1.0)
        assert sum(w.return_contribution for w in rows) == pytest.approx(0.01)
