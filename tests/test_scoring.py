from helpers import FILING_SCHEMA, d, filing

from equilens.operators.scoring import piotroski_f_score


def q(ticker, n, ni, ta, cfo, ltl, ca, cl, sh, gp, rev):
    return filing(
        ticker, d(1, 1 + 3 * ((n - 1) % 4), 2019 + (n - 1) // 4), d(1, 1 + 3 * ((n - 1) % 4), 2019 + (n - 1) // 4),
        net_income_common=ni, total_assets=ta, operating_cash_flow=cfo, noncurrent_liabilities=ltl,
        current_assets=ca, current_liabilities=cl, shares_diluted=sh, gross_profit=gp, revenue=rev,
    )


def test_hand_computed_scores(spark):
    rows = [q("A", n, 5.0, 100.0, 8.0, 40.0, 30.0, 20.0, 10.0, 20.0, 50.0) for n in range(1, 5)]
    rows.append(q("A", 5, 10.0, 100.0, 12.0, 30.0, 40.0, 20.0, 9.0, 30.0, 60.0))
    # B's only quarter would score 8 if the year-ago lag crossed into A's rows.
    rows.append(q("B", 1, 10.0, 100.0, 12.0, 30.0, 40.0, 20.0, 9.0, 30.0, 60.0))
    # C reports zero everywhere but earnings: 5 / 0 is +infinity.
    rows.append(q("C", 1, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 10.0, 0.0, 0.0))
    df = spark.createDataFrame(rows, FILING_SCHEMA)
    got = {(r.ticker, r.report_date): r.f_score for r in piotroski_f_score(df).collect()}
    a = sorted((k[1], v) for k, v in got.items() if k[0] == "A")
    assert [v for _, v in a] == [2, 2, 2, 2, 8]
    assert [v for k, v in got.items() if k[0] == "B"] == [2]
    assert [v for k, v in got.items() if k[0] == "C"] == [1]
    published = {(r.ticker, r.report_date): r.f_score for r in piotroski_f_score(df, accrual="published").collect()}
    assert sorted(v for k, v in published.items() if k[0] == "A") == [3, 3, 3, 3, 9]
