import datetime as dt
import random

from equilens.operators.series import with_history, with_positions


def test_history_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for t in ["A", "B", "C"]:
        day = dt.date(2019, 1, 1)
        for _ in range(rng.randint(1, 120)):
            # gaps of up to 70 days leave whole months empty
            day += dt.timedelta(days=rng.choice([1, 1, 2, 3, 35, 70]))
            rows.append((t, day, rng.random()))
    df = spark.createDataFrame(rows, "ticker string, date date, v double")
    got = {
        (r.ticker, r.date): (r.v__prev1, r.v__prev2, r.v__prev4, r._pos, r._count)
        for r in with_history(df, ["ticker"], "date", ["v"], [1, 2, 4], positions=True).collect()
    }
    for t in ["A", "B", "C"]:
        series = sorted((d, v) for tk, d, v in rows if tk == t)
        for i, (d, _) in enumerate(series):
            def prev(j):
                return series[i - j][1] if i - j >= 0 else None

            assert got[(t, d)] == (prev(1), prev(2), prev(4), i, len(series))


def test_positions_count_rows(spark):
    rows = [("A", dt.date(2020, m, 1)) for m in range(1, 13)] + [("B", dt.date(2020, 5, 5))]
    df = spark.createDataFrame(rows, "ticker string, date date")
    got = sorted((r.ticker, r.date.month, r._pos, r._count) for r in with_positions(df, ["ticker"], "date").collect())
    assert got[0] == ("A", 1, 0, 12) and got[11] == ("A", 12, 11, 12) and got[12] == ("B", 5, 0, 1)
