import datetime as dt

from equilens.operators.features import chronological_split, describe, minmax_fit, minmax_scale, sliding_sequences


def test_windows_labels_and_split(spark):
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=r), 100.0 + r, {"f": float(r)}) for r in range(10)]
    df = spark.createDataFrame(rows, "ticker string, date date, market_cap double, features map<string,double>")
    samples = sliding_sequences(df, ["f"])
    got = sorted((r.label_date, [x[0] for x in r.x], r.y) for r in samples.collect())
    assert len(got) == 5
    assert got[0][1:] == ([0.0, 1.0, 2.0, 3.0], 104.0)
    assert got[-1][1:] == ([4.0, 5.0, 6.0, 7.0], 108.0)
    split = [r.split for r in chronological_split(samples).orderBy("label_date").collect()]
    assert split == ["train", "train", "validation", "test", "test"]


def test_minmax_scale(spark):
    rows = [("A", dt.date(2020, 1, d), float(v), {"k": 7.0}) for d, v in [(1, 2), (2, 4), (3, 6)]]
    df = spark.createDataFrame(rows, "ticker string, date date, market_cap double, features map<string,double>")
    scaled = minmax_scale(df, minmax_fit(df, features=["k"]), ["k"])
    got = sorted((r.date, r.market_cap, r.features["k"]) for r in scaled.collect())
    assert [g[1] for g in got] == [0.0, 0.5, 1.0]
    assert [g[2] for g in got] == [0.0, 0.0, 0.0]


def test_ninety_samples_split_62_28(spark):
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), [[0.0]], 0.0) for i in range(90)]
    df = spark.createDataFrame(rows, "ticker string, label_date date, x array<array<double>>, y double")
    counts = {r.split: r["count"] for r in chronological_split(df).groupBy("split").count().collect()}
    assert counts["test"] == 28 and counts["train"] + counts["validation"] == 62


def test_describe(spark):
    rows = [("A", dt.date(2020, 1, d), 1.0, {"k": float(d), "z": 0.0}) for d in (1, 2, 3, 4)] + [("B", dt.date(2020, 1, 1), 5.0, {"k": 7.0, "z": 1.0})]
    df = spark.createDataFrame(rows, "ticker string, date date, market_cap double, features map<string,double>")
    got = {(r.ticker, r.column_name): r[2:] for r in describe(df.repartition(3), ["k", "z"]).collect()}
    assert len(got) == 6
    count, mean, std, *rest = got["A", "k"]
    assert (count, mean, rest) == (4, 2.5, [1.0, 1.75, 2.5, 3.25, 4.0]) and abs(std - (5 / 3) ** 0.5) < 1e-12
    assert got["B", "market_cap"] == (1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)
