import datetime as dt

from equilens.operators.prices import append_missing, clean_prices, union_refresh, upsert_prices

HIST = "ticker string, date date, close double, adj_close double, dividend double, volume bigint"
UPD = "batch_id bigint, fetched_at timestamp, " + HIST + ", shares_outstanding double"
RAW = "ticker string, company_id bigint, date date, close double, adj_close double, dividend double, volume bigint, shares_outstanding double"

D1, D2, D3 = dt.date(2021, 1, 4), dt.date(2021, 1, 5), dt.date(2021, 1, 6)


def test_union_refresh_keeps_revisions(spark):
    h = spark.createDataFrame([("A", D1, 1.0, 1.0, None, 1), ("A", D2, 2.0, 2.0, None, 1)], HIST)
    n = spark.createDataFrame([("A", D1, 1.0, 1.0, None, 1), ("A", D2, 9.0, 9.0, None, 1), ("A", D3, 3.0, 3.0, None, 1)], HIST)
    got = union_refresh(h, n)
    assert got.count() == 4
    assert union_refresh(got, n).count() == 4
    assert union_refresh(None, n).count() == 3


def test_append_missing_leaves_stored_rows(spark):
    h = spark.createDataFrame([("A", D1, 1.0, 1.0, None, 1), ("A", D2, 2.0, 2.0, None, 1)], HIST)
    t = dt.datetime(2021, 1, 10)
    n = spark.createDataFrame(
        [(1, t, "A", D1, 1.0, 1.0, None, 1, 1.0), (1, t, "A", D2, 9.0, 9.0, None, 1, 1.0), (1, t, "A", D3, 3.0, 3.0, None, 1, 1.0)],
        UPD,
    )
    got = sorted((r.date, r.close) for r in append_missing(h, n).collect())
    assert got == [(D1, 1.0), (D2, 2.0), (D3, 3.0)]
    again = append_missing(append_missing(h, n), n)
    assert again.count() == 3


def test_upsert_newest_batch_wins_in_any_order(spark):
    h = spark.createDataFrame([("A", 7, D1, 1.0, 1.0, None, 5, 1.0), ("A", 7, D1, 1.5, 1.5, None, 5, 1.0)], RAW)
    u = spark.createDataFrame(
        [
            (1, dt.datetime(2021, 1, 10), "A", D1, 2.0, 2.0, None, 5, 1.0),
            (2, dt.datetime(2021, 1, 20), "A", D1, 3.0, 3.0, None, 5, 1.0),
            (2, dt.datetime(2021, 1, 20), "A", D2, None, None, None, 5, 1.0),
        ],
        UPD,
    )
    hist = h.drop("company_id")
    got = {(r.date, r.close, r.batch_id) for r in upsert_prices(hist, u).collect()}
    assert got == {(D1, 3.0, 2)}
    one_by_one = upsert_prices(upsert_prices(hist, u.filter("batch_id = 1")).drop("batch_id"), u.filter("batch_id = 2"))
    assert {(r.date, r.close) for r in one_by_one.collect()} == {(D1, 3.0)}
    # Without downloads the stored version with the greatest close wins.
    assert [r.close for r in clean_prices(h).collect()] == [1.5]


def test_unseen_rows_compare_nulls_equal(spark):
    from equilens.operators.prices import unseen_rows

    h = spark.createDataFrame([("A", D1, 1.0, 1.0, None, 1)], HIST)
    n = spark.createDataFrame([("A", D1, 1.0, 1.0, None, 1), ("A", D1, 1.0, 1.0, 0.5, 1)], HIST)
    got = unseen_rows(h, n).collect()
    assert [(r.dividend) for r in got] == [0.5]


def test_price_counts_add_up(spark):
    from equilens.operators.prices import price_counts

    rows = [("A", 1, 2.0), ("A", 1, 2.0), ("A", 1, None), ("A", 2, 3.0), ("B", 1, None)]
    counts = price_counts(spark.createDataFrame(rows, "ticker string, date int, close double")).first()
    assert tuple(counts) == (5, 2, 1, 2)
    assert tuple(price_counts(spark.createDataFrame([], "ticker string, date int, close double")).first()) == (0, 0, 0, 0)
