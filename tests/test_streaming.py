import tempfile

from equilens.operators import prices as prc
from equilens.sources import read_landed
from equilens.streaming.price_updates import merged_history, run_price_stream


def test_stream_restart_equals_batch(spark, data_root):
    data = f"{data_root}/sf0.001"
    state = tempfile.mkdtemp(prefix="equilens-stream-")
    run_price_stream(spark, data, state)
    # A second start finds its progress and applies nothing twice.
    run_price_stream(spark, data, state)
    got = merged_history(spark, data, state)
    want = prc.upsert_prices(read_landed(spark, data, "share_prices"), read_landed(spark, data, "price_updates"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_news_stream_equals_batch_texts(spark, data_root):
    from equilens.operators import news as nws
    from equilens.streaming.news_texts import current_texts, run_news_stream

    data = f"{data_root}/sf0.001"
    state = tempfile.mkdtemp(prefix="equilens-stream-")
    run_news_stream(spark, data, state)
    run_news_stream(spark, data, state)
    got = current_texts(spark, state).collect()
    want = nws.daily_texts(nws.flatten_articles(nws.clean_articles(read_landed(spark, data, "news_articles")))).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_late_articles_and_repeated_hits_join_their_day(spark):
    """The articles are made up for the test."""
    import datetime as dt
    import os

    from equilens.sources import SCHEMAS
    from equilens.streaming.news_texts import current_texts, run_news_stream

    folder = tempfile.mkdtemp(prefix="equilens-news-")
    state = tempfile.mkdtemp(prefix="equilens-stream-")

    def land(*hits):
        rows = []
        for hit, day in hits:
            at = dt.datetime(2020, 1, 1) + dt.timedelta(days=day)
            known = {"hit_id": hit, "response_id": day, "ticker": "A", "query": "A", "request_from": at, "request_to": at, "fetched_at": at,
                     "total_articles": 2, "position": hit, "published_at": f"{at:%Y-%m-%dT%H:%M:%SZ}", "title": f"t{hit}", "description": "d", "url": "u", "source_name": "s"}
            rows.append(tuple(known[f.name] for f in SCHEMAS["news_articles"].fields))
        spark.createDataFrame(rows, SCHEMAS["news_articles"]).write.mode("append").parquet(f"{folder}/news_articles.parquet")
        run_news_stream(spark, folder, state, max_files_per_trigger=100)
        return {r.text_date: (r.n_articles, r.text) for r in current_texts(spark, state).collect()}

    first = land(*[(2 * day + 1, day) for day in range(60)])
    assert len(first) == 60 and first[dt.date(2020, 1, 1)] == (1, "t1 d")
    later = land((0, 0), (1, 0))
    assert later == first | {dt.date(2020, 1, 1): (2, "t0 d t1 d")}
    # What a batch stores is not spread over a file for each day.
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(state) for name in names) < 60
