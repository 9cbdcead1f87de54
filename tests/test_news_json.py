import json
import tempfile

from equilens.operators.news import clean_articles, daily_texts, flatten_articles
from equilens.sources.news_json import articles_from_responses, read_responses


def test_json_responses_flatten_to_articles(spark):
    # Made-up search responses for the test; the last line is deliberately cut short.
    folder = tempfile.mkdtemp(prefix="equilens-news-")
    head = {"ticker": "AAA", "query": "aaa", "request_from": "2020-01-02T00:01:36Z",
            "request_to": "2020-01-02T23:59:36Z", "fetched_at": "2020-01-03T05:00:00Z"}
    lines = [
        dict(head, response={"totalArticles": 3, "articles": [
            {"title": "a", "description": "b", "url": "u1", "publishedAt": "2020-01-02T10:00:00Z", "source": {"name": "s"}},
            {"title": "c", "description": None, "url": "u2", "publishedAt": "2020-01-02T11:00:00Z", "source": {"name": "s"}},
            {"title": "d", "description": "e", "url": "u3", "publishedAt": "2020-01-02T12:00:00Z", "source": {"name": "s"}},
        ]}),
        dict(head, ticker="BBB", response={"totalArticles": 0, "articles": []}),
    ]
    with open(f"{folder}/part-0.json", "w") as fh:
        for line in lines:
            fh.write(json.dumps(line) + "\n")
        fh.write('{"ticker": "CCC", "response": {"totalArt\n')
    responses = read_responses(spark, folder).cache()
    assert responses.filter("_corrupt_record IS NOT NULL").count() == 1
    articles = articles_from_responses(responses)
    assert articles.count() == 3
    assert articles.select("hit_id").distinct().count() == 3
    texts = daily_texts(flatten_articles(clean_articles(articles))).collect()
    assert [(t.ticker, t.total_articles, t.text) for t in texts] == [("AAA", 3, "a b d e")]
