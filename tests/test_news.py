import datetime as dt

from equilens.operators.news import clean_articles, daily_texts, flatten_articles, parse_published, repeated_hits
from equilens.operators.tones import clean_replies, join_text_tones, lexicon_scores, pivot_tones, validated_replies

ARTICLES = (
    "hit_id bigint, response_id bigint, ticker string, query string, request_from timestamp, request_to timestamp, "
    "fetched_at timestamp, total_articles bigint, position int, published_at string, title string, "
    "description string, url string, source_name string"
)


def article(hit, pos, title, desc, ticker="AAA", published="2020-01-02T10:00:00Z"):
    start = dt.datetime(2020, 1, 2, 0, 1, 36)
    return (hit, 1, ticker, "q", start, start + dt.timedelta(seconds=86280), start, 3, pos, published, title, desc, f"u{hit}", "s")


def test_daily_text_joins_in_order_and_skips_nulls(spark):
    # Made-up articles for the test; one repeats its hit id, one has no description.
    rows = [article(3, 2, "d", "e"), article(1, 0, "a", "b"), article(2, 1, "c", None), article(1, 0, "a", "b", ticker=" aaa")]
    clean = clean_articles(spark.createDataFrame(rows[:3] + [rows[0]], ARTICLES))
    assert clean.count() == 3
    flat = flatten_articles(clean)
    assert {r.text for r in daily_texts(flat).collect()} == {"a b d e"}
    assert {r.text for r in daily_texts(flat, "").collect()} == {"a bd e"}
    assert daily_texts(flat).collect()[0].n_articles == 2


def test_published_time_formats(spark):
    df = spark.createDataFrame(
        [("2020-01-02T10:00:00Z",), ("2020-01-02T12:00:00+02:00",), ("2020-01-02 10:00:00",), ("",), (None,), ("soon",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_published("s")).collect()]
    assert got[:3] == [dt.datetime(2020, 1, 2, 10, 0)] * 3
    assert got[3:] == [None, None, None]


REPLIES = "request_id bigint, ticker string, text_date date, total_articles bigint, requested_at timestamp, status int, body string"


def test_replies_validated_and_pivoted(spark):
    day = dt.date(2020, 1, 2)
    t = dt.datetime(2020, 1, 3)
    # Made-up service replies: a repeated tone, a failed call, truncated JSON and an empty list.
    rows = [
        (1, "aaa ", day, 3, t, 200, '{"document_tone": {"tones": [{"score": 0.6, "tone_id": "joy"}, {"score": 0.8, "tone_id": "joy"}]}}'),
        (2, "AAA", day, 3, t - dt.timedelta(days=1), 200, '{"document_tone": {"tones": []}}'),
        (3, "BBB", day, 3, t, 429, '{"error": "rate"}'),
        (4, "CCC", day, 3, t, 200, '{"document_tone": {"tones": [{"sco'),
        (5, "DDD", day, 3, t, 200, '{"document_tone": {"tones": []}}'),
    ]
    v = validated_replies(spark.createDataFrame(rows, REPLIES))
    assert {r.request_id: r.reason for r in v.collect()} == {1: None, 2: None, 3: "status", 4: "bad_json", 5: None}
    pivoted = {r.ticker: r for r in pivot_tones(clean_replies(v)).collect()}
    assert pivoted["AAA"].joy == 0.8 and pivoted["AAA"].anger == 0.0
    assert pivoted["DDD"].joy == 0.0
    texts = spark.createDataFrame(
        [("AAA", day, 3, "x"), ("EEE", day, 3, "y")], "ticker string, text_date date, total_articles bigint, text string"
    )
    joined = {r.ticker: r for r in join_text_tones(texts, pivot_tones(clean_replies(v))).collect()}
    assert joined["AAA"].scored and not joined["EEE"].scored and joined["EEE"].joy == 0.0


def test_lexicon_scores_sum_to_one(spark):
    texts = spark.createDataFrame(
        [("A", dt.date(2020, 1, 1), 1, "Strong GROWTH, weak don't"), ("B", dt.date(2020, 1, 1), 1, "nothing here")],
        "ticker string, text_date date, total_articles bigint, text string",
    )
    lex = spark.createDataFrame(
        [("strong", "joy", 1.0), (" Growth", "joy", 1.0), ("weak", "sadness", 2.0), ("weak", "fear", 1.0), ("don't", "tentative", 1.0)],
        "term string, tone_id string, weight double",
    )
    got = {(r.ticker, r.tone_id): r.score for r in lexicon_scores(texts, lex).collect()}
    assert set(k[0] for k in got) == {"A"}
    assert abs(sum(got.values()) - 1.0) < 1e-12
    assert got[("A", "joy")] == 2.0 / 6.0


def test_lexicon_scores_do_not_depend_on_how_a_text_is_split(spark):
    keys = ("A", dt.date(2020, 1, 1), 2)
    schema = "ticker string, text_date date, total_articles bigint, text string"
    lex = spark.createDataFrame([("up", "joy", 1.0), ("down", "anger", 3.0)], "term string, tone_id string, weight double")
    score = lambda *texts: sorted(lexicon_scores(spark.createDataFrame([(*keys, t) for t in texts], schema), lex).collect())
    assert score("up up", "Down up") == score("up up Down up") and [r.score for r in score("up up", "Down up")] == [0.5, 0.5]


def test_repeated_hits_are_set_aside_once(spark):
    rows = [article(1, 0, "a", "b")] * 3 + [article(2, 1, "c", "d")]
    assert [(r.hit_id, r.reason) for r in repeated_hits(spark.createDataFrame(rows, ARTICLES)).collect()] == [(1, "repeated_hit")] * 2
