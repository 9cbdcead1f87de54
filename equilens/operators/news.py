"""News search results: cleaning, request planning, article texts and the
daily texts scored for tone.

Dates and times are computed from epoch seconds, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .series import tasks_for

TEXT_KEYS = ["ticker", "text_date", "total_articles"]
CLEAN_ARTICLE_COLUMNS = [
    "hit_id", "response_id", "ticker", "query", "request_date", "request_from", "fetched_at",
    "total_articles", "position", "published_at", "published_ts", "title", "description", "url",
    "source_name",
]
# Each daily search covers one UTC day from 00:01:36 to 23:59:36.
WINDOW_START_SECONDS = 96
WINDOW_END_SECONDS = 86376


def normal_ticker(c: str | Column = "ticker") -> Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def utc_date(ts: str | Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def parse_published(s: str | Column = "published_at") -> Column:
    """ISO time with 'Z' or an offset, or 'YYYY-MM-DD HH:MM:SS' taken as UTC."""
    s = F.col(s) if isinstance(s, str) else s
    with_zone = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    plain = F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.coalesce(with_zone, plain)


def clean_articles(raw: DataFrame) -> DataFrame:
    """One row per hit: repeated hits collapse, the ticker is trimmed and
    upper-cased, the search day and publication time are parsed. Keeps
    ``request_to`` beside the published columns for window checks."""
    return parsed_articles(raw.dropDuplicates(["hit_id"]))


def parsed_articles(raw: DataFrame) -> DataFrame:
    """Every hit as it is in ``clean_articles``, repeated ones included."""
    return raw.select(
        "hit_id",
        "response_id",
        normal_ticker().alias("ticker"),
        "query",
        utc_date("request_from").alias("request_date"),
        "request_from",
        "request_to",
        "fetched_at",
        "total_articles",
        "position",
        "published_at",
        parse_published().alias("published_ts"),
        "title",
        "description",
        "url",
        "source_name",
    )


def without_words(raw: DataFrame) -> DataFrame:
    """The hits with empty titles and descriptions, for results that only depend on which of them are missing."""
    return raw.withColumns({c: F.when(F.col(c).isNotNull(), F.lit("")) for c in ("title", "description")})


def repeated_hits(raw: DataFrame) -> DataFrame:
    """The copies of each hit beyond its first, with the reason they were set aside."""
    copy = F.row_number().over(Window.partitionBy("hit_id").orderBy("fetched_at"))
    return raw.withColumn("_copy", copy).filter(F.col("_copy") > 1).drop("_copy").withColumn("reason", F.lit("repeated_hit"))


def ingest_counts(raw: DataFrame) -> DataFrame:
    """Repeated hits and unreadable publication times, as one row."""
    per_hit = raw.groupBy("hit_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("published_at").alias("published_at")
    )
    return per_hit.agg(
        F.sum("_copies").alias("rows_read"),
        F.count(F.lit(1)).alias("articles"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_hits"),
        F.count(F.when(parse_published().isNull(), 1)).alias("unparsed_published_at"),
    )


def request_plan(
    tickers: DataFrame, landed: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """One search per ticker and day with its fixed window, flagged when a
    search with the same start already landed."""
    days = F.sequence(F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date)))
    plan = tickers.select(normal_ticker().alias("ticker")).distinct().select(
        "ticker", F.explode(days).alias("request_date")
    )
    start = F.unix_date("request_date").cast("bigint") * 86400
    plan = plan.select(
        "ticker",
        "request_date",
        F.timestamp_seconds(start + WINDOW_START_SECONDS).alias("request_from"),
        F.timestamp_seconds(start + WINDOW_END_SECONDS).alias("request_to"),
    )
    seen = landed.select("ticker", "request_from").distinct().withColumn("landed", F.lit(True))
    return plan.join(seen, ["ticker", "request_from"], "left").select(
        "ticker", "request_date", "request_from", "request_to", F.coalesce("landed", F.lit(False)).alias("landed")
    )


def flatten_articles(clean: DataFrame) -> DataFrame:
    """One text per article: title, a space, description (NULL if either is)."""
    return clean.select(
        "hit_id",
        "ticker",
        "request_from",
        "position",
        "total_articles",
        F.substring("published_at", 1, 10).try_cast("date").alias("published_date"),
        F.concat(F.col("title"), F.lit(" "), F.col("description")).alias("text"),
    )


def daily_texts(flat: DataFrame, sep: str = " ") -> DataFrame:
    """Each ticker's texts of one publication day and search count joined
    into one text, in order of search start, position and hit."""
    ordered = F.array_sort(F.collect_list(F.struct("request_from", "position", "hit_id", "text")))
    return (
        flat.filter(F.col("text").isNotNull() & F.col("published_date").isNotNull())
        .groupBy("ticker", F.col("published_date").alias("text_date"), "total_articles")
        .agg(
            F.count(F.lit(1)).alias("n_articles"),
            F.array_join(F.transform(ordered, lambda x: x["text"]), sep).alias("text"),
        )
    )


def text_parts(flat: DataFrame) -> DataFrame:
    """The articles of each daily text, as far as they are among these."""
    return (
        flat.filter(F.col("text").isNotNull() & F.col("published_date").isNotNull())
        .groupBy("ticker", F.col("published_date").alias("text_date"), "total_articles")
        .agg(F.collect_list(F.struct("request_from", "position", "hit_id", "text")).alias("articles"))
    )


def texts_of_parts(parts: DataFrame, sep: str = " ") -> DataFrame:
    """The daily texts whose articles lie in any number of parts; an article that is in several counts once."""
    return _joined_once(parts.groupBy(*TEXT_KEYS).agg(F.array_sort(F.flatten(F.collect_list("articles"))).alias("_all")), sep)


def texts_of_hits(raw: DataFrame, sep: str = " ") -> DataFrame:
    """The daily texts straight from the landed hits, some of them repeated.

    Copies of a hit belong to the same daily text, so they are dropped there,
    and words are moved once, few enough to a task to be sorted in its memory.
    """
    flat = flatten_articles(parsed_articles(raw)).withColumnRenamed("published_date", "text_date")
    usable = flat.filter(F.col("text").isNotNull() & F.col("text_date").isNotNull()).repartition(tasks_for(raw), *TEXT_KEYS)
    hits = F.collect_list(F.struct("request_from", "position", "hit_id", "text"))
    return _joined_once(usable.groupBy(*TEXT_KEYS).agg(F.array_sort(hits).alias("_all")), sep)


def _joined_once(together: DataFrame, sep: str) -> DataFrame:
    # Copies of an article are neighbours in this order.
    first = F.filter("_all", lambda x, i: (i == 0) | ~x["hit_id"].eqNullSafe(F.get("_all", i - 1)["hit_id"]))
    return together.select(*TEXT_KEYS, first.alias("_articles")).select(
        *TEXT_KEYS,
        F.size("_articles").cast("bigint").alias("n_articles"),
        F.array_join(F.transform("_articles", lambda x: x["text"]), sep).alias("text"),
    )


def duplicate_hits(clean: DataFrame) -> DataFrame:
    """Links returned by more than one search of a ticker, with their first sighting."""
    return (
        clean.groupBy("ticker", "url")
        .agg(
            F.count_distinct("hit_id").alias("n_hits"),
            F.count_distinct("response_id").alias("n_searches"),
            F.min(F.struct("fetched_at", "hit_id")).alias("_first"),
        )
        .filter(F.col("n_hits") >= 2)
        .select(
            "ticker", "url", "n_hits", "n_searches",
            F.col("_first.fetched_at").alias("first_fetched_at"),
            F.col("_first.hit_id").alias("first_hit_id"),
        )
    )


def late_arrivals(clean: DataFrame, min_days: int = 7) -> DataFrame:
    """Searches fetched at least ``min_days`` whole days after their window closed."""
    delay = F.floor((F.unix_seconds("fetched_at") - F.unix_seconds("request_to")) / F.lit(86400)).cast("bigint")
    return (
        clean.groupBy("response_id")
        .agg(
            F.min("ticker").alias("ticker"),
            F.min("request_date").alias("request_date"),
            F.min("request_to").alias("request_to"),
            F.min("fetched_at").alias("fetched_at"),
            F.count_distinct("hit_id").alias("n_articles"),
        )
        .withColumn("delay_days", delay)
        .filter(F.col("delay_days") >= min_days)
        .select("response_id", "ticker", "request_date", "request_to", "fetched_at", "n_articles", "delay_days")
    )


def coverage_daily(clean: DataFrame) -> DataFrame:
    """Searches, articles, reported totals and unusable articles per ticker and search day."""
    no_text = F.col("title").isNull() | F.col("description").isNull()
    outside = F.col("published_ts").isNotNull() & (
        (F.col("published_ts") < F.col("request_from")) | (F.col("published_ts") > F.col("request_to"))
    )
    return clean.groupBy("ticker", "request_date").agg(
        F.count_distinct("response_id").alias("n_searches"),
        F.count_distinct("hit_id").alias("n_articles"),
        F.max("total_articles").alias("max_total_articles"),
        F.count(F.when(no_text, 1)).alias("n_null_text"),
        F.count(F.when(outside, 1)).alias("n_outside_window"),
    )


def distinct_tickers_per_day(clean: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Articles per search day, exact, and distinct tickers from an HLL sketch.

    The sketch keeps exact lists for small counts and about 0.4% relative
    error at lg_config_k 16; sketches merge across tasks, so a busy day is
    not gathered in one place.
    """
    return clean.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(normal_ticker(), lg_config_k))).cast("bigint").alias(
            "n_tickers_approx"
        ),
    )


def select_tickers(df: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    return df if tickers is None else df.filter(F.col("ticker").isin(*tickers))
