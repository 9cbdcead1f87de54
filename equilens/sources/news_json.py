"""Raw news search responses landed as JSON lines.

Each line is one daily search response as the news service returned it,
wrapped with the request that produced it:

    {"ticker": ..., "query": ..., "request_from": ..., "request_to": ...,
     "fetched_at": ..., "response": {"totalArticles": n, "articles": [
        {"title": ..., "description": ..., "url": ..., "publishedAt": ...,
         "source": {"name": ...}}, ...]}}

``articles_from_responses`` flattens them into the article layout the news
jobs read (one row per returned article, with its position), so landed JSON
and landed article tables feed the same code. Unreadable lines are kept
apart in ``_corrupt_record`` instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARTICLE = StructType(
    [
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("url", StringType()),
        StructField("publishedAt", StringType()),
        StructField("source", StructType([StructField("name", StringType())])),
    ]
)
RESPONSE_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("query", StringType()),
        StructField("request_from", TimestampType()),
        StructField("request_to", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField(
            "response",
            StructType(
                [
                    StructField("totalArticles", LongType()),
                    StructField("articles", ArrayType(ARTICLE)),
                ]
            ),
        ),
        StructField("_corrupt_record", StringType()),
    ]
)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON-lines responses with a declared schema; a line that
    does not parse keeps its text in ``_corrupt_record``."""
    return (
        spark.read.schema(RESPONSE_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ssXXX")
        .json(path)
    )


def articles_from_responses(responses: DataFrame) -> DataFrame:
    """One row per returned article in the landed article layout.

    A search is identified by a hash of its ticker, query, window start and
    fetch time, and an article by its search and position, so re-reading the
    same files gives the same ids. Responses without articles give no row.
    """
    ok = responses.filter(F.col("_corrupt_record").isNull())
    search_id = F.xxhash64("ticker", "query", "request_from", "fetched_at")
    return ok.select(
        "*", search_id.alias("response_id"), F.posexplode("response.articles").alias("position", "a")
    ).select(
        F.xxhash64("response_id", "position").alias("hit_id"),
        "response_id",
        "ticker",
        "query",
        "request_from",
        "request_to",
        "fetched_at",
        F.col("response.totalArticles").alias("total_articles"),
        F.col("position").cast("int").alias("position"),
        F.col("a.publishedAt").alias("published_at"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.url").alias("url"),
        F.col("a.source.name").alias("source_name"),
    )
