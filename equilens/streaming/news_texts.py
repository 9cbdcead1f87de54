"""Keep the daily news texts current while search results stream in.

Each micro-batch sorts its articles into the daily texts they belong to and
stores these parts in an epoch folder, rewritten whole if Spark re-runs the
epoch after a restart. A text is put together from its parts in all epochs, so
a late article takes its place in its day's text, a hit that arrives again
counts once, and no batch reads or copies what earlier ones stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import news as nws
from ..session import table_store, work_dir
from ..sources import stream_landed

PART_SCHEMA = (
    "ticker string, text_date date, total_articles bigint, "
    "articles array<struct<request_from: timestamp, position: int, hit_id: bigint, text: string>>"
)


def run_news_stream(spark: SparkSession, data_dir: str, state_dir: str, max_files_per_trigger: int = 1) -> None:
    """Run the stream until every landed file of search results has been applied."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        parts = nws.text_parts(nws.flatten_articles(nws.clean_articles(batch)))
        parts.write.mode("overwrite").parquet(f"{state_dir}/parts/epoch={epoch_id}")

    query = (
        stream_landed(spark, data_dir, "news_articles", max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_texts(spark: SparkSession, state_dir: str, sep: str = " ") -> DataFrame:
    """The daily texts of all articles applied so far."""
    return nws.texts_of_parts(spark.read.schema(PART_SCHEMA).parquet(f"{state_dir}/parts"), sep)


def news_stream_daily_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the news search results and store the current daily texts."""
    from ..plans.fundamentals import run_key

    key = run_key(data_dir)
    state = f"{work_dir(spark)}/streams/news_text_parts_{key}"
    run_news_stream(spark, data_dir, state)
    return table_store(spark).replace(f"daily_texts_streamed_{key}", current_texts(spark, state))
