"""Apply price batches to the stored history as they land.

The stream reads the landed update files. Each micro-batch is written, as
is, to its own epoch folder; Spark re-runs an unfinished epoch with the same
id and the same rows after a restart, and the overwrite makes that rewrite
harmless, so no batch is lost or counted twice. The merge rule (newest
version per ticker and day) is a maximum, so the stored table is the history
merged with every landed epoch, whatever the order and grouping of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prices as prc
from ..session import table_store, work_dir
from ..sources import read_landed, stream_landed


def run_price_stream(spark: SparkSession, data_dir: str, state_dir: str, max_files_per_trigger: int = 1) -> None:
    """Run the stream until every landed update file has been applied."""
    landed = f"{state_dir}/epochs"

    def land(batch: DataFrame, epoch_id: int) -> None:
        batch.filter(F.col("close").isNotNull()).write.mode("overwrite").parquet(f"{landed}/epoch={epoch_id}")

    query = (
        stream_landed(spark, data_dir, "price_updates", max_files_per_trigger)
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merged_history(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """The history merged with every epoch landed so far."""
    history = read_landed(spark, data_dir, "share_prices")
    landed = spark.read.schema(read_landed(spark, data_dir, "price_updates").schema).parquet(f"{state_dir}/epochs")
    return prc.upsert_prices(history, landed)


def price_updates_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price batches into the history and store the merged table.

    Progress lives under the shared folder, so a stopped run resumes where
    it left off."""
    from ..plans.fundamentals import run_key

    key = run_key(data_dir)
    state = f"{work_dir(spark)}/streams/price_updates_{key}"
    run_price_stream(spark, data_dir, state)
    return table_store(spark).replace(
        f"price_history_streamed_{key}",
        merged_history(spark, data_dir, state),
        cluster_by=["ticker", "date"],
        sort_within=["ticker", "date"],
    )
