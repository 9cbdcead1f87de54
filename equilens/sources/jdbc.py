"""Relational database sink and source through Spark's JDBC connector.

Stored tables can live in a database instead of the Parquet table store.
Reads split a date range over several parallel queries, and date and ticker
filters are pushed into each query's WHERE clause by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "errorifexists", properties: dict | None = None) -> None:
    """Write ``df`` to ``table``: ``errorifexists`` creates a new table and
    refuses an existing one, ``overwrite`` replaces it, ``append`` adds rows."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower: str | None = None,
    upper: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table``, split into ``num_partitions`` range queries over
    ``partition_column`` (a date or number column) when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", num_partitions)
        )
    return reader.load()
