"""Readers for the landed vendor tables.

Each table is one Parquet dataset named after it under a base directory.
Reads use the declared schema, so Parquet column pruning and filter pushdown
reach the scan, and NaN in any DOUBLE column becomes NULL on read: Spark
orders NaN above every number, which would make it win "greatest" tie-breaks
and pass ``> 0`` tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from ..functions.numeric import nan_to_null
from .schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base_dir: str, name: str, *, nan_as_null: bool = True) -> DataFrame:
    """Read landed table ``name`` under ``base_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    if not nan_as_null:
        return df
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, DoubleType) else f.name
            for f in schema.fields
        ]
    )


def stream_landed(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open landed table ``name`` as a file stream with its declared schema.

    New files dropped into the table's directory become new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
        df = reader.parquet(path)
    else:
        # A table landed as a single file: watch its folder for that name.
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    schema = SCHEMAS[name]
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, DoubleType) else f.name
            for f in schema.fields
        ]
    )
