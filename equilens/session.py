"""Where jobs keep what they store.

Stored tables, panel checkpoints and streaming progress all live in the shared
folder the cluster names in ``spark.checkpoint.dir``. On a local session
without that setting a fresh temporary folder is taken instead, so tests and
laptops work; on a cluster the setting is required, because a machine-local
folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from .sources.tables import TableStore

_local_dirs: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's stored state."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    key = id(spark.sparkContext)
    if key in _local_dirs:
        return _local_dirs[key]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="equilens-")
    spark.sparkContext.setCheckpointDir(f"{local}/rdd")
    _local_dirs[key] = local
    return local


NAMESPACE_CONF = "equilens.namespace"


def work_dir(spark: SparkSession) -> str:
    """This library's folder under the shared folder.

    The session setting ``equilens.namespace`` (default ``default``) picks a
    subfolder, so separate deployments or timing runs do not share stored
    results.
    """
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    return f"{shared_dir(spark)}/equilens/{namespace}"


def table_store(spark: SparkSession, area: str = "tables") -> TableStore:
    """The table store under the shared folder."""
    return TableStore(spark, f"{work_dir(spark)}/{area}")
