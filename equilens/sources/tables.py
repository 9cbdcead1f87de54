"""Stored tables with all-or-nothing replacement.

A stored table is a directory of immutable data folders. Each write goes to a
new folder; only after Spark's job commit succeeds is a small commit marker
created, listing the folders that make up the new version, and readers use
the newest committed version. An append lists the previous folders plus its
own, so it never copies stored rows. So

* a write that fails part way leaves the previous version readable,
* a table can be rebuilt from its own rows (the old version is still there
  while the new one is written), and
* a half-written version is never read.

Versions are numbered. A marker is created with overwrite disabled through the
Hadoop FileSystem API, so of two writers only one gets a number; the other
takes the next one, and an append then lists what the first one added.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"

# Rows of different stocks repeat the values of their groups. Pages that hold several stocks, and a
# compression that looks back that far, store these once.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.page.size": str(16 * 1024 * 1024),
}


class TableExistsError(RuntimeError):
    """Raised when creating a table whose name is already taken."""


class TableStore:
    """Versioned Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- Hadoop FileSystem access -------------------------------------------------
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _list(self, p: str) -> list[str]:
        fs = self._fs(p)
        path = self._path(p)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path)]

    # -- table API ----------------------------------------------------------------
    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _latest_commit(self, name: str) -> str | None:
        commits = sorted(self._list(f"{self.location(name)}/{COMMITS}"))
        return commits[-1] if commits else None

    def _parts(self, name: str, commit: str) -> list[str]:
        """Data folders of a committed version, listed in its marker."""
        marker = self._path(f"{self.location(name)}/{COMMITS}/{commit}")
        stream = self._fs(marker.toString()).open(marker)
        reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream))
        lines = []
        line = reader.readLine()
        while line is not None:
            if line.strip():
                lines.append(line.strip())
            line = reader.readLine()
        reader.close()
        # A marker without a list names the single folder of its own name.
        return [f"{self.location(name)}/{p}" for p in (lines or [commit])]

    def current_version(self, name: str) -> str | None:
        """Name of the newest committed version, or None for a missing table."""
        return self._latest_commit(name)

    def exists(self, name: str) -> bool:
        return self._latest_commit(name) is not None

    def read(self, name: str) -> DataFrame:
        df = self.read_or_none(name)
        if df is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return df

    def read_or_none(self, name: str) -> DataFrame | None:
        commit = self._latest_commit(name)
        return None if commit is None else self.spark.read.parquet(*self._parts(name, commit))

    def _commit(self, name: str, parts: list[str], after: str | None) -> bool:
        """Make ``parts`` the version that follows ``after``; False if another writer did so first."""
        number = 1 + (int(after[1:21]) if after else 0)
        marker = f"{self.location(name)}/{COMMITS}/v{number:020d}"
        try:
            stream = self._fs(marker).create(self._path(marker), False)
        except Py4JJavaError:
            if self._fs(marker).exists(self._path(marker)):
                return False
            raise
        stream.write(bytearray("\n".join(parts) + "\n", "utf-8"))
        stream.close()
        return True

    def _write_part(self, name, df, sort_within=None, cluster_by=None, partition_by=None) -> str:
        version = f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
        out = df
        if cluster_by:
            out = out.repartitionByRange(*cluster_by)
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists").options(**PARQUET_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.location(name)}/{version}")
        return version

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        sort_within: Sequence[str] | None = None,
        cluster_by: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> str:
        """Write ``df`` as the new content of ``name`` and commit it.

        ``cluster_by`` range-partitions the rows so that each key range lands
        in few files; ``sort_within`` orders rows inside every file.
        """
        version = self._write_part(name, df, sort_within, cluster_by, partition_by)
        while not self._commit(name, [version], self._latest_commit(name)):
            pass
        return f"{self.location(name)}/{version}"

    def append(self, name: str, df: DataFrame, *, sort_within: Sequence[str] | None = None) -> DataFrame:
        """Add ``df``'s rows to the table without rewriting what it holds.

        The new rows go to a folder of their own; the new version lists the
        previous folders plus this one, so the old version stays readable
        until the commit and nothing already stored is copied.
        """
        version = self._write_part(name, df, sort_within, None, None)
        while True:
            previous = self._latest_commit(name)
            old = [] if previous is None else [p.rsplit("/", 1)[1] for p in self._parts(name, previous)]
            if self._commit(name, [*old, version], previous):
                return self.read(name)

    def create(self, name: str, df: DataFrame, **kw) -> DataFrame:
        """Store ``df`` under a new name; fail if it exists, even if another writer made it meanwhile."""
        if self.exists(name) or not self._commit(name, [self._write_part(name, df, **kw)], None):
            raise TableExistsError(f"table {name!r} already exists")
        return self.read(name)

    def replace(self, name: str, df: DataFrame, **kw) -> DataFrame:
        """Replace the table's content with ``df`` once ``df`` is fully written."""
        self.write(name, df, **kw)
        return self.read(name)

    def read_or_build(self, name: str, build: Callable[[], DataFrame], **kw) -> DataFrame:
        """Resume from a committed copy of ``name``, or build, store and read it back."""
        existing = self.read_or_none(name)
        if existing is not None:
            return existing
        self.write(name, build(), **kw)
        return self.read(name)
