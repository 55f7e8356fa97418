"""Stored tables that are replaced by a switch, so that a stop never loses one.

A table's folder holds numbered versions. A new version is written beside the current one
and becomes the table only once an empty file with its number appears under ``_published``.
A write that stops before leaves the table as it was; what it wrote is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedFolder:
    """The versions of one table; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._own: list[str] = []

    def _fs(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        fs, p = self._fs(folder)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return [int(n.removeprefix(prefix)) for n in names if n.startswith(prefix) and n.removeprefix(prefix).isdigit()]

    def current(self) -> str | None:
        """The folder of the newest published version, or None before the first one."""
        published = self._numbers(f"{self.path}/_published", "")
        return f"{self.path}/version-{max(published):08d}" if published else None

    def next(self) -> str:
        """A folder for a new version; numbers of versions that were never published are not used again."""
        used = [*self._numbers(self.path, "version-"), *self._numbers(f"{self.path}/_published", "")]
        return f"{self.path}/version-{max(used, default=0) + 1:08d}"

    def left_over(self) -> list[str]:
        """Folders of versions that no reader is led to any more: replaced, carried on or never published."""
        keep = self.current() if self.unapplied() else None
        versions = [f"{self.path}/version-{n:08d}" for n in sorted(self._numbers(self.path, "version-"))]
        return [v for v in versions if v != keep]

    def publish(self, version: str) -> None:
        """Make a completely written version the table.

        The version before it stays for readers that have it open; older ones go if this
        object wrote them.
        """
        self._mark("_published", version)
        self._own.append(version)
        while len(self._own) > 2:
            old, folder = self._fs(self._own.pop(0))
            old.delete(folder, True)

    def _mark(self, kind: str, version: str) -> None:
        fs, mark = self._fs(f"{self.path}/{kind}/{version.rsplit('-', 1)[1]}")
        fs.create(mark, True).close()

    def unapplied(self) -> str | None:
        """The current version, unless :meth:`applied` was called for it or a later one."""
        version = self.current()
        done = max(self._numbers(f"{self.path}/_applied", ""), default=0)
        return version if version and int(version.rsplit("-", 1)[1]) > done else None

    def applied(self, version: str) -> None:
        """Note that what a version holds has been carried on to where it belongs."""
        self._mark("_applied", version)

    def read(self, schema: T.StructType) -> DataFrame:
        """The current version, or an empty frame before the first one."""
        version = self.current()
        if version is None:
            return self.spark.createDataFrame([], schema)
        # Partition columns come last in a read; the schema's order is kept.
        return self.spark.read.schema(schema).parquet(version).select(*schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Write rows as a new version, then switch to it. They may derive from the current one."""
        version = self.next()
        rows.write.option("compression", "zstd").parquet(version)
        self.publish(version)
