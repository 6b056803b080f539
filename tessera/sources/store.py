"""Stored tables that are replaced as a whole or partition by partition, without deleting anything.

Every write is a plain Spark write to a new folder ``stored_version=<number>-...`` inside the table's folder. Spark
puts a ``_SUCCESS`` file there when it is done, so readers take the newest finished folder; a write that
was cut off is never read, and running it again just adds another folder. Files that were stored earlier
stay as they are. Old folders can be removed by whoever owns the storage once nobody reads them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order, in whatever storage the pattern names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


class VersionedTable:
    """A named table stored as immutable versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def version_path(self, version: str) -> str:
        return f"{self.root}/stored_version={version}"

    def versions(self) -> list[str]:
        """The finished versions, oldest first."""
        return [p.split("/")[-2].removeprefix("stored_version=") for p in matching(self.spark, f"{self.root}/stored_version=*/_SUCCESS")]

    def current_version(self) -> str | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def committed(self, tag: str) -> bool:
        """Whether a write carrying ``tag`` has finished (used to skip redone steps)."""
        return any(v.endswith(f"-{tag}") for v in self.versions())

    def write(self, df: DataFrame, partition_by: list[str] | None = None,
              tag: str | None = None, options: dict | None = None) -> str:
        """Store ``df`` as the next version; ``tag`` may hold what a file name may hold."""
        number = int((self.current_version() or "0").split("-")[0]) + 1
        version = "-".join([f"{number:09d}", uuid.uuid4().hex[:12], *([tag] if tag else [])])
        w = df.write.format(self.fmt).options(**(options or {}))
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(self.version_path(version))
        return version

    def read(self, schema=None, options: dict | None = None) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no finished version under {self.root}")
        r = self.spark.read.format(self.fmt).options(**(options or {}))
        if schema is not None:
            r = r.schema(schema)
        return r.load(self.version_path(version))

    def exists(self) -> bool:
        return self.current_version() is not None


def table_in(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> VersionedTable:
    return VersionedTable(spark, os.path.join(root, name), fmt)


def refresh_snapshot(df: DataFrame, table: VersionedTable, unique_key: list[str]) -> str:
    """Store a stored-result snapshot (a materialized view) after checking its unique key.

    Readers keep seeing the previous snapshot until the new one is finished; a key that
    occurs twice stops the refresh and leaves the old snapshot in place.
    """
    from tessera.operators.quality import duplicate_keys, enforce

    enforce(duplicate_keys(df.select(*unique_key), table.root, unique_key), "unique key of snapshot")
    return table.write(df)


class PartitionedTable:
    """A stored table of which single partitions are replaced; the others keep their files.

    ``schema`` names all columns, those in ``partition_by`` included. Partitions should be few enough
    to list, such as months or wide ranges of a key.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: list[str], schema: str):
        self.spark = spark
        self.written = VersionedTable(spark, root)
        self.partition_by = partition_by
        self.schema = spark.createDataFrame([], schema).schema

    def partitions(self) -> dict[str, str]:
        """The newest finished folder of each partition, such as ``month=3``."""
        depth = len(self.partition_by)
        finished = {f"stored_version={v}" for v in self.written.versions()}
        found = {}
        for path in matching(self.spark, "/".join([self.written.root, "stored_version=*", *(f"{c}=*" for c in self.partition_by)])):
            version, *partition = path.split("/")[-depth - 1:]
            if version in finished:
                found["/".join(partition)] = path
        return found

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """The table, or of it the partitions that occur in ``only``."""
        folders = self.partitions()
        if only is not None:
            named = only.select(*self.partition_by).distinct().collect()
            wanted = {"/".join(f"{c}={v}" for c, v in r.asDict().items()) for r in named}
            folders = {k: v for k, v in folders.items() if k in wanted}
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).option("basePath", self.written.root).parquet(*folders.values())
        return stored.select(*self.schema.names)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Store ``df`` as the new content of every partition that occurs in it."""
        rows = df.select(*self.schema.names).hint("rebalance", *[F.col(c) for c in self.partition_by])
        self.written.write(rows, partition_by=self.partition_by, tag=tag)

    def upsert(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], tag: str | None = None) -> None:
        """Merge ``rows`` into the partitions they touch.

        ``merge`` turns stored and new rows into the new content. Where it keeps one row per key by a
        fixed rule, applying a batch again changes nothing. A key must always fall into one partition.
        """
        self.replace(merge(self.read(only=rows).unionByName(rows.select(*self.schema.names))), tag)
