"""Reading the named Parquet tables of a data set folder.

A data set folder holds one ``<name>.parquet`` per table. Jobs read through
:func:`table` so that column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.session import storage_root


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table of a data set folder."""
    return spark.read.parquet(table_path(data_dir, name))


def create_database(spark: SparkSession, name: str) -> None:
    """Make sure that the catalog has a database for published views; they hold no data themselves."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{storage_root(spark)}/{name}.db'")


class Tables:
    """Lazy accessor: ``Tables(spark, d).daily_bars`` scans ``d/daily_bars.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.data_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return table(self.spark, self.data_dir, name)
