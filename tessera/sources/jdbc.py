"""Relational database tables as a source and a sink, over JDBC.

Reads are split into parallel key ranges: Spark issues one query per range of the
partition column, so a large table is read by many tasks. Writes replace the target
table's rows (truncating instead of dropping, so the table's definition, grants and
indexes stay). Connection settings come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10000) -> None:
    """Replace the rows of ``table`` with ``df``."""
    (df.write.mode("overwrite")
       .option("truncate", "true")
       .option("batchsize", str(batch_size))
       .jdbc(url, table, properties=properties))


def key_bounds(df: DataFrame, key: str) -> tuple[int, int]:
    """Smallest and largest key, used to cut the read into ranges."""
    row = df.agg(F.min(key), F.max(key)).first()
    return int(row[0]), int(row[1])


def read_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
               partitions: int, properties: dict[str, str], fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the integer column ``key``.

    Every row is read exactly once: the first and last ranges are open-ended, so rows
    outside [lower, upper] are still read.
    """
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def round_trip(df: DataFrame, url: str, table: str, key: str, partitions: int,
               properties: dict[str, str]) -> DataFrame:
    """Write ``df`` to ``table`` (replacing its rows), then read it back by key ranges."""
    write_table(df, url, table, properties)
    lower, upper = key_bounds(df, key)
    return read_table(df.sparkSession, url, table, key, lower, upper, partitions, properties)
