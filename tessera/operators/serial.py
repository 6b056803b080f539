"""Dense serial numbers in a total order without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task. Here the
rows are range-partitioned on the order, sorted inside each partition, and numbered
locally; a per-partition count table (one row per partition, so its size is bounded by
the partition count, not the data) yields each partition's starting offset.
The locally numbered rows are written to the shared storage root first, so both uses of
them see the same partition assignment even if a task is retried on another executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stage


def assign_serial(df: DataFrame, order_cols: list[str], out: str = "serial_id",
                  start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order_cols`` order.

    ``order_cols`` must form a total order (unique across rows) for the numbering
    to be deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = stage(ranged.withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    serial = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(start)
    return numbered.withColumn(out, serial.cast("long")).drop("_pid", "_mid", "_first", "_offset")
