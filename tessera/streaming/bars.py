"""Continuous ingest of bar rows into the current bars table (Structured Streaming).

Raw bar rows arrive as files in load order. Each micro-batch is stored and merged into the
current bars keyed by (symbol, trade_date): an arriving row replaces the stored one
when it was loaded later, or at the same time with a larger volume, then a larger
adjusted close (the same rule that defines current bars), so the merged table after
any sequence of batches equals the current bars of everything seen. Rows without a
trade date go to a rejected table.

A merge rewrites the months that it has bars for. So that many small batches don't rewrite a
large month again and again, arrived batches wait until they hold as many rows as the months
they touch, and are then merged together; what still waits when the stream has read every file
is merged at the end. All merges together thus write in proportion to the rows that arrive.

The stream's checkpoint records which files each batch read, and each merge is stored under the
number of the last batch in it, so a restart goes on with the batches that still wait. A batch
that is replayed after a crash changes nothing: its bars lose or win against the stored ones as
before, and its rejected rows replace those stored under its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import market
from tessera.sources.store import PartitionedTable, VersionedTable

RAW_BAR_SCHEMA = ("source_file string, trade_date date, open double, high double, low double, "
                  "close double, adj_close double, volume bigint, loaded_at timestamp_ntz")


def rejected_bars(spark: SparkSession, root: str) -> PartitionedTable:
    """The rows without a trade date, by the batch that brought them."""
    return PartitionedTable(spark, f"{root}/rejected_bars", ["batch"], f"{RAW_BAR_SCHEMA}, symbol string, batch bigint")


def arrived_bars(spark: SparkSession, root: str) -> VersionedTable:
    """The rows with a trade date as they arrived, one version for each batch."""
    return VersionedTable(spark, f"{root}/arrived_bars")


def waiting_batches(spark: SparkSession, root: str) -> list[str]:
    """The versions of the arrived bars that are not merged yet, oldest first."""
    merged = max((v.split("-")[2:] for v in market.stored_bars(spark, root).written.versions()), default=[])
    return [v for v in arrived_bars(spark, root).versions() if v.split("-")[:1] > merged]


def merge_waiting(spark: SparkSession, root: str, all_read: bool = False) -> None:
    """Merge the waiting batches once they have as many rows as the months they touch, or all files are read."""
    waiting = waiting_batches(spark, root)
    if not waiting:
        return
    arrived, stored = arrived_bars(spark, root), market.stored_bars(spark, root)
    rows = spark.read.schema(f"{RAW_BAR_SCHEMA}, symbol string").parquet(*map(arrived.version_path, waiting))
    if all_read or rows.count() >= stored.read(only=market.dated_bars(rows)).count():
        market.upsert_bars(stored, rows, tag=waiting[-1].split("-")[0])


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    rows = market.raw_bars(batch)
    rejected_bars(spark, root).replace(
        rows.where(F.col("trade_date").isNull()).withColumn("batch", F.lit(batch_id).cast("long")))
    arrived_bars(spark, root).write(rows.where(F.col("trade_date").isNotNull()))
    merge_waiting(spark, root)


def ingest_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = 1):
    """Start the stream over ``source`` (Parquet files of raw bar rows) with state under ``root``.

    Runs until every available file is processed, then stops; calling it again later
    resumes from the checkpoint. Call :func:`merge_waiting` with ``all_read`` after it to
    bring the stored bars up to date.
    """
    stream = (spark.readStream.schema(RAW_BAR_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: apply_batch(df, bid, root))
             .option("checkpointLocation", f"{root}/_stream_checkpoint")
             .trigger(availableNow=True)
             .start())
    return query


def run_until_done(spark: SparkSession, source: str, root: str, files_per_batch: int = 1) -> DataFrame:
    query = ingest_stream(spark, source, root, files_per_batch)
    query.awaitTermination()
    merge_waiting(spark, root, all_read=True)
    return market.stored_bars(spark, root).read().drop("month")
