"""Batch-by-batch merge of order header changes into a current-state table.

A batch is what the feed holds for one calendar month of modification date. An incoming row
inserts a new order or replaces the stored row when its (modification date, revision) is
greater; otherwise it is ignored, so exact repeats change nothing. The state is stored by
ranges of order ids, and only the ranges that a batch touches are written anew.

Each applied batch is recorded with a digest of its rows. A restart resumes at the first month
that isn't recorded; a month to which rows were added since has another digest and is applied
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.operators.latest import latest_per_key
from tessera.session import fresh_root
from tessera.sources.store import PartitionedTable

STATE = ("salesorderid bigint, revisionnumber smallint, orderdate timestamp_ntz, status smallint, "
         "territoryid bigint, salespersonid bigint, subtotal decimal(19,4), taxamt decimal(19,4), "
         "freight decimal(19,4), totaldue decimal(19,4), rowguid string, modifieddate timestamp_ntz")
STATE_COLUMNS = [c.split()[0] for c in STATE.split(", ")]
#: Batch of the rows without a modification date; it comes first, since any date is later.
UNDATED = "0000-00"
#: Order ids in a stored range.
RANGE_IDS = 1_000_000


def merge_headers(rows: DataFrame) -> DataFrame:
    """The current row of each order, with the columns of ``rows``."""
    return latest_per_key(rows, ["salesorderid"], [F.col("modifieddate"), F.col("revisionnumber")])


def header_state(spark: SparkSession, root: str) -> PartitionedTable:
    """The stored current headers, by ranges of order ids."""
    return PartitionedTable(spark, f"{root}/order_header_current", ["id_range"], f"{STATE}, id_range bigint")


def applied_batches(spark: SparkSession, root: str) -> PartitionedTable:
    """The months that have been applied, with the digest of their rows."""
    return PartitionedTable(spark, f"{root}/applied_batches", ["change_month"], "digest string, change_month string")


def apply_changes(spark: SparkSession, headers: DataFrame, root: str,
                  stop_after: int | None = None) -> list[str]:
    """Apply every month that is new or has changed, oldest first; returns those of this call.

    The months of one call are merged in one pass, and recorded once the state is stored: a stop
    in between only means that they are merged again. ``stop_after`` limits their number, to pause
    a long catch-up.
    """
    month = F.coalesce(F.date_format("modifieddate", "yyyy-MM"), F.lit(UNDATED)).alias("change_month")
    feed = headers.select(*STATE_COLUMNS, month, F.floor(F.col("salesorderid") / RANGE_IDS).alias("id_range"))
    digest = F.sum(F.xxhash64(*STATE_COLUMNS).cast("decimal(38,0)")).cast("string").alias("digest")
    applied = applied_batches(spark, root)
    batches = feed.groupBy("change_month").agg(digest).join(applied.read(), ["change_month", "digest"], "left_anti")
    pending = sorted(map(tuple, batches.select("change_month", "digest").collect()))[:stop_after]
    if pending:
        months = [m for m, _ in pending]
        header_state(spark, root).upsert(feed.where(F.col("change_month").isin(months)), merge_headers)
        applied.replace(spark.createDataFrame(pending, "change_month string, digest string"))
    return [m for m, _ in pending]


def run_order_header_current(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge header changes month by month into a current-state table and read it."""
    root = root or fresh_root(spark, "order_header_current")
    apply_changes(spark, Tables(spark, data_dir).order_headers, root)
    return header_state(spark, root).read().select(*STATE_COLUMNS)
