"""Order headers through time, and orders checked against their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.plans.marts import current_headers, staged_lines
from tessera.session import fresh_root
from tessera.sources.store import PartitionedTable

VERSION = ("salesorderid bigint, revisionnumber smallint, valid_from timestamp_ntz, status smallint, "
           "territoryid bigint, subtotal decimal(19,4), taxamt decimal(19,4), freight decimal(19,4)")
VERSION_COLUMNS = [c.split()[0] for c in VERSION.split(", ")]
#: Order ids in a stored range.
RANGE_IDS = 1_000_000


def with_spans(versions: DataFrame) -> DataFrame:
    """Order versions with the end of the span in which each was valid; the last one has none.

    An order has at most one version per revision number, a 16-bit one, so its versions fit a task.
    """
    order = Window.partitionBy("salesorderid").orderBy("valid_from", "revisionnumber")
    return (versions.select(*VERSION_COLUMNS, "id_range").distinct()
            .withColumn("valid_to", F.lead("valid_from").over(order))
            .withColumn("is_current", F.row_number().over(order) == F.count("*").over(Window.partitionBy("salesorderid"))))


def order_history(spark: SparkSession, root: str) -> PartitionedTable:
    """The stored history, by ranges of order ids."""
    return PartitionedTable(spark, f"{root}/order_history", ["id_range"],
                            f"{VERSION}, valid_to timestamp_ntz, is_current boolean, id_range bigint")


def extend_history(history: PartitionedTable, headers: DataFrame) -> None:
    """Add header rows to the stored history, in any order and any number of times.

    The spans of the orders in the touched ranges are worked out anew, so a version that comes late
    takes its place between those already stored.
    """
    rows = headers.withColumn("valid_from", F.col("modifieddate")).select(
        *VERSION_COLUMNS, F.floor(F.col("salesorderid") / RANGE_IDS).alias("id_range"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(None).cast("boolean").alias("is_current"))
    history.upsert(rows, with_spans)


def subtotal_reconciliation(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders whose subtotal isn't the exact sum of their line totals, or that lack lines, or lines without order.

    Line totals are price x (1 - discount) x quantity, summed before they are rounded to 4 decimals.
    """
    kept = (F.lit(1) - F.col("unitpricediscount")).cast("decimal(13,4)")
    lines = staged_lines(order_lines, ["salesorderid", "unitprice", "unitpricediscount", "orderqty"])
    totals = lines.groupBy("salesorderid").agg(
        F.round(F.sum((F.col("unitprice") * kept).cast("decimal(32,8)") * F.col("orderqty")), 4)
        .cast("decimal(38,4)").alias("lines_total"), F.lit(True).alias("has_lines"))
    orders = current_headers(order_headers.select("salesorderid", "revisionnumber", "modifieddate", "subtotal"))
    problem = (F.when(F.col("modifieddate").isNull(), "no_order").when(F.col("has_lines").isNull(), "no_lines")
               .when(~F.col("subtotal").eqNullSafe(F.col("lines_total")), "subtotal_differs"))
    return (orders.join(totals, "salesorderid", "full").withColumn("problem", problem).where("problem is not null")
            .select("salesorderid", "problem", "subtotal", "lines_total",
                    (F.col("subtotal") - F.col("lines_total")).cast("decimal(38,4)").alias("difference")))


def run_order_history_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Extend the stored history by the header rows, and read it."""
    history = order_history(spark, root or fresh_root(spark, "order_history_build"))
    extend_history(history, Tables(spark, data_dir).order_headers)
    return history.read().drop("id_range")


def run_order_subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and lines that don't agree."""
    t = Tables(spark, data_dir)
    return subtotal_reconciliation(t.order_headers, t.order_lines)
