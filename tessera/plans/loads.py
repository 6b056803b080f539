"""Load-time transforms of the warehouse: defaults for omitted columns, serial keys,
recomputed derived columns, cascading deletes and updates from a join.

Parquet tables have no ``UPDATE`` or ``DELETE``; each change here produces the new
table contents as a DataFrame, and :mod:`tessera.sources.store` commits it as a new
version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.operators.serial import assign_serial
from tessera.plans.marts import DETAIL_COLUMNS, MONEY, current_headers, line_amount, staged_lines
from tessera.session import fresh_root
from tessera.sources.store import table_in


def people_defaults() -> dict[str, Column]:
    """Declared defaults of the people table: constants, the load time, a fresh id."""
    return {
        "namestyle": F.lit(False),
        "emailpromotion": F.lit(0).cast("int"),
        "rowguid": F.expr("uuid()"),
        "modifieddate": F.localtimestamp(),
    }


def apply_defaults(df: DataFrame, columns: list[str], defaults: dict[str, Column]) -> DataFrame:
    """Supply each omitted column of ``columns`` from ``defaults``; present columns stay as they are.

    A column that is present but NULL is not replaced. The load time is one value for
    the whole load (``localtimestamp`` is fixed when the query starts).
    """
    out = []
    for c in columns:
        if c in df.columns:
            out.append(F.col(c))
        elif c in defaults:
            out.append(defaults[c].alias(c))
        else:
            out.append(F.lit(None).alias(c))
    return df.select(*out)


def serial_orders(headers: DataFrame) -> DataFrame:
    """Dense serial numbers for current orders in order-date order (ties by order id)."""
    cur = current_headers(headers).select("salesorderid", "orderdate")
    numbered = assign_serial(cur, ["orderdate", "salesorderid"], out="serial_id")
    return numbered.select("salesorderid", "serial_id")


def line_totals(order_lines: DataFrame) -> DataFrame:
    """Each distinct line's total: unit price x (1 - discount) x quantity, exact, 6 decimals.

    The total is 0 when any factor is NULL.
    """
    lines = staged_lines(order_lines, ["salesorderid", "unitprice", "unitpricediscount", "orderqty"])
    total = F.coalesce(line_amount(), F.lit(0)).cast("decimal(38,6)")
    return lines.select("salesorderid", "salesorderdetailid", total.alias("linetotal"))


def header_computed(headers: DataFrame) -> DataFrame:
    """Order number and recomputed amount due of current orders, compared with the stored one."""
    cur = current_headers(headers)
    computed = F.coalesce(F.col("subtotal") + F.col("taxamt") + F.col("freight"), F.lit(0)).cast(MONEY)
    return cur.select(
        "salesorderid",
        F.concat(F.lit("SO"), F.col("salesorderid").cast("string")).alias("salesordernumber"),
        computed.alias("totaldue_computed"),
        F.col("totaldue").alias("totaldue_stored"),
        F.coalesce(F.col("totaldue") == computed, F.lit(False)).alias("matches"))


def cascade_delete(headers: DataFrame, lines: DataFrame, doomed: Column) -> tuple[DataFrame, DataFrame]:
    """Remove orders whose current version matches ``doomed`` and, with them, all their lines.

    Returns (remaining distinct headers, older versions included; remaining distinct lines). Lines of unknown
    orders stay. The deleted keys are a (small) distinct id set used by anti joins.
    """
    deleted = current_headers(headers).where(doomed).select("salesorderid").distinct()
    kept_headers = headers.distinct().join(deleted, "salesorderid", "left_anti")
    kept_lines = staged_lines(lines).join(deleted, "salesorderid", "left_anti")
    return kept_headers, kept_lines.select(*DETAIL_COLUMNS)


def territory_sales_refresh(territories: DataFrame, headers: DataFrame, year: int = 2014) -> DataFrame:
    """Year-to-date sales per territory from current orders of one fiscal year.

    An update from a join: territories with matching orders take the new sum, the
    others keep their stored value. Orders are summed per territory before the join.
    Returns the whole territory table.
    """
    start = _dt.date(year - 1, 7, 1)
    end = _dt.date(year, 6, 30)
    cur = current_headers(headers)
    sums = (cur.where(F.to_date("orderdate").between(F.lit(start), F.lit(end))
                      & F.col("territoryid").isNotNull())
               .groupBy("territoryid").agg(F.sum("subtotal").alias("_new")))
    j = territories.join(sums, "territoryid", "left")
    return j.withColumn("salesytd", F.coalesce("_new", "salesytd").cast(MONEY)).select(*territories.columns)


# ---------------------------------------------------------------- entry points


def run_assign_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense serial numbers for current orders in order-date order."""
    return serial_orders(Tables(spark, data_dir).order_headers)


def run_order_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order line's total, recomputed exactly to 6 decimals."""
    return line_totals(Tables(spark, data_dir).order_lines)


def run_order_header_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order number and recomputed amount due of current orders, compared with the stored one."""
    return header_computed(Tables(spark, data_dir).order_headers)


def run_cascade_delete_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Delete cancelled orders (status 6) and their lines; store both tables, return the lines."""
    t = Tables(spark, data_dir)
    headers, lines = cascade_delete(t.order_headers, t.order_lines, F.col("status") == 6)
    root = root or fresh_root(spark, "cascade_delete_orders")
    table_in(spark, root, "order_headers").write(headers)
    lines_table = table_in(spark, root, "order_lines")
    lines_table.write(lines)
    return lines_table.read()


def run_territory_sales_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh territory sales and commit the result as a new version of the territory table."""
    t = Tables(spark, data_dir)
    refreshed = territory_sales_refresh(t.sales_territories, t.order_headers)
    table = table_in(spark, root or fresh_root(spark, "territory_sales_refresh"), "sales_territories")
    table.write(refreshed)
    return table.read().select("territoryid", "name", "salesytd", "saleslastyear")
