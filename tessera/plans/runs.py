"""Multi-step jobs that store every result and can be restarted.

The root folder of a job records which run is open there. Each step writes its result as a
new version of its table, tagged with the run's id. A job started again with the same root
takes up the open run: it skips the steps whose tagged version is committed and redoes the
rest, so a stop anywhere (even in the middle of a write, which is never committed) ends in the
same tables as an uninterrupted run. Once a run has finished, the next one starts afresh.
Later steps read only the stored outputs of earlier ones.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import Tables, create_database
from tessera.plans import ingest, market, marts
from tessera.session import copies_removed, fresh_root
from tessera.sources.store import PartitionedTable, VersionedTable, table_in


class Run:
    """Steps of one run, each stored under ``root/<step>`` and committed with the run's tag."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = self.table("_runs")
        *_, self.run_id, state = (self.log.current_version() or "-finished").split("-")
        if state == "finished":
            self.run_id = uuid.uuid4().hex[:12]
            self.log.write(spark.range(0), tag=f"{self.run_id}-open")
        self.done: list[str] = []
        self.skipped: list[str] = []

    def finish(self) -> Run:
        """Record that every step is stored."""
        self.log.write(self.spark.range(0), tag=f"{self.run_id}-finished")
        return self

    def table(self, step: str) -> VersionedTable:
        return table_in(self.spark, self.root, step)

    def step(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None
             ) -> VersionedTable:
        t = self.table(name)
        if t.committed(self.run_id):
            self.skipped.append(name)
        else:
            t.write(build(), partition_by=partition_by, tag=self.run_id)
            self.done.append(name)
        return t

    def parallel(self, steps: dict[str, Callable[[], DataFrame]], workers: int = 8
                 ) -> dict[str, VersionedTable]:
        """Run independent steps concurrently; Spark schedules their jobs side by side.

        Every step still commits on its own, so a stop leaves finished steps committed.
        """
        with ThreadPoolExecutor(max_workers=min(workers, len(steps))) as pool:
            futures = {name: pool.submit(self.step, name, build) for name, build in steps.items()}
            return {name: f.result() for name, f in futures.items()}

    def counts(self, names: list[str], label: str = "result") -> DataFrame:
        """Row count of each stored result, computed by Spark over the stored tables."""
        parts = [self.table(n).read().agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias(label), F.col("row_count").cast("long")) for n in names]
        return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- market job

MARKET_RESULTS = ["ingest_bars", "ingest_listings", "flatten_definitions",
                  "financial_status_distribution", "market_category_distribution",
                  "listing_exchange_distribution", "monthly_stats", "active_day_counter",
                  "largest_price_moves", "etf_price_matrix", "etf_best_correlation", "monthly_p95"]


def market_analysis(spark: SparkSession, daily_bars: DataFrame, listings: DataFrame,
                    dictionary: DataFrame, root: str) -> Run:
    """Three loads, then the eight analyses on the stored loads; every result stored."""
    with copies_removed(spark):
        return market_steps(Run(spark, root), daily_bars, listings, dictionary)


def market_steps(run: Run, daily_bars: DataFrame, listings: DataFrame, dictionary: DataFrame) -> Run:
    """The steps of :func:`market_analysis`."""
    loads = run.parallel({
        "ingest_bars": lambda: ingest.ingest_bars(daily_bars)[0],
        "rejected_bars": lambda: ingest.ingest_bars(daily_bars)[1],
        "ingest_listings": lambda: ingest.ingest_listings(listings),
        "flatten_definitions": lambda: market.flatten_definitions(dictionary),
    })
    bars_t, lst_t, defs_t = loads["ingest_bars"], loads["ingest_listings"], loads["flatten_definitions"]

    cur = run.step("current_bars", lambda: market.current_from_processed(bars_t.read())).read

    def valid() -> DataFrame:
        syms = bars_t.read().select(F.col("symbol").alias("nasdaq_symbol")).distinct()
        return lst_t.read().where(F.col("test_issue") == "N").join(syms, "nasdaq_symbol", "left_semi")

    analyses = {
        name: (lambda c=column, d=definition: market.code_distribution(valid(), defs_t.read(), c, d))
        for name, column, definition in [
            ("financial_status_distribution", "financial_status", "Financial_Status"),
            ("market_category_distribution", "market_category", "Market_Category"),
            ("listing_exchange_distribution", "listing_exchange", "Listing_Exchange")]
    }
    analyses.update({
        "monthly_stats": lambda: market.monthly_stats(cur(), lst_t.read()),
        "active_day_counter": lambda: market.active_day_counter(cur()),
        "largest_price_moves": lambda: market.largest_price_moves(cur()),
        "etf_price_matrix": lambda: market.etf_price_matrix(lst_t.read(), cur()),
        "etf_best_correlation": lambda: market.etf_best_correlation(lst_t.read(), cur()),
        "monthly_p95": lambda: market.monthly_p95(cur()),
    })
    run.parallel(analyses)
    return run.finish()


def run_market_analysis_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The market job end to end: loads, then the analyses on the stored loads; row counts."""
    t = Tables(spark, data_dir)
    root = root or fresh_root(spark, "market_analysis_run")
    run = market_analysis(spark, t.daily_bars, t.listings, t.code_dictionary, root)
    return run.counts(MARKET_RESULTS)


# ---------------------------------------------------------------- sales mart build

MART_MODELS = ["stg_order_detail", "stg_order_header", "category_revenue", "monthly_revenue",
               "territory_monthly_due"]


def mart_build(spark: SparkSession, order_lines: DataFrame, order_headers: DataFrame,
               products: DataFrame, subcategories: DataFrame, territories: DataFrame,
               root: str) -> Run:
    """Staging tables first, the marts from the stored staging tables, then the data tests."""
    run = Run(spark, root)
    staged = run.parallel({
        "stg_order_detail": lambda: marts.staged_lines(order_lines),
        "stg_order_header": lambda: marts.current_headers(order_headers),
    })
    detail, header = staged["stg_order_detail"], staged["stg_order_header"]
    run.parallel({
        "category_revenue": lambda: marts.category_revenue(detail.read(), products, subcategories),
        "monthly_revenue": lambda: marts.monthly_revenue(detail.read()),
        "territory_monthly_due": lambda: marts.territory_monthly_due(header.read(), territories),
        "data_tests": lambda: marts.detail_tests(detail.read())
        .unionByName(marts.header_tests(header.read(), order_headers)),
    })
    return run.finish()


def run_mart_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Staging tables first, the marts from the stored staging tables, then the data tests."""
    t = Tables(spark, data_dir)
    root = root or fresh_root(spark, "mart_build")
    run = mart_build(spark, t.order_lines, t.order_headers, t.products, t.product_subcategories,
                     t.sales_territories, root)
    return run.counts(MART_MODELS, label="model")


# ---------------------------------------------------------------- mart views

# The marts as SQL views over the staged tables' views. A view is resolved on every query, so it
# follows whatever the staged tables' views show when it is read.
MART_VIEW_SQL = {
    "category_revenue": """
        SELECT coalesce(s.name, 'Unknown Category') AS category,
               CAST(sum(d.orderqty * d.unitprice) AS DECIMAL(38,4)) AS total_revenue_per_category,
               CAST(sum(d.orderqty) AS BIGINT) AS number_of_orders_per_category
        FROM {db}.stg_order_detail d
        LEFT JOIN {db}.products p ON p.productid = d.productid
        LEFT JOIN {db}.product_subcategories s ON s.productsubcategoryid = p.productsubcategoryid
        GROUP BY 1""",
    "monthly_revenue": """
        SELECT year(modifieddate) AS year, month(modifieddate) AS month,
               CAST(sum(orderqty * unitprice) AS DECIMAL(38,4)) AS total_revenue_per_month,
               CAST(sum(orderqty) AS BIGINT) AS number_of_items_per_month
        FROM {db}.stg_order_detail GROUP BY 1, 2""",
    "territory_monthly_due": """
        SELECT t.name AS territory_name, year(h.modifieddate) AS year, month(h.modifieddate) AS month,
               CAST(sum(h.totaldue) AS DECIMAL(38,4)) AS total_due_per_territory_per_month
        FROM {db}.stg_order_header h LEFT JOIN {db}.sales_territories t ON t.territoryid = h.territoryid
        GROUP BY 1, 2, 3""",
}


def create_mart_views(spark: SparkSession, database: str = "marts") -> DataFrame:
    """Create or replace the mart views in the catalog; report each view's current row count."""
    for name, sql in MART_VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {sql.format(db=f'`{database}`')}")
    parts = [spark.table(f"`{database}`.{n}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("view_name"), F.col("row_count").cast("long")) for n in MART_VIEW_SQL]
    return reduce(DataFrame.unionByName, parts)


def rebuild_staging(spark: SparkSession, order_lines: DataFrame, order_headers: DataFrame,
                    products: DataFrame, subcategories: DataFrame, territories: DataFrame,
                    root: str, database: str = "marts") -> None:
    """Store new versions of the staged tables and point their views in the catalog at them.

    The mart views are SQL over these views, so every session of the catalog sees the rebuilt data
    on its next read, without the marts being created anew.
    """
    create_database(spark, database)
    staged = {"stg_order_detail": marts.staged_lines(order_lines), "stg_order_header": marts.current_headers(order_headers),
              "products": products, "product_subcategories": subcategories, "sales_territories": territories}
    for name, rows in staged.items():
        table = table_in(spark, root, name)
        path = table.version_path(table.write(rows))
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS SELECT * FROM parquet.`{path}`")


def run_mart_views(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the three marts as SQL views over freshly stored staging tables; row counts."""
    t = Tables(spark, data_dir)
    rebuild_staging(spark, t.order_lines, t.order_headers, t.products, t.product_subcategories,
                    t.sales_territories, root or fresh_root(spark, "mart_views"))
    return create_mart_views(spark)


# ---------------------------------------------------------------- month-range backfill


def revenue_mart(spark: SparkSession, root: str) -> PartitionedTable:
    """The stored monthly revenue, by month. ``stale`` marks months that no longer have any lines."""
    return PartitionedTable(spark, f"{root}/monthly_revenue", ["year", "month"],
                            "total_revenue_per_month decimal(38,4), number_of_items_per_month bigint, "
                            "stale boolean, year int, month int")


def stored_revenue(mart: PartitionedTable) -> DataFrame:
    """The months that have lines."""
    return mart.read().where("not stale").select("year", "month", "total_revenue_per_month", "number_of_items_per_month")


def backfill_monthly_revenue(order_lines: DataFrame, mart: PartitionedTable, start: _dt.date, end: _dt.date) -> None:
    """Recompute ``monthly_revenue`` for months in [start, end) and replace just those months.

    Lines are filtered on their modification date before aggregating (pushed to the scan). The
    files of months outside the range aren't touched; running it twice changes nothing.
    """
    ts = F.col("modifieddate")
    fresh = marts.monthly_revenue(order_lines.where((ts >= F.lit(start)) & (ts < F.lit(end))))
    first = F.make_date("year", "month", F.lit(1))
    gone = (stored_revenue(mart).where((first >= F.lit(start)) & (first < F.lit(end)))
            .join(fresh, ["year", "month"], "left_anti").withColumn("stale", F.lit(True)))
    mart.replace(fresh.withColumn("stale", F.lit(False)).unionByName(gone, allowMissingColumns=True))


def run_backfill_monthly_revenue(spark: SparkSession, data_dir: str, root: str | None = None,
                                 start: _dt.date = _dt.date(2011, 1, 1),
                                 end: _dt.date = _dt.date(2024, 1, 1)) -> DataFrame:
    """Recompute ``monthly_revenue`` for months in [start, end) and replace just those months."""
    mart = revenue_mart(spark, root or fresh_root(spark, "backfill_monthly_revenue"))
    backfill_monthly_revenue(Tables(spark, data_dir).order_lines, mart, start, end)
    return stored_revenue(mart)
