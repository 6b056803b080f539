"""The warehouse's data tests: required columns, unique keys, foreign keys, row rules and
well-formed XML documents, each reported as rows rather than raised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.functions.xml import well_formed
from tessera.operators import quality
from tessera.session import fresh_root, stage
from tessera.sources.store import table_in

# Columns the load and the mart tests require to be filled: (table, column).
REQUIRED_COLUMNS = [
    ("order_headers", "salesorderid"),
    ("order_headers", "orderdate"),
    ("order_lines", "salesorderid"),
    ("order_lines", "salesorderdetailid"),
    ("order_lines", "productid"),
    ("daily_bars", "trade_date"),
]

# Keys that must be unique: table -> key columns.
UNIQUE_KEYS = {
    "order_headers": ["salesorderid"],
    "order_lines": ["salesorderid", "salesorderdetailid"],
    "daily_bars": ["source_file", "trade_date"],
    "listings": ["symbol"],
}

# Foreign keys: name, child table, child column, parent table, parent column.
FOREIGN_KEYS = [
    ("order_lines.salesorderid", "order_lines", "salesorderid", "order_headers", "salesorderid"),
    ("order_lines.productid", "order_lines", "productid", "products", "productid"),
    ("order_headers.territoryid", "order_headers", "territoryid", "sales_territories", "territoryid"),
    ("order_headers.salespersonid", "order_headers", "salespersonid", "sales_people", "businessentityid"),
    ("products.productsubcategoryid", "products", "productsubcategoryid",
     "product_subcategories", "productsubcategoryid"),
    ("sales_people.territoryid", "sales_people", "territoryid", "sales_territories", "territoryid"),
    ("sales_people.businessentityid", "sales_people", "businessentityid", "people", "businessentityid"),
    ("employees.businessentityid", "employees", "businessentityid", "people", "businessentityid"),
    ("job_candidates.businessentityid", "job_candidates", "businessentityid",
     "employees", "businessentityid"),
]

# XML columns that must hold well-formed documents: table, column, row id.
XML_COLUMNS = [
    ("people", "additionalcontactinfo", "businessentityid"),
    ("people", "demographics", "businessentityid"),
    ("job_candidates", "resume", "jobcandidateid"),
]


def _in_codes(c: str, codes: list[str]):
    """Case-blind membership ignoring trailing blanks."""
    return F.upper(F.rtrim(F.col(c))).isin(codes)


def row_rules() -> dict[str, dict]:
    """Row-level business rules per table: rule name -> condition that must hold."""
    c = F.col
    return {
        "order_lines": {
            "line_orderqty_positive": c("orderqty") > 0,
            "line_unitprice_nonnegative": c("unitprice") >= 0,
            "line_discount_nonnegative": c("unitpricediscount") >= 0,
        },
        "order_headers": {
            "header_duedate_not_before_order": c("duedate") >= c("orderdate"),
            "header_shipdate_not_before_order": c("shipdate") >= c("orderdate"),
            "header_status_range": c("status").between(1, 8),
            "header_amounts_nonnegative": (c("subtotal") >= 0) & (c("taxamt") >= 0) & (c("freight") >= 0),
        },
        "products": {
            "product_prices_nonnegative": (c("listprice") >= 0) & (c("standardcost") >= 0),
            "product_sell_dates": c("sellenddate") >= c("sellstartdate"),
            "product_line": _in_codes("productline", ["S", "T", "M", "R"]),
            "product_class": _in_codes("class", ["L", "M", "H"]),
            "product_style": _in_codes("style", ["W", "M", "U"]),
        },
    }


def required_by_table() -> dict[str, list[str]]:
    """The columns that must be filled, per table."""
    by_table: dict[str, list[str]] = {}
    for table, col in REQUIRED_COLUMNS:
        by_table.setdefault(table, []).append(col)
    return by_table


def check_not_null(t: Tables) -> DataFrame:
    parts = [quality.null_counts(t[table].select(*cols), table, cols) for table, cols in required_by_table().items()]
    return reduce(DataFrame.unionByName, parts)


def quarantine_nulls(t: Tables, root: str) -> None:
    """Store the rows with a NULL in a required column, whole, in one table each under ``root``."""
    for table, cols in required_by_table().items():
        rules = {c: F.col(c).isNotNull() for c in cols}
        table_in(t.spark, root, f"{table}_with_nulls").write(quality.failing_rows(t[table], rules))


def check_unique(t: Tables) -> DataFrame:
    parts = [quality.duplicate_keys(t[table].select(*keys), table, keys)
             for table, keys in UNIQUE_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(t: Tables) -> DataFrame:
    parts = [quality.orphans(t[child].select(ccol), ccol, t[parent].select(pcol), pcol, name)
             for name, child, ccol, parent, pcol in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)


def check_row_rules(t: Tables) -> DataFrame:
    parts = [quality.rule_violations(t[table], table, rules) for table, rules in row_rules().items()]
    return reduce(DataFrame.unionByName, parts)


def malformed_documents(t: Tables) -> DataFrame:
    """Stored XML documents that are not well formed (NULL passes), with their text."""
    parts = []
    for table, col, id_col in XML_COLUMNS:
        df = t[table].select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             F.col(id_col).cast("long").alias("row_id"), F.lit("malformed_xml").alias("problem"),
                             F.col(col).alias("document"))
        parts.append(df.where(F.col("document").isNotNull() & ~well_formed(F.col("document"))))
    return reduce(DataFrame.unionByName, parts)


def check_domains(t: Tables) -> DataFrame:
    """The malformed documents' places, without their text."""
    return malformed_documents(t).drop("document")


def run_check_not_null(spark: SparkSession, data_dir: str, root: str | None = None,
                       on_null: str = "quarantine") -> DataFrame:
    """NULL counts of the columns the load and the mart tests require.

    ``on_null`` says what a NULL leads to: ``fail`` raises an error, ``quarantine`` stores the
    rows concerned under ``root``.
    """
    if on_null not in ("fail", "quarantine"):
        raise ValueError(f"on_null is fail or quarantine, not {on_null}")
    t = Tables(spark, data_dir)
    report = stage(check_not_null(t))
    nulls = report.where("null_count > 0")
    if on_null == "fail":
        quality.enforce(nulls, "required columns")
    elif not nulls.isEmpty():
        quarantine_nulls(t, root or fresh_root(spark, "check_not_null"))
    return report


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values occurring more than once in tables whose key must be unique."""
    return check_unique(Tables(spark, data_dir))


def run_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values with no parent row, for every foreign key among the tables."""
    return check_foreign_keys(Tables(spark, data_dir))


def run_check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each business rule of the order and product tables."""
    return check_row_rules(Tables(spark, data_dir))


def run_check_domains(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Set the malformed documents aside (with their text) for review; return the report."""
    held = table_in(spark, root or fresh_root(spark, "check_domains"), "malformed_documents")
    held.write(malformed_documents(Tables(spark, data_dir)))
    return held.read().drop("document")
