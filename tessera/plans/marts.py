"""Sales marts: staging copies of order lines and headers, and the revenue marts on top.

Order lines may repeat exactly; headers arrive in several versions (an amended row has
a higher revision and a later modification date). Staging keeps each line once and
each order's current version; the marts aggregate staged rows. Every mart aggregates
before it joins a dimension, so hot products or territories are reduced on the map side
and the joins see one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.functions.columns import fiscal_year
from tessera.operators import quality
from tessera.operators.latest import latest_per_key
from tessera.session import fresh_root, stage
from tessera.sources.store import table_in

UNKNOWN_CATEGORY = "Unknown Category"
MONEY = "decimal(38,4)"

DETAIL_COLUMNS = ["salesorderid", "salesorderdetailid", "carriertrackingnumber", "orderqty",
                  "productid", "specialofferid", "unitprice", "unitpricediscount", "rowguid",
                  "modifieddate"]


# ---------------------------------------------------------------- staging


def staged_lines(order_lines: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Order lines with exact repeats once.

    Copies of a line share its ``salesorderdetailid``, so when only some columns are
    needed the distinct runs over those plus the id, and the scan reads only them.
    """
    if cols is None:
        return order_lines.select(*DETAIL_COLUMNS).distinct()
    keep = ["salesorderdetailid"] + [c for c in cols if c != "salesorderdetailid"]
    return order_lines.select(*keep).distinct()


def current_headers(order_headers: DataFrame) -> DataFrame:
    """Each order's current version: latest modification date, then highest revision."""
    return latest_per_key(order_headers, ["salesorderid"],
                          [F.col("modifieddate"), F.col("revisionnumber")]).select(*order_headers.columns)


def detail_tests(detail: DataFrame) -> DataFrame:
    """The staging tests on order lines: three not-null checks and the composite key.

    One row per failed test and offending key; none when all is well.
    """
    nn = quality.null_keys(detail, ["salesorderid", "salesorderdetailid", "productid"],
                           ["salesorderid", "salesorderdetailid"])
    dup = quality.duplicate_keys(detail, "stg_order_detail", ["salesorderid", "salesorderdetailid"])
    dup = dup.select(F.lit("unique:salesorderid,salesorderdetailid").alias("test"), "key_text",
                     F.col("occurrences").alias("failures"))
    return nn.unionByName(dup)


def header_tests(header: DataFrame, raw_headers: DataFrame | None = None) -> DataFrame:
    """Staging tests on headers, plus orders that arrived in several versions."""
    nn = quality.null_keys(header, ["salesorderid", "orderdate"], ["salesorderid"])
    dup = quality.duplicate_keys(header, "stg_order_header", ["salesorderid"])
    dup = dup.select(F.lit("unique:salesorderid").alias("test"), "key_text",
                     F.col("occurrences").alias("failures"))
    out = nn.unionByName(dup)
    if raw_headers is not None:
        versions = (raw_headers.select("salesorderid", "revisionnumber").distinct()
                               .groupBy("salesorderid").agg(F.count(F.lit(1)).alias("failures"))
                               .where(F.col("failures") > 1))
        out = out.unionByName(versions.select(
            F.lit("versions:salesorderid").alias("test"),
            F.col("salesorderid").cast("string").alias("key_text"),
            F.col("failures").cast("long")))
    return out


# ---------------------------------------------------------------- marts


def _line_category(lines_by_product: DataFrame, products: DataFrame,
                   subcategories: DataFrame) -> DataFrame:
    """Attach each product's subcategory name, 'Unknown Category' when there is none."""
    prod = products.select("productid", "productsubcategoryid")
    sub = subcategories.select("productsubcategoryid", F.col("name").alias("_name"))
    j = (lines_by_product.join(prod, "productid", "left")
                         .join(sub, "productsubcategoryid", "left"))
    return j.withColumn("category", F.coalesce("_name", F.lit(UNKNOWN_CATEGORY)))


def category_revenue(order_lines: DataFrame, products: DataFrame,
                     subcategories: DataFrame) -> DataFrame:
    """Revenue (quantity x unit price, discount ignored) and units per subcategory name."""
    lines = staged_lines(order_lines, ["productid", "orderqty", "unitprice"])
    per_product = lines.groupBy("productid").agg(
        F.sum(F.col("orderqty") * F.col("unitprice")).alias("_rev"),
        F.sum("orderqty").alias("_units"))
    j = _line_category(per_product, products, subcategories)
    return (j.groupBy("category").agg(
                F.sum("_rev").cast(MONEY).alias("total_revenue_per_category"),
                F.sum("_units").cast("long").alias("number_of_orders_per_category"))
             .orderBy(F.desc("total_revenue_per_category"), "category"))


def monthly_revenue(order_lines: DataFrame) -> DataFrame:
    """Revenue and units per year and month of the line's modification date."""
    lines = staged_lines(order_lines, ["modifieddate", "orderqty", "unitprice"])
    g = lines.groupBy(F.year("modifieddate").alias("year"), F.month("modifieddate").alias("month")).agg(
        F.sum(F.col("orderqty") * F.col("unitprice")).cast(MONEY).alias("total_revenue_per_month"),
        F.sum("orderqty").cast("long").alias("number_of_items_per_month"))
    return g.orderBy(F.desc("year"), F.desc("total_revenue_per_month"), "month")


def subcategory_monthly_revenue(order_lines: DataFrame, products: DataFrame,
                                subcategories: DataFrame) -> DataFrame:
    """Revenue and units per subcategory name and calendar month (both marts in one)."""
    lines = staged_lines(order_lines, ["productid", "modifieddate", "orderqty", "unitprice"])
    per = lines.groupBy("productid", F.year("modifieddate").alias("year"),
                        F.month("modifieddate").alias("month")).agg(
        F.sum(F.col("orderqty") * F.col("unitprice")).alias("_rev"),
        F.sum("orderqty").alias("_units"))
    j = _line_category(per, products, subcategories)
    return j.groupBy("category", "year", "month").agg(
        F.sum("_rev").cast(MONEY).alias("total_revenue"),
        F.sum("_units").cast("long").alias("units"))


def _territory_names(territories: DataFrame) -> DataFrame:
    return territories.select("territoryid", F.col("name").alias("territory_name"))


def territory_monthly_due(headers: DataFrame, territories: DataFrame) -> DataFrame:
    """Amount due per territory name and month of the header's modification date."""
    h = headers.select("territoryid", "modifieddate", "totaldue")
    per = h.groupBy("territoryid", F.year("modifieddate").alias("year"),
                    F.month("modifieddate").alias("month")).agg(F.sum("totaldue").alias("_due"))
    j = per.join(_territory_names(territories), "territoryid", "left")
    g = j.groupBy("territory_name", "year", "month").agg(
        F.sum("_due").cast(MONEY).alias("total_due_per_territory_per_month"))
    return g.orderBy(F.desc("year"), "total_due_per_territory_per_month", "territory_name", "month")


def territory_fiscal_year_due(headers: DataFrame, territories: DataFrame) -> DataFrame:
    """Amount due and order count per territory and fiscal year (starting 1 July)."""
    h = headers.select("territoryid", "orderdate", "totaldue")
    per = h.groupBy("territoryid", fiscal_year("orderdate").alias("fiscal_year")).agg(
        F.sum("totaldue").alias("_due"), F.count(F.lit(1)).alias("_n"))
    j = per.join(_territory_names(territories), "territoryid", "left")
    return j.groupBy("territory_name", "fiscal_year").agg(
        F.sum("_due").cast(MONEY).alias("total_due"),
        F.sum("_n").cast("long").alias("order_count"))


# ---------------------------------------------------------------- sales facts


def line_amount() -> Column:
    """A line's unit price x (1 - discount) x quantity, rounded to 6 decimals half away from zero.

    The factors are narrowed first so the product stays exact within 38 digits.
    """
    return F.round(F.col("unitprice").cast("decimal(19,4)")
                   * (F.lit(1) - F.col("unitpricediscount")).cast("decimal(10,4)")
                   * F.col("orderqty").cast("decimal(5,0)"), 6).cast("decimal(38,6)")


def sales_facts(order_lines: DataFrame, headers: DataFrame, products: DataFrame, subcategories: DataFrame,
                territories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts, lines without an order): each distinct line with its current order and dimension names.

    A name is NULL where its id is NULL or unknown; the line stays.
    """
    orders = headers.select("salesorderid", "orderdate", "status", "onlineorderflag", "customerid",
                            "salespersonid", "territoryid", F.lit(True).alias("has_order"))
    lines = stage(staged_lines(order_lines).join(orders, "salesorderid", "left"))
    facts = (lines.where("has_order")
             .join(products.select("productid", F.col("name").alias("product_name"), "productsubcategoryid"),
                   "productid", "left")
             .join(subcategories.select("productsubcategoryid", F.col("name").alias("subcategory_name")),
                   "productsubcategoryid", "left")
             .join(_territory_names(territories), "territoryid", "left"))
    return facts.select(
        "salesorderid", "salesorderdetailid", "orderdate", "status", "onlineorderflag", "customerid",
        "salespersonid", "territory_name", "productid", "product_name", "subcategory_name", "orderqty",
        "unitprice", "unitpricediscount", line_amount().alias("line_total"),
    ), lines.where("has_order IS NULL").select(*DETAIL_COLUMNS)


def customer_retention(headers: DataFrame) -> DataFrame:
    """Per month of first order and months since, how many of those customers ordered again.

    A customer's active months are gathered once, so a customer with very many orders is reduced
    before the shuffle.
    """
    month = F.trunc("orderdate", "month")
    customers = headers.where("customerid IS NOT NULL AND orderdate IS NOT NULL").groupBy("customerid").agg(
        F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
    active = customers.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count("*").alias("active_customers"))
    first = F.when(F.col("months_since") == 0, F.col("active_customers"))
    return active.withColumn("cohort_customers", F.max(first).over(Window.partitionBy("cohort_month")))


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """Every two products that share an order, with the orders that hold both and each.

    An order holds a product once at most, so its pairs are bounded by the catalogue; pairs are
    counted by the tasks that make them before they are shuffled.
    """
    held = stage(order_lines.select("salesorderid", "productid").dropna().distinct())
    orders = held.groupBy("productid").agg(F.count("*").alias("orders"))
    a = held.withColumnRenamed("productid", "product_a")
    b = held.withColumnRenamed("productid", "product_b")
    pairs = (a.join(b, "salesorderid").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    return (pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
                 .join(orders.toDF("product_b", "orders_b"), "product_b")
                 .select("product_a", "product_b", "orders_together", "orders_a", "orders_b"))


# ---------------------------------------------------------------- entry points


def run_sales_fact_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the sales fact table and the lines set aside for want of an order; read the facts back."""
    root = root or fresh_root(spark, "sales_fact_build")
    t = Tables(spark, data_dir)
    facts, unmatched = sales_facts(t.order_lines, current_headers(t.order_headers), t.products,
                                   t.product_subcategories, t.sales_territories)
    table_in(spark, root, "lines_without_order").write(unmatched)
    table = table_in(spark, root, "sales_facts")
    table.write(facts)
    return table.read()


def run_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each later one."""
    return customer_retention(current_headers(Tables(spark, data_dir).order_headers))


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two products that share an order, how many orders hold both and each."""
    return products_bought_together(Tables(spark, data_dir).order_lines)


def run_stg_order_detail(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the staging table of order lines, store its test report, read it back."""
    root = root or fresh_root(spark, "stg_order_detail")
    table = table_in(spark, root, "stg_order_detail")
    table.write(staged_lines(Tables(spark, data_dir).order_lines))
    table_in(spark, root, "stg_order_detail_tests").write(detail_tests(table.read()))
    return table.read()


def run_stg_order_header(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the staging table of current order headers, store its test report, read it back."""
    root = root or fresh_root(spark, "stg_order_header")
    raw = Tables(spark, data_dir).order_headers
    table = table_in(spark, root, "stg_order_header")
    table.write(current_headers(raw))
    table_in(spark, root, "stg_order_header_tests").write(header_tests(table.read(), raw))
    return table.read()


def run_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue (quantity x unit price, discount ignored) and units per subcategory name."""
    t = Tables(spark, data_dir)
    return category_revenue(t.order_lines, t.products, t.product_subcategories)


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per year and month of the line's modification date."""
    return monthly_revenue(Tables(spark, data_dir).order_lines)


def run_subcategory_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per subcategory name and calendar month (both marts in one)."""
    t = Tables(spark, data_dir)
    return subcategory_monthly_revenue(t.order_lines, t.products, t.product_subcategories)


def run_territory_monthly_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount due per territory name and month of the header's modification date."""
    t = Tables(spark, data_dir)
    return territory_monthly_due(current_headers(t.order_headers), t.sales_territories)


def run_territory_fiscal_year_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount due and order count per territory and fiscal year (starting 1 July)."""
    t = Tables(spark, data_dir)
    return territory_fiscal_year_due(current_headers(t.order_headers), t.sales_territories)
