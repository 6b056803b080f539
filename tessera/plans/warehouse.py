"""Warehouse reporting views over people, employees, sales people and orders.

People carry their addresses, phones and e-mails as lists, and employees their
department history; the directory views unnest them. An address list is unnested as
an inner step (people without an address drop out) while phones and e-mails are
unnested outer (an empty list gives one NULL), so each person yields
addresses x phones x e-mails rows, as the directories require. The unnesting is a
per-row generator, so it never groups rows across people.
"""

from __future__ import annotations

from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tessera.catalog import Tables, create_database, table_path
from tessera.functions.columns import fiscal_year, full_name
from tessera.functions.hierarchy import decode_path, path_level
from tessera.plans.marts import MONEY, current_headers
from tessera.session import fresh_root
from tessera.sources.store import refresh_snapshot, table_in

NAME_COLUMNS = ["title", "firstname", "middlename", "lastname", "suffix"]
ADDRESS_FIELDS = ["address_line1", "address_line2", "city", "state_province", "postal_code",
                  "country_region"]


def with_channels(people: DataFrame) -> DataFrame:
    """One row per (address, phone, e-mail) of each person: address inner, channels outer."""
    a = people.withColumn("_a", F.explode("addresses"))
    p = a.withColumn("_p", F.explode_outer("phones"))
    return p.withColumn("email_address", F.explode_outer("emails"))


def _channel_columns(address_type: bool = False) -> list:
    cols = [F.col("_p.phone_number").alias("phone_number"),
            F.col("_p.phone_type").alias("phone_type"),
            "email_address", "emailpromotion"]
    if address_type:
        cols.append(F.col("_a.address_type").alias("address_type"))
    cols += [F.col(f"_a.{f}").alias(f) for f in ADDRESS_FIELDS]
    return cols


def employee_directory(employees: DataFrame, people: DataFrame) -> DataFrame:
    """Employees with name, job title, every address, phone and e-mail."""
    ep = employees.select("businessentityid", "jobtitle").join(people, "businessentityid")
    rows = with_channels(ep)
    return rows.select("businessentityid", *NAME_COLUMNS, "jobtitle", *_channel_columns(),
                       "additionalcontactinfo")


def individual_customers(people: DataFrame) -> DataFrame:
    """Individual customers with typed addresses, phones, e-mails and their raw survey."""
    rows = with_channels(people.where(F.col("persontype") == "IN"))
    return rows.select("businessentityid", *NAME_COLUMNS, *_channel_columns(address_type=True),
                       "demographics")


def contacts(people: DataFrame, persontype: str) -> DataFrame:
    """Contact persons of one kind (SC: stores, VC: vendors), one row per phone and e-mail.

    The contact type is the person's type code. Persons without a phone or e-mail stay.
    """
    rows = (people.where(F.col("persontype") == persontype).withColumn("_p", F.explode_outer("phones"))
            .withColumn("email_address", F.explode_outer("emails")))
    return rows.select("businessentityid", F.col("persontype").alias("contact_type"), *NAME_COLUMNS,
                       "_p.phone_number", "_p.phone_type", "email_address", "emailpromotion")


def contact_addresses(people: DataFrame, persontype: str) -> DataFrame:
    """Typed addresses of contact persons of one kind, one row per address."""
    rows = people.where(F.col("persontype") == persontype).withColumn("_a", F.explode("addresses"))
    return rows.select("businessentityid", "_a.address_type", *[f"_a.{f}" for f in ADDRESS_FIELDS])


def sales_people_directory(sales_people: DataFrame, employees: DataFrame, people: DataFrame,
                           territories: DataFrame) -> DataFrame:
    """Sales people with name, title, addresses, channels, optional territory, quota and sales."""
    sp = sales_people.select("businessentityid", "territoryid", "salesquota", "salesytd", "saleslastyear")
    base = (sp.join(employees.select("businessentityid", "jobtitle"), "businessentityid")
              .join(people, "businessentityid"))
    terr = territories.select("territoryid", F.col("name").alias("territory_name"),
                              F.col("territory_group"))
    rows = with_channels(base.join(terr, "territoryid", "left"))
    return rows.select("businessentityid", *NAME_COLUMNS, "jobtitle", *_channel_columns(),
                       "territory_name", "territory_group", "salesquota", "salesytd", "saleslastyear")


def _department_rows(employees: DataFrame, people: DataFrame) -> DataFrame:
    ep = (employees.select("businessentityid", "jobtitle", "department_history")
                   .join(people.select("businessentityid", *NAME_COLUMNS), "businessentityid"))
    return ep.withColumn("_d", F.explode("department_history"))


def employee_current_department(employees: DataFrame, people: DataFrame) -> DataFrame:
    """Open department assignments (no end date) of every employee."""
    d = _department_rows(employees, people).where(F.col("_d.enddate").isNull())
    return d.select("businessentityid", *NAME_COLUMNS, "jobtitle",
                    F.col("_d.department_name").alias("department"),
                    F.col("_d.group_name").alias("group_name"),
                    F.col("_d.startdate").alias("startdate"))


def employee_department_history(employees: DataFrame, people: DataFrame) -> DataFrame:
    """Every department assignment with shift and both dates."""
    d = _department_rows(employees, people)
    return d.select("businessentityid", *NAME_COLUMNS,
                    F.col("_d.department_name").alias("department"),
                    F.col("_d.group_name").alias("group_name"),
                    F.col("_d.shift_name").alias("shift"),
                    F.col("_d.startdate").alias("startdate"),
                    F.col("_d.enddate").alias("enddate"))


def fiscal_year_sales(headers: DataFrame, sales_people: DataFrame, employees: DataFrame,
                      people: DataFrame, territories: DataFrame) -> DataFrame:
    """Order subtotal per sales person and fiscal year, labelled with the person's own territory.

    Orders are summed per (sales person, fiscal year) before any join, so the joins see
    one row per group; all joins are inner, so people without a territory drop out.
    """
    per = (headers.where(F.col("salespersonid").isNotNull())
                  .groupBy("salespersonid", fiscal_year("orderdate").alias("fiscal_year"))
                  .agg(F.sum("subtotal").alias("_total")))
    sp = sales_people.select(F.col("businessentityid").alias("salespersonid"), "territoryid")
    emp = employees.select(F.col("businessentityid").alias("salespersonid"), "jobtitle")
    ppl = people.select(F.col("businessentityid").alias("salespersonid"),
                        full_name("firstname", "middlename", "lastname").alias("full_name"))
    terr = territories.select("territoryid", F.col("name").alias("sales_territory"))
    j = (per.join(sp, "salespersonid").join(emp, "salespersonid").join(ppl, "salespersonid")
            .join(terr, "territoryid"))
    return j.select("salespersonid", "full_name", "jobtitle", "sales_territory", "fiscal_year",
                    F.col("_total").cast(MONEY).alias("sales_total"))


def fiscal_year_pivot(sales: DataFrame, years: tuple[int, ...] = (2012, 2013, 2014)) -> DataFrame:
    """Fiscal-year totals side by side per sales person (grouped by id, so namesakes stay apart)."""
    p = (sales.groupBy("salespersonid", "full_name", "jobtitle", "sales_territory")
              .pivot("fiscal_year", list(years)).agg(F.first("sales_total")))
    return p.select("salespersonid", "full_name", "jobtitle", "sales_territory",
                    *[F.col(str(y)).cast(MONEY).alias(f"fy{y}") for y in years])


def state_country(people: DataFrame, territories: DataFrame) -> DataFrame:
    """One row per state or province seen in addresses, with its country and sales territory.

    The territory is the sales territory of the state's country when that country has
    exactly one; a country split among several territories leaves it NULL, since the
    tables hold no state-to-territory link.
    """
    a = people.select(F.explode("addresses").alias("_a")).select(
        F.col("_a.state_province_code").alias("state_province_code"),
        F.col("_a.state_province").alias("state_province"),
        F.col("_a.country_region_code").alias("country_region_code"),
        F.col("_a.country_region").alias("country_region"))
    states = (a.where(F.col("state_province_code").isNotNull())
               .groupBy("state_province_code", "country_region_code")
               .agg(F.min("state_province").alias("state_province"),
                    F.min("country_region").alias("country_region")))
    terr = (territories.groupBy(F.col("countryregioncode").alias("country_region_code"))
                       .agg(F.count(F.lit(1)).alias("_n"), F.min("name").alias("_name")))
    j = states.join(terr, "country_region_code", "left")
    return j.select("state_province_code", "state_province",
                    F.when(F.col("_n") == 1, F.col("_name")).alias("territory_name"),
                    "country_region_code", "country_region")


def decode_org_hierarchy(employees: DataFrame) -> DataFrame:
    """Each employee's readable organization path and level from the hex tree id."""
    return with_org_path(employees).select("businessentityid", "organization_node", "organization_level")


def with_org_path(employees: DataFrame) -> DataFrame:
    """The employees with their readable organization path and level beside the row."""
    return employees.withColumn("organization_node", decode_path(F.col("org_node"))).withColumn(
        "organization_level", path_level(F.col("organization_node")))


def team_sizes(employees: DataFrame) -> DataFrame:
    """How many people are directly and at any depth below each employee's place in the organization.

    Someone is below a place if their path is longer and starts with it. Every path passes its head
    count on to the places above it, so no two employees are compared. A tree id that can't be
    decoded gives no place: such employees have nobody below them and count nowhere.
    """
    unplaced = (F.coalesce("org_node", F.lit("")) != "") & (F.col("organization_node") == "/")
    people = with_org_path(employees).select("businessentityid", "organization_node", (~unplaced).alias("placed"))
    heads = people.where("placed").groupBy("organization_node").agg(F.count("*").alias("heads"))
    path = F.col("organization_node")
    ends = F.filter(F.sequence(F.lit(1), F.length(path)), lambda i: F.substring(path, i, F.lit(1)).isin("/", ".") & (i < F.length(path)))
    above = heads.select(F.explode(F.transform(ends, lambda i: F.substring(path, F.lit(1), i))).alias("above"), "heads",
                         path_level(path).alias("level"))
    sizes = above.groupBy("above").agg(
        F.sum(F.when(F.col("level") == path_level(F.col("above")) + 1, F.col("heads"))).alias("direct"),
        F.sum("heads").alias("all"))
    found = people.join(sizes, (path == F.col("above")) & F.col("placed"), "left")
    return found.select("businessentityid", "organization_node", F.coalesce("direct", F.lit(0)).alias("direct_reports"),
                        F.coalesce("all", F.lit(0)).alias("all_reports"))


# ---------------------------------------------------------------- alias views and descriptions

# Short alias per table (schema prefix, short name) and the key column repeated as ``id``.
ALIASES = {
    "order_headers": ("sa_soh", "salesorderid"),
    "order_lines": ("sa_sod", "salesorderdetailid"),
    "products": ("pr_p", "productid"),
    "product_subcategories": ("pr_psc", "productsubcategoryid"),
    "sales_territories": ("sa_st", "territoryid"),
    "sales_people": ("sa_sp", "businessentityid"),
    "people": ("pe_p", "businessentityid"),
    "employees": ("hr_e", "businessentityid"),
    "job_candidates": ("hr_jc", "jobcandidateid"),
}


def alias_view(df: DataFrame, key: str) -> DataFrame:
    """The table with its key column repeated first as ``id``."""
    return df.select(F.col(key).alias("id"), "*")


def register_alias_views(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register one short-named view per table and report each view's rows and distinct ids."""
    parts = []
    for name, (alias, key) in ALIASES.items():
        if name not in tables:
            continue
        v = alias_view(tables[name], key)
        v.createOrReplaceTempView(alias)
        parts.append(v.agg(F.count(F.lit(1)).alias("row_count"),
                           F.count_distinct("id").alias("distinct_ids"))
                      .select(F.lit(alias).alias("view_name"), F.lit(name).alias("table_name"),
                              F.lit(key).alias("id_column"), "row_count", "distinct_ids"))
    return reduce(DataFrame.unionByName, parts)


# Descriptions of the warehouse tables and their key columns.
TABLE_DESCRIPTIONS = {
    "order_headers": "Sales order header: one row per order version with dates, status, parties and amounts.",
    "order_lines": "Sales order line: product, quantity, unit price and discount of one line of an order.",
    "products": "Everything with an article number: goods on sale and the parts that go into them.",
    "product_subcategories": "Subcategories of products, each within a category.",
    "sales_territories": "Sales territories with year-to-date and last-year sales and costs.",
    "sales_people": "Sales representatives with quota, bonus, commission and sales figures.",
    "people": "People: employees, customers, sales and store or vendor contacts, with their channels.",
    "employees": "Employees with job, personal and organisation data and department history.",
    "job_candidates": "Job applicants and their résumés.",
}

COLUMN_DESCRIPTIONS = {
    "salesorderid": "Sales order number.",
    "salesorderdetailid": "Order line number, unique across orders.",
    "revisionnumber": "Incremented when the order changes.",
    "orderdate": "Date the order was placed.",
    "duedate": "Day by which delivery is promised.",
    "shipdate": "Day the goods left the warehouse; empty while they are still there.",
    "status": "How far the order has come: 1 in process, 2 approved, 3 backordered, 4 rejected, 5 shipped, 6 cancelled.",
    "onlineorderflag": "True when the customer placed the order online.",
    "customerid": "Customer that placed the order.",
    "salespersonid": "Employee credited with the sale; empty for online orders.",
    "territoryid": "Sales territory.",
    "subtotal": "Sum of the line totals.",
    "taxamt": "Tax amount.",
    "freight": "Shipping cost.",
    "totaldue": "Invoice amount, with tax and freight.",
    "orderqty": "Pieces on the line.",
    "productid": "Product identifier.",
    "unitprice": "Price charged for one piece, before the discount of the line.",
    "unitpricediscount": "Discount fraction on the unit price.",
    "businessentityid": "Identifier of a person, store or vendor.",
    "rowguid": "Unique row identifier.",
    "modifieddate": "When this version of the row was written.",
    "name": "Name of the product, subcategory or territory.",
    "productsubcategoryid": "Product subcategory.",
    "jobcandidateid": "Job candidate identifier.",
    "resume": "Résumé as an XML document.",
    "org_node": "Position in the organisation tree, as a hex-encoded compact tree id.",
    "additionalcontactinfo": "Additional contact information as an XML document.",
    "demographics": "Survey answers as an XML document.",
    "purchaseordernumber": "Number that the customer gave the purchase.",
    "accountnumber": "Account on which the order is booked.",
    "billtoaddressid": "Address for the invoice.",
    "shiptoaddressid": "Address for the delivery.",
    "shipmethodid": "Carrier service that delivers the order.",
    "creditcardid": "Card that pays the order; empty for other ways to pay.",
    "creditcardapprovalcode": "Code with which the card company accepted the payment.",
    "currencyrateid": "Exchange rate applied; empty for orders in the home currency.",
    "comment": "Free text entered with the order.",
    "carriertrackingnumber": "Number under which the carrier tracks the parcel.",
    "specialofferid": "Promotion behind the discount.",
    "productnumber": "Article code printed on the product.",
    "makeflag": "True for products made in-house, false for bought ones.",
    "finishedgoodsflag": "True for products that are sold, false for parts.",
    "color": "Colour of the product; empty where it has none.",
    "safetystocklevel": "Units to keep in stock at all times.",
    "reorderpoint": "Units in stock at which more are ordered.",
    "standardcost": "What one unit costs the company.",
    "listprice": "Price of one unit before discounts.",
    "size": "Size, as a number or a letter code.",
    "sizeunitmeasurecode": "Unit in which the size is given.",
    "weightunitmeasurecode": "Unit in which the weight is given.",
    "weight": "Weight of one unit.",
    "daystomanufacture": "Days that it takes to make one unit.",
    "productline": "Product line code: R road, M mountain, T touring, S standard.",
    "class": "Quality class code: H high, M medium, L low.",
    "style": "Intended wearer or rider: W women, M men, U anyone.",
    "productmodelid": "Model of which this product is a variant.",
    "sellstartdate": "First day on sale.",
    "sellenddate": "Last day on sale; empty while it is sold.",
    "discontinueddate": "Day on which the product was given up.",
    "productcategoryid": "Category that holds the subcategory.",
    "countryregioncode": "ISO code of the territory's country.",
    "territory_group": "Part of the world that holds the territory.",
    "salesytd": "Sales since the start of the year.",
    "saleslastyear": "Sales of the whole previous year.",
    "costytd": "Costs since the start of the year.",
    "costlastyear": "Costs of the whole previous year.",
    "salesquota": "Sales expected of the person in a year.",
    "bonus": "Bonus paid when the quota is met.",
    "commissionpct": "Share of each sale that the person receives.",
    "persontype": "Role code: EM employee, SP sales person, IN customer, SC store contact, VC vendor contact, GC other.",
    "namestyle": "True where the family name comes first.",
    "title": "Form of address, such as Ms.",
    "firstname": "Given name.",
    "middlename": "Middle name or initial.",
    "lastname": "Family name.",
    "suffix": "What follows the name, such as Jr.",
    "emailpromotion": "Advertising wanted by e-mail: 0 none, 1 the company's, 2 also that of partners.",
    "addresses": "List of postal addresses with their kinds.",
    "phones": "List of phone numbers with their kinds.",
    "emails": "List of e-mail addresses.",
    "nationalidnumber": "Identity number issued by the state.",
    "loginid": "Network account.",
    "jobtitle": "Position held, such as buyer.",
    "birthdate": "Date of birth.",
    "maritalstatus": "M married, S single.",
    "gender": "M male, F female.",
    "hiredate": "First day of employment.",
    "salariedflag": "True for salaried employees, false for those paid by the hour.",
    "vacationhours": "Hours of holiday left.",
    "sickleavehours": "Hours of sick leave left.",
    "currentflag": "True while the person is employed.",
    "department_history": "List of departments and shifts with their first and last days.",
}


def publish_described(spark: SparkSession, name: str, path: str, database: str) -> None:
    """Create or replace the view ``name`` of a database over stored Parquet data, with descriptions.

    The view holds no data of its own and carries a comment for the table and for each column that
    has a description, which any later reader of the catalog sees.
    """
    def comment(text: str | None) -> str:
        return "" if text is None else " COMMENT '" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    columns = ", ".join(f"`{c}`{comment(COLUMN_DESCRIPTIONS.get(c))}" for c in spark.read.parquet(path).columns)
    create_database(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` ({columns}){comment(TABLE_DESCRIPTIONS.get(name))} "
              f"AS SELECT * FROM parquet.`{path}`")


def filled_counts(spark: SparkSession, path: str) -> dict[str, int]:
    """Rows of a Parquet table ('*') and filled values of its columns, from the files' statistics alone.

    Spark answers such counts from the footers in its newer Parquet reader, which a session of its own
    switches on. It finds the statistics of the columns ahead of the first nested one; others are left out.
    """
    reader = spark.newSession()
    reader.conf.set("spark.sql.sources.useV1SourceList", "")
    reader.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    table = reader.read.parquet(path)
    flat = list(takewhile(lambda f: not isinstance(f.dataType, (ArrayType, MapType, StructType)), table.schema.fields))
    counts = table.agg(F.count("*").alias("*"), *[F.count(F.col(f"`{f.name}`")).alias(f.name) for f in flat])
    return counts.first().asDict()


def catalog_report(spark: SparkSession, paths: dict[str, str], database: str) -> DataFrame:
    """What the catalog says about tables and columns, with rows and filled values as far as known."""
    rows = []
    for name, path in paths.items():
        full = f"`{database}`.`{name}`"
        counts = filled_counts(spark, path)
        about = [r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {full}").collect() if r["col_name"] == "Comment"]
        rows += [(name, *(about or [None])[:1], f.name, f.dataType, f.description, counts.get(f.name), counts["*"])
                 for f in spark.catalog.listColumns(full)]
    return spark.createDataFrame(rows, "table_name string, table_description string, column_name string, data_type string, "
                                       "description string, filled_count long, row_count long")


# ---------------------------------------------------------------- entry points


WAREHOUSE_TABLES = ["order_headers", "order_lines", "products", "product_subcategories",
                    "sales_territories", "sales_people", "people", "employees", "job_candidates"]


def run_employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with name, job title, every address, phone and e-mail."""
    t = Tables(spark, data_dir)
    return employee_directory(t.employees, t.people)


def run_individual_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual customers with typed addresses, phones, e-mails and their raw survey."""
    return individual_customers(Tables(spark, data_dir).people)


def run_sales_people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales people with name, title, addresses, channels, optional territory, quota and sales."""
    t = Tables(spark, data_dir)
    return sales_people_directory(t.sales_people, t.employees, t.people, t.sales_territories)


def run_employee_current_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open department assignments (no end date) of every employee."""
    t = Tables(spark, data_dir)
    return employee_current_department(t.employees, t.people)


def run_employee_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department assignment with shift and both dates."""
    t = Tables(spark, data_dir)
    return employee_department_history(t.employees, t.people)


def run_fiscal_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order subtotal per sales person and fiscal year, labelled with the person's own territory."""
    t = Tables(spark, data_dir)
    return fiscal_year_sales(current_headers(t.order_headers), t.sales_people, t.employees,
                             t.people, t.sales_territories)


def run_fiscal_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal-year totals side by side per sales person (grouped by id, so namesakes stay apart)."""
    return fiscal_year_pivot(run_fiscal_year_sales(spark, data_dir))


def run_state_country(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the stored state/country snapshot (unique on state and country) and read it."""
    t = Tables(spark, data_dir)
    snapshot = table_in(spark, root or fresh_root(spark, "state_country"), "state_country")
    refresh_snapshot(state_country(t.people, t.sales_territories), snapshot,
                     ["state_province_code", "country_region_code"])
    return snapshot.read()


def run_decode_org_hierarchy(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store employees with their decoded path and level beside the row; return the paths."""
    table = table_in(spark, root or fresh_root(spark, "decode_org_hierarchy"), "employees")
    table.write(with_org_path(Tables(spark, data_dir).employees))
    return table.read().select("businessentityid", "organization_node", "organization_level")


def run_org_team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's direct and indirect reports."""
    return team_sizes(Tables(spark, data_dir).employees)


def run_alias_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a short alias view per warehouse table (key repeated first as id); report rows per view."""
    t = Tables(spark, data_dir)
    return register_alias_views(spark, {n: t[n] for n in WAREHOUSE_TABLES})


def run_describe_tables(spark: SparkSession, data_dir: str, database: str = "warehouse") -> DataFrame:
    """Publish every warehouse table with its descriptions in the catalog, and read them back."""
    paths = {name: table_path(data_dir, name) for name in WAREHOUSE_TABLES}
    for name, path in paths.items():
        publish_described(spark, name, path, database)
    return catalog_report(spark, paths, database)


def run_store_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact persons of stores with phones and e-mails."""
    return contacts(Tables(spark, data_dir).people, "SC")


def run_store_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses of the contact persons of stores."""
    return contact_addresses(Tables(spark, data_dir).people, "SC")


def run_vendor_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact persons of vendors with phones and e-mails."""
    return contacts(Tables(spark, data_dir).people, "VC")


def run_vendor_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses of the contact persons of vendors."""
    return contact_addresses(Tables(spark, data_dir).people, "VC")
