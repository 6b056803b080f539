"""End-to-end warehouse load: typed tables from files, decoded values, checks, views.

Flat tables arrive as headerless tab-separated files (columns in table order, empty
field for NULL, quoted fields may hold tabs, and line breaks in tables with free text);
tables with nested lists arrive as JSON lines. Each table is loaded by its declared schema, lines that do not
fit are set aside, employees get their decoded organization path, every table is
committed as a new version, the key, foreign-key, row-rule and XML checks run over the
loaded tables, and the short alias views are registered. The report has one row per
table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import quality
from tessera.plans import checks, warehouse
from tessera.session import copies_removed
from tessera.sources import files
from tessera.sources.store import table_in

TEXT = "string"
MONEY = "decimal(19,4)"
TS = "timestamp_ntz"

# Declared schema of each warehouse table, in file column order, its key, and the form of its files:
# tab-separated lines, tab-separated text whose fields may hold line breaks, or JSON lines.
TABLE_SPECS: dict[str, tuple[str, list[str], str]] = {
    "order_headers": (
        f"salesorderid bigint, revisionnumber smallint, orderdate {TS}, duedate {TS}, shipdate {TS}, "
        f"status smallint, onlineorderflag boolean, purchaseordernumber {TEXT}, accountnumber {TEXT}, "
        "customerid bigint, salespersonid bigint, territoryid bigint, billtoaddressid bigint, "
        "shiptoaddressid bigint, shipmethodid bigint, creditcardid bigint, "
        f"creditcardapprovalcode {TEXT}, currencyrateid bigint, subtotal {MONEY}, taxamt {MONEY}, "
        f"freight {MONEY}, totaldue {MONEY}, comment {TEXT}, rowguid {TEXT}, modifieddate {TS}",
        ["salesorderid", "revisionnumber"], "text"),
    "order_lines": (
        f"salesorderid bigint, salesorderdetailid bigint, carriertrackingnumber {TEXT}, "
        f"orderqty smallint, productid bigint, specialofferid bigint, unitprice {MONEY}, "
        f"unitpricediscount {MONEY}, rowguid {TEXT}, modifieddate {TS}",
        ["salesorderdetailid"], "tsv"),
    "products": (
        f"productid bigint, name {TEXT}, productnumber {TEXT}, makeflag boolean, "
        f"finishedgoodsflag boolean, color {TEXT}, safetystocklevel smallint, reorderpoint smallint, "
        f"standardcost {MONEY}, listprice {MONEY}, size {TEXT}, sizeunitmeasurecode {TEXT}, "
        f"weightunitmeasurecode {TEXT}, weight decimal(8,2), daystomanufacture int, "
        f"productline {TEXT}, class {TEXT}, style {TEXT}, productsubcategoryid bigint, "
        f"productmodelid bigint, sellstartdate {TS}, sellenddate {TS}, discontinueddate {TS}, "
        f"rowguid {TEXT}, modifieddate {TS}",
        ["productid"], "tsv"),
    "product_subcategories": (
        f"productsubcategoryid bigint, productcategoryid bigint, name {TEXT}, rowguid {TEXT}, "
        f"modifieddate {TS}",
        ["productsubcategoryid"], "tsv"),
    "sales_territories": (
        f"territoryid bigint, name {TEXT}, countryregioncode {TEXT}, territory_group {TEXT}, "
        f"salesytd {MONEY}, saleslastyear {MONEY}, costytd {MONEY}, costlastyear {MONEY}, "
        f"rowguid {TEXT}, modifieddate {TS}",
        ["territoryid"], "tsv"),
    "sales_people": (
        f"businessentityid bigint, territoryid bigint, salesquota {MONEY}, bonus {MONEY}, "
        f"commissionpct decimal(10,4), salesytd {MONEY}, saleslastyear {MONEY}, rowguid {TEXT}, "
        f"modifieddate {TS}",
        ["businessentityid"], "tsv"),
    "job_candidates": (
        f"jobcandidateid bigint, businessentityid bigint, resume {TEXT}, modifieddate {TS}",
        ["jobcandidateid"], "text"),
    "people": (
        f"businessentityid bigint, persontype {TEXT}, namestyle boolean, title {TEXT}, "
        f"firstname {TEXT}, middlename {TEXT}, lastname {TEXT}, suffix {TEXT}, emailpromotion int, "
        f"additionalcontactinfo {TEXT}, demographics {TEXT}, addresses array<struct<address_type: "
        "string, address_line1: string, address_line2: string, city: string, state_province_code: "
        "string, state_province: string, country_region_code: string, country_region: string, "
        "postal_code: string>>, phones array<struct<phone_number: string, phone_type: string>>, "
        f"emails array<string>, rowguid {TEXT}, modifieddate {TS}",
        ["businessentityid"], "json"),
    "employees": (
        f"businessentityid bigint, nationalidnumber {TEXT}, loginid {TEXT}, org_node {TEXT}, "
        f"jobtitle {TEXT}, birthdate date, maritalstatus {TEXT}, gender {TEXT}, hiredate date, "
        "salariedflag boolean, vacationhours smallint, sickleavehours smallint, currentflag boolean, "
        "department_history array<struct<departmentid: bigint, department_name: string, "
        "group_name: string, shiftid: bigint, shift_name: string, startdate: date, enddate: date>>, "
        f"rowguid {TEXT}, modifieddate {TS}",
        ["businessentityid"], "json"),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SPECS[name][0])


def load_table(spark: SparkSession, name: str, path: str) -> tuple[DataFrame, DataFrame]:
    """One table's files by its declared schema: (typed rows, rejected lines)."""
    schema, kind = schema_of(name), TABLE_SPECS[name][2]
    if kind != "json":
        return files.load_tsv(spark, path, schema, multiline=kind == "text")
    return files.parsed_once(spark.read.schema(schema.add(files.CORRUPT, "string"))
                             .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", files.CORRUPT)
                             .json(path))


def load_warehouse(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Load every table found under ``source/<table>``, store it, check it, publish views."""
    def load_one(name: str) -> tuple[DataFrame, DataFrame]:
        good, bad = load_table(spark, name, f"{source}/{name}")
        table, rejects = table_in(spark, root, name), table_in(spark, root, f"{name}_rejected")
        table.write(warehouse.with_org_path(good) if name == "employees" else good)
        rejects.write(bad)
        return table.read(), rejects.read()

    with copies_removed(spark), ThreadPoolExecutor(max_workers=4) as pool:
        done = dict(zip(TABLE_SPECS, pool.map(load_one, TABLE_SPECS)))
    stored = {n: done[n][0] for n in TABLE_SPECS}
    rejected = {n: done[n][1] for n in TABLE_SPECS}

    warehouse.register_alias_views(spark, stored)
    dupes = {n: quality.duplicate_keys(stored[n].select(*TABLE_SPECS[n][1]), n, TABLE_SPECS[n][1])
             for n in TABLE_SPECS}
    orphan = checks.check_foreign_keys(stored).withColumn(
        "table_name", F.split("fk_name", r"\.").getItem(0))
    rules = checks.check_row_rules(stored)
    xml = checks.check_domains(stored)
    report = reduce(DataFrame.unionByName, [
        stored[n].agg(F.count(F.lit(1)).alias("loaded_rows")).select(F.lit(n).alias("table_name"), "loaded_rows")
        for n in TABLE_SPECS])
    bad_counts = reduce(DataFrame.unionByName, [
        rejected[n].agg(F.count(F.lit(1)).alias("rejected_lines")).select(F.lit(n).alias("table_name"),
                                                                           "rejected_lines")
        for n in TABLE_SPECS])
    dup_counts = reduce(DataFrame.unionByName, dupes.values()).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("duplicate_keys"))
    orphan_counts = orphan.groupBy("table_name").agg(F.sum("orphan_rows").alias("orphan_rows"))
    rule_counts = rules.groupBy("table_name").agg(F.sum("violations").alias("rule_violations"))
    xml_counts = xml.groupBy("table_name").agg(F.count(F.lit(1)).alias("malformed_xml"))
    out = report
    for extra in (bad_counts, dup_counts, orphan_counts, rule_counts, xml_counts):
        out = out.join(extra, "table_name", "left")
    return out.select("table_name", F.col("loaded_rows").cast("long"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["rejected_lines", "duplicate_keys", "orphan_rows", "rule_violations",
                                  "malformed_xml"]])
