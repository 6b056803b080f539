"""Stored tables hold all rows and columns, and small faults in inputs don't stop a job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.operators.correlation import best_partner
from tessera.plans import loads, market, marts, warehouse
from tessera.session import storage_root
from tessera.sources.store import table_in


def test_cascade_delete_keeps_older_versions(spark, sf_mid, scratch):
    loads.run_cascade_delete_orders(spark, sf_mid, root=scratch)
    headers = Tables(spark, sf_mid).order_headers.distinct()
    newest = headers.groupBy("salesorderid").agg(F.max_by("status", F.struct("modifieddate", "revisionnumber")).alias("s"))
    want = headers.join(newest.where("s = 6"), "salesorderid", "left_anti")
    stored = table_in(spark, scratch, "order_headers").read()
    assert stored.count() == want.count() and not stored.select(*want.columns).exceptAll(want).count()


def test_territory_refresh_stores_every_column(spark, sf_mid, scratch):
    out = loads.run_territory_sales_refresh(spark, sf_mid, root=scratch)
    assert len(out.columns) == 4
    stored = table_in(spark, scratch, "sales_territories").read()
    assert stored.columns == Tables(spark, sf_mid).sales_territories.columns


@pytest.mark.parametrize("n", [1, 2, 20, 95, 96, 97, 400, 401, 2500])
def test_approximate_percentile_at_every_size(spark, n):
    bars = spark.range(n).select(F.lit("A").alias("symbol"), F.lit("2022-03-01").cast("date").alias("trade_date"),
                                 F.col("id").cast("double").alias("adj_close"), F.lit(10**18).alias("volume"))
    got = market.monthly_p95_approx(bars).first()
    assert 0.94 * (n - 1) - 1e-9 <= got["approx_percentile_95"] <= 0.96 * (n - 1) + 1e-9
    assert got["mean"] == pytest.approx((n - 1) / 2)


def test_equal_correlations_go_to_the_smaller_symbol(spark):
    corr = spark.createDataFrame([("A", "D", 1.0), ("A", "B", 1.0 - 1e-15)], "symbol_a string, symbol_b string, correlation double")
    series = spark.createDataFrame([("A",)], "symbol string")
    assert best_partner(corr, series, "symbol").first()["best_partner"] == "B"


def test_contacts_against_plain_python(spark, sf_mid):
    people = [p for p in Tables(spark, sf_mid).people.where("persontype IN ('SC', 'VC')").collect()]
    for kind, people_of, addresses_of in (("SC", warehouse.run_store_contacts, warehouse.run_store_addresses),
                                          ("VC", warehouse.run_vendor_contacts, warehouse.run_vendor_addresses)):
        own = [p for p in people if p.persontype == kind]
        want = {(p.businessentityid, phone and phone.phone_number, mail) for p in own
                for phone in p.phones or [None] for mail in p.emails or [None]}
        assert {(r.businessentityid, r.phone_number, r.email_address) for r in people_of(spark, sf_mid).collect()} == want
        assert addresses_of(spark, sf_mid).count() == sum(len(p.addresses) for p in own)


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        """A session on a cluster that names no shared folder."""
        class conf:
            get = staticmethod(lambda key, default=None: default)

        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage_root(Cluster)


def test_sales_facts_and_lines_set_aside_are_all_lines(spark, sf_small, scratch):
    lines = Tables(spark, sf_small).order_lines.distinct()
    for _ in range(2):  # a rerun replaces both tables
        facts = marts.run_sales_fact_build(spark, sf_small, root=scratch)
        apart = table_in(spark, scratch, "lines_without_order").read()
        keys = ["salesorderid", "salesorderdetailid"]
        assert apart.count() > 0
        assert sorted(map(tuple, facts.select(*keys).union(apart.select(*keys)).collect())) == sorted(
            map(tuple, lines.select(*keys).collect()))
