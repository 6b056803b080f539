"""Check modes, keys in test reports, and descriptions in the catalog."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.catalog import Tables
from tessera.plans import checks, marts, warehouse
from tessera.sources.store import table_in


@pytest.fixture
def filled_dir(spark, sf_small, scratch):
    """The checked tables without the rows that have a NULL in a required column."""
    t = Tables(spark, sf_small)
    for name, cols in checks.required_by_table().items():
        t[name].dropna(subset=cols).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_clean_tables_pass_in_both_modes(spark, filled_dir):
    root = os.path.join(filled_dir, "out")
    for mode in ("fail", "quarantine"):
        report = checks.run_check_not_null(spark, filled_dir, root, on_null=mode)
        assert report.count() == len(checks.REQUIRED_COLUMNS) and report.where("null_count > 0").isEmpty()
    assert not os.path.exists(root)


def test_nulls_fail_or_are_set_aside(spark, odd_dir, scratch):
    with pytest.raises(ValueError, match="required columns failed"):
        checks.run_check_not_null(spark, odd_dir, on_null="fail")
    checks.run_check_not_null(spark, odd_dir, scratch)
    for name, cols in checks.required_by_table().items():
        rows = Tables(spark, odd_dir)[name]
        want = rows.count() - rows.dropna(subset=cols).count()
        assert table_in(spark, scratch, f"{name}_with_nulls").read().count() == want


def test_null_tests_name_the_keys(spark):
    rows = spark.createDataFrame([(1, 10, None), (1, 11, 5), (None, 12, None), (None, 12, None)],
                                 "salesorderid long, salesorderdetailid long, productid long")
    assert {tuple(r) for r in marts.detail_tests(rows).collect()} == {
        ("not_null:productid", "1|10", 1), ("not_null:productid", "NULL|12", 2), ("not_null:salesorderid", "NULL|12", 2)}


def test_catalog_holds_the_descriptions(spark, sf_small):
    report = warehouse.run_describe_tables(spark, sf_small).collect()
    assert {r["table_name"] for r in report} == set(warehouse.WAREHOUSE_TABLES)
    for r in report:
        assert r["description"] == warehouse.COLUMN_DESCRIPTIONS[r["column_name"]]
        assert r["table_description"] == warehouse.TABLE_DESCRIPTIONS[r["table_name"]]
    people = Tables(spark, sf_small).people
    assert {(r["filled_count"], r["row_count"]) for r in report if (r["table_name"], r["column_name"]) == ("people", "title")} == {
        (people.where(F.col("title").isNotNull()).count(), people.count())}


def test_columns_without_a_description_are_published_too(spark, scratch):
    path = f"{scratch}/products.parquet"
    spark.createDataFrame([(1, None), (2, "it's")], "productid long, nickname string").write.parquet(path)
    warehouse.publish_described(spark, "products", path, "described_test")
    report = {r["column_name"]: r for r in warehouse.catalog_report(spark, {"products": path}, "described_test").collect()}
    assert report["nickname"]["description"] is None and report["nickname"]["filled_count"] == 1
    assert report["productid"]["description"] == warehouse.COLUMN_DESCRIPTIONS["productid"]
    assert {r["row_count"] for r in report.values()} == {2}


def test_alias_views_repeat_the_key(spark, sf_small):
    t = Tables(spark, sf_small)
    report = {r["view_name"]: r for r in warehouse.run_alias_views(spark, sf_small).collect()}
    for name, (alias, key) in warehouse.ALIASES.items():
        view = spark.table(alias)
        assert view.columns == ["id", *t[name].columns]
        assert view.where(~F.col("id").eqNullSafe(F.col(key))).isEmpty()
        assert (report[alias]["row_count"], report[alias]["distinct_ids"]) == (
            t[name].count(), t[name].select(key).dropna().distinct().count())
