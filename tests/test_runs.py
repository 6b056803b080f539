"""Stored runs: versioned replacement, restart after a stop, backfill and views, the bar stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from tessera.catalog import Tables
from tessera.plans import market, market_sql, marts, marts_sql, runs, runs_sql
from tessera.session import storage_root
from tessera.sources.store import PartitionedTable, VersionedTable, matching, table_in
from tessera.streaming import bars, headers


def test_versioned_table_replaces_without_deleting(spark, scratch):
    t = VersionedTable(spark, os.path.join(scratch, "t"))
    v1 = t.write(spark.range(3))
    v2 = t.write(spark.range(5), tag="second")
    assert t.read().count() == 5
    assert os.path.isdir(t.version_path(v1))
    fresh = VersionedTable(spark, os.path.join(scratch, "t"))
    assert fresh.current_version() == v2 and fresh.committed("second")


def test_mart_build_resumes_after_a_stop(spark, sf_mid, scratch, monkeypatch):
    t = Tables(spark, sf_mid)
    root = os.path.join(scratch, "marts")
    original = marts.monthly_revenue

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(marts, "monthly_revenue", stop)
    with pytest.raises(RuntimeError):
        runs.mart_build(spark, t.order_lines, t.order_headers, t.products, t.product_subcategories,
                        t.sales_territories, root)
    monkeypatch.setattr(marts, "monthly_revenue", original)
    run = runs.mart_build(spark, t.order_lines, t.order_headers, t.products, t.product_subcategories,
                          t.sales_territories, root)
    assert {"stg_order_detail", "stg_order_header"} <= set(run.skipped)
    assert run.done == ["monthly_revenue"] or "monthly_revenue" in run.done
    assert_same(run.table("monthly_revenue").read(), sf_mid, marts_sql.MONTHLY_REVENUE)
    afresh = runs.mart_build(spark, t.order_lines, t.order_headers, t.products, t.product_subcategories,
                             t.sales_territories, root)
    assert afresh.skipped == [] and afresh.run_id != run.run_id


def test_market_analysis_resumes_from_its_root(spark, sf_small, scratch, monkeypatch):
    root = os.path.join(scratch, "market")
    original = market.monthly_p95

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(market, "monthly_p95", stop)
    with pytest.raises(RuntimeError):
        runs.run_market_analysis_run(spark, sf_small, root=root)
    stored = table_in(spark, root, "current_bars").current_version()
    staged = set(matching(spark, f"{storage_root(spark)}/_staged/*"))
    assert stored
    monkeypatch.setattr(market, "monthly_p95", original)
    assert_same(runs.run_market_analysis_run(spark, sf_small, root=root), sf_small, runs_sql.MARKET_ANALYSIS_RUN)
    assert table_in(spark, root, "current_bars").current_version() == stored
    assert set(matching(spark, f"{storage_root(spark)}/_staged/*")) == staged  # no copy is left


def test_unfinished_versions_are_not_read(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    assert not table.exists()
    table.write(spark.range(3), tag="first")
    spark.range(9).write.parquet(table.version_path("000000002-cut-off"))
    os.remove(os.path.join(table.version_path("000000002-cut-off"), "_SUCCESS"))
    assert table.read().count() == 3 and not table.committed("off")


def test_upserts_write_only_the_partitions_they_touch(spark, scratch):
    from tessera.operators.latest import latest_per_key

    def merge(rows):
        return latest_per_key(rows, ["k"], [F.col("t")])

    schema = "k int, t int, v string, part int"
    table = PartitionedTable(spark, os.path.join(scratch, "state"), ["part"], schema)
    assert table.read().count() == 0
    batches = [[(1, 1, "a", 1), (2, 1, "b", 2)], [(1, 3, "c", 1)], [(1, 2, "late", 1)], [(3, 5, "d", 1)], []]
    kept = None
    for rows in [*batches, batches[1]]:
        table.upsert(spark.createDataFrame(rows, schema), merge)
        kept = kept or table.partitions()["part=2"]
        assert table.partitions()["part=2"] == kept
    again = PartitionedTable(spark, os.path.join(scratch, "state"), ["part"], schema)
    assert {r["k"]: r["v"] for r in again.read().collect()} == {1: "c", 2: "b", 3: "d"}


def test_backfill_replaces_only_the_range(spark, sf_mid, scratch):
    lines = Tables(spark, sf_mid).order_lines
    mart = runs.revenue_mart(spark, scratch)
    runs.backfill_monthly_revenue(lines, mart, dt.date(2013, 1, 1), dt.date(2013, 4, 1))
    assert {(r[0], r[1]) for r in runs.stored_revenue(mart).select("year", "month").collect()} <= {
        (2013, 1), (2013, 2), (2013, 3)}
    runs.backfill_monthly_revenue(lines, mart, dt.date(2011, 1, 1), dt.date(2024, 1, 1))
    before = mart.partitions()
    runs.backfill_monthly_revenue(lines, mart, dt.date(2012, 6, 1), dt.date(2012, 9, 1))
    assert_same(runs.stored_revenue(mart), sf_mid, marts_sql.MONTHLY_REVENUE)
    changed = {k for k, path in mart.partitions().items() if before[k] != path}
    assert changed == {f"year=2012/month={m}" for m in (6, 7, 8)}
    runs.backfill_monthly_revenue(lines.where(F.month("modifieddate") != 7), mart, dt.date(2012, 6, 1), dt.date(2012, 9, 1))
    assert {tuple(r) for r in runs.stored_revenue(mart).where("year = 2012 and month in (6, 7, 8)")
            .select("year", "month").collect()} == {(2012, 6), (2012, 8)}


def test_mart_views_follow_rebuilt_staging(spark, sf_mid, scratch):
    t = Tables(spark, sf_mid)
    runs.rebuild_staging(spark, t.order_lines, t.order_headers, t.products, t.product_subcategories,
                         t.sales_territories, scratch)
    runs.create_mart_views(spark)
    other = spark.newSession()
    before = other.table("marts.monthly_revenue").count()
    few = t.order_lines.where(F.year("modifieddate") == 2013)
    runs.rebuild_staging(spark, few, t.order_headers, t.products, t.product_subcategories,
                         t.sales_territories, scratch)
    after = {r[0] for r in other.table("marts.monthly_revenue").select("year").distinct().collect()}
    assert after == {2013} and before > 12


def test_order_header_merge_resumes(spark, sf_mid, scratch):
    h = Tables(spark, sf_mid).order_headers
    first = headers.apply_changes(spark, h, scratch, stop_after=3)
    rest = headers.apply_changes(spark, h, scratch)
    assert len(first) == 3 and not set(first) & set(rest)
    assert headers.apply_changes(spark, h, scratch) == []
    cols = ", ".join(headers.STATE_COLUMNS)
    assert_same(headers.header_state(spark, scratch).read().select(*headers.STATE_COLUMNS), sf_mid,
                "WITH " + marts_sql.CURRENT_HEADERS_CTE + f"SELECT {cols} FROM hdr")


def test_bar_stream_equals_current_bars(spark, sf_mid, scratch):
    raw = Tables(spark, sf_mid).daily_bars
    src = os.path.join(scratch, "arrivals")
    root = os.path.join(scratch, "stream")
    cut = F.lit(raw.select(F.percentile_approx("loaded_at", 0.5)).first()[0].isoformat(sep=" ")).cast("timestamp_ntz")
    raw.where(F.col("loaded_at") < cut).write.parquet(os.path.join(src, "a"))
    bars.run_until_done(spark, src + "/*", root, files_per_batch=2)
    raw.where(F.col("loaded_at") >= cut).write.parquet(os.path.join(src, "b"))
    out = bars.run_until_done(spark, src + "/*", root, files_per_batch=2)
    assert_same(out, sf_mid, market_sql.CURRENT_BARS, rel=0, abs_=0)
    rejected = bars.rejected_bars(spark, root).read().count()
    assert rejected == raw.where(F.col("trade_date").isNull()).count()
    assert market.current_bars(raw).count() == out.count()


def bar_files(spark, folder: str, files: int) -> int:
    """Made-up bars of one month, one file for each batch: a new symbol and newer bars of the first; returns the row count."""
    for i in range(files):
        rows = [(f"raw/{s}.csv", dt.date(2024, 5, d), 1.0, 1.0, 1.0, 1.0, 1.0, i, dt.datetime(2024, 6, 1, i))
                for s in ("first", f"s{i}") for d in range(1, 11)]
        spark.createDataFrame(rows, bars.RAW_BAR_SCHEMA).coalesce(1).write.parquet(f"{folder}/{i:03d}")
    return files * 20


def test_many_small_batches_do_not_rewrite_a_month_each(spark, scratch):
    arrived = bar_files(spark, f"{scratch}/arrivals", 12)
    out = bars.run_until_done(spark, f"{scratch}/arrivals/*", f"{scratch}/stream")
    assert {(r["symbol"], r["volume"]) for r in out.collect()} == {("first", 11), *((f"s{i}", i) for i in range(12))}
    assert out.count() == 130
    versions = market.stored_bars(spark, f"{scratch}/stream").written
    written = sum(spark.read.parquet(versions.version_path(v)).count() for v in versions.versions())
    assert written <= 3 * arrived


def test_bar_stream_merges_what_waited_when_it_stopped(spark, scratch, monkeypatch):
    bar_files(spark, f"{scratch}/arrivals", 4)
    original, merges = market.upsert_bars, []

    def stop_at_second(*args, **kwargs):
        merges.append(1)
        if len(merges) == 2:
            raise RuntimeError("stopped")
        original(*args, **kwargs)

    monkeypatch.setattr(market, "upsert_bars", stop_at_second)
    with pytest.raises(Exception, match="stopped"):
        bars.run_until_done(spark, f"{scratch}/arrivals/*", f"{scratch}/stream")
    assert bars.waiting_batches(spark, f"{scratch}/stream")
    out = bars.run_until_done(spark, f"{scratch}/arrivals/*", f"{scratch}/stream")
    assert {(r["symbol"], r["volume"]) for r in out.collect()} == {("first", 3), *((f"s{i}", i) for i in range(4))}
    assert out.count() == 50 and not bars.waiting_batches(spark, f"{scratch}/stream")


def test_header_rows_that_come_late_for_an_applied_month_are_merged(spark, sf_mid, scratch, monkeypatch):
    monkeypatch.setattr(headers, "RANGE_IDS", 500)
    h = Tables(spark, sf_mid).order_headers
    late = F.col("salesorderid") % 10 == 0
    some = h.select(F.percentile_approx("salesorderid", 0.1)).first()[0]
    headers.apply_changes(spark, h.where(~late), scratch)
    before = headers.header_state(spark, scratch).partitions()
    headers.apply_changes(spark, h.where(~late | (F.col("salesorderid") < some)), scratch)
    after = headers.header_state(spark, scratch).partitions()
    assert any(after[k] == path for k, path in before.items())
    headers.apply_changes(spark, h, scratch)
    cols = ", ".join(headers.STATE_COLUMNS)
    assert_same(headers.header_state(spark, scratch).read().select(*headers.STATE_COLUMNS), sf_mid,
                "WITH " + marts_sql.CURRENT_HEADERS_CTE + f"SELECT {cols} FROM hdr")
