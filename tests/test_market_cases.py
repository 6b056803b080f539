"""Hand-computed cases for the market analyses, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import symbol_from_path
from tessera.plans import market

BAR_SCHEMA = ("source_file string, trade_date date, open double, high double, low double, "
              "close double, adj_close double, volume bigint, loaded_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)


def bars(spark, rows):
    """rows: (symbol, day number, adj_close, volume[, loaded offset days])."""
    out = []
    for r in rows:
        sym, day, price, vol = r[:4]
        loaded = T0 + dt.timedelta(days=r[4] if len(r) > 4 else day)
        out.append((f"raw/hist/{sym}.csv", dt.date(2024, 1, 1) + dt.timedelta(days=day - 1),
                    price, price, price, price, price, vol, loaded))
    return spark.createDataFrame(out, BAR_SCHEMA)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n - 1)


def test_symbol_from_path_keeps_punctuation(spark):
    df = spark.createDataFrame([("raw/hist/A-B.csv",), ("raw/hist/ABCD=.csv",), ("x/B+C.csv",)], "p string")
    got = [r[0] for r in df.select(symbol_from_path("p")).collect()]
    assert got == ["A-B", "ABCD=", "B+C"]


def test_large_volume_is_kept(spark):
    cur = market.current_bars(bars(spark, [("A-B", 1, 1.0, 3_000_000_000)]))
    assert cur.first()["volume"] == 3_000_000_000


def test_streak_as_coded_and_idle_run(spark):
    vols = [5, 5, 0, 0, 0, 5, 5, 5]
    df = bars(spark, [("S", i + 1, 1.0, v) for i, v in enumerate(vols)])
    cur = market.current_bars(df)
    coded = market.active_day_counter(cur).collect()
    assert [(r[0], r[1], r[2]) for r in coded] == [("S", 4, day(8))]
    idle = market.longest_idle_streak(cur).collect()
    assert [(r[0], r[1], r[2]) for r in idle] == [("S", 3, day(5))]


def test_runs_cross_month_boundaries(spark):
    # 40 consecutive days of zero volume span two month buckets; NULL volume counts as 0.
    rows = [("R", i, 1.0, 0 if i % 7 else None) for i in range(20, 60)] + [("R", 61, 1.0, 9)]
    cur = market.current_bars(bars(spark, rows))
    idle = market.longest_idle_streak(cur).first()
    assert (idle[1], idle[2]) == (40, day(59))


def test_largest_moves_with_late_listing(spark):
    df = bars(spark, [("A", 1, 10.0, 1), ("A", 2, 12.0, 1), ("A", 3, 9.0, 1),
                      ("B", 2, 50.0, 1), ("B", 3, 51.0, 1)])
    got = {r[0]: tuple(r[1:]) for r in market.largest_price_moves(market.current_bars(df)).collect()}
    assert got["A"] == (-3.0, day(3), 2.0, day(2))
    assert got["B"] == (1.0, day(3), 50.0, day(2))
    skip = {r[0]: tuple(r[1:]) for r in
            market.largest_price_moves(market.current_bars(df), skip_first_row=True).collect()}
    assert skip["B"] == (1.0, day(3), 1.0, day(3))


def test_percentile_interpolates(spark):
    df = bars(spark, [("P", 1, 1.0, 1), ("P", 2, 2.0, 1), ("P", 3, 10.0, 1), ("Q", 1, 4.0, 1)])
    got = {r["symbol"]: r for r in market.monthly_p95(market.current_bars(df)).collect()}
    assert got["P"]["actual_percentile_95"] == pytest.approx(9.2)
    assert got["Q"]["std"] is None and got["Q"]["normal_distribution_percentile_95"] is None
    approx = {r["symbol"]: r for r in market.monthly_p95_approx(market.current_bars(df)).collect()}
    assert approx["P"]["approx_percentile_95"] == pytest.approx(9.2)
    assert approx["Q"]["approx_percentile_95"] == 4.0


def test_approx_percentile_within_rank_bounds_for_long_groups(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    prices = rng.lognormal(3, 0.5, 3000)
    rows = [("L", day(1 + i % 28), 1, float(p)) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, volume bigint, adj_close double")
    out = market.monthly_p95_approx(df).first()
    lo, hi = np.quantile(prices, [0.94, 0.96])
    assert lo <= out["approx_percentile_95"] <= hi
    assert out["mean"] == pytest.approx(prices.mean())


def test_restated_and_repeated_rows(spark):
    # Same file and day loaded three times: latest load wins; repeats count once.
    df = bars(spark, [("X", 1, 10.0, 5, 1), ("X", 1, 11.0, 5, 30), ("X", 1, 11.0, 5, 30),
                      ("X", 2, 12.0, None, 2), ("X", 2, 12.5, 7, 2)])
    cur = {r["trade_date"]: r for r in market.current_bars(df).collect()}
    assert cur[day(1)]["adj_close"] == 11.0
    assert cur[day(2)]["volume"] == 7


def test_code_distribution_unspecified(spark):
    listings = spark.createDataFrame(
        [("A", "N", "Y", None, "A"), ("B", "N", "Y", "X", "B"), ("C", "N", "N", "N", "C")],
        "symbol string, test_issue string, etf string, financial_status string, nasdaq_symbol string")
    defs = spark.createDataFrame([("Financial_Status", "N", "Normal")], "definition string, code string, label string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           market.code_distribution(listings, defs, "financial_status", "Financial_Status").collect()}
    assert got[("Y", "Unspecified")] == (1, "Unspecified")
    assert got[("Y", "X")] == (1, "Unspecified")
    assert got[("N", "N")] == (1, "Normal")


def test_flatten_definitions_keeps_text(spark):
    body = '{"Market_Category": {"Q": "Tier \\u00e9 One "}, "Listing_Exchange": {"V": "V\\u00eda"}}'
    df = spark.createDataFrame([("d.json", body)], "file_name string, body string")
    got = sorted(tuple(r) for r in market.flatten_definitions(df).collect())
    assert got == [("Listing_Exchange", "V", "Vía"), ("Market_Category", "Q", "Tier é One ")]


def test_wide_price_tables_hold_the_grid_in_column_groups(spark, scratch):
    etfs = ["E.1", "E2", "E3="]
    listings = spark.createDataFrame([(s, "N", "Y" if s in etfs else "N", s) for s in [*etfs, "S"]],
                                     "symbol string, test_issue string, etf string, nasdaq_symbol string")
    df = bars(spark, [("E.1", 1, 1.0, 1), ("E.1", 3, 3.0, 1), ("E2", 2, 5.0, 1), ("E3=", 3, 7.0, 1), ("S", 4, 9.0, 1)])
    tables = market.etf_price_tables(listings, market.current_bars(df), scratch, width=2)
    first, second = (t.read().orderBy("trade_date") for t in tables)
    assert first.columns == ["trade_date", "E.1", "E2"] and second.columns == ["trade_date", "E3="]
    assert [tuple(r) for r in first.collect()] == [(day(1), 1.0, 5.0), (day(2), 2.0, 5.0), (day(3), 3.0, 5.0)]
    assert [tuple(r) for r in second.collect()] == [(day(n), 7.0) for n in (1, 2, 3)]
    cells = market.price_table_cells(spark, tables)
    assert cells.count() == 9 and cells.where("symbol = 'E.1' AND price = 2").count() == 1


def test_no_etf_gives_no_price_table(spark, scratch):
    listings = spark.createDataFrame([], "symbol string, test_issue string, etf string, nasdaq_symbol string")
    tables = market.etf_price_tables(listings, market.current_bars(bars(spark, [("S", 1, 1.0, 1)])), scratch)
    assert tables == [] and market.price_table_cells(spark, tables).isEmpty()


def test_snapshot_refresh_refuses_duplicate_keys(spark, scratch):
    from tessera.sources.store import VersionedTable, refresh_snapshot
    t = VersionedTable(spark, scratch + "/snap")
    refresh_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), t, ["k"])
    with pytest.raises(ValueError):
        refresh_snapshot(spark.createDataFrame([(1, "a"), (1, "c")], "k int, v string"), t, ["k"])
    assert sorted(r["k"] for r in t.read().collect()) == [1, 2]


def test_valid_symbol_slice_is_not_refilled(spark):
    rows = [(s, "N", s) for s in ["A", "B", "C", "D", "E"]] + [("T", "Y", "T")]
    listings = spark.createDataFrame(rows, "symbol string, test_issue string, nasdaq_symbol string")
    df = bars(spark, [(s, 1, 1.0, 1) for s in ["A", "C", "D", "E", "T"]])

    def got(offset, limit):
        return sorted(r["symbol"] for r in market.valid_symbols(listings, df, offset, limit).collect())

    assert got(0, 2) == ["A"]
    assert got(1, 3) == ["C", "D"]
    assert got(2, 0) == ["C", "D", "E"]


def test_approx_percentile_equals_exact_for_small_groups(spark, sf_mid):
    from tessera.catalog import Tables

    cur = market.current_bars(Tables(spark, sf_mid).daily_bars)
    exact = {(r[0], r[1]): r[2] for r in market.monthly_p95(cur).select(
        "symbol", "month_end", "actual_percentile_95").collect()}
    approx = {(r[0], r[1]): r[2] for r in market.monthly_p95_approx(cur).select(
        "symbol", "month_end", "approx_percentile_95").collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert approx[k] == pytest.approx(v, rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("n", [1, 2, 3, 7, 40, 95, 96, 97, 150, 1999, 2500])
def test_approx_percentile_rank_bound_for_every_size(spark, n):
    import numpy as np
    rng = np.random.default_rng(n)
    prices = rng.normal(50, 10, n)
    rows = [("S", day(1), 1, float(p)) for p in prices]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, volume bigint, adj_close double")
    got = market.monthly_p95_approx(df).first()["approx_percentile_95"]
    lo, hi = np.quantile(prices, [0.94, 0.96])
    assert lo - 1e-9 <= got <= hi + 1e-9
