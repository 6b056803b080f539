"""Operators checked against brute-force computations on random rows built here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import correlation
from tessera.operators.correlation import best_partner, pairwise_correlation
from tessera.operators.latest import latest_per_key
from tessera.operators.sequence import longest_runs, previous_values, running_count
from tessera.operators.serial import assign_serial

D0 = dt.date(2023, 1, 1)


def random_series(seed: int, keys: int = 6, days: int = 120, gaps: float = 0.3):
    rnd = random.Random(seed)
    rows = []
    for k in range(keys):
        for d in range(days):
            if rnd.random() < gaps:
                continue
            v = rnd.choice([0, 0, 1, 2, None, 3])
            rows.append((f"k{k}", D0 + dt.timedelta(days=d), v))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_previous_values_matches_shift(spark, seed):
    rows = random_series(seed)
    df = spark.createDataFrame(rows, "key string, d date, v int")
    got = previous_values(df, "key", "d", ["v"], defaults={"v": -1}).toPandas()
    pdf = pd.DataFrame(rows, columns=["key", "d", "v"]).sort_values(["key", "d"])
    first = pdf.groupby("key").cumcount() == 0
    pdf["expect"] = pdf.groupby("key")["v"].shift(1)
    pdf.loc[first, "expect"] = -1
    m = got.merge(pdf, on=["key", "d"])
    assert len(m) == len(rows)
    for a, b in zip(m["prev_v"], m["expect"]):
        assert (pd.isna(a) and pd.isna(b)) or a == b


@pytest.mark.parametrize("seed", [4, 5])
def test_running_count_and_runs(spark, seed):
    rows = random_series(seed)
    df = spark.createDataFrame(rows, "key string, d date, v int").fillna(0, ["v"])
    rc = running_count(df, "key", "d", F.col("v") > 1, "n").toPandas()
    pdf = pd.DataFrame(rows, columns=["key", "d", "v"]).fillna(0).sort_values(["key", "d"])
    pdf["n"] = (pdf["v"] > 1).astype(int).groupby(pdf["key"]).cumsum()
    m = rc.merge(pdf, on=["key", "d"], suffixes=("", "_e"))
    assert (m["n"] == m["n_e"]).all()

    got = {r[0]: (r[1], r[2]) for r in longest_runs(df, "key", "d", F.col("v") == 0).collect()}
    expect = {}
    for key, g in pdf.groupby("key"):
        best, cur, end = (0, None), 0, None
        for d, v in zip(g["d"], g["v"]):
            cur = cur + 1 if v == 0 else 0
            if cur > best[0]:
                best = (cur, d)
        if best[0]:
            expect[key] = best
    assert got == expect


def test_latest_per_key_handles_nulls_and_ties(spark):
    df = spark.createDataFrame([(1, 1, None, "a"), (1, 1, 5, "b"), (1, 0, 9, "c"), (2, None, None, "d")],
                               "k int, t int, v int, p string")
    order = [F.col("t").isNotNull(), F.col("t"), F.col("v").isNotNull(), F.col("v")]
    got = {r["k"]: r["p"] for r in latest_per_key(df, ["k"], order).collect()}
    assert got == {1: "b", 2: "d"}


def filled_corr(obs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Brute force: pivot to a date x key grid, fill gaps with each key's mean, pandas corr."""
    grid = obs.pivot_table(index="d", columns="k", values="x", aggfunc="max")
    for k in keys:
        if k not in grid.columns:
            grid[k] = np.nan
    grid = grid.fillna(grid.mean())
    return grid.corr()


@pytest.mark.parametrize("seed, tile", [(11, 512), (12, 512), (13, 2)])
def test_pairwise_correlation_matches_pandas(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(correlation, "TILE_SERIES", tile)
    rnd = np.random.default_rng(seed)
    rows = []
    for k in range(7):
        for d in range(40):
            if rnd.random() < 0.5:
                rows.append((f"s{k}", D0 + dt.timedelta(days=d), float(rnd.normal(10, 2))))
    rows += [("const", D0 + dt.timedelta(days=d), 3.0) for d in range(5)]
    rows += [("late", D0 + dt.timedelta(days=100 + d), float(d)) for d in range(4)]
    keys = sorted({r[0] for r in rows})
    obs = spark.createDataFrame(rows, "k string, d date, x double")
    series = spark.createDataFrame([(k,) for k in keys], "k string")
    got = pairwise_correlation(obs, series, "k", "d", "x", block_days=7).toPandas()
    expect = filled_corr(pd.DataFrame(rows, columns=["k", "d", "x"]), keys)
    assert len(got) == len(keys) * (len(keys) - 1)
    for r in got.itertuples():
        e = expect.loc[r.symbol_a, r.symbol_b]
        if "const" in (r.symbol_a, r.symbol_b):
            assert pd.isna(r.correlation)
        else:
            assert r.correlation == pytest.approx(e, abs=1e-9)
    best = correlation.best_correlated(obs, series, "k", "d", "x", block_days=7).collect()
    wanted = best_partner(spark.createDataFrame(got).replace(float("nan"), None), series, "k").collect()
    assert sorted(map(str, best)) == sorted(map(str, wanted)) and len(best) == len(keys)


def test_best_partner_of_equal_series_is_the_smallest_in_any_tile(spark, monkeypatch):
    monkeypatch.setattr(correlation, "TILE_SERIES", 3)
    rows = [(f"s{k:02d}", D0 + dt.timedelta(days=d), float(d)) for k in range(12) for d in range(4)]
    obs = spark.createDataFrame(rows, "k string, d date, x double")
    best = correlation.best_correlated(obs, obs.select("k").distinct(), "k", "d", "x")
    assert {r.symbol: r.best_partner for r in best.collect()} == {
        f"s{k:02d}": "s01" if k == 0 else "s00" for k in range(12)}
    assert correlation.best_correlated(obs.limit(0), obs.select("k").limit(0), "k", "d", "x").count() == 0


def test_best_partner_prefers_exact_one_and_zero_over_negative(spark):
    rows = [("A", 1, 1.0), ("A", 2, 2.0), ("A", 3, 3.0), ("B", 1, 2.0), ("B", 2, 4.0), ("B", 3, 6.0),
            ("C", 1, 5.0), ("C", 2, 5.0), ("C", 3, 5.0)]
    obs = spark.createDataFrame([(k, D0 + dt.timedelta(days=d), x) for k, d, x in rows],
                                "k string, d date, x double")
    series = obs.select("k").distinct()
    corr = pairwise_correlation(obs, series, "k", "d", "x")
    corr = corr.withColumn("correlation", F.when(F.col("symbol_a").isin("C") | F.col("symbol_b").isin("C"),
                                                 F.lit(None)).otherwise(F.col("correlation")))
    best = {r[0]: (r[1], r[2]) for r in best_partner(corr, series, "k").collect()}
    assert best["A"][0] == "B" and best["A"][1] == pytest.approx(1.0)
    assert best["C"] == (None, None)

    rows2 = [("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 2.0), ("B", 2, 1.0), ("C", 3, 1.0), ("C", 4, 2.0)]
    obs2 = spark.createDataFrame([(k, D0 + dt.timedelta(days=d), x) for k, d, x in rows2],
                                 "k string, d date, x double")
    s2 = obs2.select("k").distinct()
    best2 = {r[0]: (r[1], r[2]) for r in best_partner(pairwise_correlation(obs2, s2, "k", "d", "x"), s2, "k").collect()}
    assert best2["A"][0] == "C" and best2["A"][1] == pytest.approx(0.0)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_assign_serial_dense_and_ordered(spark, parts):
    rnd = random.Random(parts)
    rows = [(i, rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, t int")
    got = assign_serial(df, ["t", "id"], num_partitions=parts).toPandas().sort_values("serial_id")
    assert list(got["serial_id"]) == list(range(1, 501))
    expect = sorted(rows, key=lambda r: (r[1], r[0]))
    assert list(got["id"]) == [r[0] for r in expect]


def test_quality_checks_on_made_up_rows(spark):
    from tessera.operators import quality

    df = spark.createDataFrame([(1, 5, None), (1, -1, "a"), (2, None, "b"), (None, 3, "c")],
                               "k int, qty int, tag string")
    rules = {"qty_positive": F.col("qty") > 0, "tag_known": F.col("tag").isin("a", "b")}
    counts = {r["rule"]: r["violations"] for r in quality.rule_violations(df, "t", rules).collect()}
    assert counts == {"qty_positive": 1, "tag_known": 1}
    broken = {r["qty"]: r["_broken"] for r in quality.failing_rows(df, rules).collect()}
    assert broken == {-1: ["qty_positive"], 3: ["tag_known"]}
    nulls = {r["column_name"]: (r["null_count"], r["row_count"]) for r in quality.null_counts(df, "t", ["k", "qty"]).collect()}
    assert nulls == {"k": (1, 4), "qty": (1, 4)}
    dups = [(r["key_text"], r["occurrences"]) for r in quality.duplicate_keys(df, "t", ["k"]).collect()]
    assert dups == [("1", 2)]
    parent = spark.createDataFrame([(1,)], "k int")
    orphan = [(r["child_value"], r["orphan_rows"]) for r in quality.orphans(df, "k", parent, "k", "fk").collect()]
    assert orphan == [(2, 1)]
    with pytest.raises(ValueError):
        quality.enforce(quality.duplicate_keys(df, "t", ["k"]), "unique k")


def test_duplicate_keys_respect_case_blanks_and_nulls(spark):
    import datetime as _d

    from tessera.operators import quality

    df = spark.createDataFrame([("A", _d.date(2024, 1, 2)), ("a", _d.date(2024, 1, 2)), ("A ", _d.date(2024, 1, 2)),
                                ("A", _d.date(2024, 1, 2)), (None, _d.date(2024, 1, 2)), (None, _d.date(2024, 1, 2))],
                               "s string, d date")
    got = [(r["key_text"], r["occurrences"]) for r in quality.duplicate_keys(df, "t", ["s", "d"]).collect()]
    assert got == [("A|2024-01-02", 2)]
