"""Order history in batches, weekly bars with gaps, and team sizes against a brute-force count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same
from tessera.catalog import Tables
from tessera.plans import orders, orders_sql, prices, warehouse


def test_history_is_the_same_in_any_batches(spark, sf_mid, scratch, monkeypatch):
    monkeypatch.setattr(orders, "RANGE_IDS", 1000)
    headers = Tables(spark, sf_mid).order_headers
    history = orders.order_history(spark, scratch)
    batch = F.pmod(F.xxhash64("salesorderid", "revisionnumber"), F.lit(3))
    for part in (2, 0, 1, 0):
        orders.extend_history(history, headers.where(batch == part))
    assert_same(history.read().drop("id_range"), sf_mid, orders_sql.ORDER_HISTORY)
    before = history.partitions()
    orders.extend_history(history, headers.orderBy("salesorderid").limit(1))
    assert sum(path != before[k] for k, path in history.partitions().items()) == 1


def test_two_versions_with_one_date_leave_a_span_without_length(spark, scratch):
    day = dt.datetime(2014, 1, 2)
    rows = [(1, 2, day, 5, None, None, None, None), (1, 1, day, 1, None, None, None, None)]
    headers = spark.createDataFrame(rows, orders.VERSION.replace("valid_from", "modifieddate"))
    history = orders.order_history(spark, scratch)
    orders.extend_history(history, headers)
    got = {r.revisionnumber: (r.valid_from, r.valid_to, r.is_current) for r in history.read().collect()}
    assert got == {1: (day, day, False), 2: (day, None, True)}


def test_weekly_bars_skip_missing_values(spark):
    nan = float("nan")
    rows = [("A", dt.date(2024, 1, 1), None, 5.0, nan, 3.0, 3.0, 10), ("A", dt.date(2024, 1, 3), 2.0, nan, 1.0, nan, None, None),
            ("A", dt.date(2024, 1, 7), 4.0, 6.0, 2.0, None, 7.0, 5), ("A", dt.date(2024, 1, 8), None, nan, nan, None, None, None)]
    cur = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, "
                                      "close double, adj_close double, volume long")
    got = sorted(tuple(r) for r in prices.weekly_bars(cur).collect())
    assert got == [("A", dt.date(2024, 1, 1), 2.0, 6.0, 1.0, 3.0, 7.0, 15, 3),
                   ("A", dt.date(2024, 1, 8), None, None, None, None, None, None, 1)]


def test_team_sizes_equal_a_count_of_all_pairs(spark, sf_mid):
    # '/', '/1/', '/1/2/', '/1.5/' by hand, twice the same place, and an id that can't be decoded
    made = spark.createDataFrame([(1, None), (2, "58"), (3, "5B40"), (5, "58"), (6, "00"), (7, "")],
                                 "businessentityid long, org_node string")
    for employees in (made, Tables(spark, sf_mid).employees):
        paths = {r.businessentityid: (r.organization_node, r.org_node) for r in warehouse.with_org_path(employees).collect()}
        placed = {i: p for i, (p, node) in paths.items() if p != "/" or not node}
        for r in warehouse.team_sizes(employees).collect():
            own = placed.get(r.businessentityid)
            below = [p for p in placed.values() if own and len(p) > len(own) and p.startswith(own)]
            direct = [p for p in below if p.count("/") == own.count("/") + 1]
            assert (r.direct_reports, r.all_reports) == (len(direct), len(below)), r
        assert warehouse.team_sizes(employees).count() == len(paths)
