"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from conftest import rows_of
from tessera.plans import loads, market, marts, warehouse

QUERIES = {
    "current_bars": market.run_current_bars,
    "active_day_counter": market.run_active_day_counter,
    "longest_idle_streak": market.run_longest_idle_streak,
    "largest_price_moves": market.run_largest_price_moves,
    "etf_correlation_matrix": market.run_etf_correlation_matrix,
    "category_revenue": marts.run_category_revenue,
    "assign_serial": loads.run_assign_serial,
    "fiscal_year_pivot": warehouse.run_fiscal_year_pivot,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_for_any_partition_count(spark, sf_mid, name):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = QUERIES[name](spark, sf_mid).toPandas()
            results.append(rows_of(df, list(df.columns)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    a, b = results
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u)))
