"""Reference SQL for the loads and stored outputs, written for DuckDB over the raw tables."""

from tessera.plans.market_sql import CURRENT_BARS_CTE

INGEST_BARS = r"""
SELECT regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.csv$', '') AS symbol,
       trade_date, open, high, low, close, adj_close, volume, loaded_at
FROM daily_bars WHERE trade_date IS NOT NULL
"""

INGEST_LISTINGS = "SELECT * FROM listings"

SPLIT_BY_ASSET_CLASS = "WITH " + CURRENT_BARS_CTE + r"""
SELECT CASE WHEN l.etf = 'Y' THEN 'etf' ELSE 'stock' END AS asset_class,
       c.symbol, c.trade_date, c.open, c.high, c.low, c.close, c.adj_close, c.volume
FROM cur c JOIN listings l ON l.nasdaq_symbol = c.symbol AND l.test_issue = 'N' AND l.etf IN ('Y', 'N')
"""

WRITE_SYMBOL_HISTORIES = "WITH " + CURRENT_BARS_CTE + r"""
SELECT symbol, trade_date, open, high, low, close, adj_close, volume FROM cur
"""

CLUSTERED_ORDER_LINES = "SELECT DISTINCT * FROM order_lines"
