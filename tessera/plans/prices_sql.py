"""Reference SQL for the price tables, written for DuckDB over the raw tables."""

from tessera.plans.market_sql import CURRENT_BARS_CTE

WEEKLY_BARS = "WITH " + CURRENT_BARS_CTE + r""",
v AS (
  SELECT symbol, trade_date, volume, CASE WHEN NOT isnan(open) THEN open END AS open,
         CASE WHEN NOT isnan(high) THEN high END AS high, CASE WHEN NOT isnan(low) THEN low END AS low,
         CASE WHEN NOT isnan(close) THEN close END AS close,
         CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adj_close
  FROM cur)
SELECT symbol, date_trunc('week', trade_date)::DATE AS week_start,
       first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) FILTER (close IS NOT NULL) AS close,
       last(adj_close ORDER BY trade_date) FILTER (adj_close IS NOT NULL) AS adj_close,
       sum(volume)::BIGINT AS volume, count(*) AS trading_days
FROM v GROUP BY 1, 2
"""

PRICE_INDICATORS = "WITH " + CURRENT_BARS_CTE + r""",
p AS (
  SELECT symbol, trade_date, adj_close, row_number() OVER w AS bar,
         adj_close / lag(adj_close) OVER w - 1 AS daily_return
  FROM cur WHERE adj_close > 0 AND isfinite(adj_close)
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, adj_close, daily_return,
       CASE WHEN bar >= 20 THEN avg(adj_close) OVER short END AS average_20,
       CASE WHEN bar >= 200 THEN avg(adj_close) OVER long END AS average_200,
       CASE WHEN bar >= 21 THEN stddev_samp(daily_return) OVER short END AS volatility_20
FROM p
WINDOW short AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
       long AS (PARTITION BY symbol ORDER BY trade_date ROWS 199 PRECEDING)
"""
