"""Reference SQL for the market reports, written for DuckDB over the raw tables.

Each constant states what one report returns, independently of the Spark plan, and
the tests compare the two. Window functions that would not scale are fine here: the
SQL is a specification, run only on small data sets.
"""

# Current bars: the last loaded row per symbol file and trade date.
CURRENT_BARS_CTE = r"""
raw AS (
  SELECT regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.csv$', '') AS symbol, *
  FROM daily_bars),
cur AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
      ORDER BY loaded_at DESC, volume DESC NULLS LAST, adj_close DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               close DESC NULLS LAST) AS rn
    FROM raw WHERE trade_date IS NOT NULL) WHERE rn = 1),
fcur AS (
  SELECT symbol, trade_date, coalesce(volume, 0) AS volume,
         coalesce(adj_close, 0.0) AS adj_close FROM cur)
"""

CURRENT_BARS = "WITH " + CURRENT_BARS_CTE + "SELECT * FROM cur"

MONTHLY_STATS = "WITH " + CURRENT_BARS_CTE + r""",
g AS (
  SELECT symbol, last_day(trade_date) AS month_end,
         avg(volume) AS volume_average, avg(adj_close) AS close_price_average,
         avg(volume * adj_close) AS turnover_average,
         stddev_samp(volume) AS volume_volatility, stddev_samp(adj_close) AS close_price_volatility,
         stddev_samp(volume * adj_close) AS turnover_volatility
  FROM fcur GROUP BY 1, 2)
SELECT g.*, l.etf, l.security_name
FROM g JOIN listings l ON l.test_issue = 'N' AND l.nasdaq_symbol = g.symbol
"""

MONTHLY_STATS_TOP20 = "WITH ms AS (" + MONTHLY_STATS + r""")
SELECT symbol, month_end, volume_average, close_price_average, turnover_average,
       volume_volatility, close_price_volatility, turnover_volatility
FROM ms ORDER BY volume_average DESC, symbol, month_end LIMIT 20
"""

ACTIVE_DAY_COUNTER = "WITH " + CURRENT_BARS_CTE + r""",
f AS (
  SELECT symbol, trade_date, volume,
         lag(volume, 1, 0) OVER (PARTITION BY symbol ORDER BY trade_date) AS pv
  FROM fcur)
SELECT symbol, (count(*) + 1)::BIGINT AS longest_empty_streak,
       max(trade_date) AS longest_empty_streak_date
FROM f WHERE volume <> 0 AND pv <> 0 GROUP BY symbol
"""

LONGEST_IDLE_STREAK = "WITH " + CURRENT_BARS_CTE + r""",
f AS (
  SELECT symbol, trade_date, volume = 0 AS idle,
         sum(CASE WHEN volume <> 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS island
  FROM fcur),
runs AS (
  SELECT symbol, island, count(*) AS len, max(trade_date) AS end_date
  FROM f WHERE idle GROUP BY 1, 2)
SELECT symbol, len::BIGINT AS longest_idle_streak, end_date AS streak_end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY len DESC, end_date) AS rn FROM runs)
WHERE rn = 1
"""

LARGEST_PRICE_MOVES = "WITH " + CURRENT_BARS_CTE + r""",
ch AS (
  SELECT symbol, trade_date,
         adj_close - lag(adj_close, 1, 0.0) OVER (PARTITION BY symbol ORDER BY trade_date) AS c
  FROM cur),
kept AS (SELECT * FROM ch WHERE trade_date <> (SELECT min(trade_date) FROM cur)),
dn AS (SELECT symbol, c, trade_date FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY c, trade_date) AS rn
  FROM kept WHERE c IS NOT NULL) WHERE rn = 1),
up AS (SELECT symbol, c, trade_date FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY c DESC, trade_date) AS rn
  FROM kept WHERE c IS NOT NULL) WHERE rn = 1)
SELECT s.symbol, dn.c AS largest_price_decrease, dn.trade_date AS largest_price_decrease_date,
       up.c AS largest_price_increase, up.trade_date AS largest_price_increase_date
FROM (SELECT DISTINCT symbol FROM kept) s
LEFT JOIN dn USING (symbol) LEFT JOIN up USING (symbol)
"""

MONTHLY_P95 = "WITH " + CURRENT_BARS_CTE + r"""
SELECT symbol, last_day(trade_date) AS month_end,
       quantile_cont(adj_close, 0.95) AS actual_percentile_95,
       avg(adj_close) AS mean, stddev_samp(adj_close) AS std,
       avg(adj_close) + 2 * stddev_samp(adj_close) AS normal_distribution_percentile_95
FROM fcur GROUP BY 1, 2
"""

ETF_GRID_CTE = CURRENT_BARS_CTE + r""",
etfs AS (
  SELECT DISTINCT nasdaq_symbol AS symbol FROM listings
  WHERE test_issue = 'N' AND etf = 'Y' AND nasdaq_symbol IN (SELECT symbol FROM cur)),
eb AS (SELECT c.symbol, c.trade_date, c.adj_close FROM cur c JOIN etfs USING (symbol)),
dates AS (SELECT DISTINCT trade_date FROM eb),
means AS (SELECT symbol, avg(adj_close) AS m, min(adj_close) < max(adj_close) AS varies
          FROM eb GROUP BY symbol),
grid AS (
  SELECT d.trade_date, e.symbol, coalesce(eb.adj_close, means.m) AS price
  FROM dates d CROSS JOIN etfs e
  LEFT JOIN eb ON eb.symbol = e.symbol AND eb.trade_date = d.trade_date
  LEFT JOIN means ON means.symbol = e.symbol)
"""

ETF_PRICE_MATRIX = "WITH " + ETF_GRID_CTE + "SELECT * FROM grid"

#: A table holds 500 ETFs, in symbol order.
ETF_PRICE_TABLES = "WITH " + ETF_GRID_CTE + r"""
SELECT 'etf_prices_' || lpad(((dense_rank() OVER (ORDER BY symbol) - 1) // 500)::VARCHAR, 4, '0') AS table_name, *
FROM grid
"""

ETF_CORRELATION_MATRIX = "WITH " + ETF_GRID_CTE + r""",
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, corr(a.price, b.price) AS c
  FROM grid a JOIN grid b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
  GROUP BY 1, 2)
SELECT p.symbol_a, p.symbol_b,
       CASE WHEN coalesce(ma.varies, false) AND coalesce(mb.varies, false)
            THEN greatest(-1.0, least(1.0, p.c)) END AS correlation
FROM pairs p
LEFT JOIN means ma ON ma.symbol = p.symbol_a
LEFT JOIN means mb ON mb.symbol = p.symbol_b
"""

ETF_BEST_CORRELATION = "WITH m AS (" + ETF_CORRELATION_MATRIX + r"""),
best AS (SELECT symbol_a, symbol_b, correlation FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol_a ORDER BY correlation DESC, symbol_b) AS rn
  FROM m WHERE correlation IS NOT NULL) WHERE rn = 1),
syms AS (SELECT DISTINCT symbol_a FROM m)
SELECT s.symbol_a AS symbol, b.symbol_b AS best_partner, b.correlation
FROM syms s LEFT JOIN best b USING (symbol_a)
"""

LISTING_BAR_COVERAGE = "WITH " + CURRENT_BARS_CTE + r""",
per AS (
  SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n,
         count(*) FILTER (WHERE coalesce(volume, 0) = 0) AS z
  FROM cur GROUP BY symbol)
SELECT l.symbol, l.nasdaq_symbol, l.etf, l.test_issue, per.first_date, per.last_date,
       coalesce(per.n, 0)::BIGINT AS bar_count, coalesce(per.z, 0)::BIGINT AS zero_volume_days
FROM listings l LEFT JOIN per ON per.symbol = l.nasdaq_symbol
"""

BAR_VALIDATION = "WITH " + CURRENT_BARS_CTE + r"""
SELECT 'null_trade_date' AS rule, source_file, symbol, trade_date, loaded_at
FROM raw WHERE trade_date IS NULL
UNION ALL
SELECT 'unknown_symbol', source_file, symbol, trade_date, loaded_at
FROM raw r WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.nasdaq_symbol = r.symbol)
"""

DEFINITIONS_CTE = r"""
defs AS (
  SELECT d.key AS definition, e.key AS code, e.value ->> '$' AS label
  FROM code_dictionary, json_each(body) d, json_each(d.value) e)
"""

FLATTEN_DEFINITIONS = "WITH " + DEFINITIONS_CTE + "SELECT * FROM defs"

VALID_CTE = CURRENT_BARS_CTE + "," + DEFINITIONS_CTE + r""",
valid AS (
  SELECT * FROM listings
  WHERE test_issue = 'N'
    AND nasdaq_symbol IN (SELECT symbol FROM raw WHERE trade_date IS NOT NULL))
"""


def _distribution(column: str, definition: str) -> str:
    return "WITH " + VALID_CTE + f""",
g AS (SELECT etf, {column} AS code, count(*) AS n FROM valid GROUP BY 1, 2)
SELECT g.etf, coalesce(g.code, 'Unspecified') AS {column}, g.n AS count,
       CASE WHEN g.code IS NULL THEN 'Unspecified'
            ELSE coalesce(d.label, 'Unspecified') END AS {column}_definition
FROM g LEFT JOIN defs d ON d.definition = '{definition}' AND d.code = g.code
"""


FINANCIAL_STATUS_DISTRIBUTION = _distribution("financial_status", "Financial_Status")
MARKET_CATEGORY_DISTRIBUTION = _distribution("market_category", "Market_Category")
LISTING_EXCHANGE_DISTRIBUTION = _distribution("listing_exchange", "Listing_Exchange")

VALID_SYMBOLS = "WITH " + CURRENT_BARS_CTE + r"""
SELECT * FROM (
  SELECT * FROM listings WHERE test_issue = 'N' ORDER BY nasdaq_symbol LIMIT 3000 OFFSET 0) s
WHERE nasdaq_symbol IN (SELECT symbol FROM raw WHERE trade_date IS NOT NULL)
"""

LARGEST_DRAWDOWN = "WITH " + CURRENT_BARS_CTE + r""",
c AS (SELECT symbol, trade_date, adj_close FROM cur WHERE adj_close > 0 AND adj_close < 'inf'::DOUBLE)
SELECT symbol, drawdown, peak_date, trough_date FROM (
  SELECT b.symbol, b.adj_close / a.adj_close - 1 AS drawdown, a.trade_date AS peak_date, b.trade_date AS trough_date,
         row_number() OVER (PARTITION BY b.symbol ORDER BY b.adj_close / a.adj_close - 1, b.trade_date, a.trade_date) AS rn
  FROM c a JOIN c b ON a.symbol = b.symbol AND a.trade_date <= b.trade_date) WHERE rn = 1
"""
