"""Reference SQL for the stored runs, written for DuckDB over the raw tables."""

from tessera.plans.marts_sql import MONTHLY_REVENUE

BACKFILL_MONTHLY_REVENUE = "SELECT * FROM (" + MONTHLY_REVENUE + r""") m
WHERE make_date(year, month, 1) >= DATE '2011-01-01' AND make_date(year, month, 1) < DATE '2024-01-01'
"""

from tessera.plans import market_sql as _m
from tessera.plans import marts_sql as _d
from tessera.plans.ingest_sql import INGEST_BARS, INGEST_LISTINGS


def _counts(label: str, parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count"
        for name, sql in parts.items())


MARKET_ANALYSIS_RUN = _counts("result", {
    "ingest_bars": INGEST_BARS,
    "ingest_listings": INGEST_LISTINGS,
    "flatten_definitions": _m.FLATTEN_DEFINITIONS,
    "financial_status_distribution": _m.FINANCIAL_STATUS_DISTRIBUTION,
    "market_category_distribution": _m.MARKET_CATEGORY_DISTRIBUTION,
    "listing_exchange_distribution": _m.LISTING_EXCHANGE_DISTRIBUTION,
    "monthly_stats": _m.MONTHLY_STATS,
    "active_day_counter": _m.ACTIVE_DAY_COUNTER,
    "largest_price_moves": _m.LARGEST_PRICE_MOVES,
    "etf_price_matrix": _m.ETF_PRICE_MATRIX,
    "etf_best_correlation": _m.ETF_BEST_CORRELATION,
    "monthly_p95": _m.MONTHLY_P95,
})

MART_BUILD = _counts("model", {
    "stg_order_detail": _d.STG_ORDER_DETAIL,
    "stg_order_header": _d.STG_ORDER_HEADER,
    "category_revenue": _d.CATEGORY_REVENUE,
    "monthly_revenue": _d.MONTHLY_REVENUE,
    "territory_monthly_due": _d.TERRITORY_MONTHLY_DUE,
})

MART_VIEWS = _counts("view_name", {
    "category_revenue": _d.CATEGORY_REVENUE,
    "monthly_revenue": _d.MONTHLY_REVENUE,
    "territory_monthly_due": _d.TERRITORY_MONTHLY_DUE,
})

ORDER_HEADER_CURRENT = "WITH " + _d.CURRENT_HEADERS_CTE + r"""
SELECT salesorderid, revisionnumber, orderdate, status, territoryid, salespersonid, subtotal,
       taxamt, freight, totaldue, rowguid, modifieddate FROM hdr
"""
