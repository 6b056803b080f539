"""Reference SQL for the order history and the reconciliation, written for DuckDB over the raw tables."""

from tessera.plans.marts_sql import CURRENT_HEADERS_CTE

ORDER_HISTORY = r"""
SELECT salesorderid, revisionnumber, modifieddate AS valid_from, lead(modifieddate) OVER w AS valid_to,
       lead(salesorderid) OVER w IS NULL AS is_current, status, territoryid, subtotal, taxamt, freight
FROM (SELECT DISTINCT salesorderid, revisionnumber, modifieddate, status, territoryid, subtotal, taxamt, freight
      FROM order_headers)
WINDOW w AS (PARTITION BY salesorderid ORDER BY modifieddate, revisionnumber)
"""

SUBTOTAL_RECONCILIATION = "WITH " + CURRENT_HEADERS_CTE + r""",
t AS (
  SELECT salesorderid, round(sum(unitprice::DECIMAL(14,4) * (1 - unitpricediscount)::DECIMAL(9,4) * orderqty), 4)
                       ::DECIMAL(38,4) AS lines_total
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT coalesce(h.salesorderid, t.salesorderid) AS salesorderid,
       CASE WHEN h.salesorderid IS NULL THEN 'no_order' WHEN t.salesorderid IS NULL THEN 'no_lines'
            ELSE 'subtotal_differs' END AS problem,
       h.subtotal, t.lines_total, (h.subtotal - t.lines_total)::DECIMAL(38,4) AS difference
FROM hdr h FULL JOIN t ON t.salesorderid = h.salesorderid
WHERE h.salesorderid IS NULL OR t.salesorderid IS NULL OR h.subtotal IS DISTINCT FROM t.lines_total
"""
