"""Reference SQL for the load-time transforms, written for DuckDB over the raw tables."""

from tessera.plans.marts_sql import CURRENT_HEADERS_CTE

ASSIGN_SERIAL = "WITH " + CURRENT_HEADERS_CTE + r"""
SELECT salesorderid, row_number() OVER (ORDER BY orderdate, salesorderid)::BIGINT AS serial_id FROM hdr
"""

ORDER_LINE_TOTALS = r"""
SELECT salesorderid, salesorderdetailid,
  coalesce(round(unitprice::DECIMAL(19,4) * (1 - unitpricediscount)::DECIMAL(10,4)
                 * orderqty::DECIMAL(5,0), 6), 0)::DECIMAL(38,6) AS linetotal
FROM (SELECT DISTINCT * FROM order_lines)
"""

ORDER_HEADER_COMPUTED = "WITH " + CURRENT_HEADERS_CTE + r"""
SELECT salesorderid, 'SO' || salesorderid::VARCHAR AS salesordernumber,
  coalesce(subtotal + taxamt + freight, 0)::DECIMAL(38,4) AS totaldue_computed,
  totaldue AS totaldue_stored,
  coalesce(totaldue = coalesce(subtotal + taxamt + freight, 0), false) AS matches
FROM hdr
"""

CASCADE_DELETE_ORDERS = "WITH " + CURRENT_HEADERS_CTE + r"""
SELECT * FROM (SELECT DISTINCT * FROM order_lines) l
WHERE l.salesorderid NOT IN (SELECT salesorderid FROM hdr WHERE status = 6)
"""

TERRITORY_SALES_REFRESH = "WITH " + CURRENT_HEADERS_CTE + r""",
s AS (SELECT territoryid, sum(subtotal) AS total FROM hdr
      WHERE orderdate::DATE BETWEEN DATE '2013-07-01' AND DATE '2014-06-30' AND territoryid IS NOT NULL
      GROUP BY territoryid)
SELECT t.territoryid, t.name, coalesce(s.total, t.salesytd)::DECIMAL(38,4) AS salesytd, t.saleslastyear
FROM sales_territories t LEFT JOIN s USING (territoryid)
"""
