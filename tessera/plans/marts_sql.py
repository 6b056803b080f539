"""Reference SQL for the staging tables and marts, written for DuckDB over the raw tables."""

CURRENT_HEADERS_CTE = r"""
hdr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY salesorderid
                                 ORDER BY modifieddate DESC, revisionnumber DESC) AS rn
    FROM order_headers) WHERE rn = 1)
"""

STG_ORDER_DETAIL = "SELECT DISTINCT * FROM order_lines"

STG_ORDER_HEADER = "WITH " + CURRENT_HEADERS_CTE + "SELECT * FROM hdr"

LINE_CATEGORY_CTE = r"""
l AS (SELECT DISTINCT * FROM order_lines),
lc AS (
  SELECT l.*, coalesce(s.name, 'Unknown Category') AS category
  FROM l LEFT JOIN products p ON p.productid = l.productid
         LEFT JOIN product_subcategories s ON s.productsubcategoryid = p.productsubcategoryid)
"""

CATEGORY_REVENUE = "WITH " + LINE_CATEGORY_CTE + r"""
SELECT category, sum(orderqty * unitprice)::DECIMAL(38,4) AS total_revenue_per_category,
       sum(orderqty)::BIGINT AS number_of_orders_per_category
FROM lc GROUP BY category
"""

MONTHLY_REVENUE = r"""
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT year(modifieddate)::INTEGER AS year, month(modifieddate)::INTEGER AS month,
       sum(orderqty * unitprice)::DECIMAL(38,4) AS total_revenue_per_month,
       sum(orderqty)::BIGINT AS number_of_items_per_month
FROM l GROUP BY 1, 2
"""

SUBCATEGORY_MONTHLY_REVENUE = "WITH " + LINE_CATEGORY_CTE + r"""
SELECT category, year(modifieddate)::INTEGER AS year, month(modifieddate)::INTEGER AS month,
       sum(orderqty * unitprice)::DECIMAL(38,4) AS total_revenue, sum(orderqty)::BIGINT AS units
FROM lc GROUP BY 1, 2, 3
"""

TERRITORY_MONTHLY_DUE = "WITH " + CURRENT_HEADERS_CTE + r"""
SELECT t.name AS territory_name, year(h.modifieddate)::INTEGER AS year,
       month(h.modifieddate)::INTEGER AS month,
       sum(h.totaldue)::DECIMAL(38,4) AS total_due_per_territory_per_month
FROM hdr h LEFT JOIN sales_territories t ON t.territoryid = h.territoryid
GROUP BY 1, 2, 3
"""

TERRITORY_FISCAL_YEAR_DUE = "WITH " + CURRENT_HEADERS_CTE + r"""
SELECT t.name AS territory_name,
       year(h.orderdate + INTERVAL 6 MONTH)::INTEGER AS fiscal_year,
       sum(h.totaldue)::DECIMAL(38,4) AS total_due, count(*)::BIGINT AS order_count
FROM hdr h LEFT JOIN sales_territories t ON t.territoryid = h.territoryid
GROUP BY 1, 2
"""

SALES_FACT_BUILD = "WITH " + CURRENT_HEADERS_CTE + r"""
SELECT l.salesorderid, l.salesorderdetailid, h.orderdate, h.status, h.onlineorderflag, h.customerid, h.salespersonid,
       t.name AS territory_name, l.productid, p.name AS product_name, s.name AS subcategory_name, l.orderqty,
       l.unitprice, l.unitpricediscount,
       round(l.unitprice * (1 - l.unitpricediscount)::DECIMAL(10,4) * l.orderqty::DECIMAL(5,0), 6)::DECIMAL(38,6) AS line_total
FROM (SELECT DISTINCT * FROM order_lines) l JOIN hdr h USING (salesorderid)
LEFT JOIN products p ON p.productid = l.productid
LEFT JOIN product_subcategories s ON s.productsubcategoryid = p.productsubcategoryid
LEFT JOIN sales_territories t ON t.territoryid = h.territoryid
"""

CUSTOMER_RETENTION = "WITH " + CURRENT_HEADERS_CTE + r""",
m AS (SELECT DISTINCT customerid, date_trunc('month', orderdate)::DATE AS month FROM hdr),
c AS (SELECT customerid, min(month) AS cohort_month FROM m GROUP BY customerid),
n AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT customerid) AS active_customers, any_value(cohort_customers) AS cohort_customers
FROM m JOIN c USING (customerid) JOIN n USING (cohort_month) GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER = r"""
WITH d AS (SELECT DISTINCT salesorderid, productid FROM order_lines),
n AS (SELECT productid, count(*) AS orders FROM d GROUP BY productid),
p AS (SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS orders_together
      FROM d a JOIN d b ON a.salesorderid = b.salesorderid AND a.productid < b.productid GROUP BY ALL)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b
FROM p JOIN n x ON x.productid = product_a JOIN n y ON y.productid = product_b
"""
