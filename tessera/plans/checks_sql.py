"""Reference SQL for the data tests, written for DuckDB over the raw tables."""

CHECK_NOT_NULL = r"""
SELECT 'order_headers' AS table_name, 'salesorderid' AS column_name,
       count(*) FILTER (WHERE salesorderid IS NULL) AS null_count, count(*) AS row_count FROM order_headers
UNION ALL SELECT 'order_headers', 'orderdate', count(*) FILTER (WHERE orderdate IS NULL), count(*) FROM order_headers
UNION ALL SELECT 'order_lines', 'salesorderid', count(*) FILTER (WHERE salesorderid IS NULL), count(*) FROM order_lines
UNION ALL SELECT 'order_lines', 'salesorderdetailid', count(*) FILTER (WHERE salesorderdetailid IS NULL), count(*) FROM order_lines
UNION ALL SELECT 'order_lines', 'productid', count(*) FILTER (WHERE productid IS NULL), count(*) FROM order_lines
UNION ALL SELECT 'daily_bars', 'trade_date', count(*) FILTER (WHERE trade_date IS NULL), count(*) FROM daily_bars
"""

CHECK_UNIQUE = r"""
SELECT 'order_headers' AS table_name, salesorderid::VARCHAR AS key_text, count(*) AS occurrences
FROM order_headers WHERE salesorderid IS NOT NULL GROUP BY salesorderid HAVING count(*) > 1
UNION ALL
SELECT 'order_lines', salesorderid::VARCHAR || '|' || salesorderdetailid::VARCHAR, count(*)
FROM order_lines WHERE salesorderid IS NOT NULL AND salesorderdetailid IS NOT NULL
GROUP BY salesorderid, salesorderdetailid HAVING count(*) > 1
UNION ALL
SELECT 'daily_bars', source_file || '|' || strftime(trade_date, '%Y-%m-%d'), count(*)
FROM daily_bars WHERE source_file IS NOT NULL AND trade_date IS NOT NULL
GROUP BY source_file, trade_date HAVING count(*) > 1
UNION ALL
SELECT 'listings', symbol, count(*) FROM listings WHERE symbol IS NOT NULL
GROUP BY symbol HAVING count(*) > 1
"""


def _fk(name: str, child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"""
SELECT '{name}' AS fk_name, c.{ccol}::BIGINT AS child_value, count(*)::BIGINT AS orphan_rows
FROM {child} c WHERE c.{ccol} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})
GROUP BY c.{ccol}"""


CHECK_FOREIGN_KEYS = "\nUNION ALL".join([
    _fk("order_lines.salesorderid", "order_lines", "salesorderid", "order_headers", "salesorderid"),
    _fk("order_lines.productid", "order_lines", "productid", "products", "productid"),
    _fk("order_headers.territoryid", "order_headers", "territoryid", "sales_territories", "territoryid"),
    _fk("order_headers.salespersonid", "order_headers", "salespersonid", "sales_people", "businessentityid"),
    _fk("products.productsubcategoryid", "products", "productsubcategoryid",
        "product_subcategories", "productsubcategoryid"),
    _fk("sales_people.territoryid", "sales_people", "territoryid", "sales_territories", "territoryid"),
    _fk("sales_people.businessentityid", "sales_people", "businessentityid", "people", "businessentityid"),
    _fk("employees.businessentityid", "employees", "businessentityid", "people", "businessentityid"),
    _fk("job_candidates.businessentityid", "job_candidates", "businessentityid",
        "employees", "businessentityid"),
])


def _rule(name: str, table: str, cond: str) -> str:
    return (f"SELECT '{name}' AS rule, '{table}' AS table_name, "
            f"count(*) FILTER (WHERE NOT coalesce({cond}, true))::BIGINT AS violations FROM {table}")


CHECK_ROW_RULES = "\nUNION ALL ".join([
    _rule("line_orderqty_positive", "order_lines", "orderqty > 0"),
    _rule("line_unitprice_nonnegative", "order_lines", "unitprice >= 0"),
    _rule("line_discount_nonnegative", "order_lines", "unitpricediscount >= 0"),
    _rule("header_duedate_not_before_order", "order_headers", "duedate >= orderdate"),
    _rule("header_shipdate_not_before_order", "order_headers", "shipdate >= orderdate"),
    _rule("header_status_range", "order_headers", "status BETWEEN 1 AND 8"),
    _rule("header_amounts_nonnegative", "order_headers", "subtotal >= 0 AND taxamt >= 0 AND freight >= 0"),
    _rule("product_prices_nonnegative", "products", "listprice >= 0 AND standardcost >= 0"),
    _rule("product_sell_dates", "products", "sellenddate >= sellstartdate"),
    _rule("product_line", "products", "upper(rtrim(productline)) IN ('S', 'T', 'M', 'R')"),
    _rule("product_class", "products", "upper(rtrim(class)) IN ('L', 'M', 'H')"),
    _rule("product_style", "products", "upper(rtrim(style)) IN ('W', 'M', 'U')"),
])
