"""Reference SQL for the warehouse views, written for DuckDB over the raw tables.

Lists are unnested with ``unnest``; an empty phone or e-mail list is replaced by a
one-NULL list first, which is what an outer unnest means.
"""

def channels(base: str) -> str:
    """CTE chain giving one row per address x phone x e-mail of each row of ``base``.

    One ``unnest`` per step: several in one SELECT would be zipped, not combined.
    """
    return f"""
base AS ({base}),
s1 AS (SELECT *, unnest(addresses) AS a FROM base),
s2 AS (SELECT *, unnest(CASE WHEN len(phones) = 0 THEN [NULL] ELSE phones END) AS ph FROM s1),
x AS (SELECT *, unnest(CASE WHEN len(emails) = 0 THEN [NULL] ELSE emails END) AS email_address
      FROM s2)
"""


ADDRESS = r"""a.address_line1, a.address_line2, a.city, a.state_province, a.postal_code,
  a.country_region"""

EMPLOYEE_DIRECTORY = "WITH " + channels(
    "SELECT e.jobtitle, p.* FROM employees e JOIN people p USING (businessentityid)") + r"""
SELECT businessentityid, title, firstname, middlename, lastname, suffix, jobtitle,
  ph.phone_number, ph.phone_type, email_address, emailpromotion, """ + ADDRESS + r""",
  additionalcontactinfo
FROM x
"""

INDIVIDUAL_CUSTOMERS = "WITH " + channels("SELECT * FROM people WHERE persontype = 'IN'") + r"""
SELECT businessentityid, title, firstname, middlename, lastname, suffix,
  ph.phone_number, ph.phone_type, email_address, emailpromotion, a.address_type, """ + ADDRESS + r""",
  demographics
FROM x
"""

SALES_PEOPLE_DIRECTORY = "WITH " + channels(
    "SELECT s.territoryid AS sp_territoryid, s.salesquota, s.salesytd AS sp_salesytd, "
    "s.saleslastyear AS sp_saleslastyear, e.jobtitle, p.* "
    "FROM sales_people s JOIN employees e USING (businessentityid) "
    "JOIN people p USING (businessentityid)") + r"""
SELECT businessentityid, title, firstname, middlename, lastname, suffix, jobtitle,
  ph.phone_number, ph.phone_type, email_address, emailpromotion, """ + ADDRESS + r""",
  t.name AS territory_name, t.territory_group, salesquota,
  sp_salesytd AS salesytd, sp_saleslastyear AS saleslastyear
FROM x LEFT JOIN sales_territories t ON t.territoryid = x.sp_territoryid
"""

DEPARTMENT_ROWS = r"""
WITH x AS (
  SELECT p.businessentityid, p.title, p.firstname, p.middlename, p.lastname, p.suffix, e.jobtitle,
         unnest(e.department_history) AS d
  FROM employees e JOIN people p USING (businessentityid))
"""

EMPLOYEE_CURRENT_DEPARTMENT = DEPARTMENT_ROWS + r"""
SELECT businessentityid, title, firstname, middlename, lastname, suffix, jobtitle,
  d.department_name AS department, d.group_name, d.startdate
FROM x WHERE d.enddate IS NULL
"""

EMPLOYEE_DEPARTMENT_HISTORY = DEPARTMENT_ROWS + r"""
SELECT businessentityid, title, firstname, middlename, lastname, suffix,
  d.department_name AS department, d.group_name, d.shift_name AS shift, d.startdate, d.enddate
FROM x
"""

FISCAL_YEAR_SALES = r"""
WITH hdr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY salesorderid
                                 ORDER BY modifieddate DESC, revisionnumber DESC) AS rn
    FROM order_headers) WHERE rn = 1)
SELECT h.salespersonid,
  p.firstname || ' ' || coalesce(p.middlename || ' ', '') || p.lastname AS full_name,
  e.jobtitle, t.name AS sales_territory,
  year(h.orderdate + INTERVAL 6 MONTH)::INTEGER AS fiscal_year,
  sum(h.subtotal)::DECIMAL(38,4) AS sales_total
FROM hdr h
JOIN sales_people s ON s.businessentityid = h.salespersonid
JOIN employees e ON e.businessentityid = h.salespersonid
JOIN people p ON p.businessentityid = h.salespersonid
JOIN sales_territories t ON t.territoryid = s.territoryid
GROUP BY 1, 2, 3, 4, 5
"""

FISCAL_YEAR_PIVOT = "WITH fs AS (" + FISCAL_YEAR_SALES + r""")
SELECT salespersonid, full_name, jobtitle, sales_territory,
  sum(sales_total) FILTER (WHERE fiscal_year = 2012)::DECIMAL(38,4) AS fy2012,
  sum(sales_total) FILTER (WHERE fiscal_year = 2013)::DECIMAL(38,4) AS fy2013,
  sum(sales_total) FILTER (WHERE fiscal_year = 2014)::DECIMAL(38,4) AS fy2014
FROM fs GROUP BY 1, 2, 3, 4
"""

STATE_COUNTRY = r"""
WITH a AS (SELECT unnest(addresses) AS a FROM people),
s AS (
  SELECT a.state_province_code, a.country_region_code,
         min(a.state_province) AS state_province, min(a.country_region) AS country_region
  FROM a WHERE a.state_province_code IS NOT NULL GROUP BY 1, 2),
t AS (SELECT countryregioncode, count(*) AS n, min(name) AS name FROM sales_territories GROUP BY 1)
SELECT s.state_province_code, s.state_province,
  CASE WHEN t.n = 1 THEN t.name END AS territory_name, s.country_region_code, s.country_region
FROM s LEFT JOIN t ON t.countryregioncode = s.country_region_code
"""
