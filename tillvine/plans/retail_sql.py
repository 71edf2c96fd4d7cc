"""SQL equivalents of the queries in :mod:`tillvine.plans.retail`."""

from tillvine.plans.shared_sql import (
    BOX_PLOT_COLUMNS,
    RETAIL_LIST,
    SALES_CTES,
    parse_decimal,
    iqr_fences,
    parse_invoice_time,
    unpivot,
)
from tillvine.sources.datasets import RETAIL_COLUMNS

_UNITS = parse_decimal("quantity")
_PRICE = parse_decimal("unit_price")
_ORDER_BY_REVENUE = "ORDER BY round(total_sum, 4) DESC NULLS LAST, customer_id"

_RANKED_CTES = f"""
    customers AS (
        SELECT row_number() OVER ({_ORDER_BY_REVENUE}) AS position, *
        FROM (SELECT customer_id, count(*) AS line_count, sum(total) AS total_sum
              FROM clean GROUP BY customer_id)),
    countries AS (
        SELECT row_number() OVER (ORDER BY country NULLS FIRST) AS position, country,
               count(*) AS line_count, sum(total) AS total_sum
        FROM clean GROUP BY country)"""

PREVIEW = f"""
    SELECT (row_number() OVER (ORDER BY {RETAIL_LIST}))::int AS position, *
    FROM retail_lines QUALIFY position <= 20"""

COLUMN_PROFILE = f"""
    SELECT feature AS column_name, count(present) AS row_count,
           count(present) - count(value) AS null_count,
           count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
           count(DISTINCT value) AS distinct_count, max(length(value))::int AS max_length
    FROM (SELECT unnest({list(RETAIL_COLUMNS)}) AS feature)
    LEFT JOIN ({unpivot("retail_lines", "1 AS present", RETAIL_COLUMNS, "text")}) USING (feature)
    GROUP BY feature"""

LINE_TOTALS = f"""
    SELECT invoice_no, stock_code, quantity, unit_price, {_UNITS} * {_PRICE} AS total
    FROM retail_lines"""

INVOICE_DATES = f"""
    SELECT invoice_date, {parse_invoice_time("invoice_date")} AS invoice_time,
           invoice_time::date AS sale_date, count(*) AS line_count
    FROM retail_lines GROUP BY invoice_date"""

ANONYMOUS_LINES = """
    SELECT * REPLACE ('123456' AS customer_id), r.customer_id IS NULL AS was_null
    FROM retail_lines r WHERE r.customer_id IS NULL OR r.customer_id = '123456'"""

CUSTOMER_FILL_CHECK = """
    SELECT count(*) AS line_count, count(*) - count(customer_id) AS null_before,
           0::bigint AS null_after, count(*) FILTER (customer_id = '123456') AS placeholder_before,
           placeholder_before + null_before AS placeholder_after
    FROM retail_lines"""

RETURN_LINES = f"""
    SELECT *, coalesce({_UNITS} < 0, false) AS is_negative FROM retail_lines WHERE quantity < '0'"""

POSITIVE_LINES = (
    f"SELECT *, quantity > '0' AS is_kept FROM retail_lines WHERE {_UNITS} > 0"
)

QUANTITY_SIGN_COUNTS = f"""
    SELECT CASE WHEN quantity < '0' THEN 'below' WHEN quantity = '0' THEN 'equal'
                WHEN quantity > '0' THEN 'above' ELSE 'missing' END AS text_sign,
           CASE WHEN quantity IS NULL THEN 'missing' WHEN units IS NULL THEN 'unreadable'
                WHEN units < 0 THEN 'negative' WHEN units = 0 THEN 'zero'
                ELSE 'positive' END AS number_sign,
           count(*) AS line_count
    FROM (SELECT quantity, {_UNITS} AS units FROM retail_lines) GROUP BY ALL"""

CLEANING_RECONCILIATION = f"""
    SELECT country,
           CASE WHEN quantity IS NULL OR quantity <= '0' THEN 'dropped'
                WHEN total IS NULL THEN 'no_total'
                WHEN {parse_invoice_time("invoice_date")} IS NULL THEN 'no_date'
                ELSE 'complete' END AS outcome,
           count(*) AS line_count, count(*) - count(customer_id) AS anonymous_count,
           sum(total) AS total_sum
    FROM (SELECT *, {_UNITS} * {_PRICE} AS total FROM retail_lines) GROUP BY ALL"""

CLEAN_SALES = f"WITH {SALES_CTES} SELECT * FROM clean"

TOP_CUSTOMERS_WITH_LINES = f"""
    WITH {SALES_CTES}, {_RANKED_CTES}
    SELECT position::int AS position, customer_id, line_count, total_sum
    FROM customers WHERE position <= 10"""

TOP_CUSTOMERS = f"SELECT * EXCLUDE (line_count) FROM ({TOP_CUSTOMERS_WITH_LINES})"

TOP_KNOWN_CUSTOMERS = f"""
    WITH {SALES_CTES}
    SELECT (row_number() OVER ({_ORDER_BY_REVENUE}))::int AS position, *
    FROM (SELECT customer_id, sum(total) AS total_sum
          FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
    QUALIFY position <= 10"""

TOP_CUSTOMERS_PER_COUNTRY = f"""
    WITH {SALES_CTES}
    SELECT country, (row_number() OVER (PARTITION BY country {_ORDER_BY_REVENUE}))::int AS position,
           customer_id, total_sum
    FROM (SELECT country, customer_id, sum(total) AS total_sum FROM clean GROUP BY ALL)
    QUALIFY position <= 10"""

CUSTOMER_RANKING = f"""
    WITH {SALES_CTES}, {_RANKED_CTES}
    SELECT customer_id, total_sum, position,
           sum(coalesce(total_sum, 0)) OVER (ORDER BY position) AS running_sum
    FROM customers"""

CUSTOMER_SUMMARY = f"""
    WITH {SALES_CTES},
    main AS (
        SELECT customer_id, country AS main_country FROM sales WHERE country IS NOT NULL
        GROUP BY customer_id, country
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1)
    SELECT customer_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
           count(DISTINCT invoice_no) AS invoice_count, sum(total) AS total_sum, main_country
    FROM sales LEFT JOIN main USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL"""

REVENUE_BY_COUNTRY = f"""
    WITH {SALES_CTES}, {_RANKED_CTES} SELECT position::int AS position, country, total_sum FROM countries"""

DAILY_REVENUE = f"""
    WITH {SALES_CTES}
    SELECT sale_date, count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
           sum(total) AS total_sum,
           sum(sum(total)) OVER (ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING) AS week_sum
    FROM sales WHERE sale_date IS NOT NULL GROUP BY sale_date"""

COUNTRY_MONTH_ROLLUP = f"""
    WITH {SALES_CTES}
    SELECT CASE grouping(country, sale_month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country'
                ELSE 'all' END AS level,
           country, sale_month, count(*) AS line_count,
           count(DISTINCT customer_id) AS customer_count, sum(total) AS total_sum
    FROM (SELECT *, date_trunc('month', sale_date)::date AS sale_month FROM sales)
    GROUP BY ROLLUP (country, sale_month) HAVING count(*) > 0"""

PRODUCT_RETURNS = f"""
    SELECT stock_code,
           coalesce(sum(units) FILTER (units > 0), 0) AS sold_units,
           coalesce(sum(-units) FILTER (units < 0), 0) AS returned_units,
           coalesce(sum(units * price) FILTER (units > 0), 0) AS sold_value,
           coalesce(sum(-units * price) FILTER (units < 0), 0) AS returned_value,
           returned_units / nullif(sold_units, 0) AS return_rate
    FROM (SELECT stock_code, {_UNITS} AS units, {_PRICE} AS price FROM retail_lines)
    WHERE units <> 0 GROUP BY stock_code"""

TOTAL_BOX_PLOTS = f"""
    WITH {SALES_CTES},
    totals AS (SELECT country, total AS value FROM sales WHERE total IS NOT NULL),
    boxes AS ({iqr_fences("totals", "country")})
    SELECT b.country, {BOX_PLOT_COLUMNS}
    FROM totals t JOIN boxes b ON t.country IS NOT DISTINCT FROM b.country GROUP BY ALL"""

SALES_REPORT = f"""
    WITH {SALES_CTES}, {_RANKED_CTES}
    SELECT 'row_count' AS report, 1 AS position, NULL::text AS group_key, count(*) AS line_count,
           sum(total) AS total_sum
    FROM clean
    UNION ALL
    SELECT 'top_customers', position::int, customer_id, line_count, total_sum
    FROM customers WHERE position <= 10
    UNION ALL
    SELECT 'by_country', position::int, country, line_count, total_sum FROM countries"""

TABLE_DESCRIPTION = f"""
    WITH {SALES_CTES}
    SELECT position::int AS position, col_name,
           CASE col_name WHEN 'total' THEN 'double' WHEN 'sale_date' THEN 'date'
                ELSE 'string' END AS data_type,
           'EXTERNAL' AS table_type, 'parquet' AS provider,
           (SELECT count(*) FROM sales) AS row_count
    FROM (SELECT unnest(range(1, 11)) AS position,
                 unnest({[*RETAIL_COLUMNS, "total", "sale_date"]}) AS col_name)"""
