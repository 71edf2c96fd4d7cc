"""Expressions and CTEs shared by the SQL queries."""

from tillvine.sources.datasets import MEASUREMENTS, RETAIL_COLUMNS

MEASUREMENT_LIST = ", ".join(MEASUREMENTS)
RETAIL_LIST = ", ".join(RETAIL_COLUMNS)


def parse_decimal(expr: str) -> str:
    """Build an expression that parses a decimal string as a double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS double) END"


def nan_to_null(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def parse_invoice_time(expr: str) -> str:
    """Build an expression that parses a month/day/year hour:minute timestamp, or null if invalid."""
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4}) ([01]?\d|2[0-3]):([0-5]\d)$"
    month, day, year, hour, minute = (
        f"regexp_extract({expr}, '{pattern}', {group})" for group in range(1, 6)
    )
    century = f"CASE WHEN length({year}) = 4 THEN '' WHEN {year} < '50' THEN '20' ELSE '19' END"
    date = f"{century} || nullif({year}, '0000') || '-' || {month} || '-' || {day}"
    return f"try_cast({date} || ' ' || {hour} || ':' || {minute} || ':00' AS timestamp)"


def select_sales(table: str) -> str:
    """Build a query for sales lines with total and date added; null customer IDs are not filled."""
    return f"""
        SELECT *,
               {parse_decimal("quantity")} * {parse_decimal("unit_price")} AS total,
               ({parse_invoice_time("invoice_date")})::date AS sale_date
        FROM {table} WHERE quantity > '0'"""


def fill_null_customers(table: str) -> str:
    """Build a query that replaces null customer IDs with the placeholder ID."""
    return f"SELECT * REPLACE (coalesce(customer_id, '123456') AS customer_id) FROM {table}"


def unpivot(
    table: str, id_exprs: str, columns: tuple[str, ...], value_type: str = "double"
) -> str:
    """Build a query that unpivots ``columns`` into ``feature`` and ``value``, keeping nulls."""
    values = ", ".join(f"{name}::{value_type}" for name in columns)
    return f"""
        SELECT {id_exprs}, unnest({list(columns)}) AS feature, unnest([{values}]) AS value
        FROM {table}"""


def iqr_fences(table: str, by: str) -> str:
    """Build a query for the quartiles and IQR fences of the ``value`` column per group."""
    return f"""
        SELECT {by}, count(*) AS value_count, quantile_cont(value, 0.25) AS q1,
               quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) - 1e-9 AS fence_low, q3 + 1.5 * (q3 - q1) + 1e-9 AS fence_high
        FROM {table} GROUP BY {by}"""


def rank_auc(table: str, by: str, score_expr: str = "score") -> str:
    """Build a query for label counts and AUC per group, using the rank sum of the positives."""
    return f"""
        SELECT {by}, count(*) FILTER (label = 1) AS positive_count,
               count(*) FILTER (label = 0) AS negative_count,
               (sum(mid_rank * label) - positive_count * (positive_count + 1) / 2)
                   / nullif(positive_count * negative_count, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {by} ORDER BY {score_expr})
                      + (count(*) OVER (PARTITION BY {by}, {score_expr}) - 1) / 2 AS mid_rank
            FROM {table})
        GROUP BY {by}"""


BOX_PLOT_COLUMNS = """
    value_count, q1, median, q3,
    min(value) FILTER (value >= fence_low) AS whisker_low,
    max(value) FILTER (value <= fence_high) AS whisker_high,
    count(*) FILTER (value NOT BETWEEN fence_low AND fence_high) AS outlier_count"""

SALES_CTES = f"sales AS ({select_sales('retail_lines')}), clean AS ({fill_null_customers('sales')})"

WINES_CTE = """
    wines AS (
        SELECT *, coalesce(quality >= 7, false)::int AS label
        FROM (SELECT *, 1 AS is_red FROM wine_red UNION ALL SELECT *, 0 FROM wine_white))"""

_AUC = nan_to_null("metrics['auc']")
RUNS_CTE = f"runs AS (SELECT *, {_AUC} AS auc FROM ml_runs)"

VERSIONS_CTE = """
    versions AS (
        SELECT model_name, model_version, arg_max(run_id, event_seq) AS run_id,
               lower(arg_max(stage, event_seq)) AS stage
        FROM model_events GROUP BY ALL),
    staged AS (
        SELECT stage, max(model_version) AS model_version, arg_max(run_id, model_version) AS run_id
        FROM versions WHERE model_name = 'wine_quality' GROUP BY stage)"""
