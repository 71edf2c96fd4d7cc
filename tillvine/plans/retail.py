"""Queries over the table of raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.jobs.retail_etl import publish_sales
from tillvine.operators.profiles import text_profile
from tillvine.operators.quantiles import box_plot
from tillvine.retail import inspection, revenue
from tillvine.retail.cleaning import (
    clean_sales,
    sales_with_total_and_date,
    fill_null_customers,
    sales_with_total,
)
from tillvine.session import new_work_dir
from tillvine.sources.catalog import describe_table
from tillvine.sources.datasets import RETAIL_COLUMNS, read_table

REPORT_TABLE = "retail_sales"


def retail_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw lines in a deterministic order, independent of storage layout."""
    return inspection.preview(_read_retail_lines(spark, data_dir))


def retail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length for each raw column."""
    return text_profile(_read_retail_lines(spark, data_dir), RETAIL_COLUMNS)


def retail_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity times unit price for every raw line, including returns."""
    return inspection.line_totals(_read_retail_lines(spark, data_dir))


def retail_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct invoice date string to identify unparseable values."""
    return inspection.invoice_dates(_read_retail_lines(spark, data_dir))


def retail_anonymous_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with the placeholder customer ID, flagging those where it replaced a null."""
    return inspection.anonymous_lines(_read_retail_lines(spark, data_dir))


def retail_customer_fill_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for null customer IDs after filling and real IDs that collide with the placeholder."""
    return inspection.customer_fill_check(_read_retail_lines(spark, data_dir))


def retail_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select returns by string comparison on quantity, flagging the numerically negative ones."""
    return inspection.return_lines(_read_retail_lines(spark, data_dir))


def retail_positive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select lines with a positive numeric quantity and flag whether they pass the string filter."""
    return inspection.positive_lines(_read_retail_lines(spark, data_dir))


def retail_quantity_sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often string and numeric comparisons agree on the sign of the quantity."""
    return inspection.quantity_sign_counts(_read_retail_lines(spark, data_dir))


def retail_cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total the lines that cleaning drops, keeps or cannot fully parse, per country."""
    return inspection.cleaning_reconciliation(_read_retail_lines(spark, data_dir))


def retail_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with total and date columns added and null customer IDs filled."""
    return clean_sales(_read_retail_lines(spark, data_dir))


def retail_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue, treating all anonymous buyers as one customer."""
    sales = fill_null_customers(sales_with_total(_read_retail_lines(spark, data_dir)))
    return revenue.top_customers(sales).select("position", "customer_id", "total_sum")


def retail_top_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue, excluding anonymous sales."""
    sales = sales_with_total(_read_retail_lines(spark, data_dir)).filter(
        F.isnotnull("customer_id")
    )
    return revenue.top_customers(sales).select("position", "customer_id", "total_sum")


def retail_top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue within each country."""
    sales = fill_null_customers(sales_with_total(_read_retail_lines(spark, data_dir)))
    top_customers = revenue.top_customers(sales, by=["country"])
    return top_customers.select("country", "position", "customer_id", "total_sum")


def retail_customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with a running total to show revenue concentration."""
    return revenue.customer_ranking(
        fill_null_customers(sales_with_total(_read_retail_lines(spark, data_dir)))
    )


def retail_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's purchase date range, invoice count, revenue and main country."""
    return revenue.customer_summary(
        sales_with_total_and_date(_read_retail_lines(spark, data_dir))
    )


def retail_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by country, numbering the rows by country name."""
    country_revenue = revenue.revenue_by_country(
        sales_with_total(_read_retail_lines(spark, data_dir))
    )
    return country_revenue.select("position", "country", "total_sum")


def retail_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily line counts, invoice counts and revenue, plus rolling seven-day revenue."""
    return revenue.daily_revenue(
        sales_with_total_and_date(_read_retail_lines(spark, data_dir))
    )


def retail_country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and distinct customers by country and month, with dashboard subtotals."""
    return revenue.country_month_rollup(
        sales_with_total_and_date(_read_retail_lines(spark, data_dir))
    )


def retail_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, invoice and product counts per country and overall."""
    return revenue.approx_distinct_counts(
        sales_with_total(_read_retail_lines(spark, data_dir))
    )


def retail_product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns with sales per product, using raw lines because cleaning drops returns."""
    return revenue.product_returns(_read_retail_lines(spark, data_dir))


def retail_total_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of line totals per country."""
    return box_plot(
        sales_with_total(_read_retail_lines(spark, data_dir)), ["country"], "total"
    )


def retail_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales to the catalog, then report row count, top customers and revenue by country."""
    publish_sales(
        _read_retail_lines(spark, data_dir), new_work_dir(spark, "sales"), REPORT_TABLE
    )
    return revenue.sales_report(spark.table(REPORT_TABLE))


def retail_table_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales as an external table and return its catalog metadata."""
    publish_sales(
        _read_retail_lines(spark, data_dir), new_work_dir(spark, "sales"), REPORT_TABLE
    )
    return describe_table(spark, REPORT_TABLE)


def _read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")
