"""Batch and streaming transformations that clean raw, string-typed invoice lines into sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.functions.dates import parse_month_first_date
from tillvine.functions.text import parse_decimal
from tillvine.sources.datasets import SCHEMAS

# Customer ID assigned to all anonymous purchases.
PLACEHOLDER_CUSTOMER = "123456"

SALES_SCHEMA = f"{SCHEMAS['retail_lines']}, total double, sale_date date"


def is_sale() -> Column:
    """Check whether the quantity string sorts after ``'0'``, to exclude negatives and zero.

    The comparison is lexicographic rather than numeric, which allows predicate pushdown. It keeps
    ``00`` and ``n/a`` and drops ``+3``; ``inspection.quantity_sign_counts`` counts such cases.
    """
    return F.col("quantity") > "0"


def line_total() -> Column:
    """Return quantity times unit price, or null if either is not a valid decimal."""
    return parse_decimal(F.col("quantity")) * parse_decimal(F.col("unit_price"))


def sale_date() -> Column:
    """Parse the invoice date, returning null if it is invalid."""
    return parse_month_first_date(F.col("invoice_date"))


def sale_month() -> Column:
    """Truncate ``sale_date`` to the first day of the month."""
    return F.trunc("sale_date", "month")


def sales_with_total(lines: DataFrame) -> DataFrame:
    """Filter invoice lines to sales and add ``total``."""
    return lines.filter(is_sale()).withColumn("total", line_total())


def sales_with_total_and_date(lines: DataFrame) -> DataFrame:
    """Filter to sales and add ``total`` and ``sale_date``, leaving null customer IDs unfilled."""
    return sales_with_total(lines).withColumn("sale_date", sale_date())


def fill_null_customers(lines: DataFrame) -> DataFrame:
    """Fill null customer IDs with the placeholder. Empty strings are left unchanged."""
    return lines.na.fill({"customer_id": PLACEHOLDER_CUSTOMER})


def clean_sales(lines: DataFrame) -> DataFrame:
    """Drop returns, add ``total`` and ``sale_date``, and fill null customer IDs."""
    return fill_null_customers(sales_with_total_and_date(lines))
