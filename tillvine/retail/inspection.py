"""Profile raw invoice lines and report the effects of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvine.functions.dates import parse_month_first_timestamp
from tillvine.functions.text import parse_decimal
from tillvine.operators.ordered import top_k
from tillvine.retail.cleaning import (
    PLACEHOLDER_CUSTOMER,
    fill_null_customers,
    is_sale,
    line_total,
    sale_date,
)

PREVIEW_ROWS = 20


def preview(lines: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first lines, ordered by invoice and then all other columns for determinism."""
    first_rows = top_k(
        lines, [F.asc_nulls_last(name) for name in lines.columns], num_rows
    )
    return first_rows.select("position", *lines.columns)


def line_totals(lines: DataFrame) -> DataFrame:
    """Compute the signed ``total`` of every line, including returns."""
    return lines.select(
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        line_total().alias("total"),
    )


def invoice_dates(lines: DataFrame) -> DataFrame:
    """Count lines per distinct date string and parse each string once."""
    return (
        lines.groupBy("invoice_date")
        .agg(F.count("*").alias("line_count"))
        .withColumn("invoice_time", parse_month_first_timestamp(F.col("invoice_date")))
        .withColumn("sale_date", F.col("invoice_time").cast("date"))
        .select("invoice_date", "invoice_time", "sale_date", "line_count")
    )


def anonymous_lines(lines: DataFrame) -> DataFrame:
    """Return lines with the placeholder customer after filling; ``was_null`` flags filled rows."""
    customer_id = F.col("customer_id")
    return _fill_and_flag_customers(
        lines.filter(customer_id.isNull() | (customer_id == PLACEHOLDER_CUSTOMER))
    )


def customer_fill_check(lines: DataFrame) -> DataFrame:
    """Return one row counting null and placeholder customer IDs before and after filling."""
    was_null = F.col("was_null")
    is_placeholder = F.col("customer_id") == PLACEHOLDER_CUSTOMER
    return _fill_and_flag_customers(lines).agg(
        F.count("*").alias("line_count"),
        F.count_if(was_null).alias("null_before"),
        F.count_if(F.isnull("customer_id")).alias("null_after"),
        F.count_if(is_placeholder & ~was_null).alias("placeholder_before"),
        F.count_if(is_placeholder).alias("placeholder_after"),
    )


def return_lines(lines: DataFrame) -> DataFrame:
    """Select lines whose quantity string sorts before ``'0'``; ``is_negative`` flags values < 0."""
    is_negative = F.coalesce(parse_decimal(F.col("quantity")) < 0, F.lit(False))
    return lines.filter(F.col("quantity") < "0").withColumn("is_negative", is_negative)


def positive_lines(lines: DataFrame) -> DataFrame:
    """Select lines with a positive parsed quantity; ``is_kept`` flags those passing ``is_sale``."""
    return lines.filter(parse_decimal(F.col("quantity")) > 0).withColumn(
        "is_kept", is_sale()
    )


def quantity_sign_counts(lines: DataFrame) -> DataFrame:
    """Count lines by how the quantity compares to zero, both as a string and as a number."""
    raw_quantity = F.col("quantity")
    parsed_quantity = parse_decimal(raw_quantity)
    text_sign = (
        F.when(raw_quantity.isNull(), "missing")
        .when(raw_quantity < "0", "below")
        .when(raw_quantity == "0", "equal")
        .otherwise("above")
    )
    number_sign = (
        F.when(raw_quantity.isNull(), "missing")
        .when(parsed_quantity < 0, "negative")
        .when(parsed_quantity == 0, "zero")
        .when(parsed_quantity > 0, "positive")
        .otherwise("unreadable")
    )
    # Quantity has low cardinality, so pre-aggregating avoids nearly all of the parsing.
    return (
        lines.groupBy("quantity")
        .count()
        .groupBy(text_sign.alias("text_sign"), number_sign.alias("number_sign"))
        .agg(F.sum("count").alias("line_count"))
    )


def cleaning_reconciliation(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and totals by country and cleaning outcome."""
    outcome = (
        F.when(~F.coalesce(is_sale(), F.lit(False)), "dropped")
        .when(F.isnull("total"), "no_total")
        .when(sale_date().isNull(), "no_date")
        .otherwise("complete")
    )
    return (
        lines.withColumn("total", line_total())
        .groupBy("country", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("customer_id")).alias("anonymous_count"),
            F.sum("total").alias("total_sum"),
        )
    )


def _fill_and_flag_customers(lines: DataFrame) -> DataFrame:
    return fill_null_customers(lines.withColumn("was_null", F.isnull("customer_id")))
