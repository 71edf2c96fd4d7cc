"""Revenue reports over sales: invoice lines with a ``total`` and, where needed, a ``sale_date``.

All reports use partial aggregation before the shuffle, so a large customer or country does not
skew the next stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvine.functions.text import parse_decimal
from tillvine.operators.ordered import accumulate, row_position, running, top_k
from tillvine.retail.cleaning import sale_month

TOP_CUSTOMERS = 10
WEEK_DAYS = 7

# Floating-point sums vary slightly between runs, so round them before ranking.
RANKING_DECIMALS = 4

# HyperLogLog (HLL) sketches with 2 ** 14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def revenue_by(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``line_count`` and ``total_sum`` per group; the sum is null if all totals are."""
    return sales.groupBy(*group_cols).agg(
        F.count("*").alias("line_count"), F.sum("total").alias("total_sum")
    )


def rank_top_customers(
    customer_totals: DataFrame, k: int = TOP_CUSTOMERS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` customer totals, overall or per group, with their ``position``."""
    return top_k(customer_totals, _revenue_sort_order(), k, by)


def top_customers(
    sales: DataFrame, k: int = TOP_CUSTOMERS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` customers by revenue, overall or per group."""
    return rank_top_customers(revenue_by(sales, *by, "customer_id"), k, by)


def customer_ranking(sales: DataFrame) -> DataFrame:
    """Rank all customers by revenue, adding ``position`` and a cumulative ``running_sum``."""
    return accumulate(
        revenue_by(sales, "customer_id").drop("line_count"),
        [],
        _revenue_sort_order(),
        position=row_position(),
        running_sum=running(F.sum, F.coalesce("total_sum", F.lit(0.0))),
    )


def revenue_by_country(sales: DataFrame) -> DataFrame:
    """Compute revenue per country, with ``position`` ordered by country name, nulls first."""
    # An unpartitioned window is safe: there is one row per country regardless of sales volume.
    position = F.row_number().over(Window.orderBy("country"))
    return revenue_by(sales, "country").withColumn("position", position)


def sales_report(sales: DataFrame) -> DataFrame:
    """Union the row count, top customers and revenue by country into one report."""
    customers = top_customers(sales).withColumnRenamed("customer_id", "group_key")
    countries = revenue_by_country(sales).withColumnRenamed("country", "group_key")
    grand_total = countries.agg(
        F.lit(1).alias("position"),
        F.lit(None).cast("string").alias("group_key"),
        F.zeroifnull(F.sum("line_count")).alias("line_count"),
        F.sum("total_sum").alias("total_sum"),
    )
    return (
        grand_total.withColumn("report", F.lit("row_count"))
        .unionByName(customers.withColumn("report", F.lit("top_customers")))
        .unionByName(countries.withColumn("report", F.lit("by_country")))
        .select("report", "position", "group_key", "line_count", "total_sum")
    )


def daily_revenue(sales: DataFrame, window_days: int = WEEK_DAYS) -> DataFrame:
    """Compute line and invoice counts, revenue and the trailing ``week_sum`` per day with sales."""
    daily_totals = sales.groupBy("sale_date").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.sum("total").alias("total_sum"),
    )
    # Explode each day into the trailing windows that contain it to avoid a global sort.
    # Rows with a null sale date are dropped by the explode.
    window_end = F.explode(
        F.sequence("sale_date", F.date_add("sale_date", window_days - 1))
    )
    same_day_aggs = [
        F.max(F.when(F.col("day") == F.col("sale_date"), F.col(name))).alias(name)
        for name in ("line_count", "invoice_count", "total_sum")
    ]
    return (
        daily_totals.withColumn("day", window_end)
        .groupBy("day")
        .agg(*same_day_aggs, F.sum("total_sum").alias("week_sum"))
        .filter(F.isnotnull("line_count"))
        .withColumnRenamed("day", "sale_date")
    )


def country_month_rollup(sales: DataFrame) -> DataFrame:
    """Roll up lines, distinct customers and revenue by country and month, country, and overall."""
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("sale_month") == 1, "country")
        .otherwise("country_month")
    )
    sales_with_month = sales.withColumn("sale_month", sale_month())
    return (
        revenue_by(sales_with_month, "country", "sale_month", "customer_id")
        .rollup("country", "sale_month")
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("total_sum").alias("total_sum"),
        )
        .select(
            "level",
            "country",
            "sale_month",
            "line_count",
            "customer_count",
            "total_sum",
        )
    )


def customer_summary(sales: DataFrame) -> DataFrame:
    """Return date range, invoice count, revenue and most frequent country per non-null customer."""
    # Grouping sets produce a row per (customer, invoice) and per (customer, country) in one scan.
    # The other set's column is null in each row, so the invoice count and country min below
    # only see rows from their own grouping set.
    subtotals = (
        sales.filter(F.isnotnull("customer_id"))
        .groupingSets(
            [["customer_id", "invoice_no"], ["customer_id", "country"]],
            "customer_id",
            "invoice_no",
            "country",
        )
        .agg(
            (F.grouping("country") == 0).alias("per_country"),
            F.count("*").alias("line_count"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.sum("total").alias("total_sum"),
        )
    )
    country_sort_key = F.when(
        F.isnotnull("country"), F.struct(-F.col("line_count"), "country")
    )
    return subtotals.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("invoice_no").alias("invoice_count"),
        F.sum(F.when(F.col("per_country"), F.col("total_sum"))).alias("total_sum"),
        F.min(country_sort_key)["country"].alias("main_country"),
    )


def approx_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct customer, invoice and product counts per country and overall.

    HLL sketches are built once per country and then merged to get the overall counts.
    """
    source_cols = {
        "customer_count": "customer_id",
        "invoice_count": "invoice_no",
        "product_count": "stock_code",
    }
    # HLL sketches ignore empty strings, so hash the values first.
    sketches = sales.groupBy("country").agg(
        F.count("*").alias("line_count"),
        *(
            F.hll_sketch_agg(
                F.when(F.isnotnull(col), F.xxhash64(col)), SKETCH_BITS
            ).alias(name)
            for name, col in source_cols.items()
        ),
    )
    country_sketches = sketches.select(F.lit("country").alias("level"), "*")
    overall_sketches = sketches.agg(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("country"),
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        *(F.hll_union_agg(name).alias(name) for name in source_cols),
    )
    return country_sketches.unionByName(overall_sketches).withColumns(
        {name: F.hll_sketch_estimate(name) for name in source_cols}
    )


def product_returns(lines: DataFrame) -> DataFrame:
    """Compute sold and returned units and value, and ``return_rate``, by product from raw lines."""
    units, price = F.col("units"), F.col("price")

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))

    return (
        lines.select(
            "stock_code",
            parse_decimal(F.col("quantity")).alias("units"),
            parse_decimal(F.col("unit_price")).alias("price"),
        )
        .groupBy("stock_code")
        .agg(
            sum_if(units > 0, units).alias("sold_units"),
            sum_if(units < 0, -units).alias("returned_units"),
            sum_if(units > 0, units * price).alias("sold_value"),
            sum_if(units < 0, -units * price).alias("returned_value"),
        )
        .filter(F.col("sold_units") + F.col("returned_units") > 0)
        .withColumn("return_rate", F.try_divide("returned_units", "sold_units"))
    )


def _revenue_sort_order() -> list[Column]:
    return [
        F.round("total_sum", RANKING_DECIMALS).desc_nulls_last(),
        F.asc("customer_id"),
    ]
