"""Read and validate the source CSV files containing invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.functions.text import split_csv_line, is_blank, is_decimal
from tillvine.operators.joins import lookup
from tillvine.retail.cleaning import sale_date
from tillvine.sources.datasets import RETAIL_COLUMNS
from tillvine.sources.files import read_csv_text

# Expected CSV header, in the same order as RETAIL_COLUMNS.
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)


def read_deliveries(
    spark: SparkSession, source_dir: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read the invoice lines under ``source_dir`` as string columns, with their ``file_path``."""
    records = read_csv_text(spark, source_dir, HEADER.split(","), only=only)
    return records.toDF("file_path", *RETAIL_COLUMNS)


def read_without_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all lines, including headers, into columns ``_c0`` to ``_c7`` for inspection."""
    columns = [f"_c{index}" for index in range(len(RETAIL_COLUMNS))]
    return read_csv_text(spark, source_dir, columns, header=False).drop("file_path")


def filter_record_lines(file_lines: DataFrame) -> DataFrame:
    """Drop each file's first line and blank lines, and add its ``header`` to the remaining rows."""
    line_text = F.col("line_text")
    records = file_lines.filter((F.col("line_no") > 1) & ~is_blank(line_text))
    # Headers can differ, e.g. when quoted. Skip the join if they all match the expected header.
    nonstandard_headers = file_lines.filter(
        (F.col("line_no") == 1) & (line_text != HEADER)
    )
    if nonstandard_headers.isEmpty():
        return records.withColumn("header", F.lit(HEADER))
    headers = nonstandard_headers.select("file_path", line_text.alias("header"))
    return lookup(records, headers, ["file_path"]).na.fill({"header": HEADER})


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into columns and add the first rejection ``reason``, or null if valid."""
    rejection_reason = (
        F.when(F.col("line_text") == F.col("header"), "repeated_header")
        .when(F.size("fields") != len(RETAIL_COLUMNS), "field_count")
        .when(~is_decimal(F.col("quantity")), "bad_quantity")
        .when(~is_decimal(F.col("unit_price")), "bad_price")
        .when(sale_date().isNull(), "bad_date")
    )
    # Use explode as a pushdown barrier: a downstream filter on the reason would be pushed below a
    # plain projection and split the line again for every field it references.
    return (
        lines.withColumn(
            "fields", F.explode(F.array(split_csv_line(F.col("line_text"), ",")))
        )
        .withColumns(
            {name: F.get("fields", index) for index, name in enumerate(RETAIL_COLUMNS)}
        )
        .withColumn("reason", rejection_reason)
        .withColumns(
            {name: F.nullif(F.col(name), F.lit("")) for name in RETAIL_COLUMNS}
        )
        .drop("fields")
    )
