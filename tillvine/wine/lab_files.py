"""Read and validate laboratory CSV files, which may have reordered, missing or extra columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillvine.functions.text import (
    column_key,
    split_csv_line,
    parse_decimal,
    is_blank,
    is_decimal,
    is_integer,
    normalise_column_name,
)
from tillvine.sources.datasets import MEASUREMENTS
from tillvine.sources.files import read_csv_by_header

SEPARATOR = ";"

# Strings that represent a missing measurement in the source files.
NULL_MARKERS = ("", "NA", "NaN")


def read_lab_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each record's measurements and quality; values invalid for their type become null."""
    raw_df = read_csv_by_header(spark, input_dir, [*MEASUREMENTS, "quality"], SEPARATOR)
    quality = parse_decimal(F.col("quality"))
    return raw_df.select(
        *(parse_decimal(F.col(name)).alias(name) for name in MEASUREMENTS),
        F.when(quality == F.rint(quality), quality.try_cast("int")).alias("quality"),
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's schema: column names, narrowest types and missing-value counts."""
    record_count = F.col("record_count")
    inferred_type = (
        F.when(
            (record_count == 0) | (F.col("decimal_count") < F.col("filled_count")),
            "string",
        )
        .when(F.col("integer_count") == record_count, "bigint")
        .otherwise("double")
    )
    return _column_counts(lines_df).select(
        "file_path",
        "position",
        "source_name",
        normalise_column_name(F.col("source_name")).alias("column_name"),
        inferred_type.alias("inferred_type"),
        (record_count - F.col("filled_count")).alias("missing_count"),
    )


def check_inputs(lines_df: DataFrame, input_names: Sequence[str]) -> DataFrame:
    """Check per file that each model input column exists and its non-missing values are numeric."""
    matches_input = column_key(F.col("source_name")) == F.lower("input_name")
    column_stats = F.struct("position", "filled_count", "decimal_count")
    filled_count = F.col("column.filled_count")
    numeric_count = F.col("column.decimal_count")
    return (
        _column_counts(lines_df)
        .withColumn(
            "input_name", F.explode(F.lit(list(input_names)).cast("array<string>"))
        )
        .groupBy("file_path", "input_name", "record_count")
        .agg(F.min(F.when(matches_input, column_stats)).alias("column"))
        .select(
            "file_path",
            "input_name",
            F.isnotnull("column").alias("present"),
            "record_count",
            (F.col("record_count") - F.zeroifnull(filled_count)).alias("missing_count"),
            F.zeroifnull(filled_count - numeric_count).alias("invalid_count"),
        )
        .withColumn("passed", F.col("present") & (F.col("invalid_count") == 0))
    )


def _column_counts(lines_df: DataFrame) -> DataFrame:
    """Count non-missing, decimal and integer values per file and header field.

    Values are aggregated by column position first to avoid joining each line to its header.
    """
    cell = F.col("cell")
    is_record = F.col("line_no") > 1
    conditions = {
        "cell_count": F.lit(True),
        "filled_count": ~cell.isin(*NULL_MARKERS),
        "decimal_count": is_decimal(cell),
        "integer_count": is_integer(cell),
    }
    # Every record has a first cell, so the maximum cell count is the record count.
    # Each window partition holds only one row per column of a file.
    record_count = F.max("cell_count").over(Window.partitionBy("file_path"))
    return (
        lines_df.filter(~is_record | ~is_blank(F.col("line_text")))
        .select(
            "*",
            F.posexplode(split_csv_line(F.col("line_text"), SEPARATOR)).alias(
                "index", "cell"
            ),
        )
        .groupBy("file_path", "index", F.when(~is_record, cell).alias("source_name"))
        .agg(
            *(
                F.count_if(is_record & cond).alias(name)
                for name, cond in conditions.items()
            )
        )
        .groupBy("file_path", (F.col("index") + 1).alias("position"))
        .agg(
            F.max("source_name").alias("source_name"),
            *(F.sum(c).alias(c) for c in conditions),
        )
        .filter(F.isnotnull("source_name"))
        .withColumn("record_count", record_count)
    )
