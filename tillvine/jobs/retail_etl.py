"""Full load of raw invoice lines into a cleaned sales table in the catalog."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillvine.errors import ensure
from tillvine.retail.cleaning import SALES_SCHEMA, clean_sales
from tillvine.retail.deliveries import read_deliveries
from tillvine.sources.catalog import register_external
from tillvine.sources.tables import Table

SALES_TABLE = "online_retail"

logger = logging.getLogger(__name__)


def load_sales(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    table_name: str = SALES_TABLE,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the CSV files under ``source_dir`` and publish the cleaned sales as ``table_name``."""
    return publish_sales(read_deliveries(spark, source_dir), table_dir, table_name, fmt)


def publish_sales(
    lines_df: DataFrame,
    table_dir: str,
    table_name: str = SALES_TABLE,
    fmt: str = "parquet",
) -> DataFrame:
    """Clean and write invoice lines, updating the catalog only after the output is validated."""
    spark = lines_df.sparkSession
    observation = Observation()
    sales_df = clean_sales(lines_df).observe(
        observation,
        F.count("*").alias("rows"),
        F.count_if(F.isnull("customer_id")).alias("anonymous"),
    )

    def validate_output(written_df: DataFrame) -> None:
        expected_count = observation.get["rows"]
        written_count = written_df.count()
        ensure(
            observation.get["anonymous"] == 0, "cleaning left sales without a customer"
        )
        ensure(
            written_count == expected_count,
            f"{expected_count} sales were cleaned but {written_count} were stored",
        )

    table = Table(spark, table_dir, SALES_SCHEMA, fmt)
    commit = table.replace(sales_df, check=validate_output)
    register_external(spark, table_name, commit.folder, table.schema, fmt)
    expected_count = observation.get["rows"]
    catalog_count = spark.table(table_name).count()
    ensure(
        catalog_count == expected_count,
        f"{table_name} shows {catalog_count} of {expected_count} stored sales",
    )
    logger.info("%s now holds %d sales in %s", table_name, catalog_count, commit.folder)
    return spark.table(table_name)
