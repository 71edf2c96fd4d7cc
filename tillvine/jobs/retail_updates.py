"""Incremental loads, backfills and upserts that update sales tables as new files arrive."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.operators.joins import lookup
from tillvine.retail.cleaning import SALES_SCHEMA, clean_sales, sale_date, sale_month
from tillvine.retail.deliveries import read_deliveries
from tillvine.retail.revenue import revenue_by
from tillvine.session import checkpoint
from tillvine.sources.files import CSV_GLOB, list_files
from tillvine.sources.ledger import FileLedger
from tillvine.sources.tables import LogTable, PartitionedTable, TotalsTable

# Each open Parquet writer uses 1-2 MB of task memory, even when nearly empty.
MAX_OPEN_FILES = 32

# Roughly this many encoded rows buffered in Parquet writers use as much memory as one sorted row.
_ENCODED_ROWS_PER_SORTED_ROW = 6

# A sort allocates whole memory pages, so even a small one uses memory for about this many rows.
MIN_SORTED_ROWS = 100_000

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

logger = logging.getLogger(__name__)


class IncrementalSales:
    """A sales table that ingests each file in a landing directory exactly once."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.table = LogTable(spark, table_dir, f"{SALES_SCHEMA}, file_path string")
        self.ledger = FileLedger(self.table)

    def load_new_files(self, source_dir: str) -> None:
        """Read, clean and append only the files not yet recorded in the ledger."""
        read_files = partial(read_deliveries, self.table.spark, source_dir)
        for label, lines_df in self.ledger.pending_loads(source_dir, read_files):
            commit = self.table.append(clean_sales(lines_df), label)
            logger.info("appended new files as %s", commit.folder)

    def summary(self) -> DataFrame:
        """Return the record count, loaded row count and revenue for each file in the ledger."""
        file_totals_df = revenue_by(self.table.read(), "file_path")
        return (
            self.ledger.read()
            .join(file_totals_df, "file_path", "left")
            .withColumn("loaded_count", F.zeroifnull("line_count"))
            .select("file_path", "record_count", "loaded_count", "total_sum")
        )


class MonthlySales:
    """A sales table partitioned by month that supports backfills from late-arriving files."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        schema = f"{SALES_SCHEMA}, file_path string, sale_month date"
        self.table = PartitionedTable(spark, table_dir, schema, "sale_month")

    def store(self, lines_df: DataFrame) -> None:
        """Overwrite the table with the cleaned sales from ``lines_df``.

        Input that is roughly in chronological order is written without a shuffle.
        """
        sales_df = _clean_sales_with_month(lines_df).withColumn(
            "file_path", F.lit(None).cast("string")
        )
        if _should_rebalance_by_month(sales_df):
            # Rebalance to avoid one small file per task per month. Large partitions are split.
            self.table.replace(sales_df.hint("rebalance", "sale_month"))
        else:
            with _concurrent_output_writers(sales_df.sparkSession):
                self.table.replace(sales_df)

    def backfill(self, source_dir: str, month: date | None = None) -> date | None:
        """Backfill and return ``month``, which defaults to the latest with late-arriving sales.

        Rows that an earlier backfill loaded from the same files are replaced, not duplicated.
        """
        spark = self.table.spark
        late_df = _clean_sales_with_month(read_deliveries(spark, source_dir))
        if month is None:
            late_df = checkpoint(late_df)
            month = late_df.agg(F.max("sale_month")).first()[0]
            if month is None:
                return None
        month = month.replace(day=1)
        in_month = F.col("sale_month") == month
        late_files_df = list_files(spark, source_dir, CSV_GLOB).select("file_path")
        existing_df = self.table.read().filter(in_month)
        # Most rows come from the initial load, so they can skip the anti join and its shuffle.
        initial_df = existing_df.filter(F.isnull("file_path"))
        prior_backfill_df = lookup(
            existing_df.filter(F.isnotnull("file_path")),
            late_files_df,
            ["file_path"],
            "anti",
        )
        rebuilt_df = initial_df.unionByName(prior_backfill_df).unionByName(
            late_df.filter(in_month)
        )
        commit = self.table.replace_partitions(rebuilt_df)
        logger.info("rebuilt month %s in %s", month, commit.folder)
        return month

    def summary(self, rebuilt: date | None = None) -> DataFrame:
        """Return the line count and revenue per month, flagging the ``rebuilt`` month."""
        is_rebuilt = F.coalesce(F.col("sale_month") == F.lit(rebuilt), F.lit(False))
        return revenue_by(self.table.read(), "sale_month").withColumn(
            "rebuilt", is_rebuilt
        )


class CustomerTotals:
    """A table of line counts and revenue per customer that merges each source file exactly once."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        schema = "customer_id string, line_count bigint, total_sum double, merged_count bigint"
        self.table = TotalsTable(spark, table_dir, schema, ["customer_id"])
        self.ledger = FileLedger(self.table)

    def start_from(self, lines_df: DataFrame) -> None:
        """Initialise the totals from historical sales, unless the table already has commits."""
        if not self.table.live_commits():
            totals_df = revenue_by(clean_sales(lines_df), "customer_id")
            self.table.replace(
                totals_df.withColumn("merged_count", F.lit(0).cast("bigint"))
            )

    def merge_new_files(self, source_dir: str) -> None:
        """Upsert customer totals from the files that have not been merged yet."""
        read_files = partial(read_deliveries, self.table.spark, source_dir)
        for label, lines_df in self.ledger.pending_loads(source_dir, read_files):
            totals_df = revenue_by(clean_sales(lines_df), "customer_id")
            increments_df = totals_df.withColumn("merged_count", F.col("line_count"))
            commit = self.table.upsert(increments_df, label)
            logger.info("merged new files as %s", commit.folder)

    def summary(self) -> DataFrame:
        """Return the totals and merge ``action`` for each customer."""
        action = (
            F.when(F.col("merged_count") == 0, "unchanged")
            .when(F.col("merged_count") == F.col("line_count"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().withColumn("action", action).drop("merged_count")


def _clean_sales_with_month(lines_df: DataFrame) -> DataFrame:
    return clean_sales(lines_df).withColumn("sale_month", sale_month())


def _should_rebalance_by_month(sales_df: DataFrame) -> bool:
    """Return whether one open writer per month would use more task memory than rebalancing.

    Rebalancing cannot split a shuffle block (one input task's rows for one month), so some task
    must sort at least the largest block. The estimate reads only the quantity and date columns.
    """
    # Pre-aggregate by day so each date is parsed once per task rather than once per row.
    day = F.substring_index("invoice_date", " ", 1).alias("day")
    block_sizes_df = (
        sales_df.groupBy(F.spark_partition_id().alias("task"), day)
        .count()
        .withColumn("invoice_date", F.concat("day", F.lit(" 0:00")))
        .withColumn("sale_date", sale_date())
        .groupBy("task", sale_month().alias("month"))
        .agg(F.sum("count").alias("rows"))
    )
    task_stats_df = block_sizes_df.groupBy("task").agg(
        F.count("month").alias("months"),
        F.sum("rows").alias("rows"),
        F.max("rows").alias("block"),
    )
    # Allow one extra file for sales with a null date.
    too_many_files = F.max("months") + 1 >= MAX_OPEN_FILES
    sorted_row_count = F.greatest(F.max("block"), F.lit(MIN_SORTED_ROWS))
    too_many_rows = F.max("rows") > sorted_row_count * _ENCODED_ROWS_PER_SORTED_ROW
    return bool(task_stats_df.agg(too_many_files | too_many_rows).first()[0])


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep a writer open per partition instead of sorting its rows."""
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)
