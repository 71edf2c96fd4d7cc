"""Queries over the landing folder, which is archived line by line in the ``landing_lines`` table.

Queries that run a file-based job first restore the files that the job needs from the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.jobs.image_lists import load_image_lists
from tillvine.jobs.retail_etl import load_sales
from tillvine.jobs.retail_updates import CustomerTotals, IncrementalSales, MonthlySales
from tillvine.jobs.retail_validation import ValidatedLines
from tillvine.jobs.wine_data import ingest_wines
from tillvine.operators.splits import instalments
from tillvine.retail.deliveries import read_deliveries, read_without_header
from tillvine.session import new_work_dir
from tillvine.sources.archive import (
    filter_csv_lines_by_folder,
    filter_lines_by_folder,
    restore_files,
)
from tillvine.sources.datasets import read_table
from tillvine.sources.files import list_tree
from tillvine.tracking.registry import ModelSource
from tillvine.wine import lab_files


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landing files and folders with the sizes reported by the file system."""
    root = new_work_dir(spark, "landing")
    restore_files(_read_archive(spark, data_dir), root)
    return list_tree(spark, root)


def image_list_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all image list records with their source file paths."""
    images = load_image_lists(spark, _restore_folder(spark, data_dir, "fashion"))
    return _with_archive_paths(images, "fashion")


def retail_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retail files for initial inspection, treating header lines as data rows."""
    return read_without_header(spark, _restore_folder(spark, data_dir, "retail"))


def retail_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw retail records, including returns, with their source file paths."""
    records = read_deliveries(spark, _restore_folder(spark, data_dir, "retail"))
    return _with_archive_paths(records, "retail")


def retail_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine retail lines that fail schema validation and return them with the reason."""
    validated = ValidatedLines(spark, new_work_dir(spark, "validation"))
    validated.store(
        filter_csv_lines_by_folder(_read_archive(spark, data_dir), "retail")
    )
    return validated.quarantined()


def retail_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the retail files into catalog table ``online_retail`` and return its rows."""
    return load_sales(
        spark, _restore_folder(spark, data_dir, "retail"), new_work_dir(spark, "sales")
    )


def retail_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and incrementally load the retail files in two batches; return a per-file summary."""
    root = new_work_dir(spark, "landing")
    sales = IncrementalSales(spark, new_work_dir(spark, "sales"))
    for batch in instalments(
        filter_lines_by_folder(_read_archive(spark, data_dir), "retail"), "file_path", 2
    ):
        restore_files(batch, root)
        sales.load_new_files(f"{root}/retail")
    return _with_archive_paths(sales.summary(), "retail")


def retail_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales partitioned by month, then backfill the latest month in the retail files."""
    sales = MonthlySales(spark, new_work_dir(spark, "sales"))
    sales.store(read_table(spark, data_dir, "retail_lines"))
    return sales.summary(
        rebuilt=sales.backfill(_restore_folder(spark, data_dir, "retail"))
    )


def customer_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize per-customer totals, then merge in the sales from the retail files."""
    totals = CustomerTotals(spark, new_work_dir(spark, "customer-totals"))
    totals.start_from(read_table(spark, data_dir, "retail_lines"))
    totals.merge_new_files(_restore_folder(spark, data_dir, "retail"))
    return totals.summary()


def wine_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the red and white wine files by column name, cast the columns and add labels."""
    folder = _restore_folder(spark, data_dir, "wine")
    return ingest_wines(spark, f"{folder}/red", f"{folder}/white")


def wine_csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each wine file's column names and types to detect schema mismatches."""
    return lab_files.infer_column_types(
        filter_csv_lines_by_folder(_read_archive(spark, data_dir), "wine")
    )


def wine_csv_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each wine file for the production model's inputs. ``is_red`` comes from the folder."""
    model = ModelSource.from_data_folder(spark, data_dir).load().model
    inputs = [name for name in model.input_names if name != "is_red"] if model else []
    return lab_files.check_inputs(
        filter_csv_lines_by_folder(_read_archive(spark, data_dir), "wine"), inputs
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def _restore_folder(spark: SparkSession, data_dir: str, folder: str) -> str:
    root = new_work_dir(spark, "landing")
    restore_files(filter_lines_by_folder(_read_archive(spark, data_dir), folder), root)
    return f"{root}/{folder}"


def _with_archive_paths(rows: DataFrame, folder: str) -> DataFrame:
    """Prefix relative file paths with ``folder`` to match the paths in the archive."""
    return rows.withColumn("file_path", F.concat(F.lit(f"{folder}/"), "file_path"))
