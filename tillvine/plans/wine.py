"""Queries that explore and prepare the labelled wine data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillvine.jobs.wine_data import CHECKED_COLUMNS, PreparedWines
from tillvine.operators.profiles import histograms, missing_values
from tillvine.operators.splits import stable_split
from tillvine.session import new_work_dir
from tillvine.sources.datasets import MEASUREMENTS, read_table
from tillvine.wine import exploration
from tillvine.wine.samples import WINE_KEY, read_wines

HISTOGRAM_BINS = 50


def wine_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five wines, with red sorted before white."""
    return exploration.preview(read_wines(spark, data_dir))


def wine_quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wines per quality score and show which scores are labelled high quality."""
    return exploration.quality_histogram(read_wines(spark, data_dir))


def wine_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each measurement."""
    return histograms(read_wines(spark, data_dir), MEASUREMENTS, HISTOGRAM_BINS)


def wine_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each measurement and label."""
    return exploration.box_plots(read_wines(spark, data_dir))


def wine_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each measurement and label in a single pass."""
    return exploration.approx_quartiles(read_wines(spark, data_dir))


def wine_boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside the IQR fences, with their wine keys."""
    return exploration.outliers(read_wines(spark, data_dir))


def wine_boxplot_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measurement's median for high-quality wines with the other wines' IQR."""
    return exploration.compare_box_plots(read_wines(spark, data_dir))


def wine_single_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC and correlation with the high-quality label."""
    return exploration.single_predictors(read_wines(spark, data_dir))


def wine_batch_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and outliers per new batch, using the labelled wines as reference."""
    batches = read_table(spark, data_dir, "wine_batches")
    return exploration.batch_range_check(batches, read_wines(spark, data_dir))


def wine_missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in each column of the combined wine data."""
    return missing_values(read_wines(spark, data_dir), CHECKED_COLUMNS)


def wine_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a train/test split that stays stable when other wines are added or removed."""
    return stable_split(read_wines(spark, data_dir), WINE_KEY).select(
        *WINE_KEY, "label", "split"
    )


def wine_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the labelled wines for missing values and write them with an exact 25% holdout."""
    prepared_wines = PreparedWines(spark, new_work_dir(spark, "prepared-wines"))
    prepared_wines.store(read_wines(spark, data_dir))
    return prepared_wines.read()
