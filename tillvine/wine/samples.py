"""Combine graded wines into a single table with a binary quality label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.functions.numbers import is_present
from tillvine.sources.datasets import MEASUREMENTS, read_table

# The lowest tasting grade that counts as high quality.
HIGH_QUALITY_THRESHOLD = 7

# Sample IDs are only unique within a colour.
WINE_KEY = ("is_red", "sample_id")

# Deduplication key: a new wine may be redelivered in the same batch with identical measurements.
DELIVERY_KEY = ("sample_id", "batch_id")

INPUTS = (*MEASUREMENTS, "is_red")


def build_quality_label() -> Column:
    """Build the binary label: 1 for high quality, otherwise 0 (including null quality)."""
    return F.when(F.col("quality") >= HIGH_QUALITY_THRESHOLD, 1).otherwise(0)


def combine_wines(red_df: DataFrame, white_df: DataFrame) -> DataFrame:
    """Union red and white wines by column name, adding ``is_red`` and ``label``."""
    return (
        red_df.withColumn("is_red", F.lit(1))
        .unionByName(white_df.withColumn("is_red", F.lit(0)), allowMissingColumns=True)
        .withColumn("label", build_quality_label())
    )


def read_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the red and white wines in ``data_dir`` into one labelled DataFrame."""
    return combine_wines(
        read_table(spark, data_dir, "wine_red"),
        read_table(spark, data_dir, "wine_white"),
    )


def unpivot_features(
    wines_df: DataFrame,
    id_cols: Sequence[str] = (),
    feature_cols: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Unpivot to one row per wine and ``feature``, dropping rows with a missing ``reading``.

    The long format lets callers process all features in a single scan.
    """
    return wines_df.unpivot(
        list(id_cols), list(feature_cols), "feature", "reading"
    ).filter(is_present(F.col("reading")))
