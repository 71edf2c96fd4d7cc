"""Read product image lists from a directory or mounted bucket."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.sources.files import CSV_GLOB, list_files, read_csv_text

IMAGE_LIST_COLUMNS = ("filename", "link")

logger = logging.getLogger(__name__)


def load_image_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read CSV files recursively, adding each record's ``file_path``. Links are not fetched."""
    files_df = list_files(spark, source_dir, CSV_GLOB)
    file_count, size_bytes = files_df.agg(F.count("*"), F.sum("size_bytes")).first()
    if file_count:
        logger.info(
            "found %d image lists of %d bytes in %s", file_count, size_bytes, source_dir
        )
    else:
        logger.warning("found no image lists in %s", source_dir)
    return read_csv_text(spark, source_dir, IMAGE_LIST_COLUMNS)
