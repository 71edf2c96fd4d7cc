"""Validate retail source files against their schema and quarantine invalid lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillvine.errors import ensure
from tillvine.retail.deliveries import validate_lines, filter_record_lines
from tillvine.sources.datasets import RETAIL_COLUMNS, SCHEMAS
from tillvine.sources.tables import PartitionedTable

ACCEPTED, QUARANTINE = "accepted", "quarantine"

_SCHEMA = f"{SCHEMAS['landing_lines']}, reason string, {SCHEMAS['retail_lines']}, verdict string"

logger = logging.getLogger(__name__)


class ValidatedLines:
    """A table with accepted and quarantine partitions, written together in one pass."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.table = PartitionedTable(spark, table_dir, _SCHEMA, "verdict")

    def store(self, file_lines_df: DataFrame) -> None:
        """Validate and write numbered source lines, committing only if the row counts reconcile."""
        observation = Observation()
        lines_df = filter_record_lines(file_lines_df).observe(
            observation, F.count("*").alias("lines")
        )
        is_rejected = F.isnotnull("reason")
        validated_df = validate_lines(lines_df).withColumns(
            {
                "verdict": F.when(is_rejected, QUARANTINE).otherwise(ACCEPTED),
                "line_text": F.when(is_rejected, F.col("line_text")),
            }
        )

        def reconcile_counts(written_df: DataFrame) -> None:
            counts = dict(written_df.groupBy("verdict").count().collect())
            total = observation.get["lines"]
            ensure(
                sum(counts.values()) == total,
                f"checked {total} lines but stored {counts}",
            )
            logger.info("checked %d lines: %s", total, counts)

        self.table.replace(validated_df, check=reconcile_counts)

    def accepted(self) -> DataFrame:
        """Return valid records, parsed into columns, with their source file and line number."""
        return self._with_verdict(ACCEPTED).select(
            "file_path", "line_no", *RETAIL_COLUMNS
        )

    def quarantined(self) -> DataFrame:
        """Return the raw rejected lines, each with its first failure ``reason``."""
        return self._with_verdict(QUARANTINE).select(
            "file_path", "line_no", "line_text", "reason"
        )

    def _with_verdict(self, verdict: str) -> DataFrame:
        return self.table.read().filter(F.col("verdict") == verdict)
