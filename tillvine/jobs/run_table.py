"""Merge the metric history into the run table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvine.session import checkpoint
from tillvine.sources.tables import Table
from tillvine.tracking.metrics import merge_latest


def merge_metric_history(
    runs_df: DataFrame, history_df: DataFrame, table_dir: str
) -> DataFrame:
    """Write all runs with their latest metric values to ``table_dir``.

    Returns one row per run and metric, with its value and merge ``action``.
    """
    merged_df = checkpoint(merge_latest(runs_df, history_df))
    Table(runs_df.sparkSession, table_dir, runs_df.schema).replace(merged_df)
    metric_entries = F.explode("metrics").alias("metric_name", "metric_value")
    return (
        merged_df.select("run_id", metric_entries, "actions")
        .withColumn("action", F.col("actions")[F.col("metric_name")])
        .drop("actions")
    )
