"""Queries over the training run log.

The best and latest runs are selected by minimising a struct sort key. This allows partial
aggregation within each task, so it scales to any number of runs per experiment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.functions.dates import descending_time_key
from tillvine.functions.numbers import nan_to_null
from tillvine.operators.hierarchy import with_roots
from tillvine.operators.joins import lookup
from tillvine.operators.ordered import accumulate, row_position

BASELINE_RUN_NAME = "untuned_random_forest"


def with_auc(runs_df: DataFrame) -> DataFrame:
    """Add the run's ``auc``, which is null if the metric is absent, null or NaN."""
    return runs_df.withColumn("auc", nan_to_null(F.col("metrics")["auc"]))


def newest_first() -> Column:
    """Return an ascending sort key: latest start time first, then smallest run ID."""
    return F.struct(descending_time_key(F.col("start_time")).alias("age"), "run_id")


def best_first() -> Column:
    """Return an ascending sort key for runs with an ``auc``: highest first, then latest."""
    return F.struct((-F.col("auc")).alias("loss"), newest_first().alias("recency"))


def newest_by_name(runs_df: DataFrame) -> DataFrame:
    """Return the latest run and the run count for each experiment and run name."""
    latest_run = F.min_by(
        F.struct("run_id", "start_time", "model_path", "auc"), newest_first()
    )
    return (
        with_auc(runs_df)
        .filter(F.isnotnull("run_name"))
        .groupBy("experiment_id", "run_name")
        .agg(F.count("*").alias("run_count"), latest_run.alias("newest"))
        .select("experiment_id", "run_name", "run_count", "newest.*")
    )


def best_per_experiment(runs_df: DataFrame) -> DataFrame:
    """Return each experiment's highest-AUC run and its number of runs with an AUC."""
    best_run = F.min_by(F.struct("run_id", "auc", "model_path"), best_first())
    return (
        with_auc(runs_df)
        .filter(F.isnotnull("auc"))
        .groupBy("experiment_id")
        .agg(F.count("*").alias("scored_runs"), best_run.alias("best"))
        .select("experiment_id", "scored_runs", "best.*")
    )


def get_latest_model_run_id(
    runs_df: DataFrame, run_name: str = BASELINE_RUN_NAME
) -> str | None:
    """Return the ID of the latest run with this exact name that logged a model."""
    return _get_first_model_run_id(
        runs_df.filter(F.col("run_name") == run_name), newest_first()
    )


def get_best_model_run_id(runs_df: DataFrame) -> str | None:
    """Return the ID of the highest-AUC run among those that logged a model."""
    return _get_first_model_run_id(
        with_auc(runs_df).filter(F.isnotnull("auc")), best_first()
    )


def search_by_tag(runs_df: DataFrame, tag: str, value: str) -> DataFrame:
    """Return the runs whose ``tag`` equals ``value``, numbered from newest to oldest."""
    columns = ["run_id", "experiment_id", "run_name", "start_time", "auc"]
    tagged_df = with_auc(runs_df).filter(F.col("tags")[tag] == value).select(*columns)
    ranked_df = accumulate(
        tagged_df, [], [F.desc("start_time"), "run_id"], position=row_position()
    )
    return ranked_df.select("position", *columns)


def family_roots(runs_df: DataFrame) -> DataFrame:
    """Return each run's root run and depth, with the size and best AUC of its run tree.

    A tree is ``orphaned`` if its root references a parent that is no longer in the log.
    """
    nodes_df = with_roots(
        with_auc(runs_df).select("run_id", "parent_run_id", "auc"),
        "run_id",
        "parent_run_id",
    ).withColumnRenamed("root", "root_run_id")
    tree_stats_df = nodes_df.groupBy("root_run_id").agg(
        F.bool_or((F.col("depth") == 0) & F.isnotnull("parent_run_id")).alias(
            "orphaned"
        ),
        F.count("*").alias("family_size"),
        F.max("auc").alias("family_best_auc"),
    )
    return lookup(
        nodes_df.select("run_id", "root_run_id", "depth"),
        tree_stats_df,
        ["root_run_id"],
    )


def _get_first_model_run_id(runs_df: DataFrame, sort_key: Column) -> str | None:
    return (
        runs_df.filter(F.isnotnull("model_path"))
        .agg(F.min_by("run_id", sort_key))
        .first()[0]
    )
