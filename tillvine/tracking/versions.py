"""Model versions and their stages, derived from the registry's append-only event log.

Events are ordered by ``event_seq`` only, duplicate events count once, and stages are lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillvine.operators.joins import lookup
from tillvine.operators.ordered import accumulate, group_size, preceding, row_position
from tillvine.tracking.runs import best_per_experiment, with_auc

VERSION_KEY = ("model_name", "model_version")

# Lifecycle stages of a model version, in their usual order.
STAGES = ("none", "staging", "production", "archived")
NO_STAGE, STAGING, PRODUCTION, ARCHIVED = STAGES


def latest_events(events_df: DataFrame) -> DataFrame:
    """Return each version's latest ``event_seq``, ``run_id`` and ``stage``. Supports streaming."""
    return (
        events_df.groupBy(*VERSION_KEY)
        .agg(F.max(F.struct("event_seq", "run_id", normalised_stage())).alias("last"))
        .select(*VERSION_KEY, "last.*")
    )


def normalised_stage() -> Column:
    """Return the ``stage`` column in lower case."""
    return F.lower("stage").alias("stage")


def current_stages(events_df: DataFrame) -> DataFrame:
    """Return each version's run, current stage, registration and update times, and event count."""
    latest_event = F.max(
        F.struct("event_seq", "run_id", normalised_stage(), "event_time")
    )
    return events_df.groupBy(*VERSION_KEY).agg(
        latest_event["run_id"].alias("run_id"),
        latest_event["stage"].alias("stage"),
        F.min_by("event_time", "event_seq").alias("registered_at"),
        latest_event["event_time"].alias("updated_at"),
        F.count_distinct("event_seq").alias("event_count"),
    )


def highest_version_in_stage(
    versions_df: DataFrame, stage: str = PRODUCTION
) -> DataFrame:
    """Return each model's highest ``model_version`` in ``stage`` and its ``run_id``.

    Both are null if no version is in that stage. ``version_count`` counts all the model's
    versions and ``stage_count`` those in the stage. Expects the output of :func:`latest_events`.
    """
    in_stage = F.col("stage") == stage.lower()
    return (
        versions_df.groupBy("model_name")
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(in_stage).alias("stage_count"),
            F.max(F.when(in_stage, F.struct("model_version", "run_id"))).alias(
                "highest"
            ),
        )
        .select("model_name", "version_count", "stage_count", "highest.*")
    )


def resolve_version(
    events_df: DataFrame, model_name: str, stage: str = PRODUCTION
) -> Row | None:
    """Return the model's highest ``model_version`` in ``stage`` and its ``run_id``, if any."""
    return (
        latest_events(events_df.filter(F.col("model_name") == model_name))
        .filter(F.col("stage") == stage.lower())
        .orderBy(F.desc("model_version"))
        .select("model_version", "run_id")
        .first()
    )


def production_versions(events_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each production model with the model path and AUC logged by its run."""
    return _production_runs(events_df, runs_df).select(
        *VERSION_KEY,
        F.col("stage_count").alias("production_count"),
        "run_id",
        "model_path",
        "auc",
    )


def promotion_candidates(events_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return production models outperformed on AUC by a logged model from the same experiment."""
    candidates_df = best_per_experiment(
        runs_df.filter(F.isnotnull("model_path"))
    ).select(
        "experiment_id",
        F.col("run_id").alias("candidate_run_id"),
        F.col("auc").alias("candidate_auc"),
    )
    return (
        lookup(
            _production_runs(events_df, runs_df),
            candidates_df,
            ["experiment_id"],
            "inner",
        )
        .withColumnRenamed("auc", "production_auc")
        .filter(F.col("candidate_auc") > F.col("production_auc"))
        .select(*VERSION_KEY, "production_auc", "candidate_run_id", "candidate_auc")
    )


def stage_history(events_df: DataFrame) -> DataFrame:
    """Build each version's SCD Type 2 stage history, ignoring transitions to the same stage."""
    lagged_df = accumulate(
        events_df.select(
            *VERSION_KEY, "event_seq", normalised_stage(), "event_time"
        ).distinct(),
        VERSION_KEY,
        ["event_seq"],
        previous=preceding(F.max, F.struct("event_seq", "stage")),
    )
    changes_df = lagged_df.filter(
        ~F.col("previous.stage").eqNullSafe(F.col("stage"))
    ).drop("previous")
    periods_df = accumulate(
        changes_df,
        VERSION_KEY,
        [F.desc("event_seq")],
        following=preceding(F.min, F.struct("event_seq", "event_time")),
        from_end=row_position(),
        period_count=group_size(),
    )
    return periods_df.select(
        *VERSION_KEY,
        (F.col("period_count") - F.col("from_end") + 1).cast("int").alias("period_no"),
        "stage",
        F.col("event_time").alias("valid_from"),
        F.col("following.event_time").alias("valid_to"),
    )


def _production_runs(events_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    versions_df = highest_version_in_stage(latest_events(events_df)).filter(
        F.col("stage_count") > 0
    )
    run_metadata_df = with_auc(runs_df).select(
        "run_id", "experiment_id", "model_path", "auc"
    )
    return lookup(versions_df, run_metadata_df, ["run_id"])
