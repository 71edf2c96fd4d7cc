"""Queries over the run log and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillvine.jobs.release import promote_best_run, promote_staging, release_baseline
from tillvine.jobs.run_table import merge_metric_history
from tillvine.models.search import draw_candidates, draw_candidates_near
from tillvine.session import new_work_dir
from tillvine.sources.datasets import read_table
from tillvine.tracking import metrics, runs, sweeps, versions
from tillvine.tracking.registry import Registry


def runs_newest_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each experiment and run name."""
    return runs.newest_by_name(_read_runs(spark, data_dir))


def runs_search_by_tag(
    spark: SparkSession, data_dir: str, tag: str = "source", value: str = "nightly_job"
) -> DataFrame:
    """Return runs whose ``tag`` equals ``value``, newest first. Defaults to nightly job runs."""
    return runs.search_by_tag(_read_runs(spark, data_dir), tag, value)


def runs_best_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the highest AUC in each experiment."""
    return runs.best_per_experiment(_read_runs(spark, data_dir))


def run_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's root run, at any nesting depth, and the best AUC in that hierarchy."""
    return runs.family_roots(_read_runs(spark, data_dir))


def run_metrics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest value of each metric into a copy of the runs and report the changes."""
    history = read_table(spark, data_dir, "run_metrics")
    return merge_metric_history(
        _read_runs(spark, data_dir), history, new_work_dir(spark, "runs")
    )


def early_stopping_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged loss curve's best step and early stopping step for a patience of 50."""
    return metrics.replay_early_stopping(read_table(spark, data_dir, "run_metrics"))


def sweep_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 96 reproducible random hyperparameter sets per experiment."""
    return draw_candidates(_read_runs(spark, data_dir))


def sweep_trial_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's trials with typed hyperparameters, ranked by AUC."""
    return sweeps.trial_table(_read_runs(spark, data_dir))


def sweep_param_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each tuned hyperparameter and AUC per experiment."""
    return sweeps.parameter_correlation(_read_runs(spark, data_dir))


def sweep_top_param_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parameter ranges of each experiment's top 10% of trials, to narrow the next sweep."""
    return sweeps.parameter_ranges(sweeps.top_trials(_read_runs(spark, data_dir)))


def sweep_narrowed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 96 hyperparameter sets for each experiment's next sweep near its top 10% of trials."""
    return draw_candidates_near(sweeps.top_trials(_read_runs(spark, data_dir)))


def sweep_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sweep's best trial outperformed the preceding baseline."""
    return sweeps.against_baseline(_read_runs(spark, data_dir))


def model_current_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stage of each registered model version."""
    return versions.current_stages(_read_model_events(spark, data_dir))


def model_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's stage history with validity intervals."""
    return versions.stage_history(_read_model_events(spark, data_dir))


def model_production_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's production version with its source run and model path."""
    return versions.production_versions(
        _read_model_events(spark, data_dir), _read_runs(spark, data_dir)
    )


def promotion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production models outperformed by another run in the same experiment."""
    return versions.promotion_candidates(
        _read_model_events(spark, data_dir), _read_runs(spark, data_dir)
    )


def baseline_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the latest baseline in a copy of the registry and return all versions."""
    registry = _copy_registry(spark, data_dir)
    return registry.versions(release_baseline(_read_runs(spark, data_dir), registry))


def best_run_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the best run to production in a copy of the registry and return all versions."""
    registry = _copy_registry(spark, data_dir)
    return registry.versions(promote_best_run(_read_runs(spark, data_dir), registry))


def staging_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote staging to production in a copy of the registry and return all versions."""
    registry = _copy_registry(spark, data_dir)
    return registry.versions(promote_staging(registry, change_id="staging"))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ml_runs")


def _read_model_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_events")


def _copy_registry(spark: SparkSession, data_dir: str) -> Registry:
    registry = Registry(spark, new_work_dir(spark, "registry"))
    registry.start_from(_read_model_events(spark, data_dir))
    return registry
