"""Queries that run inference with saved models or evaluate their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.jobs.scoring import (
    PREDICTIONS_TABLE,
    CurrentPredictions,
    PublishedPredictions,
    store_and_score,
)
from tillvine.models.comparison import promotion_gaps, rank_by_auc
from tillvine.models.trees import feature_importance
from tillvine.operators.roc import binned_auc, exact_auc, roc_curve
from tillvine.operators.splits import TRAIN, instalments, stable_split
from tillvine.session import new_work_dir
from tillvine.sources.datasets import read_table
from tillvine.tracking import serving
from tillvine.tracking.registry import ModelSource
from tillvine.tracking.versions import PRODUCTION, STAGING, VERSION_KEY
from tillvine.wine.samples import DELIVERY_KEY, INPUTS, WINE_KEY, read_wines


def batch_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the new wines to a table and score every row with the production model."""
    new_wines = read_table(spark, data_dir, "wine_batches").drop("measured_at")
    models = ModelSource.from_data_folder(spark, data_dir)
    return store_and_score(new_wines, new_work_dir(spark, "new-wines"), models)


def training_set_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and score the training inputs to test batch inference before new data is available."""
    train = stable_split(read_wines(spark, data_dir), WINE_KEY).filter(
        F.col("split") == TRAIN
    )
    inputs = train.select("sample_id", *INPUTS)
    models = ModelSource.from_data_folder(spark, data_dir)
    return store_and_score(inputs, new_work_dir(spark, "training-inputs"), models)


def rescore_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the oldest model version's predictions, then rescore with the production model."""
    models = ModelSource.from_data_folder(spark, data_dir)
    published = PublishedPredictions(
        spark, new_work_dir(spark, "predictions"), PREDICTIONS_TABLE
    )
    published.publish(read_table(spark, data_dir, "wine_batches"), models.load_oldest())
    published.rescore(models.load())
    return published.read().select(
        *DELIVERY_KEY,
        "previous_version",
        "previous_prediction",
        "model_version",
        "prediction",
    )


def wine_predictions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the batches in two increments, upserting the latest prediction for each sample."""
    model = ModelSource.from_data_folder(spark, data_dir).load()
    predictions = CurrentPredictions(spark, new_work_dir(spark, "predictions"))
    for batches in instalments(
        read_table(spark, data_dir, "wine_batches"), "batch_id", 2
    ):
        predictions.upsert(batches, model)
    return predictions.read()


def staging_vs_production_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging and production scores per new batch to assess the impact of promotion."""
    models = ModelSource.from_data_folder(spark, data_dir)
    wines = read_table(spark, data_dir, "wine_batches").dropDuplicates(
        list(DELIVERY_KEY)
    )
    production, staging = (
        models.load(stage=stage).model for stage in (PRODUCTION, STAGING)
    )
    return promotion_gaps(wines, production, staging)


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by AUC on the labelled wines."""
    return rank_by_auc(
        read_table(spark, data_dir, "saved_models"), read_wines(spark, data_dir)
    )


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by split gain."""
    return feature_importance(read_table(spark, data_dir, "saved_models"))


def model_version_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each evaluated model version."""
    return exact_auc(_read_labelled_scores(spark, data_dir), VERSION_KEY).drop(
        "mean_score"
    )


def model_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC without sorting; scores less than 0.001 apart may count as ties."""
    return binned_auc(_read_labelled_scores(spark, data_dir), VERSION_KEY).drop(
        "mean_score"
    )


def model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's full ROC curve for threshold selection."""
    return roc_curve(_read_labelled_scores(spark, data_dir), VERSION_KEY)


def serving_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize all new wines as JSON request bodies for a model endpoint, five per request."""
    return serving.build_request_bodies(
        read_table(spark, data_dir, "wine_batches"), INPUTS
    )


def serving_parity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint prediction with the local score for the same model version and wine."""
    served = read_table(spark, data_dir, "served_scores")
    return serving.check_parity(served, read_table(spark, data_dir, "model_scores"))


def served_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each version's stage at request time to detect traffic to non-production models."""
    served = read_table(spark, data_dir, "served_scores")
    return serving.stage_audit(served, read_table(spark, data_dir, "model_events"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "model_scores")
    return serving.labelled_scores(scores, read_wines(spark, data_dir))
