"""Compare saved models on the same dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvine.models.saved import (
    Model,
    models_from_frame,
    plan_scan_groups,
    score_with_models,
)
from tillvine.operators.roc import exact_auc
from tillvine.session import create_local_df

# Scores that match to this many decimals differ only because of leaf summation order.
SCORE_DECIMALS = 9

GAP_SCHEMA = """
    batch_id bigint, wine_count bigint, production_mean double, staging_mean double,
    mean_gap double, max_gap double"""


def rank_by_auc(models_df: DataFrame, wines: DataFrame) -> DataFrame:
    """Score all labelled wines with every saved model and rank the models by descending AUC.

    Models are loaded and evaluated one group at a time, so their total size is not limited.
    """

    def evaluate_group(run_ids: list[str]) -> DataFrame:
        models = models_from_frame(models_df.filter(F.col("run_id").isin(run_ids)))
        return exact_auc(
            score_with_models(wines, models, ["label"]), ["run_id"], SCORE_DECIMALS
        )

    scan_groups = plan_scan_groups(
        dict(models_df.select("run_id", F.size("nodes")).collect())
    )
    metrics_df = reduce(DataFrame.union, map(evaluate_group, scan_groups))
    # An unpartitioned window is safe: there is one row per model regardless of the wine count.
    auc_window = Window.orderBy(F.desc_nulls_last("auc"), "run_id")
    return models_df.join(metrics_df, "run_id", "left").select(
        "run_id",
        "model_kind",
        F.zeroifnull(F.col("positive_count") + F.col("negative_count")).alias(
            "wine_count"
        ),
        "mean_score",
        "auc",
        F.row_number().over(auc_window).alias("position"),
    )


def promotion_gaps(
    wines: DataFrame, production: Model | None, staging: Model | None
) -> DataFrame:
    """Summarise the differences between production and staging scores per ``batch_id``.

    Returns an empty DataFrame if either model is missing.
    """
    if production is None or staging is None:
        return create_local_df(wines.sparkSession, [], GAP_SCHEMA)
    abs_diff = F.abs(F.col("production") - F.col("staging"))
    return (
        wines.transform(production.score, "production")
        .transform(staging.score, "staging")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("wine_count"),
            F.avg("production").alias("production_mean"),
            F.avg("staging").alias("staging_mean"),
            F.avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )
