"""Exploratory statistics for plotting which features distinguish high-quality wines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvine.functions.numbers import nan_to_null
from tillvine.operators.ordered import top_k
from tillvine.operators.profiles import for_every_name
from tillvine.operators.quantiles import (
    FENCE_SLACK,
    QUARTILES,
    approximate_quartiles,
    box_plot,
    outlier_side,
    quartiles,
)
from tillvine.operators.roc import auc_and_correlation
from tillvine.sources.datasets import MEASUREMENTS
from tillvine.wine.samples import DELIVERY_KEY, INPUTS, WINE_KEY, unpivot_features

_BOX_PLOT_KEY = ("feature", "label")


def preview(wines_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` wines, ordered red before white and then by ``sample_id``."""
    preview_df = top_k(wines_df, [F.desc("is_red"), "sample_id"], num_rows)
    return preview_df.select("position", *WINE_KEY, *MEASUREMENTS, "quality")


def quality_histogram(wines_df: DataFrame) -> DataFrame:
    """Count wines per quality grade, by colour and as a share of all graded wines."""
    return (
        wines_df.filter(F.isnotnull("quality"))
        .groupBy("quality", "label")
        .agg(
            F.count("*").alias("wine_count"),
            F.count_if(F.col("is_red") == 1).alias("red_count"),
            F.count_if(F.col("is_red") == 0).alias("white_count"),
        )
        .withColumn(
            "share",
            F.col("wine_count") / F.sum("wine_count").over(Window.partitionBy()),
        )
    )


def box_plots(wines_df: DataFrame) -> DataFrame:
    """Compute box-plot statistics per feature and label."""
    return box_plot(unpivot_features(wines_df, ["label"]), _BOX_PLOT_KEY, "reading")


def approx_quartiles(wines_df: DataFrame) -> DataFrame:
    """Estimate the :func:`box_plots` quartiles from mergeable sketches, without ranking values."""
    return approximate_quartiles(
        unpivot_features(wines_df, ["label"]), _BOX_PLOT_KEY, "reading"
    )


def outliers(wines_df: DataFrame) -> DataFrame:
    """Return the values outside the IQR fences for their feature and label."""
    long_df = unpivot_features(wines_df, [*WINE_KEY, "label"])
    # Safe to broadcast: two rows per feature, regardless of input size.
    quartiles_df = F.broadcast(quartiles(long_df, _BOX_PLOT_KEY, "reading"))
    return (
        long_df.join(quartiles_df, list(_BOX_PLOT_KEY))
        .select(
            *WINE_KEY,
            *_BOX_PLOT_KEY,
            "reading",
            outlier_side(F.col("reading")).alias("side"),
        )
        .filter(F.isnotnull("side"))
    )


def compare_box_plots(wines_df: DataFrame) -> DataFrame:
    """Classify each feature's high-quality median as above, below or inside other wines' IQR."""
    is_positive = F.col("label") == 1
    stats_df = (
        quartiles(unpivot_features(wines_df, ["label"]), _BOX_PLOT_KEY, "reading")
        .groupBy("feature")
        .agg(
            F.max(F.when(is_positive, F.col("median"))).alias("good_median"),
            *(
                F.max(F.when(~is_positive, F.col(q))).alias(f"other_{q}")
                for q in QUARTILES
            ),
        )
    )
    verdict = (
        F.when(F.col("good_median") - F.col("other_q3") > FENCE_SLACK, "above")
        .when(F.col("other_q1") - F.col("good_median") > FENCE_SLACK, "below")
        .when(F.isnotnull("good_median") & F.isnotnull("other_median"), "inside")
    )
    return for_every_name(stats_df, "feature", MEASUREMENTS).withColumn(
        "verdict", verdict
    )


def single_predictors(wines_df: DataFrame) -> DataFrame:
    """Compute each feature's correlation with the label and its AUC when used as the score."""
    long_df = unpivot_features(wines_df, ["label"], INPUTS).withColumnRenamed(
        "reading", "score"
    )
    value_count = (F.col("positive_count") + F.col("negative_count")).alias(
        "value_count"
    )
    metrics_df = auc_and_correlation(long_df, ["feature"])
    metrics_df = metrics_df.select("feature", value_count, "correlation", "auc")
    return for_every_name(metrics_df, "feature", INPUTS).na.fill(0, ["value_count"])


def batch_range_check(batches_df: DataFrame, wines_df: DataFrame) -> DataFrame:
    """Count missing values and outliers per batch and feature, using the graded wines' fences."""
    # Safe to broadcast: one row per feature, regardless of input size.
    quartiles_df = F.broadcast(
        quartiles(unpivot_features(wines_df), ["feature"], "reading").drop(
            "value_count"
        )
    )
    reading = nan_to_null(F.col("reading"))
    return (
        batches_df.dropDuplicates(list(DELIVERY_KEY))
        .unpivot("batch_id", list(MEASUREMENTS), "feature", "reading")
        .join(quartiles_df, "feature", "left")
        .groupBy("batch_id", "feature")
        .agg(
            F.count(reading).alias("value_count"),
            F.count_if(reading.isNull()).alias("missing_count"),
            F.avg(reading).alias("mean_value"),
            F.count(outlier_side(reading)).alias("outside_count"),
        )
    )
