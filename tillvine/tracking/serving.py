"""Model serving: build request payloads and check endpoint logs against local scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.functions.numbers import is_present, nan_to_null
from tillvine.operators.joins import as_of_join, lookup
from tillvine.operators.ordered import accumulate, row_position
from tillvine.tracking.versions import VERSION_KEY, normalised_stage
from tillvine.wine.samples import DELIVERY_KEY, WINE_KEY

SCORE_KEY = (*VERSION_KEY, *WINE_KEY)
ITEM_KEY = ("request_id", "item_no")

STATUS_OK = 200

# Endpoints are optimised for small, low-latency requests.
WINES_PER_REQUEST = 5

# Endpoints may return single-precision scores, which differ from doubles by less than this.
PARITY_TOLERANCE = 1e-6

# Score keys are hashed into buckets. A bucket is pre-aggregated if its average number of rows per
# distinct response reaches the threshold.
_WINE_BUCKETS = 256
_HOT_KEY_REPEAT_THRESHOLD = 1.5


def clean_scores(scores_df: DataFrame) -> DataFrame:
    """Return one ``score`` per version and wine, dropping duplicates, nulls and NaN."""
    return (
        scores_df.where(is_present(F.col("score")))
        .select(*SCORE_KEY, "score")
        .distinct()
    )


def labelled_scores(scores_df: DataFrame, wines_df: DataFrame) -> DataFrame:
    """Join valid scores to each wine's ``label``, dropping unmatched scores."""
    return lookup(
        clean_scores(scores_df), wines_df.select(*WINE_KEY, "label"), WINE_KEY, "inner"
    )


def build_request_bodies(
    df: DataFrame,
    input_names: Sequence[str],
    wines_per_request: int = WINES_PER_REQUEST,
) -> DataFrame:
    """Build JSON request bodies from each batch's deduplicated wines, ordered by ``sample_id``.

    Bodies use the pandas ``split`` orientation: sample IDs as ``index``, input names as
    ``columns`` and a list of feature values per wine as ``data``, with null for missing values.
    """
    inputs = F.array(*(nan_to_null(F.col(name).cast("double")) for name in input_names))
    deduped_df = df.dropDuplicates(list(DELIVERY_KEY)).select(
        *DELIVERY_KEY, inputs.alias("inputs")
    )
    items = F.sort_array(F.collect_list(F.struct("sample_id", "inputs")))
    body = F.struct(
        items["sample_id"].alias("index"),
        F.lit(list(input_names)).alias("columns"),
        items["inputs"].alias("data"),
    )
    return (
        accumulate(deduped_df, ["batch_id"], ["sample_id"], position=row_position())
        .groupBy(
            "batch_id",
            F.ceil(F.col("position") / wines_per_request).alias("request_no"),
        )
        .agg(F.count("*").alias("wine_count"), F.to_json(body).alias("body"))
    )


def check_parity(serving_log_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Compare each successfully served prediction with its local score and add a ``verdict``."""
    successful_df = serving_log_df.where(F.col("status_code") == STATUS_OK).select(
        *ITEM_KEY, *SCORE_KEY, _served_score()
    )
    return _compare_with_local_scores(successful_df.distinct(), scores_df).select(
        *ITEM_KEY, *VERSION_KEY, "served_score", "local_score", "verdict"
    )


def is_comparable() -> Column:
    """Return whether a log row succeeded and has a prediction to compare with a local score."""
    return (F.col("status_code") == STATUS_OK) & is_present(F.col("prediction"))


def daily_parity(items_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Count total, failed, compared and mismatched items per version and day.

    ``items_df`` must contain deduplicated log rows and is scanned more than once. The counts are
    additive across disjoint sets of items.
    """
    is_failed = ~F.col("status_code").eqNullSafe(STATUS_OK)
    responses_df = items_df.select(
        *SCORE_KEY,
        F.col("requested_at").cast("date").alias("request_date"),
        is_failed.alias("failed"),
        _served_score(),
    )

    def count_items_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    verdict = F.when(~F.col("failed"), F.col("verdict"))
    return (
        _compare_with_local_scores(_preaggregate_hot_keys(responses_df), scores_df)
        .groupBy(*VERSION_KEY, "request_date")
        .agg(
            F.sum("count").alias("item_count"),
            count_items_where(F.col("failed")).alias("failed_count"),
            count_items_where(verdict.isin("match", "mismatch")).alias(
                "compared_count"
            ),
            count_items_where(verdict == "mismatch").alias("mismatch_count"),
        )
    )


def stage_audit(serving_log_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Summarise traffic by model version and its stage as of the request time."""
    requests_df = serving_log_df.groupBy(
        *VERSION_KEY, "requested_at", "request_id"
    ).agg(F.count_distinct("item_no").alias("items"))
    requests_with_stage_df = as_of_join(
        requests_df,
        events_df.withColumn("stage", normalised_stage()),
        VERSION_KEY,
        row_time="requested_at",
        fact_time="event_time",
        preference=-F.col("event_seq"),
        columns=["stage"],
    )
    return (
        requests_with_stage_df.na.fill({"stage": "unregistered"})
        .groupBy(*VERSION_KEY, "stage")
        .agg(
            F.count_distinct("request_id").alias("request_count"),
            F.sum("items").alias("item_count"),
            F.min("requested_at").alias("first_request"),
            F.max("requested_at").alias("last_request"),
        )
    )


def _served_score() -> Column:
    return nan_to_null(F.col("prediction")).alias("served_score")


def _preaggregate_hot_keys(df: DataFrame) -> DataFrame:
    """Pre-aggregate responses for hot keys and add the ``count`` of responses each row represents.

    Frequently requested wines are reduced to one row per day and response before the join.
    Aggregating the other keys would need an extra shuffle and remove very few rows.
    """
    bucket = F.pmod(F.xxhash64(*SCORE_KEY), F.lit(_WINE_BUCKETS))
    duplication_ratio = F.count("*") / F.approx_count_distinct(
        F.xxhash64(*df.columns), rsd=0.1
    )
    bucket_stats_df = df.groupBy(bucket.alias("bucket")).agg(
        duplication_ratio.alias("repeats")
    )
    hot_buckets = bucket_stats_df.where(
        F.col("repeats") >= _HOT_KEY_REPEAT_THRESHOLD
    ).collect()
    is_hot = bucket.isin([row.bucket for row in hot_buckets])
    aggregated_df = df.where(is_hot).groupBy(*df.columns).count()
    return aggregated_df.unionByName(df.where(~is_hot).withColumn("count", F.lit(1)))


def _compare_with_local_scores(
    responses_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    served_score = F.col("served_score")
    local_score = F.col("local_score")
    verdict = (
        F.when(served_score.isNull(), "no_served")
        .when(local_score.isNull(), "no_local")
        .when(F.abs(served_score - local_score) <= PARITY_TOLERANCE, "match")
        .otherwise("mismatch")
    )
    local_scores_df = clean_scores(scores_df).withColumnRenamed("score", "local_score")
    return lookup(responses_df, local_scores_df, SCORE_KEY).withColumn(
        "verdict", verdict
    )
