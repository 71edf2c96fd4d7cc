"""Streaming jobs for new wine samples, model registry events and serving endpoint logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillvine.operators.joins import semi_join
from tillvine.session import checkpoint
from tillvine.sources.tables import Commit, KeyedTable, TotalsTable
from tillvine.streaming.repeats import deduplicate_stream
from tillvine.streaming.sinks import (
    Schedule,
    append_to_folder,
    for_each_new_batch,
    upsert_into,
)
from tillvine.tracking.registry import StagedModel
from tillvine.tracking.serving import ITEM_KEY, SCORE_KEY, daily_parity, is_comparable
from tillvine.tracking.versions import (
    VERSION_KEY,
    highest_version_in_stage,
    latest_events,
)
from tillvine.wine.samples import DELIVERY_KEY

_PREDICTION_SCHEMA = (
    "sample_id bigint, batch_id bigint, model_version int, prediction double"
)
_VERSION_SCHEMA = """
    model_name string, model_version int, event_seq bigint, run_id string, stage string"""
_MODEL_SCHEMA = (
    "model_name string, version_count bigint, production_version int, run_id string"
)
_PARITY_SCHEMA = """
    model_name string, model_version int, request_date date, item_count bigint,
    failed_count bigint, compared_count bigint, mismatch_count bigint"""


class WineScoring:
    """Streaming inference that appends one prediction per delivered sample to a table."""

    def __init__(self, spark: SparkSession, table_dir: str, model: StagedModel) -> None:
        self.spark = spark
        self.table_dir = table_dir
        self.model = model

    def start(self, wines: DataFrame, config: Schedule) -> StreamingQuery:
        """Start scoring a stream of wine samples. Its schema must match the model signature."""
        # Score before deduplicating to keep the feature columns out of the shuffle and state store.
        scored = self.model.score(wines).select(
            *DELIVERY_KEY, "model_version", "prediction"
        )
        return append_to_folder(
            deduplicate_stream(scored, DELIVERY_KEY), self.table_dir, config
        )

    def read(self) -> DataFrame:
        """Read the predictions from all committed micro-batches."""
        return self.spark.read.schema(_PREDICTION_SCHEMA).parquet(self.table_dir)


class ProductionModels:
    """Track each model's production version, handling out-of-order events.

    The state holds the latest event per version. When a version changes, its model is recomputed
    from all its versions, so archiving one falls back to an older production version.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self.versions = KeyedTable(
            spark, f"{table_dir}/versions", _VERSION_SCHEMA, VERSION_KEY
        )
        self.models = KeyedTable(
            spark, f"{table_dir}/models", _MODEL_SCHEMA, ["model_name"]
        )

    def start(self, events: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over registry events."""
        self.models.remember_commits()
        return upsert_into(
            latest_events(events), self.versions, config, then=self._resolve
        )

    def read(self) -> DataFrame:
        """Read the models as of the last committed micro-batch."""
        return self.models.read()

    def _resolve(self, commit: Commit) -> None:
        changed_models = self.versions.read_commit(commit).select("model_name")
        models = highest_version_in_stage(self.versions.read_matching(changed_models))
        self.models.upsert(
            models.withColumnRenamed("model_version", "production_version"),
            commit.label,
        )


class ServingParity:
    """Track daily counts of failed items and predictions that differ from the offline ``scores``.

    The streaming query only deduplicates. For each micro-batch, a batch job compares the new items
    with only their matching offline scores and adds the counts to the table exactly once.
    """

    def __init__(self, spark: SparkSession, table_dir: str, scores: DataFrame) -> None:
        self.table = TotalsTable(
            spark, table_dir, _PARITY_SCHEMA, [*VERSION_KEY, "request_date"]
        )
        self.scores = scores

    def start(self, serving_log: DataFrame, config: Schedule) -> StreamingQuery:
        """Start the streaming query over the serving endpoint log."""
        # Counts are daily, so cast to a date to avoid shuffling the full timestamp.
        dated_log = serving_log.withColumn(
            "requested_at", F.col("requested_at").cast("date")
        )
        items = deduplicate_stream(dated_log, ITEM_KEY)
        return for_each_new_batch(items, self.table, self._add_counts, config)

    def read(self) -> DataFrame:
        """Read the counts from all committed micro-batches."""
        return self.table.read()

    def _add_counts(self, items: DataFrame, label: str) -> Commit:
        items = checkpoint(items.drop(*ITEM_KEY))
        scores = semi_join(
            self.scores, items.filter(is_comparable()).select(*SCORE_KEY)
        )
        return self.table.upsert(daily_parity(items, scores), label)
