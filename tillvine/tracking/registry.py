"""Model registry: version registration, stage transitions and model loading by name and stage."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillvine.models.saved import Model, models_from_frame
from tillvine.session import create_local_df
from tillvine.sources.datasets import SCHEMAS, read_table
from tillvine.sources.tables import LogTable, stable_id
from tillvine.tracking.versions import (
    ARCHIVED,
    NO_STAGE,
    PRODUCTION,
    STAGES,
    VERSION_KEY,
    latest_events,
    resolve_version,
)

MODEL_NAME = "wine_quality"


@dataclass(frozen=True)
class VersionChange:
    """The version, run and event sequence range of a registration or stage transition."""

    version: int
    run_id: str
    first_seq: int
    last_seq: int


@dataclass(frozen=True)
class StagedModel:
    """The result of resolving a model name and stage. The version or its model may be missing."""

    version: int | None = None
    run_id: str | None = None
    model: Model | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``model_version`` and ``prediction`` columns, each null when unavailable."""
        df = df.withColumn("model_version", F.lit(self.version).cast("int"))
        if self.model is None:
            return df.withColumn("prediction", F.lit(None).cast("double"))
        return self.model.score(df)


@dataclass(frozen=True)
class ModelSource:
    """Registry events and a function that loads a model by run ID."""

    events: DataFrame
    model_of_run: Callable[[str], Model | None]

    @classmethod
    def from_data_folder(cls, spark: SparkSession, data_dir: str) -> ModelSource:
        """Create a source from the ``model_events`` and ``saved_models`` tables in ``data_dir``."""
        models_df = read_table(spark, data_dir, "saved_models")
        return cls(
            read_table(spark, data_dir, "model_events"),
            lambda run_id: models_from_frame(
                models_df.filter(F.col("run_id") == run_id)
            ).get(run_id),
        )

    def load(
        self, model_name: str = MODEL_NAME, stage: str = PRODUCTION
    ) -> StagedModel:
        """Load the highest model version currently in ``stage``."""
        return self._staged(resolve_version(self.events, model_name, stage))

    def load_oldest(self, model_name: str = MODEL_NAME) -> StagedModel:
        """Load the lowest model version, regardless of stage."""
        versions_df = latest_events(
            self.events.filter(F.col("model_name") == model_name)
        )
        return self._staged(versions_df.orderBy("model_version").first())

    def _staged(self, row: Row | None) -> StagedModel:
        if row is None:
            return StagedModel()
        return StagedModel(row.model_version, row.run_id, self.model_of_run(row.run_id))


def _summarise_change(events_df: DataFrame) -> VersionChange:
    summary_df = events_df.agg(
        F.max_by("model_version", "event_seq"),
        F.max_by("run_id", "event_seq"),
        F.min("event_seq"),
        F.max("event_seq"),
    )
    return VersionChange(*summary_df.first())
