"""Exactly-once table sinks for Structured Streaming."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillvine.sources.tables import Commit, KeyedTable, Table

# Spark sets this on a streaming query's jobs. It is stable for the lifetime of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"

# The queries never drop late rows, so their state must be able to grow beyond the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes available data and stops.
    """

    checkpoint_dir: str
    interval: str | None = None

    def writer(self, stream_df: DataFrame, output_mode: str) -> DataStreamWriter:
        """Return a writer for ``stream_df`` with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
        )


class StreamJob(Protocol):
    """A streaming job that incrementally maintains a table."""

    def start(self, stream_df: DataFrame, config: Schedule, /) -> StreamingQuery:
        """Start processing ``stream_df``, resuming from the configured checkpoint."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""


def append_to_folder(
    stream_df: DataFrame, table_dir: str, config: Schedule
) -> StreamingQuery:
    """Append to a Parquet directory, whose metadata log hides files from uncommitted batches."""
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return config.writer(stream_df, "append").start(table_dir, "parquet")


def upsert_into(
    updates_df: DataFrame,
    table: KeyedTable,
    config: Schedule,
    then: Callable[[Commit], object] | None = None,
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that each micro-batch updates.

    ``then`` is an optional post-commit callback for deriving downstream tables. It runs again when
    a batch is replayed, so it should write under the commit's label to stay idempotent.
    """
    return for_each_new_batch(updates_df, table, table.upsert, config, then)


def for_each_new_batch(
    updates_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, str], Commit],
    config: Schedule,
    then: Callable[[Commit], object] | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each batch and its label, unless already committed to ``table``."""
    table.remember_commits()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        commit_label = f"{query_id}-{batch_id}"
        if commit := table.find(commit_label):
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.save(format="noop", mode="append")
        else:
            commit = write_batch(batch_df, commit_label)
        if then:
            then(commit)

    with _use_rocksdb_state_store(updates_df.sparkSession):
        return config.writer(updates_df, "update").foreachBatch(process_batch).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults to unset configs; queries started here retain them."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
