"""A file ledger for incremental, exactly-once ingestion of CSV files into a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvine.session import checkpoint, create_local_df
from tillvine.sources.files import CSV_GLOB, list_files
from tillvine.sources.tables import Commit, LogTable, Table


class FileLedger:
    """Track the files in each load of ``target`` and their record counts.

    The ledger is a write-ahead log: files are recorded before they are loaded, and the target
    commits each load label only once. After a crash, the last entry is either already committed
    to the target or replayed with the same files, even if new ones have arrived since.
    """

    def __init__(self, target: Table, files_per_load: int = 10_000) -> None:
        self.target = target
        self.files_per_load = files_per_load
        self._entries = LogTable(
            target.spark,
            f"{target.folder}/ledger",
            "file_path string, record_count bigint",
        )

    def read(self) -> DataFrame:
        """Return ``file_path`` and ``record_count`` for each file in the ledger."""
        return self._entries.read()

    def pending_loads(
        self, source_dir: str, read_files: Callable[[Sequence[str]], DataFrame]
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield (label, records) for each pending load until no new files remain.

        The caller must write each load to the target with its label. ``read_files`` takes paths
        relative to ``source_dir`` and returns their records with a ``file_path`` column.
        """
        for entry in self._entries.live_commits()[-1:]:
            if not self.target.find(_load_label(entry)):
                yield _load_label(entry), read_files(
                    _collect_paths(self._entries.read_commit(entry))
                )

        source_files = list_files(self.target.spark, source_dir, CSV_GLOB).select(
            "file_path"
        )
        while True:
            new_files = source_files.join(self.read(), "file_path", "left_anti")
            paths = _collect_paths(
                new_files.orderBy("file_path").limit(self.files_per_load)
            )
            if paths:
                records = checkpoint(read_files(paths))
                yield _load_label(self._enter(paths, records)), records
            if len(paths) < self.files_per_load:
                return

    def _enter(self, paths: Sequence[str], records: DataFrame) -> Commit:
        files = create_local_df(
            self.target.spark, [(path,) for path in paths], "file_path string"
        )
        record_counts = (
            records.select("file_path", F.lit(1).alias("record"))
            .unionByName(files, allowMissingColumns=True)
            .groupBy("file_path")
            .agg(F.count("record").alias("record_count"))
        )
        return self._entries.append(record_counts)


def _load_label(entry: Commit) -> str:
    return f"load-{entry.number}"


def _collect_paths(files: DataFrame) -> list[str]:
    return [row.file_path for row in files.select("file_path").collect()]
