"""Directory-backed tables with atomic, idempotent writes.

Spark's overwrite mode deletes the old data before the new data is written, and its append mode
duplicates rows when a job is rerun. Here each write goes to a new numbered subdirectory, which
becomes visible only once it contains a commit marker. A write's optional label is its idempotency
key: a table commits each label only once.

A table supports one writer at a time. It never deletes data, but can list obsolete subdirectories.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillvine.operators.joins import semi_join
from tillvine.session import create_local_df
from tillvine.sources import storage

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NAME_PATTERN = re.compile(
    r"commit=(\d+)\.(full|part)\.([\w-]*)\.[0-9a-f]+", re.ASCII
)


def stable_id(*parts: object) -> str:
    """Return a deterministic ID for ``parts`` that is also a valid commit label."""
    return uuid.uuid5(uuid.NAMESPACE_OID, repr(parts)).hex


@dataclass(frozen=True)
class Commit:
    """Metadata for a single write. A ``full`` commit supersedes all earlier commits."""

    number: int
    full: bool
    label: str
    folder: str


class Table:
    """A table that supports full overwrites. Subclasses add incremental writes."""

    partition_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.fmt = fmt
        self._remembered: list[Commit] | None = None

    def remember_commits(self) -> None:
        """List commits once, then track them in memory. Safe for a sole writer, e.g. a stream."""
        self._remembered = self._listed_attempts()

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan([commit.folder for commit in self.live_commits()]).drop(
            "commit"
        )

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows written by ``commit``."""
        return self._scan([commit.folder]).drop("commit")

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        check: Callable[[DataFrame], None] | None = None,
    ) -> Commit:
        """Overwrite the table. ``check`` validates the written rows and may raise to abort."""
        return self._write(df, label, full=True, check=check)

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with ``label``, if any."""
        matches = (attempt for attempt in self._attempts() if attempt.label == label)
        return next(filter(self._is_finished, matches), None) if label else None

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        live = []
        for commit in filter(self._is_finished, reversed(self._attempts())):
            live.append(commit)
            if commit.full:
                break
        return live[::-1]

    def obsolete_folders(self) -> list[str]:
        """List superseded and aborted write directories, safe to delete once old readers finish."""
        live = self.live_commits()
        older = [
            commit
            for commit in self._attempts()
            if live and commit.number < live[-1].number
        ]
        return [commit.folder for commit in older if commit not in live]

    def _write(
        self,
        df: DataFrame,
        label: str,
        full: bool,
        check: Callable[[DataFrame], None] | None = None,
    ) -> Commit:
        if existing_commit := self.find(label):
            return existing_commit
        number = 1 + max((attempt.number for attempt in self._attempts()), default=0)
        name = f"commit={number:010}.{'full' if full else 'part'}.{label}.{uuid.uuid4().hex[:8]}"
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"label {label!r} may only hold letters, digits, '_' and '-'"
            )
        commit = Commit(number, full, label, f"{self.folder}/{name}")
        if self._remembered is not None:
            self._remembered.append(commit)
        df.select(*self.schema.names).write.save(
            commit.folder, self.fmt, partitionBy=list(self.partition_by)
        )
        if check:
            check(self.read_commit(commit))
        storage.create_marker(self.spark, f"{commit.folder}/{_COMMIT_MARKER}")
        return commit

    def _attempts(self) -> list[Commit]:
        return self._listed_attempts() if self._remembered is None else self._remembered

    def _listed_attempts(self) -> list[Commit]:
        matches = map(
            _COMMIT_NAME_PATTERN.fullmatch, storage.list_names(self.spark, self.folder)
        )
        return [
            Commit(
                int(match[1]), match[2] == "full", match[3], f"{self.folder}/{match[0]}"
            )
            for match in matches
            if match
        ]

    def _is_finished(self, attempt: Commit) -> bool:
        return storage.exists(self.spark, f"{attempt.folder}/{_COMMIT_MARKER}")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, adding a ``commit`` column that sorts in write order."""
        schema = StructType(list(self.schema)).add("commit", "string")
        if not folders:
            return create_local_df(self.spark, [], schema)
        paths = [storage.escape_glob(folder) for folder in folders]
        df = self.spark.read.load(paths, self.fmt, schema, basePath=self.folder)
        return df.select(*schema.names)


class LogTable(Table):
    """A table that supports appends."""

    def append(self, df: DataFrame, label: str = "") -> Commit:
        """Append ``df`` to the table."""
        return self._write(df, label, full=False)


class PartitionedTable(Table):
    """A table partitioned by one column, with dynamic partition overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_by: str,
    ) -> None:
        super().__init__(spark, folder, schema)
        self.partition_by = [partition_by]

    def read(self) -> DataFrame:
        latest_partitions = {
            name: f"{commit.folder}/{name}"
            for commit in self.live_commits()
            for name in storage.list_names(self.spark, commit.folder)
            if name.startswith(f"{self.partition_by[0]}=")
        }
        return self._scan(list(latest_partitions.values())).drop("commit")

    def replace_partitions(self, df: DataFrame, label: str = "") -> Commit:
        """Overwrite the partitions present in ``df`` without rewriting any others."""
        return self._write(df, label, full=False)


class KeyedTable(Table):
    """A merge-on-read table with one current row per key.

    An upsert writes only its input rows. Reads keep the row with the highest ``newest_by`` values
    per key, breaking ties by latest commit. Once there are ``max_commits`` live commits, the next
    upsert first compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        max_commits: int = 16,
    ) -> None:
        super().__init__(spark, folder, schema)
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.max_commits = max_commits

    def read(self) -> DataFrame:
        return self._current_rows(among=None)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the current rows matching ``keys``, which contains a subset of the key columns."""
        return self._current_rows(among=keys)

    def upsert(self, df: DataFrame, label: str = "") -> Commit:
        """Insert or update the rows in ``df``, which must have unique keys."""
        if len(self.live_commits()) >= self.max_commits and not self.find(label):
            self.replace(self.read())
        return self._write(df, label, full=False)

    def _current_rows(self, among: DataFrame | None) -> DataFrame:
        commits = self.live_commits()
        df = self._scan([commit.folder for commit in commits])
        if among is not None:
            df = semi_join(df, among)
        if len(commits) > 1:
            df = self._merge(
                df, [name for name in self.schema.names if name not in self.key]
            )
        return df.select(*self.schema.names)

    def _merge(self, df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        latest_row = F.max_by(
            F.struct(*value_cols), F.struct(*self.newest_by, "commit")
        )
        return (
            df.groupBy(*self.key)
            .agg(latest_row.alias("row"))
            .select(*self.key, "row.*")
        )


class TotalsTable(KeyedTable):
    """Running totals per key. An upsert increments existing totals and inserts new keys."""

    def _merge(self, df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
