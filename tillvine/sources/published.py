"""Tables that external consumers can read directly by path or catalog name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillvine.sources import storage
from tillvine.sources.catalog import register_external

_PUBLISH_MARKER_PREFIX = "_PUBLISHED-"


class PublishedTable:
    """A directory holding only the current snapshot, compatible with any reader of the format.

    New data is staged in the sibling directory ``<folder>.versions`` and swapped with the previous
    version, which is retained there. Between the two renames the directory is missing, but it
    never mixes versions. An interrupted swap is completed on the next read or write.
    Requires atomic renames, as on HDFS and local disks; on object stores, use
    :class:`~tillvine.sources.tables.Table` and a catalog name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_name: str,
        schema: StructType,
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.table_name = table_name
        self.schema = schema
        self.fmt = fmt
        self.folder = storage.absolute_path(spark, folder)
        self._versions = f"{self.folder}.versions"
        self._ready = f"{self._versions}/ready"

    def read(self) -> DataFrame:
        """Read the current snapshot directly from the table directory."""
        self._finish_exchange()
        return self.spark.read.load(
            storage.escape_glob(self.folder), self.fmt, self.schema
        )

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``, unless the current version has the same ``label``.

        ``df`` may be derived from the table itself. Raises ``ValueError`` if the directory is
        non-empty and is not a published table.
        """
        self._finish_exchange()
        file_names = storage.list_names(self.spark, self.folder)
        if file_names and not any(
            name.startswith(_PUBLISH_MARKER_PREFIX) for name in file_names
        ):
            raise ValueError(
                f"{self.folder} holds something other than a published table"
            )
        if not label or f"{_PUBLISH_MARKER_PREFIX}{label}" not in file_names:
            staging_dir = f"{self._versions}/draft-{uuid.uuid4().hex}"
            df.select(*self.schema.names).write.save(staging_dir, self.fmt)
            storage.create_marker(
                self.spark, f"{staging_dir}/{_PUBLISH_MARKER_PREFIX}{label}"
            )
            storage.rename(self.spark, staging_dir, self._ready)
            self._finish_exchange()
        register_external(
            self.spark, self.table_name, self.folder, self.schema, self.fmt
        )

    def _finish_exchange(self) -> None:
        if storage.exists(self.spark, self._ready):
            if storage.exists(self.spark, self.folder):
                storage.rename(
                    self.spark, self.folder, f"{self._versions}/old-{uuid.uuid4().hex}"
                )
            storage.rename(self.spark, self._ready, self.folder)
