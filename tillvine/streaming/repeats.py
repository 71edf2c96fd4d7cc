"""Stream deduplication with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per ``key`` in the micro-batch where it first appears. State holds only keys.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task, so each Arrow batch
    is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(list(key))).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(list(key), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )
