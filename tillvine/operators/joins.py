"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.operators.ordered import accumulate, running
from tillvine.session import checkpoint

# Join keys are broadcast only if their total size as JSON is at most this many bytes.
MAX_BROADCAST_KEY_BYTES = 32 * 2**20


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise
    splits skewed partitions. Splitting requires both sides to come directly from a shuffle, which
    is not the case for a table just aggregated on the join keys. Null-safe equality partitions by
    different expressions than the plain keys, which forces that shuffle on both sides.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys``, joining on all of its columns.

    AQE would only detect a small key set after shuffling ``rows`` too. Measuring the keys up front
    lets a small batch be broadcast to filter a large table without shuffling it.
    """
    keys = checkpoint(keys.distinct())
    [size_bytes] = keys.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    if (size_bytes or 0) <= MAX_BROADCAST_KEY_BYTES:
        keys = F.broadcast(keys)
    return lookup(rows, keys, keys.columns, "left_semi")


def as_of_join(
    rows: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    *,
    row_time: str,
    fact_time: str,
    preference: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from one fact with the same ``by`` keys and ``fact_time <= row_time``.

    The matching fact with the smallest ``preference`` is selected; if none match, the columns are
    null. Rows and facts are unioned into one timeline to avoid generating (row, fact) pairs.
    """
    fact = F.struct(preference.alias("_preference"), *columns)
    # Only the preferred fact per key and timestamp can be selected. This also removes duplicates.
    deduped_df = facts.groupBy(*by, F.col(fact_time).alias("_time")).agg(
        F.min(fact).alias("_fact")
    )
    combined_df = rows.withColumn("_time", F.col(row_time)).unionByName(
        deduped_df, allowMissingColumns=True
    )
    is_row = F.isnull("_fact")
    # Facts sort first within a timestamp. The hash lets a skewed timestamp span several partitions.
    order = ["_time", is_row, F.xxhash64(*combined_df.columns)]
    timeline_df = accumulate(
        combined_df, by, order, _chosen=running(F.min, F.col("_fact"))
    )
    return timeline_df.filter(is_row).select(
        *rows.columns, *(F.col("_chosen")[name].alias(name) for name in columns)
    )
