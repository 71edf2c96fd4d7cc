"""Running aggregates, row numbers and top-k within groups of any size.

A standard window sorts each group in a single task. :func:`accumulate` instead splits the rows
into range partitions (slices) and evaluates the window within each slice, seeded with the
aggregate of the group's preceding slices. Combining slices takes only one summary row per slice
of a group in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvine.session import checkpoint

Aggregate = Callable[[Column], Column]
Order = Sequence[Column | str]

_GROUP = "_group"
_SLICE = "_slice"
_IS_ROW = "_is_row"


@dataclass(frozen=True)
class WindowAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` over a window frame starting at the group's first row.

    ``last_row`` is the end of the frame, relative to the current row; None means the whole group.
    """

    aggregate: Aggregate
    value: Column
    last_row: int | None


def running(aggregate: Aggregate, value: Column) -> WindowAggregate:
    """Define an aggregate over all rows up to and including the current row."""
    return WindowAggregate(aggregate, value, 0)


def preceding(aggregate: Aggregate, value: Column) -> WindowAggregate:
    """Define an aggregate over all rows before the current row (null for the first row)."""
    return WindowAggregate(aggregate, value, -1)


def overall(aggregate: Aggregate, value: Column) -> WindowAggregate:
    """Define an aggregate over the whole group."""
    return WindowAggregate(aggregate, value, None)


def row_position() -> WindowAggregate:
    """Define an aggregate for the 1-based row number within the group."""
    return running(F.sum, F.lit(1))


def group_size() -> WindowAggregate:
    """Define an aggregate for the number of rows in the group."""
    return overall(F.sum, F.lit(1))


def accumulate(
    rows: DataFrame, by: Sequence[str], order: Order, **totals: WindowAggregate
) -> DataFrame:
    """Add one column per window aggregate in ``totals``, grouped on ``by`` and sorted by ``order``.

    Null is a valid group key, and an empty ``by`` treats all rows as one group. ``order`` should
    be unique within a group, because tied rows cannot be split across slices.
    """
    # Range boundaries are sampled, so checkpoint to keep the slices stable across both reads.
    sliced_df = checkpoint(
        rows.repartitionByRange(*by, *order).withColumns(
            {_GROUP: F.struct(*by) if by else F.lit(0), _SLICE: F.spark_partition_id()}
        )
    )
    num_partitions = sliced_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        local_aggs = {
            name: _aggregate_within_slice(spec, order) for name, spec in totals.items()
        }
        return sliced_df.withColumns(local_aggs).select(*rows.columns, *totals)

    def build_final_aggregate(name: str, spec: WindowAggregate) -> Column:
        seed = F.col(f"_carried_{name}")
        if spec.last_row is None:
            return _aggregate_within_slice(
                running(spec.aggregate, seed), [_IS_ROW, *order]
            )
        value = F.when(F.col(_IS_ROW), spec.value).otherwise(seed)
        return _aggregate_within_slice(replace(spec, value=value), [_IS_ROW, *order])

    final_aggs = [
        build_final_aggregate(name, spec).alias(name) for name, spec in totals.items()
    ]
    # The seed row sorts first in each slice. Partitioning by ID gives each slice its own task.
    return (
        sliced_df.withColumn(_IS_ROW, F.lit(True))
        .unionByName(
            _aggregate_across_slices(sliced_df, totals), allowMissingColumns=True
        )
        .repartitionById(num_partitions, _SLICE)
        .select(*rows.columns, _IS_ROW, *final_aggs)
        .filter(_IS_ROW)
        .drop(_IS_ROW)
    )


def _aggregate_within_slice(spec: WindowAggregate, order: Order) -> Column:
    window = Window.partitionBy(_GROUP, _SLICE)
    if spec.last_row is not None:
        window = window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, spec.last_row
        )
    return spec.aggregate(spec.value).over(window)


def _aggregate_across_slices(
    sliced_df: DataFrame, totals: dict[str, WindowAggregate]
) -> DataFrame:
    """Build one seed row per group and slice, aggregating preceding slices or the whole group."""
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_aggs = [
        spec.aggregate(spec.value).alias(name) for name, spec in totals.items()
    ]
    seed_cols = [
        spec.aggregate(F.col(name))
        .over(group_window if spec.last_row is None else preceding_window)
        .alias(f"_carried_{name}")
        for name, spec in totals.items()
    ]
    return (
        sliced_df.groupBy(_GROUP, _SLICE)
        .agg(*partial_aggs)
        .select(_GROUP, _SLICE, *seed_cols)
    )


def top_k(rows: DataFrame, order: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows of each ``by`` group, with their row number as ``position``.

    Each task keeps only its local top ``k`` rows per group before the shuffle. With ``by``, Spark
    applies this limit pushdown for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if not by:
        rows = rows.orderBy(*order).limit(k)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= k)
