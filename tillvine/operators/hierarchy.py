"""Resolve roots and depths in a hierarchy stored as an adjacency list of (node, parent) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillvine.operators.joins import lookup
from tillvine.session import checkpoint


def with_roots(nodes_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add each node's ``root`` and ``depth``, with no limit on the depth of the hierarchy.

    A node whose parent is null or unknown is a root. Pointer jumping doubles the distance covered
    in each iteration, so a chain of n nodes takes about log2(n) joins. Raises ``ValueError`` if
    the parent links contain a cycle.
    """
    parents_df = nodes_df.select(
        F.col(node_col).alias(parent_col), F.lit(True).alias("_linked")
    )
    has_parent = F.col("_linked").isNotNull()
    state_df, pending_count = _checkpoint_and_count_pending(
        lookup(nodes_df, parents_df, [parent_col]).select(
            *nodes_df.columns,
            F.when(has_parent, F.col(parent_col))
            .otherwise(F.col(node_col))
            .alias("root"),
            has_parent.cast("int").alias("depth"),
            (~has_parent).alias("_arrived"),
        )
    )
    while pending_count:
        state_df, new_count = _checkpoint_and_count_pending(
            _jump_to_ancestors(state_df, node_col)
        )
        if new_count == pending_count:
            raise ValueError(
                f"{pending_count} nodes are in or below a cycle of {parent_col} links"
            )
        pending_count = new_count
    return state_df.drop("_arrived")


def _jump_to_ancestors(state_df: DataFrame, node_col: str) -> DataFrame:
    ancestors_df = state_df.select(
        F.col(node_col).alias("root"),
        F.struct("root", "depth", "_arrived").alias("_above"),
    )
    updated_df = lookup(
        state_df.filter(~F.col("_arrived")), ancestors_df, ["root"]
    ).withColumns(
        {
            "root": F.col("_above.root"),
            "depth": F.col("depth") + F.col("_above.depth"),
            "_arrived": F.col("_above._arrived"),
        }
    )
    # Rebalance so the union does not increase the partition count on every iteration.
    return (
        state_df.filter("_arrived")
        .unionByName(updated_df.drop("_above"))
        .hint("rebalance")
    )


def _checkpoint_and_count_pending(state_df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint to truncate the lineage, and count unresolved nodes in the same pass."""
    metrics = Observation()
    result_df = checkpoint(
        state_df.observe(metrics, F.count_if(~F.col("_arrived")).alias("open"))
    )
    return result_df, metrics.get["open"]
