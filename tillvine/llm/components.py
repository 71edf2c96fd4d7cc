"""Distributed connected components using the alternating large-star/small-star algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvine.operators.joins import lookup
from tillvine.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``edges_df`` has two id columns. Each iteration shortens paths by a constant factor (Kiveris et
    al., 2014). Neighbours are only aggregated to their minimum, never collected into a list.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    while True:
        edges_df = checkpoint(
            edges_df.filter(F.col("node") != F.col("root")).distinct()
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("end", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees_df.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()


def _smallest_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root")).toDF(join_key, "smallest")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = lookup(edges_df, _smallest_neighbours(edges_df, "root"), ["root"])
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup(edges_df, _smallest_neighbours(edges_df, "node"), ["node"])
    return joined_df.select(source_node.alias("node"), F.col("smallest").alias("root"))
