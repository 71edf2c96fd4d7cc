"""Tree ensembles represented as node tables, the common format for storage and inference.

Traversal starts at node 0 of each tree and continues until it reaches a leaf. A row goes to
``missing_node`` if its ``feature`` is null or NaN, to ``low_node`` if it is below ``threshold``,
and to ``high_node`` otherwise. A forest predicts the mean of the leaf values; a boosted model
predicts the logistic function of their sum.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvine.models.inference import apply_model, check_inputs
from tillvine.models.signature import Signature
from tillvine.session import checkpoint

FOREST, BOOSTED = "forest", "boosted"

NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "low_node": pa.int32(),
        "high_node": pa.int32(),
        "missing_node": pa.int32(),
        "gain": pa.float64(),
        "leaf_value": pa.float64(),
    }
)

# Models are sent to every executor, where this many nodes take about 420 MB.
MAX_BROADCAST_NODES = 10_000_000

# For batch scoring, larger models are split into chunks of whole trees with about this many nodes.
NODES_PER_PART = 250_000

_LEAF_SUM = "_leaf_sum"


@dataclass(frozen=True)
class TreeModel:
    """A forest or boosted model with its required numeric inputs and optional signature."""

    kind: str
    input_names: tuple[str, ...]
    nodes: pa.Table
    signature: Signature | None = None

    def __post_init__(self) -> None:
        if self.kind not in (FOREST, BOOSTED):
            raise ValueError(f"unknown model kind {self.kind!r}")

    def score(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Validate inputs and add the probability of label 1 to a batch or streaming DataFrame.

        For batch input, a large model is applied in chunks with a checkpoint between them, so no
        process holds all chunks at once.
        """
        check_inputs(rows.schema, self.input_names, self.signature)
        if rows.isStreaming or len(self.nodes) <= NODES_PER_PART:
            return apply_model(rows, self.predictor(), self.input_names, output_col)

        sizes = pc.value_counts(self.nodes["tree_no"]).sort(by="values")
        chunk_ids = (sizes.field("counts").to_numpy().cumsum() - 1) // NODES_PER_PART
        chunks = np.split(
            sizes.field("values").to_numpy(), np.flatnonzero(np.diff(chunk_ids)) + 1
        )

        def build_scorer(tree_ids: np.ndarray) -> _Scorer:
            nodes = self.nodes.filter(
                pc.is_in(self.nodes["tree_no"], pa.array(tree_ids))
            )
            return _Scorer(replace(self, nodes=nodes), len(sizes))

        rows = rows.withColumn(_LEAF_SUM, F.lit(0.0))
        cols = [*self.input_names, _LEAF_SUM]
        for tree_ids in chunks[:-1]:
            rows = checkpoint(
                apply_model(rows, build_scorer(tree_ids).leaf_sums, cols, _LEAF_SUM)
            )
        return apply_model(
            rows, build_scorer(chunks[-1]).predict, cols, output_col
        ).drop(_LEAF_SUM)

    def predictor(self) -> Callable[[pd.DataFrame], np.ndarray]:
        """Return the pandas equivalent of :meth:`score`, for scoring several models together."""
        return _Scorer(self).predict


class NodeSpillFile:
    """Spills a model's nodes to a temporary file, since deep trees grow with the training data."""

    def __init__(self) -> None:
        self._file = tempfile.TemporaryFile()
        self._writer = pa.ipc.new_stream(self._file, NODE_SCHEMA)

    def append(self, nodes: pa.Table) -> None:
        """Append ``nodes`` to the file."""
        self._writer.write_table(nodes)

    def finish(self) -> pa.Table:
        """Return all nodes as a memory-mapped table that remains valid after :meth:`close`."""
        self._writer.close()
        self._file.flush()
        mapped_file = mmap.mmap(self._file.fileno(), 0, access=mmap.ACCESS_READ)
        return pa.ipc.open_stream(pa.py_buffer(mapped_file)).read_all()

    def close(self) -> None:
        """Close the temporary file."""
        self._file.close()


def feature_importance(models_df: DataFrame, decimals: int = 9) -> DataFrame:
    """Compute each feature's split count, share of total gain and importance rank per model.

    Each model is one row, so its nodes are aggregated within that row and only the per-feature
    results are shuffled.
    """
    splits = F.filter("nodes", lambda node: node["feature"] == F.col("feature"))
    gain = F.aggregate(splits, F.lit(0.0), lambda acc, node: acc + node["gain"])
    model_window = Window.partitionBy("run_id")
    importance = F.coalesce(
        F.try_divide("gain", F.sum("gain").over(model_window)), F.lit(0.0)
    )
    rank_window = model_window.orderBy(
        F.round("importance", decimals).desc(), "feature"
    )
    return (
        models_df.select("run_id", "nodes", F.explode("input_names").alias("feature"))
        .select("run_id", "feature", F.size(splits).alias("splits"), gain.alias("gain"))
        .select(
            "run_id",
            "feature",
            F.col("splits").cast("bigint").alias("split_count"),
            importance.alias("importance"),
        )
        .withColumn("position", F.row_number().over(rank_window))
    )


def check_node_count(node_count: int) -> None:
    """Raise ``ValueError`` if there are too many nodes to send to an executor at once."""
    if node_count > MAX_BROADCAST_NODES:
        raise ValueError(
            f"{node_count} nodes are more than the {MAX_BROADCAST_NODES} allowed"
        )


class _Scorer:
    """A model flattened into arrays for vectorized tree traversal over a batch of rows.

    Each node has three consecutive slots, pointing to its missing, high and low children.
    When scoring a chunk of a model, ``tree_count`` is the number of trees in the full model.
    """

    def __init__(self, model: TreeModel, tree_count: int | None = None) -> None:
        check_node_count(len(model.nodes))
        nodes = model.nodes.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )

        def pack_keys(column: str) -> np.ndarray:
            # Leaves point to themselves, so rows that reach a leaf early stay there.
            node_ids = pc.coalesce(nodes[column], nodes["node_no"]).to_numpy()
            return (nodes["tree_no"].to_numpy().astype(np.int64) << 32) + node_ids

        keys = np.column_stack(
            [pack_keys(f"{side}_node") for side in ("missing", "high", "low")]
        )
        children = np.searchsorted(pack_keys("node_no"), keys)
        features = pc.index_in(
            nodes["feature"], pa.array(model.input_names, pa.string())
        )
        features = features.fill_null(-1).to_numpy()
        roots = np.flatnonzero(nodes["node_no"].to_numpy() == 0)

        self.input_names = list(model.input_names)
        self.is_forest = model.kind == FOREST
        self.tree_count = tree_count or len(roots)
        self.depths = {
            3 * root: _tree_depth(root, children, features >= 0) for root in roots
        }
        self.children = 3 * children.ravel().astype(np.int32)
        self.features = features.astype(np.int16).repeat(3)
        self.numbers = (
            pc.coalesce(nodes["threshold"], nodes["leaf_value"]).to_numpy().repeat(3)
        )

    def leaf_sums(self, pdf: pd.DataFrame) -> np.ndarray:
        flat_inputs = pdf[self.input_names].to_numpy(float).ravel()
        row_offsets = np.arange(len(pdf)) * len(self.input_names)
        total = np.zeros(len(pdf)) + np.asarray(pdf.get(_LEAF_SUM, 0.0))
        for root, depth in self.depths.items():
            node = root
            for _ in range(depth):
                feature_value = flat_inputs.take(row_offsets + self.features.take(node))
                threshold = self.numbers.take(node)
                # NaN fails both comparisons, which selects slot 0 (the missing-value branch).
                slot = (feature_value >= threshold) + (
                    feature_value < threshold
                ) * np.uint8(2)
                node = self.children.take(node + slot).astype(np.intp)
            total += self.numbers.take(node)
        return total

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        total = self.leaf_sums(pdf)
        if self.is_forest:
            return total / self.tree_count
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-total))


def _tree_depth(root: int, children: np.ndarray, is_split: np.ndarray) -> int:
    frontier = np.array([root])
    for depth in range(len(children)):
        split_nodes = frontier[is_split[frontier]]
        if split_nodes.size == 0:
            return depth
        frontier = np.unique(children[split_nodes])
    raise ValueError("the nodes do not form a tree")
