"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np

from tillvine.models.trees import FOREST, TreeModel


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


def score_by_traversal(model: TreeModel, row: Mapping[str, float | None]) -> float:
    """Score one row by traversing each tree from root to leaf."""
    nodes = {
        (node["tree_no"], node["node_no"]): node for node in model.nodes.to_pylist()
    }
    leaf_values = []
    for tree_no in sorted({tree_no for tree_no, _ in nodes}):
        node = nodes[tree_no, 0]
        while node["feature"] is not None:
            value = row[node["feature"]]
            if value is None or math.isnan(value):
                branch = "missing_node"
            else:
                branch = "low_node" if value < node["threshold"] else "high_node"
            node = nodes[tree_no, node[branch]]
        leaf_values.append(node["leaf_value"])
    return (
        np.mean(leaf_values)
        if model.kind == FOREST
        else 1 / (1 + math.exp(-sum(leaf_values)))
    )
