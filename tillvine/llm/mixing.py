"""Mix sources to target weights by sampling whole documents to fill each token budget.

Each source is repeated in full as many times as its target allows. To fill the remaining budget,
its documents are counted by exact length, a bounded knapsack sets a quota for each length, and a
seeded ordering within each length selects the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.llm.corpus import first_per_key, unique_column_name
from tillvine.operators.joins import lookup
from tillvine.operators.ordered import accumulate, overall, preceding, row_position
from tillvine.session import checkpoint

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Budget reserved for the knapsack solver. Each size is tried in turn until an exact fit is found.
_KNAPSACK_BUDGETS = (2**14, 2**18, 2**22)


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are treated as having zero weight."""
    pairs = [
        (name, float(weight)) for name, weight in weights.items() if name is not None
    ]

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(*(F.lit(value) for pair in pairs for value in pair))
        named_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), "source"
        )
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            named_weight
        )
        return sources.withColumn("weight", weight)

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = accumulate(
            sources, [], [F.asc_nulls_last("source")], place=row_position()
        )
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[index]
        ).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    size: Column,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_repeats: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document are needed for each ``source`` to meet its target.

    The budget, ``budget_share`` times the total ``size``, is split across sources by weight. Each
    target is capped at ``max_repeats`` times the source size, and the excess is redistributed by
    weight. Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken`` (size times copies).

    A null source is treated like any other. A null size counts as 0, and zero-size documents are
    never selected. A very long document is included whole or skipped, whichever is closer to the
    target. Ties in length are broken by ``seed`` and id, so the result is deterministic. Rows with
    a null id are dropped, duplicate ids keep the largest row, and other columns are ignored. Empty
    input gives an empty result.
    """
    if budget_share < 0 or max_repeats < 0:
        raise ValueError("budget_share and max_repeats cannot be negative")
    doc_sizes = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "source", F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
    )
    deduped = checkpoint(
        first_per_key(doc_sizes, "doc_id", [F.desc("size"), F.desc("source")])
    )
    histogram = checkpoint(
        deduped.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sources = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    targets = _compute_source_targets(weight_fn(sources), budget_share, max_repeats)
    # A source of n tokens has fewer than sqrt(2n) + 1 distinct lengths, so each group stays small.
    quotas = (
        lookup(histogram, targets, ["source"])
        .groupBy("source")
        .applyInArrow(
            lambda group: _compute_quotas(group, seed),
            histogram.select("source", "size").schema.toDDL()
            + ", source_size bigint, target double, passes bigint, quota bigint",
        )
    )
    sample_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    ranked = accumulate(deduped, ["source", "size"], sample_order, place=row_position())
    copies = F.col("passes") + (F.col("place") <= F.col("quota")).cast("bigint")
    return lookup(ranked, quotas, ["source", "size"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame, size: Column) -> DataFrame:
    """Replicate documents per ``plan``, keeping all columns. ``size`` must match the plan's."""
    join_key = unique_column_name(docs, "taken_id")
    copies_col = unique_column_name(docs, "copies")
    selected = (
        plan.filter(F.col("copies") > 0)
        .select("doc_id", "copies")
        .toDF(join_key, copies_col)
    )
    joined = docs.join(selected, F.col("doc_id") == F.col(join_key))
    joined = first_per_key(joined, "doc_id", [size.desc(), F.desc("source")])
    repeated = joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), F.col(copies_col)))
    )
    return repeated.drop(join_key, copies_col)


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return a quota per positive length, at most ``counts``, that best fills ``budget``.

    Most of a large budget is allocated proportionally, which preserves the source's length
    distribution. The knapsack fills the remainder, so its DP table does not grow with the source.
    """
    rng = np.random.default_rng(seed % 2**64)
    best = np.zeros_like(counts)
    for reserve in _KNAPSACK_BUDGETS:
        quotas = _allocate_proportionally(lengths, counts, max(0, budget - reserve))
        quotas += _solve_knapsack(
            lengths, counts - quotas, budget - int(quotas @ lengths), rng
        )
        best = min(
            best, quotas, key=lambda candidate: abs(budget - candidate @ lengths)
        )
        if best @ lengths == budget or reserve >= budget:
            break
    return best


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of each length, carrying remainders to the next shorter length."""
    quotas = np.zeros_like(counts)
    total = int(lengths @ counts)
    cumulative = 0
    allocated = 0
    for index in np.argsort(-lengths).tolist():
        length = int(lengths[index])
        count = int(counts[index])
        cumulative += length * count
        quotas[index] = quota = min(
            count, (budget * cumulative // total - allocated) // length
        )
        allocated += quota * length
    return quotas


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset sum by splitting each count into single-use bundles of 1, 2, 4, ..."""
    # A sum above twice the budget has a larger error than selecting nothing.
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    bundles: list[tuple[int, int]] = []
    remaining = np.minimum(counts, 2 * budget // lengths)
    bundle_size = 1
    while remaining.any() and not reachable[budget]:
        for index in rng.permutation(np.flatnonzero(remaining)):
            doc_count = min(bundle_size, remaining[index])
            remaining[index] -= doc_count
            tokens = doc_count * lengths[index]
            new_sums = (
                np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
            )
            reachable[new_sums], last_bundle[new_sums] = True, len(bundles)
            bundles.append((index, doc_count))
            if reachable[budget]:
                break
        bundle_size *= 2

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    quotas = np.zeros_like(counts)
    while total:
        index, doc_count = bundles[last_bundle[total]]
        quotas[index] += doc_count
        total -= doc_count * lengths[index]
    return quotas


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's ``target``: its weight times a shared scale factor, up to its cap."""
    weight = F.greatest("weight", F.lit(0.0))
    size = F.col("source_size")
    cap = size * float(max_repeats)
    ordered = accumulate(
        sources,
        [],
        [F.try_divide(size, weight).asc_nulls_last(), "source"],
        size_before=preceding(F.sum, size),
        weight_before=preceding(F.sum, weight),
        total_size=overall(F.sum, size),
        total_weight=overall(F.sum, weight),
    ).na.fill(0, ["size_before", "weight_before"])
    # Water-filling: sources reach their caps in this order. Each row assumes exactly the preceding
    # sources are capped. A wrong assumption underestimates the scale, so the maximum is correct.
    residual = F.col("total_size") * float(budget_share) - F.col("size_before") * float(
        max_repeats
    )
    candidate_scale = F.try_divide(
        residual, F.col("total_weight") - F.col("weight_before")
    )
    scale = ordered.filter(weight > 0).agg(F.max(candidate_scale)).first()[0] or 0.0
    return sources.select(
        "source", "source_size", F.least(cap, weight * scale).alias("target")
    )


def _compute_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    histogram = histogram.sort_by("size")
    lengths = histogram["size"].to_numpy()
    counts = histogram["documents"].to_numpy()
    source_size = histogram["source_size"][0].as_py()
    target = histogram["target"][0].as_py()
    passes, budget = divmod(round(target), max(source_size, 1))
    positive = lengths > 0
    quotas = np.zeros_like(counts)
    quotas[positive] = fit_budget(lengths[positive], counts[positive], budget, seed)
    base_table = histogram.select(["source", "size", "source_size", "target"])
    return base_table.append_column("passes", [passes * positive]).append_column(
        "quota", [quotas]
    )
