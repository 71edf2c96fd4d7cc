"""Exact Jaccard similarity self-join on word shingles, using dual traversal of signature trees.

A single tree over the whole corpus would prune nothing, because the bitmaps near its root would be
saturated. Instead, separate trees are built for each candidate group (the ``family`` column):

1. Shingle document frequencies are computed for prefix filtering. Similar sets must share one of
   their rarest shingles, so documents that do form a candidate group. Equal sets are deduplicated.
2. Each group is split into tiles of bounded size. Within a tile, a :class:`SignatureTree` is
   traversed against itself, and the leaf pairs that are not pruned are verified exactly.
3. The tiles of a large group are then compared pairwise, skipping already connected documents.

Shingles are compared by 64-bit fingerprint.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.llm.components import connected_components
from tillvine.llm.corpus import (
    BATCH_BYTES,
    first_per_key,
    materialise,
    unique_column_name,
)
from tillvine.llm.packing import pack_fixed, unpack_fixed
from tillvine.llm.signature_tree import SignatureTree
from tillvine.llm.tally import Block, BlockedCorpus, AggregationRequest, AggregationSpec
from tillvine.llm.words import (
    Words,
    offsets,
    run_starts,
    expand_group_indices,
    window_fingerprints,
)
from tillvine.operators.joins import lookup, semi_join
from tillvine.session import checkpoint

_PROFILE_SCHEMA = """
    doc_id bigint, n_shingles bigint, n_shared bigint, shared binary, set_digest binary,
    rarest array<bigint>, n_leading bigint"""
_EDGE_SCHEMA = "left_id bigint, right_id bigint, jaccard double, label bigint"

# Per-document overhead added to its shingle count, which also bounds the documents per tile.
_DOCUMENT_WEIGHT = 100
# Number of a large candidate group's members replicated to all its tiles, which connects most of
# the group in one pass.
_BRIDGE_MEMBER_COUNT = 8
# Ratio of largest to smallest set size in a size bucket at the top of a large group's tree.
_SIZE_RANGE = 1.02
_POOL = "pool"


@dataclass(frozen=True)
class JaccardSettings:
    """Documents match at similarity >= ``threshold``. Tile and block sizes only cap task memory."""

    threshold: float = 0.75
    shingle_words: int = 5
    tile_shingles: int = 500_000
    block_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.ratio <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words positive")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Each document is represented by the distinct shingles of its full text, with A-Z lower-cased. A
    text shorter than one shingle becomes a single shingle; a null text or one with no words has an
    empty set and matches nothing. The threshold is inclusive. Rows with a null id are dropped,
    duplicate ids are deduplicated by keeping the maximum text, and other columns are ignored.
    Empty input returns an empty result.
    """
    profiles = _build_profiles(docs, settings)
    classes = _equivalence_classes(profiles)
    members = _candidate_groups(profiles, classes, settings)
    roots = connected_components(
        _to_star_edges(
            _traverse(_assign_tiles(members), profiles, settings, merge=True)
        )
    )

    multi_tile_members = members.filter(F.col("tile_count") > 1)
    if not multi_tile_members.isEmpty():
        tile_pairs = _candidate_tile_pairs(
            _with_root(multi_tile_members, roots, "doc_id", "label"),
            settings,
            merge=True,
        )
        edges = _traverse(tile_pairs, profiles, settings, merge=True)
        roots = connected_components(roots.union(_to_star_edges(edges)))
    return _with_root(classes, roots, "class_id", "component_id").drop("class_id")


def jaccard_join(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the equivalence classes of identical shingle sets and all matching class pairs.

    The first DataFrame has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with that
    set. The second has ``left_id`` < ``right_id``, both class ids, and ``jaccard``. Shingling and
    edge cases follow :func:`near_duplicate_groups`. Prefer that function unless the pairs are
    needed, as their number is quadratic in the number of near-duplicates.
    """
    profiles = _build_profiles(docs, settings)
    classes = _equivalence_classes(profiles)
    members = _candidate_groups(profiles, classes, settings).withColumn(
        "label", F.col("doc_id")
    )
    edges = _traverse(
        _candidate_tile_pairs(members, settings, merge=False),
        profiles,
        settings,
        merge=False,
    )
    return classes, edges.drop("label").distinct()


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Documents with no words are all kept. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the row with the maximum text.
    """
    groups = near_duplicate_groups(docs, settings)
    keep_id_col = unique_column_name(docs, "kept_id")
    keep_ids = (
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .toDF(keep_id_col)
    )
    representatives = docs.join(
        keep_ids, F.col("doc_id") == F.col(keep_id_col), "left_semi"
    )
    return first_per_key(representatives, "doc_id", [F.desc("text")])


def _shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingles as one flat array plus document offsets."""
    words = Words.of([text.lower() for text in block.texts])
    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    padded = np.insert(words.fingerprints(), np.repeat(words.bounds[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    doc_indices, positions = expand_group_indices(counts)
    starts = words.bounds[doc_indices] + doc_indices * (width - 1) + positions
    shingles = window_fingerprints(padded, width)[starts]
    bounds = offsets(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = run_starts(shingles) | (positions == 0)
    return shingles[distinct_mask], offsets(distinct_mask)[bounds]


def _build_profiles(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compute each document's set size, plus join inputs if it shares enough shingles to match."""

    def build_doc_freq_request(block: Block) -> AggregationRequest:
        shingles, _ = _shingle_sets(block, settings.shingle_words)
        return AggregationRequest(shingles, np.ones(len(shingles), np.int8))

    corpus = BlockedCorpus(docs, block_bytes=settings.block_bytes)
    # Short-key collisions only overcount, and do so equally for all documents, so no match is lost.
    doc_freqs = corpus.ask(build_doc_freq_request, AggregationSpec(np.add, 4))
    profiles = corpus.apply(
        lambda block: _profile_block(block, settings), _PROFILE_SCHEMA, doc_freqs
    )
    return materialise(profiles, "shingle-profiles")


def _profile_block(block: Block, settings: JaccardSettings) -> pa.Table:
    shingles, bounds = _shingle_sets(block, settings.shingle_words)
    doc_freqs = block.answers(shingles)[:, 0]
    sizes = np.diff(bounds)
    n_shared = np.diff(offsets(doc_freqs > 1)[bounds])

    def prefix_lengths(overlap: Fraction) -> np.ndarray:
        """Count the rarest shared shingles needed to intersect any ``overlap`` fraction of a set."""
        min_overlap = (
            sizes * overlap.numerator + overlap.denominator - 1
        ) // overlap.denominator
        return np.clip(n_shared - min_overlap + 1, 0, n_shared)

    prefix_sizes = prefix_lengths(settings.ratio)
    digests = [None] * len(sizes)
    prefixes = [None] * len(sizes)
    for index in np.flatnonzero(prefix_sizes):
        doc_slice = slice(bounds[index], bounds[index + 1])
        freq_order = np.argsort(doc_freqs[doc_slice], kind="stable")[-n_shared[index] :]
        prefixes[index] = shingles[doc_slice][freq_order[: prefix_sizes[index]]].view(
            np.int64
        )
        digests[index] = hashlib.sha256(shingles[doc_slice]).digest()
    keep_mask = (doc_freqs > 1) & np.repeat(prefix_sizes > 0, sizes)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "shared": pack_fixed(shingles[keep_mask], offsets(keep_mask)[bounds], 8),
            "set_digest": pa.array(digests, pa.binary()),
            "rarest": pa.array(prefixes, pa.list_(pa.int64())),
            # The overlap is a larger fraction of a pair's smaller set, so its prefix is shorter.
            "n_leading": prefix_lengths(2 * settings.ratio / (1 + settings.ratio)),
        }
    )


def _equivalence_classes(profiles: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``class_id`` (min id with the same non-empty set)."""
    digests = profiles.select("doc_id", "n_shingles", "set_digest")
    matchable = digests.filter(F.col("set_digest").isNotNull())
    class_ids = matchable.groupBy("set_digest").agg(F.min("doc_id").alias("class_id"))
    singletons = digests.filter(F.col("set_digest").isNull()).withColumn(
        "class_id", F.col("doc_id")
    )
    return (
        lookup(matchable, class_ids, ["set_digest"])
        .unionByName(singletons)
        .drop("set_digest")
    )


def _candidate_groups(
    profiles: DataFrame, classes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return one row per candidate group and member. Matching classes always share a group."""
    representatives = classes.filter(F.col("doc_id") == F.col("class_id")).select(
        "doc_id"
    )
    profile_cols = ["doc_id", "n_shingles", "n_shared"]
    postings = (
        profiles.filter(F.col("set_digest").isNotNull())
        .join(representatives, "doc_id", "left_semi")
        .select(
            *profile_cols, "n_leading", F.posexplode("rarest").alias("place", "shingle")
        )
        .select(
            *profile_cols,
            "shingle",
            (F.col("place") < F.col("n_leading")).alias("leads"),
        )
    )
    has_candidates = (F.bool_or("leads") & (F.count("*") > 1)).alias("met")
    anchors = (
        postings.groupBy("shingle")
        .agg(F.min("doc_id").alias("anchor"), has_candidates)
        .filter("met")
    )
    doc_anchors = checkpoint(
        lookup(postings, anchors, ["shingle"], "inner")
        .select("anchor", *profile_cols)
        .distinct()
    )
    # Near-duplicates share many anchors (the smallest id per shingle). Mapping each anchor to its
    # own smallest anchor merges them into one group, without chaining groups across the corpus.
    anchor_groups = (
        doc_anchors.groupBy("doc_id").agg(F.min("anchor")).toDF("anchor", "family")
    )
    members = lookup(doc_anchors, anchor_groups, ["anchor"]).drop("anchor").distinct()
    centrality = F.struct(F.col("n_shared") / F.col("n_shingles"), "doc_id")
    group_stats = members.groupBy("family").agg(
        _tile_count(settings).alias("tile_count"),
        F.count("*").alias("member_count"),
        F.max_by("doc_id", centrality).alias("centre"),
    )
    return checkpoint(lookup(members, group_stats, ["family"]))


def _total_weight() -> Column:
    return F.sum(F.col("n_shared") + _DOCUMENT_WEIGHT)


def _tile_count(settings: JaccardSettings) -> Column:
    return F.least(F.ceil(_total_weight() / settings.tile_shingles), F.count("*"))


def _tile_index() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("tile_count"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its candidate group, replicating a few to every tile."""
    # Cap replication so that very long replicated documents do not outweigh a tile's own members.
    n_bridges = F.least(
        F.lit(_BRIDGE_MEMBER_COUNT),
        F.floor(F.col("member_count") / F.col("tile_count") / 2),
    )
    is_bridge = (
        F.pmod(F.xxhash64("doc_id", "family"), F.col("member_count")) < n_bridges
    )
    tiles = F.when(
        is_bridge | (F.col("doc_id") == F.col("centre")),
        F.sequence(F.lit(0), F.col("tile_count") - 1),
    ).otherwise(F.array(_tile_index()))
    return members.withColumn("tile", F.explode(tiles)).select(
        F.concat_ws(" ", "family", "tile").alias("task"),
        "doc_id",
        F.col("doc_id").alias("label"),
    )


def _candidate_tile_pairs(
    members: DataFrame, settings: JaccardSettings, merge: bool
) -> DataFrame:
    """Assign members to a task for each pair of tiles that may contain a new match.

    This is the top level of the traversal. Each ``family`` is split by ``label``: large labels get
    their own ``group`` and the rest are pooled. Each ``group`` is likewise split into parts by size
    bucket. Pairs of parts are pruned if they are already connected or their sizes rule out a match.
    """

    def assign_buckets(
        rows: DataFrame, group_cols: list[str], key: Column, name: str
    ) -> DataFrame:
        is_large = (_total_weight() > math.ceil(settings.tile_shingles / 2)) & (
            F.count("*") > 1
        )
        rows = rows.withColumn("key", key.cast("string"))
        buckets = rows.groupBy(*group_cols, "key").agg(
            F.when(is_large, F.col("key")).alias(name)
        )
        return lookup(rows, buckets, [*group_cols, "key"]).na.fill({name: _POOL})

    size_buckets = (
        F.floor(F.log(_SIZE_RANGE, name)) for name in ("n_shingles", "n_shared")
    )
    members = assign_buckets(members, ["family"], F.col("label"), "group")
    members = assign_buckets(
        members, ["family", "group"], F.concat_ws("/", *size_buckets), "sizes"
    )
    members = checkpoint(members.withColumn("part", F.concat_ws("/", "group", "sizes")))
    parts = members.groupBy("family", "group", "part").agg(
        _tile_count(settings).alias("tile_count"),
        F.min("n_shingles").alias("min_size"),
        F.max("n_shared").alias("max_shared"),
    )
    other_parts = parts.toDF("family", *(f"other_{name}" for name in parts.columns[1:]))
    max_overlap = F.least("max_shared", "other_max_shared")
    min_union = F.col("min_size") + F.col("other_min_size") - max_overlap
    part_pairs = parts.join(other_parts, "family").filter(
        ((F.col("group") != F.col("other_group")) | (F.col("group") == _POOL))
        & (
            max_overlap * settings.ratio.denominator
            >= min_union * settings.ratio.numerator
        )
    )
    assignments = (
        members.select("family", "part", "doc_id", "label")
        .join(part_pairs, ["family", "part"])
        .withColumn(
            "other_tile", F.explode(F.sequence(F.lit(0), F.col("other_tile_count") - 1))
        )
    )
    tile_key = F.concat_ws(":", "part", _tile_index())
    other_key = F.concat_ws(":", "other_part", "other_tile")
    # When listing all pairs, label by side so intra-tile pairs come only from the tile's own task.
    side = (tile_key < other_key).cast("bigint")
    return assignments.select(
        F.concat_ws(
            " ", "family", F.least(tile_key, other_key), F.greatest(tile_key, other_key)
        ).alias("task"),
        "doc_id",
        F.when(F.lit(merge) | (tile_key == other_key), F.col("label"))
        .otherwise(side)
        .alias("label"),
    )


def _traverse(
    tasks: DataFrame, profiles: DataFrame, settings: JaccardSettings, merge: bool
) -> DataFrame:
    """Traverse a signature tree per ``task`` and return matching pairs with their final labels."""

    def find_edges(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        doc_ids = rows["doc_id"].to_numpy()
        tree = SignatureTree(
            *unpack_fixed(rows["shared"], 8),
            rows["n_shingles"].to_numpy(),
            rows["label"].to_numpy(),
        )
        edges = np.fromiter(tree.links(settings.ratio, merge), "i8, i8, f8")
        src, dst, jaccard = (edges[name] for name in edges.dtype.names)
        return pa.table(
            {
                "left_id": doc_ids[np.minimum(src, dst)],
                "right_id": doc_ids[np.maximum(src, dst)],
                "jaccard": jaccard.copy(),
                "label": tree.labels[src],
            }
        )

    tasks = checkpoint(tasks)
    shingle_sets = semi_join(
        profiles.select("doc_id", "n_shingles", "shared"), tasks.select("doc_id")
    )
    return (
        tasks.join(shingle_sets, "doc_id")
        .groupBy("task")
        .applyInArrow(find_edges, _EDGE_SCHEMA)
    )


def _to_star_edges(edges: DataFrame) -> DataFrame:
    """Convert ``edges`` to document-to-label edges with the same connectivity."""
    return edges.select(
        F.explode(F.array("left_id", "right_id")).alias("node"), "label"
    )


def _with_root(rows: DataFrame, roots: DataFrame, key: str, name: str) -> DataFrame:
    return lookup(rows, roots.toDF(key, name), [key]).withColumn(
        name, F.coalesce(name, key)
    )
