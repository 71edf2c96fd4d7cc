"""Exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries summary finds candidate heavy-hitter digests. Their exact counts and the ids to keep
are computed and broadcast, so their rows are resolved map-side. Only the remaining digests, each
covering at most 1 / (``counters`` + 1) of the rows, are shuffled. No step uses Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.llm.corpus import first_per_key, text_bytes, unique_column_name
from tillvine.operators.joins import lookup
from tillvine.session import checkpoint

# Input size of one summary: this many rows, or this many counters when merging summaries.
_CHUNK_ROWS = 2**18


def mark_exact_copies(docs: DataFrame, counters: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared in full, with null treated as empty. Each duplicate group keeps its largest
    id. Repeated rows each count towards ``group_size`` and get the same output. A null id is kept
    only if its group has no other id. Other columns are ignored, and empty input returns no rows.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        F.broadcast(find_frequent_duplicate_groups(digests, counters)), "digest", "left"
    )
    resolved = joined.filter(F.col("group_size").isNotNull())
    unresolved = joined.filter(F.col("group_size").isNull()).select("digest", "doc_id")
    return resolved.unionByName(
        lookup(unresolved, _aggregate_by_digest(unresolved), ["digest"])
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, counters: int = 1024) -> DataFrame:
    """Keep one row per distinct text, with all columns, as chosen by :func:`mark_exact_copies`."""
    digest_col, frequent_col, keep_id_col = (
        unique_column_name(docs, name) for name in ("digest", "frequent", "keep")
    )
    frequent_groups = find_frequent_duplicate_groups(
        _compute_digests(docs), counters
    ).select("digest", "keep_id")
    frequent_groups = F.broadcast(frequent_groups.toDF(frequent_col, keep_id_col))
    candidates = (
        docs.withColumn(digest_col, _text_digest())
        .join(frequent_groups, F.col(digest_col) == F.col(frequent_col), "left")
        .filter(
            F.col(frequent_col).isNull()
            | F.col("doc_id").eqNullSafe(F.col(keep_id_col))
        )
        .drop(frequent_col, keep_id_col)
    )
    return first_per_key(candidates, digest_col, [F.desc("doc_id")]).drop(digest_col)


def find_frequent_duplicate_groups(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``digest``, ``keep_id`` and exact ``group_size`` for frequent duplicate digests.

    The result has at most ``counters`` rows.
    """
    candidates = misra_gries(
        digests.select(F.xxhash64("digest").alias("key")), counters
    )
    matched = digests.join(
        F.broadcast(candidates), F.xxhash64("digest") == F.col("key"), "left_semi"
    )
    return checkpoint(_aggregate_by_digest(matched).filter(F.col("group_size") > 1))


def misra_gries(
    keys: DataFrame, counters: int, chunk_rows: int = _CHUNK_ROWS
) -> DataFrame:
    """Return at most ``counters`` rows of ``key`` and ``weight``, a lower bound on the key's count.

    For n input rows, the undercount is at most n / (``counters`` + 1), so every key more frequent
    than that is included. Chunks of consecutive rows are summarised and then merged by tree
    reduction, which preserves this guarantee (Agarwal et al., 2012).
    """
    if counters < 1:
        raise ValueError("a summary needs at least one counter")
    fan_in = max(2, chunk_rows // counters)
    # The upper 31 bits of a monotonic id hold the partition id; the lower 33 hold the row index.
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    chunk_id = F.xxhash64(
        F.spark_partition_id(), F.floor(row_in_partition / chunk_rows)
    )
    weighted = keys.select(chunk_id.alias("chunk"), "key", F.lit(1).alias("weight"))
    while True:
        summaries = checkpoint(_summarise_chunks(weighted, counters))
        n_summaries = summaries.count()
        weighted = summaries.select("chunk", F.inline("counters"))
        if n_summaries <= 1:
            return weighted.select("key", "weight")
        n_merged_chunks = (n_summaries + fan_in - 1) // fan_in
        weighted = weighted.withColumn("chunk", F.pmod("chunk", F.lit(n_merged_chunks)))


def _summarise_chunks(weighted: DataFrame, counters: int) -> DataFrame:
    """Return one row per chunk with its top keys, each decremented by the next-largest weight."""
    ranked = (
        weighted.repartition("chunk")
        .groupBy("chunk", "key")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("chunk")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "key")), asc=False).alias(
                "ranked"
            )
        )
    )
    decrement = F.coalesce(F.get("ranked", counters)["weight"], F.lit(0))
    decremented = F.transform(
        F.slice("ranked", 1, counters),
        lambda entry: entry.withField("weight", entry.weight - decrement),
    )
    return ranked.select(
        "chunk", F.filter(decremented, lambda entry: entry.weight > 0).alias("counters")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return checkpoint(docs.select("doc_id", _text_digest().alias("digest")))


def _aggregate_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
