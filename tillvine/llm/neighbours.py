"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Nearby vectors tend to be close on a space-filling curve. Each curve uses a different projection and
shift, so neighbours separated on one curve are likely to be close on another. All vectors are
ranked on each curve by a range-partitioned sort. A query scans a window around its position on
every curve, and the candidates are merged and reranked by exact distance.

The required window size depends on the data: small for clustered vectors, a large fraction of the
table for unstructured ones. It is therefore calibrated on a bounded sample of rows. More curves
allow smaller windows, but each needs a copy of the table, so the number of curves searched is
chosen to minimise total cost.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.llm.corpus import first_per_key, limit_arrow_batches, materialise
from tillvine.llm.hilbert import HilbertCurve, fit_curves
from tillvine.operators.ordered import accumulate, preceding, top_k
from tillvine.session import checkpoint, create_local_df

# Roles of the entries on a curve. On equal keys, queries and probes sort before indexed rows.
_QUERY, _PROBE, _INDEXED = 0, 1, 2

_MIN_CURVES = 3
# Shuffling a vector to a task takes roughly as long as comparing it with this many queries.
_COMPARISONS_PER_COPY = 200

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Index and search parameters.

    The index has ``curves`` Hilbert curves over projections to ``dimensions`` dimensions, with
    their scale fitted to ``sample_size`` rows. A query scans ``window`` rows on either side on
    every curve. By default, the window size and curve count are calibrated so that the sample
    reaches the target ``recall``. A task compares at most ``task_rows`` rows with at most
    ``task_rows`` queries.
    """

    curves: int = 6
    dimensions: int = 8
    sample_size: int = 256
    recall: float = 0.98
    window: int | None = None
    task_rows: int = 4096
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance). Both inputs need
    ``vec_id`` and ``embedding``; other columns are ignored. Self-matches are excluded, ties go to
    the smaller id, and a query with fewer than ``k`` candidates returns them all.

    Rows are dropped if the id is null, or if the vector is null, all zeros, not of the most common
    length, or has non-finite values. Duplicate ids keep the smallest vector. If either input is
    empty, the result is empty.
    """
    spark = vectors.sparkSession
    limit_arrow_batches(spark)
    vectors = materialise(_prepare_vectors(vectors), "vectors")
    length = F.size("embedding")
    shapes = vectors.groupBy(length.alias("length")).agg(F.count("*").alias("rows"))
    shape = shapes.orderBy(F.desc("rows"), "length").first()
    if shape is None:
        return _rank_candidates(create_local_df(spark, [], _CANDIDATE_SCHEMA), k)
    vectors = vectors.filter(length == shape.length)
    queries = materialise(
        _prepare_vectors(queries).filter(length == shape.length), "query-vectors"
    )

    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(settings.seed))).limit(
        settings.sample_size
    )
    probes = sample.toArrow()
    curves = fit_curves(
        _to_matrix(probes), settings.curves, settings.dimensions, settings.seed
    )
    dfs_by_role = {
        _QUERY: queries,
        _PROBE: spark.createDataFrame(probes),
        _INDEXED: vectors,
    }
    positions = _curve_positions(dfs_by_role, curves)
    window = settings.window
    if not window:
        windows = _calibrate_windows(positions, vectors, probes, k, settings)
        curve_count = cheapest_curve_count(windows, shape.rows, queries.count())
        positions = positions.filter(F.col("curve") < curve_count)
        window = windows[curve_count]
    hits = _search_candidates(
        positions, vectors, queries, k, max(window, k + 1), shape.rows, settings
    )
    return _rank_candidates(
        hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), k
    )


def cheapest_curve_count(
    windows: Mapping[int, int], row_count: int, query_count: int
) -> int:
    """Return the curve count with the lowest estimated cost, given each count's window size."""

    def estimate_cost(curve_count: int) -> int:
        comparisons = query_count * min(2 * windows[curve_count], row_count)
        return curve_count * (row_count * _COMPARISONS_PER_COPY + comparisons)

    return min(windows, key=estimate_cost)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id. Vectors are shuffled only if duplicates exist."""
    df = df.select(F.col("vec_id").cast("bigint"), "embedding")
    finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & finite & nonzero)
    if df.groupBy("vec_id").count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    return first_per_key(valid_df, "vec_id", ["embedding"])


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(rows)["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)


def _curve_positions(
    dfs_by_role: dict[int, DataFrame], curves: list[HilbertCurve]
) -> DataFrame:
    """Rank each entry on each curve among the indexed rows (``place``) and queries (``turn``)."""

    @F.arrow_udf("array<binary>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        matrix = _to_matrix(pa.table({"embedding": embeddings}))
        keys = np.stack([curve.keys(matrix) for curve in curves], axis=1)
        count = len(matrix) * len(curves)
        values = pa.Array.from_buffers(
            pa.binary(keys.shape[2]), count, [None, pa.py_buffer(keys)]
        )
        bounds = np.arange(0, count + 1, len(curves), dtype=np.int32)
        return pa.ListArray.from_arrays(bounds, values.cast(pa.binary()))

    def role_indicator(role: int) -> Column:
        return (F.col("role") == role).cast("bigint")

    tagged = (df.withColumn("role", F.lit(role)) for role, df in dfs_by_role.items())
    keyed = reduce(DataFrame.union, tagged).withColumn(
        "keys", compute_keys("embedding")
    )
    entries = checkpoint(
        keyed.select("role", "vec_id", F.posexplode("keys").alias("curve", "key"))
    )
    ranked = accumulate(
        entries,
        ["curve"],
        ["key", "role", "vec_id"],
        place=preceding(F.sum, role_indicator(_INDEXED)),
        turn=preceding(F.sum, role_indicator(_QUERY)),
    )
    return materialise(ranked.drop("key").na.fill(0, ["place", "turn"]), "curve-places")


def _calibrate_windows(
    positions: DataFrame,
    vectors: DataFrame,
    probes: pa.Table,
    k: int,
    settings: SearchSettings,
) -> dict[int, int]:
    """Return the window size at which ``probes`` reach the target recall, for each curve count."""
    probe_ids = probes["vec_id"].to_numpy()
    probe_matrix = _to_matrix(probes)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full_ranges = np.tile([0, len(batch)], (len(probe_ids), 1))
            yield from _top_k_in_ranges(
                batch, probe_ids, probe_matrix, full_ranges, k
            ).to_batches()

    true_knn = F.broadcast(
        _rank_candidates(vectors.mapInArrow(search_exact, _CANDIDATE_SCHEMA), k)
    )
    probe_positions = positions.filter(F.col("role") == _PROBE).select(
        "vec_id", "curve", "place"
    )
    offset = F.col("place") - F.col("start")
    min_window = F.greatest(offset + 1, -offset)
    curve_counts = range(min(_MIN_CURVES, settings.curves), settings.curves + 1)
    required_windows = (
        positions.filter(F.col("role") == _INDEXED)
        .join(true_knn, "vec_id")
        .join(
            F.broadcast(probe_positions.toDF("query_id", "curve", "start")),
            ["query_id", "curve"],
        )
        .groupBy("query_id", "vec_id")
        .agg(
            *(
                F.min(F.when(F.col("curve") < count, min_window))
                for count in curve_counts
            )
        )
        .drop("query_id", "vec_id")
    )
    widths = required_windows.collect() or [[1] * len(curve_counts)]
    windows = np.quantile(widths, settings.recall, axis=0, method="inverted_cdf")
    return dict(zip(curve_counts, map(int, windows)))


def _search_candidates(
    positions: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    window: int,
    row_count: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return each query's ``k`` nearest rows in every curve segment that its window overlaps."""

    def segment_id(position: Column) -> Column:
        clamped = F.least(F.greatest(position, F.lit(0)), F.lit(row_count - 1))
        return F.floor(clamped / settings.task_rows)

    def search_segment(rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        centres = query_rows["place"].to_numpy()
        ranges = np.searchsorted(
            rows["place"].to_numpy(), centres[:, None] + [-window, window]
        )
        return _top_k_in_ranges(
            rows, query_rows["vec_id"].to_numpy(), _to_matrix(query_rows), ranges, k
        )

    position = F.col("place")
    group_keys = ["curve", "stretch", "party"]
    segment_ids = F.sequence(
        segment_id(position - window), segment_id(position + window - 1)
    )
    # Split queries into bounded batches so that a skewed segment is spread over several tasks.
    query_entries = positions.filter(F.col("role") == _QUERY).select(
        "curve",
        F.explode(segment_ids).alias("stretch"),
        F.floor(F.col("turn") / settings.task_rows).alias("party"),
        "vec_id",
        "place",
    )
    index_entries = (
        positions.filter(F.col("role") == _INDEXED)
        .select("curve", segment_id(position).alias("stretch"), "vec_id", "place")
        .join(query_entries.select(*group_keys).distinct(), ["curve", "stretch"])
    )
    # Both sides derive from ``positions``; re-alias their columns to avoid ambiguous references.
    columns = [*group_keys, "vec_id", "place", "embedding"]
    index_groups, query_groups = (
        entries.join(source, "vec_id")
        .select(columns)
        .toDF(*columns)
        .groupBy(*group_keys)
        for entries, source in ((index_entries, vectors), (query_entries, queries))
    )
    return index_groups.cogroup(query_groups).applyInArrow(
        search_segment, _CANDIDATE_SCHEMA
    )


def _top_k_in_ranges(
    rows: pa.Table | pa.RecordBatch,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ranges: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours in its range of ``rows``, excluding itself."""
    ids = rows["vec_id"].to_numpy()
    matrix = _to_matrix(rows)
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    hits = []
    for query_id, query, (start, end) in zip(query_ids, queries, ranges):
        candidates = np.arange(start, end)
        if len(candidates) > k + 1:
            # Dot products are fast but lose precision, so they only prune clearly distant rows.
            approx = squared_norms[start:end] - 2 * (matrix[start:end] @ query)
            tolerance = 1e-10 * (squared_norms[start:end] + query @ query)
            candidates = candidates[
                ~(approx - tolerance > np.partition(approx + tolerance, k)[k])
            ]
        candidates = candidates[ids[candidates] != query_id]
        distances = np.linalg.norm(matrix[candidates] - query, axis=1)
        nearest = np.lexsort((ids[candidates], distances))[:k]
        hits.append(
            (
                np.full(len(nearest), query_id),
                ids[candidates[nearest]],
                distances[nearest],
            )
        )
    return pa.table(
        [np.concatenate(part) for part in zip(*hits)], ["query_id", "vec_id", "score"]
    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    nearest = top_k(candidates, ["score", "vec_id"], k, ["query_id"])
    return nearest.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )
