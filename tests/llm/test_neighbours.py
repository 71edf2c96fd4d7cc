"""Tests for Hilbert curve nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpora import with_conflicting_columns
from tillvine.llm.hilbert import hilbert_keys
from tillvine.llm.neighbours import (
    SearchSettings,
    cheapest_curve_count,
    nearest_neighbours,
)
from tillvine.session import create_local_df

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k=10):
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - vectors[query_id], axis=1).tolist()
        candidates = sorted(pair for pair in zip(distances, ids) if pair[1] != query_id)
        yield from (
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(candidates[:k], 1)
        )


def recall(neighbours, ground_truth):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    return len(
        expected_pairs & {(row.query_id, row.vec_id) for row in neighbours}
    ) / len(expected_pairs)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert np.all(np.abs(np.diff(path, axis=0)).sum(axis=1) == 1)


def test_narrow_windows_have_high_recall_on_clustered_vectors(spark, as_if_large):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(200, 32)).repeat(20, axis=0) + 0.1 * rng.normal(
        size=(4000, 32)
    )
    vectors = dict(enumerate(rng.permutation(matrix).tolist()))
    df = create_local_df(spark, list(vectors.items()), SCHEMA)
    settings = SearchSettings(window=25, task_rows=300)
    neighbours = nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), 10, settings
    ).collect()
    assert (
        recall(neighbours, brute_force_neighbours(vectors, range(0, 4000, 50))) >= 0.95
    )


def test_curve_count_balances_search_and_replication_cost():
    windows = {3: 50_000, 4: 20_000, 5: 5_000, 6: 4_900}
    assert cheapest_curve_count(windows, row_count=10**6, query_count=10**5) == 5
    assert cheapest_curve_count(windows, row_count=10**6, query_count=10) == 3


def test_full_window_search_is_exact_with_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(2)
    vectors = dict(enumerate((1e7 + rng.integers(0, 3, (90, 3))).tolist()))
    vectors |= {100 + i: [1.0, 2.0, 3.0] for i in range(45)}
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, np.nan, 1.0],
        [-np.inf, 1.0, 1.0],
        [1.0],
    ]
    rows = [
        *vectors.items(),
        *vectors.items(),
        *enumerate(invalid_vectors, 200),
        (None, [1.0, 2.0, 3.0]),
    ]
    df = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    neighbours_df = nearest_neighbours(
        df, df, 10, SearchSettings(curves=2, window=200, task_rows=40)
    )
    assert_rows(neighbours_df, brute_force_neighbours(vectors, vectors))


@pytest.mark.parametrize("count", [0, 1, 4])
def test_handles_fewer_than_k_candidates(spark, count):
    vectors = {i: [1.0, float(i)] for i in range(count)}
    df = create_local_df(spark, list(vectors.items()), SCHEMA)
    assert_rows(nearest_neighbours(df, df), brute_force_neighbours(vectors, vectors))
