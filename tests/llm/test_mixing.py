"""Tests that corpus mixes meet their targets as closely as possible without splitting documents."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpora import make_mixed_corpus, make_dirty_documents, split_words
from tillvine.llm.corpus import word_count
from tillvine.llm.mixing import apply_mix, fit_budget, named_weights, plan_mix
from tillvine.llm.queries import standard_mix
from tillvine.session import create_local_df

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["", "B", "a", "a ", "～", "\U0001f600", None]


def expected_targets(sizes, weights, budget, max_repeats):
    targets = {}
    while pending := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in pending
        )
        caps = {source: max_repeats * sizes[source] for source in pending}
        capped = {
            source: cap for source, cap in caps.items() if scale * weights[source] > cap
        }
        targets |= capped or {source: scale * weights[source] for source in pending}
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    weights = [1, 8, 2, 1, 3, 1, 4]
    return [
        (doc_id, text, *rng.choices(SOURCES, weights))
        for doc_id, text in make_mixed_corpus().items()
    ]


def test_standard_mix_meets_targets_on_dirty_corpus(spark, as_if_large, rows):
    docs = make_dirty_documents(create_local_df(spark, rows, SCHEMA))
    plan = standard_mix(docs)
    plan_rows = plan.collect()
    assert_rows(
        plan.select("doc_id", "size"),
        [(doc_id, len(split_words(text))) for doc_id, text, _ in rows],
    )

    sizes = {
        source: sum(row.size for row in plan_rows if row.source == source)
        for source in SOURCES
    }
    targets = expected_targets(
        sizes, dict(zip(SOURCES, [3, 1, 2] * 3)), 1.5 * sum(sizes.values()), 2
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
    for source, target in targets.items():
        assert sum(row.taken for row in plan_rows if row.source == source) == round(
            target
        )

    assert_rows(
        standard_mix(create_local_df(spark, rows[::-1], SCHEMA).repartition(5)),
        plan_rows,
    )
    mixed_df = apply_mix(docs, plan, word_count())
    assert mixed_df.columns == docs.columns
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert copies == {row.doc_id: row.copies for row in plan_rows if row.copies}


def test_applies_named_weights_and_breaks_ties_by_seed(spark):
    docs = create_local_df(
        spark, [(i, "two words", "abc"[i % 3]) for i in range(90)], SCHEMA
    )
    weight_fn = named_weights({"a": 2, "b": 1})
    plans = [
        plan_mix(docs, word_count(), weight_fn, 1 / 3, seed=seed).collect()
        for seed in (0, 1)
    ]
    for plan in plans:
        assert Counter(row.source for row in plan if row.copies) == {"a": 20, "b": 10}
    assert set(plans[0]) != set(plans[1])


@pytest.mark.parametrize("wordless", [[], [(1, None, None), (2, " ", "a")]])
def test_selects_no_documents_when_corpus_has_no_words(spark, wordless):
    plan = standard_mix(create_local_df(spark, wordless, SCHEMA))
    assert_rows(
        plan, [(doc_id, source, 0, 0, 0.0, 0, 0) for doc_id, _, source in wordless]
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
def test_knapsack_matches_brute_force_optimum(counts_by_length, budget_fraction):
    lengths = np.array(list(counts_by_length), np.int64)
    counts = np.array(list(counts_by_length.values()), np.int64)
    budget = int(budget_fraction * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget)
    min_error = min(
        abs(lengths @ np.array(c) - budget) for c in product(*map(range, counts + 1))
    )
    assert np.all((0 <= selected_counts) & (selected_counts <= counts))
    assert abs(selected_counts @ lengths - budget) == min_error


def test_meets_large_budget_exactly_without_length_bias():
    lengths = np.arange(5, 20_000)
    counts = 10**12 // lengths**2
    budget = int(0.3 * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget)
    assert selected_counts @ lengths == budget
    assert np.allclose(selected_counts / counts, 0.3, atol=0.002)
