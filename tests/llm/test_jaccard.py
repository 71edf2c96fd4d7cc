"""Tests that the Jaccard join finds the same pairs and groups as a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_mixed_corpus,
    random_words,
    make_dirty_documents,
)
from tillvine.llm import jaccard
from tillvine.llm.components import connected_components
from tillvine.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tillvine.llm.signature_tree import SignatureTree
from tillvine.llm.words import offsets
from tillvine.session import create_local_df


def shingle_sets(texts, width=5):
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    return {
        doc_id: {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for doc_id, words in words_by_id.items()
    }


def brute_force_similar_pairs(sets, threshold=Fraction(3, 4)):
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    scored = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [(a, b, float(score)) for a, b, score in scored if score >= threshold]


def expected_components(sets, threshold=Fraction(3, 4)):
    roots = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in brute_force_similar_pairs(sets, threshold):
        low, high = sorted((roots[a], roots[b]))
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    return [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets]


def build_signature_tree(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = np.array([token for tokens in sets for token in sorted(tokens)], np.uint64)
    return SignatureTree(tokens, offsets(sizes), sizes, np.arange(len(sets)))


def test_groups_match_brute_force_on_dirty_corpus(spark):
    texts = make_mixed_corpus()
    assert_rows(
        near_duplicate_groups(make_dirty_documents(make_documents_df(spark, texts))),
        expected_components(shingle_sets(texts)),
    )


def test_groups_larger_than_tile_match_brute_force(spark, as_if_large):
    rng = random.Random(2)
    texts = make_mixed_corpus(2)
    base_words = random_words(rng, 80)
    texts |= {
        1000 + i: " ".join(apply_random_edits(rng, base_words, rng.randrange(9)))
        for i in range(150)
    }
    settings = JaccardSettings(0.6, 3, tile_shingles=1500, block_bytes=50_000)
    groups_df = near_duplicate_groups(make_documents_df(spark, texts), settings)
    assert_rows(groups_df, expected_components(shingle_sets(texts, 3), Fraction(3, 5)))


def test_shared_boilerplate_does_not_cause_candidate_explosion(spark):
    template = [f"t{i}" for i in range(100)]
    unique_word_counts = {doc_id: 12 if doc_id < 2 else 30 for doc_id in range(400)}
    texts = {
        doc_id: " ".join(template + [f"{doc_id}.{i}" for i in range(count)])
        for doc_id, count in unique_word_counts.items()
    }
    with patch.object(jaccard, "_traverse", wraps=jaccard._traverse) as traverse_spy:
        groups_df = near_duplicate_groups(
            make_documents_df(spark, texts), JaccardSettings(tile_shingles=8000)
        )
    assert_rows(groups_df, expected_components(shingle_sets(texts)))
    assert sum(call.args[0].count() for call in traverse_spy.call_args_list) < 2 * len(
        texts
    )


def test_join_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = make_mixed_corpus(3)
    sets = shingle_sets(texts)
    canonical_ids = {
        a: min(b for b in sets if b == a or sets[a] and sets[a] == sets[b])
        for a in sets
    }
    classes_df, pairs_df = jaccard_join(
        make_documents_df(spark, texts), JaccardSettings(tile_shingles=1000)
    )
    assert_rows(
        classes_df,
        [(doc_id, len(sets[doc_id]), canonical_ids[doc_id]) for doc_id in sets],
    )
    assert_rows(
        pairs_df,
        brute_force_similar_pairs(
            {doc_id: sets[doc_id] for doc_id in canonical_ids.values()}
        ),
    )


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    texts = {
        1: "a b c d e f g",
        2: "A b c d e f g h",
        3: "p q r s t u",
        4: "p q r s t u v",
        5: None,
    }
    docs = make_dirty_documents(make_documents_df(spark, texts))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert_rows(near_duplicate_groups(make_documents_df(spark, {})), [])


@pytest.mark.parametrize("vocabulary", [12, 200, 100_000])
@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_signature_tree_finds_all_similar_pairs(vocabulary, threshold):
    rng = random.Random(vocabulary)
    sets = [
        set(rng.sample(range(vocabulary), rng.randrange(1, 12))) for _ in range(150)
    ]
    sets += [tokens | {rng.randrange(vocabulary)} for tokens in sets]
    pairs = sorted(
        (min(a, b), max(a, b), score)
        for a, b, score in build_signature_tree(sets).links(threshold, False)
    )
    assert pairs == brute_force_similar_pairs(dict(enumerate(sets)), threshold)


def test_signature_tree_prunes_most_comparisons():
    sparse_tree = build_signature_tree(
        [set(range(20 * (i // 2), 20 * (i // 2) + 19 + i % 2)) for i in range(2000)]
    )
    assert len(list(sparse_tree.links(Fraction(3, 4), merge=False))) == 1000
    dense_tree = build_signature_tree(
        [set(range(50)) | {1000 + i} for i in range(2000)]
    )
    assert len(list(dense_tree.links(Fraction(3, 4), merge=True))) == 1999
    assert (
        max(sparse_tree.node_pairs_tested, dense_tree.node_pairs_tested)
        < 2000**2 / 2 / 20
    )


def test_connected_components_on_long_chains(spark):
    rng = random.Random(4)
    ids = rng.sample(range(1000), 120)
    chains = [ids[:100], ids[100:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows(
        components_df,
        [(i, min(chain)) for chain in chains for i in chain if i != min(chain)],
    )
