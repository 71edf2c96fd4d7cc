"""Tests that cross-entropy differences match pure-Python reference n-gram models."""

import math
import random
from collections import Counter

import pytest

from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    make_mixed_corpus,
    make_dirty_documents,
    split_words,
)
from tillvine.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tillvine.session import create_local_df

UNKNOWN, END = 0, 1


def make_ids_df(spark, doc_ids):
    return create_local_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def ngram_counts(tokens, order):
    """Count n-grams of length 0 to ``order`` ending at each token; the first is context only."""
    ends = range(2, len(tokens) + 1)
    return Counter(
        tuple(tokens[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def expected_scores(texts, target_ids, settings):
    word_counts = Counter(
        word for doc_id in target_ids for word in split_words(texts[doc_id])
    )
    vocabulary = {
        word for word, count in word_counts.items() if count >= settings.min_count
    }
    tokens = {
        doc_id: [
            END,
            *(word if word in vocabulary else UNKNOWN for word in split_words(text)),
            END,
        ]
        for doc_id, text in texts.items()
    }
    doc_ngrams = {
        doc_id: ngram_counts(tokens[doc_id], settings.order) for doc_id in texts
    }

    def compute_entropies(train_ids):
        model = Counter()
        for doc_id in train_ids:
            model.update(doc_ngrams[doc_id])
        for doc_id, sequence in tokens.items():
            counts = {
                ngram: model[ngram] - n * (doc_id in train_ids)
                for ngram, n in doc_ngrams[doc_id].items()
            }
            bits = 0
            for end in range(2, len(sequence) + 1):
                prob = (counts[sequence[end - 1],] + 1) / (
                    counts[()] + len(vocabulary) + 2
                )
                for n in range(2, min(settings.order, end) + 1):
                    ngram = tuple(sequence[end - n : end])
                    prob = counts[ngram] + settings.smoothing * prob
                    prob /= counts[ngram[:-1]] + settings.smoothing
                bits -= math.log2(prob)
            yield bits / (len(sequence) - 1)

    for doc_id, h_target, h_corpus in zip(
        texts, compute_entropies(target_ids), compute_entropies(texts)
    ):
        sequence = tokens[doc_id]
        yield doc_id, doc_id in target_ids, len(sequence) - 1, sequence.count(
            UNKNOWN
        ), h_target, h_corpus, h_target - h_corpus


@pytest.mark.parametrize(
    "settings", [NgramSettings(), NgramSettings(1), NgramSettings(4, 3, 0.5)]
)
def test_scores_match_reference_on_dirty_corpus(spark, settings):
    texts = make_mixed_corpus()
    target_ids = [doc_id for doc_id in texts if doc_id % 3 == 0]
    target_df = make_ids_df(spark, [*target_ids, *target_ids, None, 99_999])
    scores_df = cross_entropy_difference(
        make_dirty_documents(make_documents_df(spark, texts)),
        target_df,
        settings,
        200_000,
    )
    assert_rows(scores_df, expected_scores(texts, set(target_ids), settings))


def test_relay_routing_preserves_scores(spark, with_relays):
    texts = make_mixed_corpus()
    target_ids = {doc_id for doc_id in texts if doc_id % 2}
    scores_df = cross_entropy_difference(
        make_documents_df(spark, texts),
        make_ids_df(spark, target_ids),
        block_bytes=9000,
    )
    assert_rows(scores_df, expected_scores(texts, target_ids, NgramSettings()))


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: "a b a", 2: "", 3: "b"}])
def test_empty_target_treats_all_words_as_unknown(spark, texts):
    scores_df = cross_entropy_difference(
        make_documents_df(spark, texts), make_ids_df(spark, [])
    )
    assert_rows(scores_df, expected_scores(texts, set(), NgramSettings()))


def test_in_domain_documents_outside_target_set_score_lowest(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    domain_weights = [range(1, 41), range(40, 0, -1)]
    texts = {
        i: " ".join(rng.choices(vocabulary, domain_weights[i % 2], k=120))
        for i in range(200)
    }
    scores_df = cross_entropy_difference(
        make_documents_df(spark, texts), make_ids_df(spark, range(0, 120, 2))
    )
    ranked_rows = scores_df.filter("NOT in_target").orderBy("score").collect()
    assert {row.doc_id for row in ranked_rows[:40]} == set(range(120, 200, 2))
