"""Tests that substring deduplication by window doubling matches a brute-force scan."""

from collections import Counter
from itertools import groupby

import pytest

from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    make_mixed_corpus,
    get_executed_plan,
    make_dirty_documents,
    split_words,
)
from tillvine.llm.substrings import remove_repeated_passages, repeats_by_length


def sliding_windows(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def expected_cleaned_rows(texts, length):
    seen = set()
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = sliding_windows(words, length)
        removed_indices = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(length)
        }
        seen.update(windows)
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), cleaned_text, [
            (span[0], len(span)) for span in spans
        ]


@pytest.mark.parametrize(("length", "first"), [(13, 4), (8, 1), (50, 4), (3, 4)])
def test_removes_repeated_passages_from_dirty_corpus(spark, length, first):
    texts = make_mixed_corpus()
    result_df = remove_repeated_passages(
        make_dirty_documents(make_documents_df(spark, texts)), length, first, 200_000
    )
    assert_rows(result_df, expected_cleaned_rows(texts, length))


def test_results_are_unchanged_with_relays(spark, with_relays):
    texts = make_mixed_corpus()
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), block_bytes=3000
    )
    assert_rows(result_df, expected_cleaned_rows(texts, 13))


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}, {1: "a b", 2: "a b"}])
def test_handles_empty_corpus_and_texts_shorter_than_window(spark, texts):
    assert_rows(
        remove_repeated_passages(make_documents_df(spark, texts)),
        expected_cleaned_rows(texts, 13),
    )


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    words = [f"w{i}" for i in range(300_000)]
    texts = {1: " ".join(words[-13:]), 2: " ".join(words)}
    result_df = remove_repeated_passages(make_documents_df(spark, texts)).select(
        "doc_id", "removed_spans"
    )
    assert_rows(result_df, [(1, []), (2, [(299_987, 13)])])


def test_reuses_text_shuffle_across_levels(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, make_mixed_corpus()), block_bytes=100_000
    )
    result_df.collect()
    final_plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("ReusedExchange") == 3


def test_doubles_window_length_until_no_repeats_remain(spark):
    words = [f"w{i}" for i in range(80)]
    texts = {
        1: " ".join(words),
        2: " ".join(words[:35]),
        3: " ".join(words[50:60]),
        4: None,
    }
    expected = []
    for length in (8, 16, 32, 64):
        windows_by_doc = {
            doc_id: sliding_windows(split_words(text), length)
            for doc_id, text in texts.items()
        }
        counts = Counter(
            window for windows in windows_by_doc.values() for window in windows
        )
        expected += [
            (doc_id, length, sum(counts[w] > 1 for w in windows))
            for doc_id, windows in windows_by_doc.items()
        ]
    assert_rows(
        repeats_by_length(make_documents_df(spark, texts), 8),
        [row for row in expected if row[2]],
    )
