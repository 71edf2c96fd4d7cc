"""Tests for the forward algorithm against brute force and for synthetic language identification."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, make_dirty_documents
from tillvine.llm.language import fit_languages
from tillvine.llm.lattice import build_trie, iter_lattices
from tillvine.llm.words import Words
from tillvine.session import create_local_df

SCHEMA = "doc_id bigint, text string, lang string"
PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"cabab"]
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["ak", "ol", "im", "ut"],
    "cc": ["жа", "ро", "漢"],
}
VOCABULARY = [
    syllable.encode() for syllables in SYLLABLES.values() for syllable in syllables
]


def segmentations(word):
    if not word:
        yield []
    for index, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([index, *rest] for rest in segmentations(word[len(piece) :]))


def generate_labelled_docs(seed, num_docs):
    rng = random.Random(seed)
    for doc_id in range(num_docs):
        lang = rng.choice(list(SYLLABLES))
        words = (
            "".join(rng.choices(SYLLABLES[lang], k=3))
            for _ in range(rng.randrange(2, 30))
        )
        yield doc_id, " ".join(words), lang


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_docs(1, 90),
        (100, None, "dd"),
        (101, "12", "dd"),
        (102, "kalo", None),
    ]
    return fit_languages(
        make_dirty_documents(create_local_df(spark, rows, SCHEMA)),
        VOCABULARY,
        docs_per_language=20,
    )


def test_lattice_likelihoods_and_counts_match_brute_force():
    rng = random.Random(8)
    raw_words = [bytes(rng.choices(b"abc", k=rng.randrange(1, 12))) for _ in range(200)]
    probs = np.random.default_rng(8).dirichlet(np.ones(len(PIECES)))
    expected_counts = np.zeros(len(PIECES))
    likelihoods = []
    for word in raw_words:
        paths = list(segmentations(word))
        likelihoods.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(expected_counts, path, probs[path].prod() / likelihoods[-1])

    words = Words.of(raw_words)
    log_likelihoods = np.zeros(len(raw_words))
    counts = 0
    batches = iter_lattices(
        build_trie(PIECES), words.data, words.starts, words.ends - words.starts, 300
    )
    for word_indices, lattice in batches:
        log_likelihoods[word_indices] = lattice.log_likelihoods(np.log([probs]))[0]
        counts += lattice.expected_counts(np.log(probs), np.ones(len(word_indices)))
    assert log_likelihoods == pytest.approx(list(map(math.log, likelihoods)))
    assert counts == pytest.approx(expected_counts)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = list(generate_labelled_docs(2, 200))
    predictions_df = model.identify(create_local_df(spark, rows, SCHEMA).drop("lang"))
    assert_rows(predictions_df.filter("score > 0.9").drop("score"), rows)


def test_identify_handles_edge_cases(spark, model):
    mixed_language_text = "kalo " * 20_000 + "akol" * 50_000
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15!", mixed_language_text]))
    predictions = model.identify(
        make_dirty_documents(make_documents_df(spark, texts)).coalesce(2)
    ).collect()
    assert len(predictions) == 3 * len(texts)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert {
        row.lang_pred for row in predictions if row.text == mixed_language_text
    } == {"bb"}
    assert_rows(
        model.identify(make_documents_df(spark, {1: None})), [(1, None, "und", 0.0)]
    )
    assert_rows(model.identify(make_documents_df(spark, {})), [])


def test_breaks_language_ties_alphabetically(spark):
    docs = create_local_df(spark, [(1, "kalo", "y"), (2, "kalo", "x")], SCHEMA)
    predictions_df = fit_languages(docs, VOCABULARY, iterations=1).identify(docs)
    assert_rows(predictions_df.select("lang_pred", "score"), [("x", 0.5)] * 2)


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, {1: "kalo"})
    model = fit_languages(
        docs.withColumn("lang", F.lit(None).cast("string")), VOCABULARY
    )
    assert_rows(model.identify(docs), [(1, "kalo", "und", 0.0)])
