"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
import zlib
from statistics import fmean

import duckdb
import pytest

from tests.compare import assert_rows
from tests.llm.test_neighbours import recall, brute_force_neighbours
from tillvine.llm import queries, queries_sql
from tillvine.llm.corpus import read_corpus_table

DEFINITIONS = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(DEFINITIONS[query])
        result_df = query(spark, medium_dir)
        expected_types = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(result_df, expected.fetchall())


def test_decoded_digests_match_original_texts(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents").collect()
    digests_df = queries.token_round_trip(spark, small_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(
        digests_df,
        [(row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in docs],
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    rows = queries.predicted_languages(spark, medium_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert fmean(row.lang_pred == row.lang for row in rows if row.held_out) >= 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    labels = read_corpus_table(spark, large_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    rows = held_out_df.join(labels, "doc_id").collect()
    assert fmean(row.predicted for row in rows if row.toxic) >= 0.9
    assert fmean(row.predicted for row in rows if not row.toxic) <= 0.01


def test_nearest_neighbour_recall_on_unclustered_vectors(spark, large_dir):
    embeddings_df = read_corpus_table(spark, large_dir, "embeddings")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    ground_truth = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
    )
    neighbours = queries.nearest_embeddings(spark, large_dir).collect()
    assert (
        len(neighbours) == len(ground_truth) and recall(neighbours, ground_truth) >= 0.9
    )
