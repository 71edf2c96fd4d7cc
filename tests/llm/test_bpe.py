"""Tests that chunked BPE encoding matches tiktoken on the full text and decodes losslessly."""

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    make_mixed_corpus,
    get_executed_plan,
    make_dirty_documents,
)
from tillvine.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    read_ranks,
    split_at_token_boundaries,
    tokenizer_file,
)
from tillvine.session import create_local_df


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(tokenizer_file())
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, tokenizer_file(), part_chars=50)


def test_round_trip_on_dirty_corpus(spark, codec, library):
    texts = make_mixed_corpus() | {
        1000: "it's <|endoftext|> we'll  \n\n 12'd " * 30,
        1001: "漢," * 300,
    }
    docs = make_dirty_documents(make_documents_df(spark, texts)).coalesce(2)
    rows = codec.decode(codec.encode(docs)).collect()
    assert len(rows) == 3 * len(texts)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("ab1's.!  \n\t\x1c\x85  漢"), st.integers(1, 6))
def test_chunking_preserves_token_ids(library, text, part_chars):
    chunks = list(split_at_token_boundaries(text, part_chars))
    assert sum(map(library.encode_ordinary, chunks), []) == library.encode_ordinary(
        text
    )


def test_round_trip_on_very_long_character_runs(spark, codec):
    texts = {
        1: "x" * 1_500_000,
        2: "a" + " " * 1_500_000 + "b",
        3: "a" + "\n" * 1_500_000,
    }
    decoded_df = codec.decode(codec.encode(make_documents_df(spark, texts)))
    assert (
        decoded_df.filter(F.col("decoded") == F.col("text").cast("binary")).count() == 3
    )


def test_decode_returns_raw_bytes_or_null(spark, codec, library):
    partial_utf8_id = library.encode_single_token(b"\xc3")
    rows = [
        (1, [partial_utf8_id]),
        (2, []),
        (3, None),
        (4, [None]),
        (5, [-1]),
        (6, [10**6]),
    ]
    tokens_df = create_local_df(spark, rows, "id int, token_ids array<int>")
    decoded_df = codec.decode(tokens_df).drop("token_ids")
    assert_rows(
        decoded_df, [(1, b"\xc3"), (2, b""), (3, None), (4, None), (5, None), (6, None)]
    )


def test_empty_input_returns_no_rows_without_shuffle(spark, codec):
    docs = spark.range(0).select(F.col("id").cast("string").alias("text"))
    decoded_df = codec.decode(codec.encode(docs))
    assert decoded_df.collect() == []
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_fused_round_trip_matches_encode_then_decode(spark, codec):
    docs = make_dirty_documents(make_documents_df(spark, make_mixed_corpus())).coalesce(
        1
    )
    fused_df = codec.round_trip(docs).select("token_ids", "decoded_sha256")
    two_step_df = codec.decode(codec.encode(docs)).select(
        "token_ids", F.sha2("decoded", 256)
    )
    assert get_executed_plan(fused_df).count("there_and_back") == 1
    assert_rows(fused_df, two_step_df.collect())
