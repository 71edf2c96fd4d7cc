"""Tests for partitioning documents into blocks."""

import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpora import make_documents_df, get_executed_plan
from tillvine.llm.tally import BlockedCorpus


def block_contents(docs):
    def to_arrow_table(block):
        return pa.table(
            {"doc_id": block.doc_ids, "text": [text.decode() for text in block.texts]}
        )

    return BlockedCorpus(docs).apply(to_arrow_table, "doc_id bigint, text string")


def test_deduplicates_ids_before_partitioning_into_blocks(spark):
    duplicates_df = spark.range(50_000).select(
        F.lit(7), F.format_string("version %05d", "id")
    )
    result_df = block_contents(
        make_documents_df(spark, {1: "one", 2: None}).union(duplicates_df)
    )
    assert_rows(result_df, [(1, "one"), (2, ""), (7, "version 49999")])
    assert "row_number(), 1, Partial" in get_executed_plan(result_df)


def test_unique_ids_skip_deduplication_shuffle(spark):
    assert "Window" not in get_executed_plan(
        block_contents(make_documents_df(spark, {1: "one", 2: "one"}))
    )
