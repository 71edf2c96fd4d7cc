"""Small corpora with planted copies and odd rows. All their texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.session import create_local_df

Texts = Mapping[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one two three four",
    "one\ttwo\nthree  four ",
    "Été no break 　wide\x1f \x00nul \U0001f600 漢字",
    "été no break 　wide\x1f \x00nul \U0001f600 漢字",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "again " * 500,
]

# Column names that the operators use themselves, some with different casing.
CONFLICTING_COLUMN_NAMES = """
    block bucket digest _digest frequent keep keep_id kept kept_id place _place Size copies taken
    taken_id target weight score label draw position token_ids decoded component_id n_words
    group_size lang_pred predicted held_out""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


def make_mixed_corpus(seed: int = 1) -> dict[int, str | None]:
    """Generate a corpus keyed by random document ids.

    It includes edge-case texts, exact and near duplicates, a chain of overlapping sliding windows,
    and documents that share a passage.
    """
    rng = random.Random(seed)
    texts = [random_words(rng, rng.randrange(1, 200)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, words, rng.randrange(6))
        for words in texts[:25]
        for _ in range(3)
    ]
    chain_words = random_words(rng, 400)
    shared_passage = random_words(rng, 60)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [random_words(rng, rng.randrange(25)) + shared_passage for _ in range(30)]
    texts += [random_words(rng, 60, vocabulary=2) for _ in range(12)]
    all_texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts))


def make_documents_df(spark: SparkSession, texts: Texts) -> DataFrame:
    return create_local_df(
        spark, list(texts.items()), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_dirty_documents(docs: DataFrame) -> DataFrame:
    """Add a duplicate and a null-id copy of each row, plus columns with conflicting names."""
    null_id_df = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    return with_conflicting_columns(docs.union(docs).union(null_id_df))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
