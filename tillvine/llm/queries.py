"""Predefined corpus queries. Each takes a session and a data directory, and reads full tables."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.llm.bpe import BytePairCodec, read_ranks, tokenizer_file
from tillvine.llm.corpus import read_corpus_table, word_count
from tillvine.llm.cross_entropy import cross_entropy_difference
from tillvine.llm.exact_dedup import mark_exact_copies
from tillvine.llm.jaccard import near_duplicate_groups
from tillvine.llm.language import fit_languages
from tillvine.llm.mixing import cyclic_weights, plan_mix
from tillvine.llm.neighbours import nearest_neighbours
from tillvine.llm.substrings import remove_repeated_passages
from tillvine.llm.toxicity import fit_toxicity_to_labels


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, folds=4)
    model = fit_languages(docs.filter(~held_out), read_ranks(tokenizer_file()))
    return model.identify(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every text, returning digests of the token ids and the decoded bytes."""

    @F.arrow_udf("string")
    def ids_sha256(token_ids: pa.Array) -> pa.Array:
        packed = (row.values.to_numpy().astype("<u4") for row in token_ids)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    codec = BytePairCodec(spark, tokenizer_file())
    return codec.round_trip(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        "decoded_sha256",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag exact duplicate documents, marking the largest id in each group as kept."""
    return mark_exact_copies(read_corpus_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every word 13-gram that also appears in a document with a smaller id."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, sf_dir, "documents"))
    kept_sha256 = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", kept_sha256)


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, with source weights 3, 1, 2, ... and at most two epochs."""
    return plan_mix(
        docs, word_count(), cyclic_weights([3, 1, 2]), budget_share=1.5, max_repeats=2
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan = standard_mix(read_corpus_table(spark, sf_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents against those labelled high quality, with the full corpus as background."""
    high_quality = read_corpus_table(spark, sf_dir, "labels").filter(
        F.col("quality") == 1
    )
    return cross_entropy_difference(
        read_corpus_table(spark, sf_dir, "documents"), high_quality
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, folds=5)
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = fit_toxicity_to_labels(docs.filter(~held_out), labels.filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
