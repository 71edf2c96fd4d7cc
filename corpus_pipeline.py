"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the document schema. Null and empty texts are treated as non-toxic
duplicates of each other and contribute no words to the source mix. Texts are never truncated,
repeated rows count as duplicates, and rows with a null id are dropped during near-duplicate
removal. Empty input produces empty output.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.llm.bpe import BytePairCodec, tokenizer_file
from tillvine.llm.corpus import read_corpus_table, text_bytes, word_count
from tillvine.llm.exact_dedup import drop_exact_copies
from tillvine.llm.jaccard import drop_near_duplicates
from tillvine.llm.mixing import apply_mix
from tillvine.llm.queries import standard_mix
from tillvine.llm.toxicity import fit_toxicity_to_labels
from tillvine.session import build_session, new_work_dir
from tillvine.sources import storage

_FINISHED = "_FINISHED"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the confirmed toxic documents and drop the documents it flags."""
    return fit_toxicity_to_labels(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return apply_mix(docs, standard_mix(docs), word_count())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``token_ids``, ``n_tokens`` and whether the text round-trips."""
    codec = BytePairCodec(spark, tokenizer_file())
    return codec.round_trip(docs).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded_sha256") == F.sha2(text_bytes(), 256)).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to the shared directory."""
    return resume(spark, sf_dir, new_work_dir(spark, "pipeline"))


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint to ``work_dir`` and skip stages already completed there.

    An interrupted run loses at most one stage. Reuse a work directory only if the input is
    unchanged.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = _finished_attempt(spark, f"{work_dir}/{name}")
        if output_path is None:
            output_path = f"{work_dir}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_path)
            storage.create_marker(spark, f"{output_path}/{_FINISHED}")
        docs = spark.read.parquet(output_path)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = ArgumentParser(description="Filter, deduplicate, mix and encode a corpus.")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "work_dir", help="a shared folder for the results; reuse it to resume"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session("corpus pipeline")
    resume(spark, args.data_dir, args.work_dir)
    for name, _ in STAGES:
        output_path = _finished_attempt(spark, f"{args.work_dir}/{name}")
        print(f"{name:14}{spark.read.parquet(output_path).count():>14,}  {output_path}")


def _finished_attempt(spark: SparkSession, folder: str) -> str | None:
    attempts = (f"{folder}/{name}" for name in storage.list_names(spark, folder))
    return next(
        (path for path in attempts if storage.exists(spark, f"{path}/{_FINISHED}")),
        None,
    )


if __name__ == "__main__":
    main()
