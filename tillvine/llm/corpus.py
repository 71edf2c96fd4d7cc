"""Corpus table readers and DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillvine.operators.joins import lookup, semi_join
from tillvine.operators.ordered import top_k
from tillvine.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"

# A Python worker uses tens of bytes of memory for each byte of text it processes.
BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_OVERSAMPLE_MARGIN = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table with all columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("bigint")


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared work directory and read it back.

    Like a checkpoint, this survives executor loss, but it also allows downstream column pruning.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size to suit long texts, preserving any lower setting."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def first_per_key(
    df: DataFrame, key: Column | str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Tolerates skew, as each task shuffles only one row per key."""
    rank_col = unique_column_name(df, "place")
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def sample_ids(docs: DataFrame, size: int, by: Sequence[str] = ()) -> DataFrame:
    """Sample at most ``size`` documents per group, returning the ``by`` columns and ``doc_id``.

    Sampling uses a hash of the id, so the result does not depend on the partitioning.
    A pre-filter limits the shuffle to roughly twice the requested number of rows.
    """
    ids = docs.select(*by, "doc_id", F.xxhash64("doc_id").alias("draw"))
    if by:
        ids = lookup(ids, docs.groupBy(*by).count(), by)
    else:
        ids = ids.withColumn("count", F.lit(docs.count()))
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = ids.filter(expected_rank < 2 * size + _OVERSAMPLE_MARGIN).distinct()
    return top_k(candidates, ["draw"], size, by).select(*by, "doc_id")


def sample_texts(docs: DataFrame, size: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``by`` columns and full ``text``, as bytes, for the :func:`sample_ids` sample.

    Rows with the same id, including a null id, count as one document.
    """
    texts = docs.select(*by, "doc_id", text_bytes().alias("text"))
    sampled = semi_join(texts, sample_ids(docs, size, by))
    return (
        sampled.groupBy(*by, "doc_id").agg(F.max("text").alias("text")).drop("doc_id")
    )
