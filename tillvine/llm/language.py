"""Language identification using unigram models over a fixed public vocabulary of subword pieces.

All languages share the vocabulary; only the per-language piece probabilities are trained. A text's
likelihood is summed over all possible segmentations, so it does not depend on the one a tokenizer
would choose. Pieces never cross word boundaries, so the sum factorises over words, and each
distinct word is scored once per batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.llm.corpus import (
    limit_arrow_batches,
    sample_texts,
    materialise,
    text_bytes,
)
from tillvine.llm.lattice import MAX_PIECE_BYTES, Lattice, build_trie, iter_lattices
from tillvine.llm.words import Words, lowercase_utf8

UNDETERMINED = "und"

# Longer runs of non-whitespace bytes are split into words of at most this length.
_MAX_WORD_BYTES = 512
# Probability mass spread uniformly over the vocabulary, to cover pieces unseen in a language.
_SMOOTHING = 0.002


@dataclass(frozen=True)
class LanguageModel:
    """A log prior and a row of piece log probabilities for each of the ``languages``."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    trie: tuple[np.ndarray, np.ndarray]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, predicted from ``text``, and ``score``, its posterior probability.

        Texts are never truncated. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages. Ties go to the first language by name. Rows are
        scored independently, so duplicates, null ids and empty input need no special handling.
        Existing ``lang_pred`` and ``score`` columns are overwritten; all others are preserved.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        limit_arrow_batches(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.trie, self.log_probs)
        )
        languages = self.languages
        log_priors = self.log_priors

        @F.arrow_udf("struct<language string, posterior double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            scores = (
                _log_likelihoods(texts.to_pylist(), *broadcast_model.value) + log_priors
            )
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            labels = pa.array(languages).take(scores.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [labels, posterior], ["language", "posterior"]
            )

        prediction = predict_language(text_bytes())
        has_letter = _has_letter()
        return docs.withColumns(
            {
                "lang_pred": F.when(has_letter, prediction["language"]).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(has_letter, prediction["posterior"]).otherwise(0.0),
            }
        )


def fit_languages(
    docs: DataFrame,
    vocabulary: Iterable[bytes],
    docs_per_language: int = 1000,
    iterations: int = 3,
    max_languages: int = 500,
) -> LanguageModel:
    """Estimate piece probabilities from ``text`` and ``lang`` by expectation maximisation.

    Trains on the full text of at most ``docs_per_language`` documents per language. Rows with a
    null ``lang`` or no letters are skipped, and duplicate ids count once. The model stores a value
    per piece and language, so more than ``max_languages`` languages raises ``ValueError``.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    labelled = docs.filter(F.col("lang").isNotNull())
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    raw_sample = sample_texts(labelled, docs_per_language, ["lang"])
    sample = materialise(raw_sample.filter(_has_letter()), "language-sample")
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    counts = np.array([doc_counts[name] for name in languages])

    valid_pieces = (piece for piece in vocabulary if 0 < len(piece) <= MAX_PIECE_BYTES)
    pieces = sorted({*valid_pieces, *(bytes([byte]) for byte in range(256))})
    trie = build_trie(pieces)
    log_probs = np.full((len(languages), len(pieces)), -np.log(len(pieces)))
    for _ in range(iterations):
        broadcast_model = spark.sparkContext.broadcast((trie, log_probs))
        expected = _expected_counts(sample, languages, broadcast_model)
        piece_counts = np.zeros_like(log_probs)
        piece_counts[expected["language"].to_numpy(), expected["piece"].to_numpy()] = (
            expected["uses"]
        )
        piece_probs = piece_counts / piece_counts.sum(axis=1, keepdims=True)
        log_probs = np.log((1 - _SMOOTHING) * piece_probs + _SMOOTHING / len(pieces))
    return LanguageModel(languages, np.log(counts / counts.sum()), log_probs, trie)


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def _build_word_lattices(
    texts: Sequence[bytes], trie: tuple[np.ndarray, np.ndarray]
) -> tuple[Words, np.ndarray, Iterator[tuple[np.ndarray, Lattice]]]:
    """Return the lower-cased words, their distinct-word ids, and the distinct words' lattices."""
    texts = [lowercase_utf8(text) for text in texts]
    words = Words.of(texts)
    if np.any(words.ends - words.starts > _MAX_WORD_BYTES):
        word_pattern = re.compile(rb"\S{1,%d}" % _MAX_WORD_BYTES)
        words = Words.of([b" ".join(word_pattern.findall(text)) for text in texts])
    starts, lengths, word_ids = words.distinct()
    # A leading space marks the start of a word, matching the vocabulary's convention.
    data = words.data.copy()
    data[starts - 1] = 0x20
    return words, word_ids, iter_lattices(trie, data, starts - 1, lengths + 1)


def _log_likelihoods(
    texts: Sequence[bytes], trie: tuple[np.ndarray, np.ndarray], log_probs: np.ndarray
) -> np.ndarray:
    """Return log likelihoods with one row per text and one column per language."""
    words, word_ids, lattices = _build_word_lattices(texts, trie)
    word_scores = np.zeros((len(log_probs), word_ids.max(initial=0) + 1), np.float32)
    for ids, lattice in lattices:
        word_scores[:, ids] = lattice.log_likelihoods(log_probs)
    doc_indices = words.owners()
    return np.column_stack(
        [np.bincount(doc_indices, row[word_ids], len(texts)) for row in word_scores]
    )


def _expected_counts(
    sample: DataFrame, languages: Sequence[str], broadcast_model: Broadcast
) -> pa.Table:
    """Sum the expected count (``uses``) per ``language`` and ``piece`` over the sample."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, log_probs = broadcast_model.value
        for batch in batches:
            texts_by_language: dict[int, list[bytes]] = {}
            for name, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts_by_language.setdefault(languages.index(name), []).append(text)
            for language, texts in texts_by_language.items():
                _, word_ids, lattices = _build_word_lattices(texts, trie)
                word_counts = np.bincount(word_ids)
                piece_counts = sum(
                    lattice.expected_counts(log_probs[language], word_counts[ids])
                    for ids, lattice in lattices
                )
                piece_ids = np.flatnonzero(piece_counts)
                yield pa.record_batch(
                    [
                        np.full(len(piece_ids), language),
                        piece_ids,
                        piece_counts[piece_ids],
                    ],
                    ["language", "piece", "uses"],
                )

    counts = sample.mapInArrow(run_e_step, "language bigint, piece bigint, uses double")
    return (
        counts.groupBy("language", "piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
