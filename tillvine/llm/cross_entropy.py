"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models with the same order and smoothing are trained, one on the target documents and one
on all documents. Both use the target vocabulary, so their per-token losses are comparable.
The models stay distributed: each block of documents fetches only the counts it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillvine.llm.corpus import BATCH_BYTES
from tillvine.llm.tally import Block, BlockedCorpus, AggregationRequest, AggregationSpec
from tillvine.llm.words import (
    Words,
    combine_fingerprints,
    offsets,
    expand_group_indices,
)

# Reserved fingerprint values: two special tokens and the keys of two corpus-level totals.
_UNKNOWN, _BOUNDARY = 1, 2
_TOKEN_COUNT_AND_VOCABULARY_SIZE = np.array([3, 4], np.uint64)

_SCORES = """
    doc_id bigint, in_target boolean, n_tokens bigint, n_unknown bigint,
    target_entropy double, background_entropy double, score double"""


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    Both map words seen fewer than ``min_count`` times in the target to one unknown token. Each
    order's estimate is (count + ``smoothing`` * lower-order estimate) / (context count +
    ``smoothing``). Unigrams use add-one smoothing.
    """

    order: int = 2
    min_count: int = 2
    smoothing: float = 100.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.min_count < 1 or self.smoothing <= 0:
            raise ValueError("order, min_count and smoothing must be positive")


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    settings: NgramSettings = NgramSettings(),
    block_bytes: int = BATCH_BYTES // 2,
) -> DataFrame:
    """Score each document by its similarity to the documents whose ``doc_id`` is in ``target``.

    Returns ``doc_id``, ``in_target``, ``n_tokens`` (words plus an end token), ``n_unknown``,
    ``target_entropy`` and ``background_entropy`` in bits per token, and ``score`` (target minus
    background entropy; lower is closer to the target). Each document's own n-grams are excluded
    from the counts used to score it, so being in the target gives no advantage.

    Null and empty texts contain only the end token, and texts are never truncated. Unmatched target
    ids are ignored; if the target is empty, all words are unknown. Rows with a null id are dropped,
    duplicate ids are deduplicated by keeping the maximum text, and other columns are ignored.
    Empty input returns an empty result.
    """
    corpus = BlockedCorpus(docs, target, block_bytes)
    # Elect one block per word so that each word counts only once towards the vocabulary size.
    vocab_spec = AggregationSpec(
        np.add, 5, lambda totals: totals >= settings.min_count, elect=True
    )
    vocabulary = corpus.ask(_build_vocabulary_request, vocab_spec)
    counts = corpus.ask(
        lambda block: _build_ngram_count_request(block, settings),
        AggregationSpec(np.add, 5),
        vocabulary,
    )
    return corpus.apply(lambda block: _score_block(block, settings), _SCORES, counts)


class _TokenizedBlock:
    """A block tokenized with the shared vocabulary, plus the n-grams ending at each token."""

    def __init__(
        self,
        block: Block,
        words: Words,
        fingerprints: np.ndarray,
        in_vocab: np.ndarray,
        order: int,
    ) -> None:
        self.counts = words.counts + 1
        self.owners, self.places = expand_group_indices(self.counts)
        self.in_target = block.marked[self.owners]
        # Each text's end token also serves as the context for its first word.
        bounds = offsets(self.counts)
        self.previous = np.arange(bounds[-1]) - 1
        self.previous[bounds[:-1]] = bounds[1:] - 1

        tokens = np.insert(
            np.where(in_vocab, fingerprints, _UNKNOWN), words.bounds[1:], _BOUNDARY
        )
        self.ngrams = [tokens]
        for _ in range(order - 1):
            self.ngrams.append(
                combine_fingerprints(self.ngrams[-1][self.previous], tokens)
            )

    def asked(self) -> np.ndarray:
        return np.concatenate([_TOKEN_COUNT_AND_VOCABULARY_SIZE, *self.ngrams])

    def memberships(self) -> np.ndarray:
        """Return per-token flags for inclusion in the target and background models."""
        return np.column_stack([self.in_target, np.ones_like(self.in_target)])


def _build_vocabulary_request(block: Block) -> AggregationRequest:
    words = Words.of(block.texts)
    return AggregationRequest(words.fingerprints(), block.marked[words.owners()])


def _build_ngram_count_request(
    block: Block, settings: NgramSettings
) -> AggregationRequest:
    words = Words.of(block.texts)
    fingerprints = words.fingerprints()
    in_vocab, is_elected = block.answers(fingerprints, 2).astype(bool).T
    tokens = _TokenizedBlock(block, words, fingerprints, in_vocab, settings.order)
    memberships = tokens.memberships()
    partial_vocab_size = len(np.unique(fingerprints[in_vocab & is_elected]))
    totals = np.array([memberships.sum(axis=0), [partial_vocab_size] * 2], np.int32)
    counts = np.vstack([totals, *[memberships] * settings.order])
    return AggregationRequest(tokens.asked(), counts, flags=in_vocab)


def _score_block(block: Block, settings: NgramSettings) -> pa.Table:
    words = Words.of(block.texts)
    in_vocab = block.flags(len(words.starts))
    tokens = _TokenizedBlock(
        block, words, words.fingerprints(), in_vocab, settings.order
    )
    losses = -np.log2(
        _leave_one_out_probabilities(tokens, block.answers(tokens.asked(), 2), settings)
    )

    def mean_per_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.owners, values) / tokens.counts

    return pa.table(
        {
            "doc_id": block.doc_ids,
            "in_target": block.marked,
            "n_tokens": tokens.counts,
            "n_unknown": np.diff(offsets(~in_vocab)[words.bounds]),
            "target_entropy": mean_per_document(losses[:, 0]),
            "background_entropy": mean_per_document(losses[:, 1]),
            "score": mean_per_document(losses[:, 0] - losses[:, 1]),
        }
    )


def _leave_one_out_probabilities(
    tokens: _TokenizedBlock, global_counts: np.ndarray, settings: NgramSettings
) -> np.ndarray:
    """Compute each token's probability under both models, excluding its own document's counts."""
    token_count = global_counts[0]
    vocab_size = global_counts[1]
    memberships = tokens.memberships()

    def subtract_doc_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, inverse, doc_counts = np.unique(
            combine_fingerprints(ngrams, tokens.owners),
            return_inverse=True,
            return_counts=True,
        )
        return counts - doc_counts[inverse, None] * memberships

    counts = map(
        subtract_doc_counts, tokens.ngrams, np.split(global_counts[2:], settings.order)
    )
    lower_counts = next(counts)
    other_token_count = token_count - tokens.counts[tokens.owners, None] * memberships
    probs = (lower_counts + 1) / (
        other_token_count + vocab_size + len([_UNKNOWN, _BOUNDARY])
    )
    for min_position, higher_counts in enumerate(counts):
        context_counts = lower_counts.take(tokens.previous, axis=0)
        smoothed = (higher_counts + settings.smoothing * probs) / (
            context_counts + settings.smoothing
        )
        probs = np.where((tokens.places >= min_position)[:, None], smoothed, probs)
        lower_counts = higher_counts
    return probs
