"""Remove passages duplicated from earlier documents, using level-wise window doubling.

A window can only repeat if all of its sub-windows do. Short windows are therefore counted across
the corpus, and only the repeated ones are extended to twice the length and counted again. Most
text is pruned at the first level, where a short key is sufficient: a hash collision only keeps a
candidate for one more level.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvine.llm.corpus import BATCH_BYTES, materialise
from tillvine.llm.tally import (
    Block,
    BlockedCorpus,
    AggregationRequest,
    AggregationSpec,
    has_requests,
)
from tillvine.llm.words import Words, combine_fingerprints, offsets, window_fingerprints

_CLEANED_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint, kept_text binary,
    removed_spans array<struct<first_word bigint, word_count bigint>>"""


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    initial_words: int = 4,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove each word covered by a window that also occurs in a document with a smaller id.

    The window length doubles from ``initial_words`` and is capped at ``window_words``, since such
    windows cover every longer repeat. All windows are matched against the original input.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the
    remaining words, joined by single spaces) and ``removed_spans`` (zero-based ``first_word``,
    ``word_count``). Null and empty texts have no words, and long texts are not truncated. Repeats
    within a document are kept. Rows with a null id are dropped, duplicate ids resolve to the
    greatest text, and other columns are ignored. Empty input produces no rows.
    """
    if min(window_words, initial_words) < 1:
        raise ValueError("a window has at least one word")
    corpus = BlockedCorpus(docs, block_bytes=block_bytes)
    responses = None
    shorter = 0
    length = initial_words
    while length < window_words:
        count_spec = AggregationSpec(np.add, 4, _is_repeated)
        responses = corpus.ask(
            partial(_build_window_count_request, shorter, length), count_spec, responses
        )
        shorter, length = length, 2 * length
    min_doc_id_spec = AggregationSpec(np.minimum, 8)
    responses = corpus.ask(
        partial(_build_window_owner_request, shorter, window_words),
        min_doc_id_spec,
        responses,
    )
    cleaned = corpus.apply(
        partial(_remove_repeated_words, window_words), _CLEANED_SCHEMA, responses
    )
    return cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))


def repeats_by_length(
    docs: DataFrame, initial_words: int = 4, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Count repeated windows by length, doubling the length until no candidates remain.

    Returns ``doc_id``, ``window_words`` and ``n_repeated``, the number of the document's windows
    of that length that occur more than once in the corpus. Zero counts are omitted. Nulls,
    duplicate ids and empty input are handled as in :func:`remove_repeated_passages`.
    """
    if initial_words < 1:
        raise ValueError("a window has at least one word")
    corpus = BlockedCorpus(docs, block_bytes=block_bytes)
    count_spec = AggregationSpec(np.add, 8, _is_repeated)
    schema = "doc_id bigint, window_words bigint, n_repeated bigint"
    responses = None
    shorter = 0
    length = initial_words
    repeat_counts = docs.sparkSession.createDataFrame([], schema)
    while True:
        responses = corpus.ask(
            partial(_build_window_count_request, shorter, length), count_spec, responses
        )
        responses = materialise(responses, "repeats")
        if not has_requests(responses):
            return repeat_counts.filter(F.col("n_repeated") > 0)
        repeat_counts = repeat_counts.union(
            corpus.apply(partial(_count_repeated, length), schema, responses)
        )
        shorter, length = length, 2 * length


def _is_repeated(totals: np.ndarray) -> np.ndarray:
    return totals > 1


def _repeated_window_mask(
    block: Block, fingerprints: np.ndarray, length: int
) -> np.ndarray:
    """Flag the words that start a repeated window of ``length``, as counted in the last pass."""
    repeated = block.flags(len(fingerprints))
    starts = np.flatnonzero(repeated)
    repeated[starts] = block.answers(window_fingerprints(fingerprints, length)[starts])[
        :, 0
    ]
    return repeated


def _candidate_window_mask(
    block: Block, words: Words, fingerprints: np.ndarray, shorter: int, length: int
) -> np.ndarray:
    """Flag the words that start a window whose sub-windows of length ``shorter`` all repeat."""
    positions = np.arange(len(fingerprints))
    candidates = positions + length <= np.repeat(words.bounds[1:], words.counts)
    if shorter:
        prefix_sums = offsets(_repeated_window_mask(block, fingerprints, shorter))
        starts = positions[candidates]
        n_subwindows = length - shorter + 1
        candidates[starts] = (
            prefix_sums[starts + n_subwindows] - prefix_sums[starts] == n_subwindows
        )
    return candidates


def _build_window_count_request(
    shorter: int, length: int, block: Block
) -> AggregationRequest:
    words = Words.of(block.texts)
    fingerprints = words.fingerprints()
    candidates = _candidate_window_mask(block, words, fingerprints, shorter, length)
    windows = window_fingerprints(fingerprints, length)[np.flatnonzero(candidates)]
    return AggregationRequest(windows, np.ones(len(windows), np.int8), flags=candidates)


def _build_window_owner_request(
    shorter: int, length: int, block: Block
) -> AggregationRequest:
    """Request each window's minimum doc id. Matches are final, so keys use an independent hash."""
    words = Words.of(block.texts)
    fingerprints = words.fingerprints()
    candidates = _candidate_window_mask(block, words, fingerprints, shorter, length)
    starts = np.flatnonzero(candidates)
    return AggregationRequest(
        window_fingerprints(fingerprints, length)[starts],
        block.doc_ids[words.owners()[starts]],
        keys=window_fingerprints(combine_fingerprints(fingerprints, 1), length)[starts],
        flags=candidates,
    )


def _count_repeated(length: int, block: Block) -> pa.Table:
    words = Words.of(block.texts)
    counts = np.diff(
        offsets(_repeated_window_mask(block, words.fingerprints(), length))[
            words.bounds
        ]
    )
    lengths = np.full(len(counts), length)
    return pa.table(
        {"doc_id": block.doc_ids, "window_words": lengths, "n_repeated": counts}
    )


def _remove_repeated_words(length: int, block: Block) -> pa.Table:
    words = Words.of(block.texts)
    fingerprints = words.fingerprints()
    doc_indices = words.owners()
    starts = np.flatnonzero(block.flags(len(fingerprints)))
    min_doc_ids = block.answers(window_fingerprints(fingerprints, length)[starts])[:, 0]
    starts = starts[min_doc_ids < block.doc_ids[doc_indices[starts]]]

    coverage_deltas = np.zeros(len(fingerprints) + 1, np.int64)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + length] -= 1
    removed = np.cumsum(coverage_deltas[:-1]) > 0
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.counts,
            "n_removed": np.diff(offsets(removed)[words.bounds]),
            "kept_text": _join_kept_words(words, ~removed),
            "removed_spans": _removed_spans(words, doc_indices, removed),
        }
    )


def _join_kept_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Join the retained words of each text with single spaces."""
    starts = words.starts[keep_mask]
    ends = words.ends[keep_mask]
    data = words.data.copy()
    data[ends] = 0x20
    deltas = np.zeros(len(data), np.int8)
    deltas[starts] += 1
    deltas[ends + 1] -= 1
    joined = data[np.cumsum(deltas, dtype=np.int8).view(bool)].tobytes()
    bounds = offsets(ends - starts + 1)[offsets(keep_mask)[words.bounds]].tolist()
    return pa.array(
        [joined[start:end][:-1] for start, end in zip(bounds, bounds[1:])], pa.binary()
    )


def _removed_spans(
    words: Words, doc_indices: np.ndarray, removed: np.ndarray
) -> pa.Array:
    """Return the contiguous spans of removed words in each text."""
    positions = np.flatnonzero(removed)
    # Adding the document index creates a gap at each boundary, so spans never cross documents.
    run_offsets = np.flatnonzero(
        np.diff(positions + doc_indices[positions], prepend=-2) > 1
    )
    starts = positions[run_offsets]
    spans = pa.StructArray.from_arrays(
        [
            starts - words.bounds[doc_indices[starts]],
            np.diff(run_offsets, append=len(positions)),
        ],
        ["first_word", "word_count"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds).astype(np.int32), spans
    )
