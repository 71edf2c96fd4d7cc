"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvine.llm.corpus import limit_arrow_batches, text_bytes
from tillvine.llm.words import offsets

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern used to train the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe to split here: no SPLIT_PATTERN match or lookahead crosses the start of a whitespace run.
_SAFE_BOUNDARY = r"(?<=\S)[\x20\x09-\x0D]"

_PREFETCH_BATCHES = 16


def tokenizer_file(
    name: str = MULTILINGUAL_RANKS, tokenizer_dir: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("name the folder of the rank files, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def split_at_token_boundaries(text: str, part_chars: int) -> Iterator[str]:
    """Chunk text after every ``part_chars`` or more characters, without changing its tokens."""
    start = 0
    while len(text) - start > part_chars:
        boundary = regex.search(_SAFE_BOUNDARY, text, pos=start + part_chars)
        if not boundary:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class BytePairCodec:
    """Encodes a text column to token ids and decodes them, without special tokens or a shuffle.

    The fixed-size rank file is read on the driver and broadcast. Rows are processed independently,
    so duplicate rows, null ids and empty tables need no special handling. Input columns are
    preserved, unless overwritten by an output column of the same name.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, part_chars: int = 2**15
    ) -> None:
        if part_chars < 1:
            raise ValueError("part_chars must be positive")
        limit_arrow_batches(spark)
        self._ranks = spark.sparkContext.broadcast(read_ranks(rank_file))
        self._part_chars = part_chars

    def encode(self, docs_df: DataFrame, output_col: str = "token_ids") -> DataFrame:
        """Add the token ids of each full ``text``; null or empty text yields an empty array.

        Long texts are encoded in chunks with identical results. Invalid UTF-8 bytes become U+FFFD.
        """

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(self._ranks.value, self._part_chars)
            for texts in _prefetch_batches(batches):
                yield _to_list_array(encoder.encode_all(texts))

        return docs_df.withColumn(output_col, encode_texts(text_bytes()))

    def decode(
        self, df: DataFrame, ids_col: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add the raw bytes decoded from ``ids_col``, which may start or end mid-character.

        The result is null if the array is null, or contains a null or an out-of-vocabulary id.
        """

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = _build_encoding(self._ranks.value, SPLIT_PATTERN)
            for batch in _prefetch_batches(batches):
                yield pa.array(
                    [_try_decode(encoding, row.values) for row in batch], pa.binary()
                )

        return df.withColumn(output_col, decode_ids(ids_col))

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Add ``token_ids`` as in :meth:`encode`, and hash the decoded bytes as ``decoded_sha256``.

        Both steps run in one UDF to avoid sending the ids back to a Python worker.
        """

        @F.arrow_udf("struct<ids array<int>, digest string>")
        def round_trip_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(self._ranks.value, self._part_chars)
            for texts in _prefetch_batches(batches):
                ids = _to_list_array(encoder.encode_all(texts))
                decoded = (_try_decode(encoder.encoding, row.values) for row in ids)
                digests = pa.array(
                    [hashlib.sha256(content).hexdigest() for content in decoded]
                )
                yield pa.StructArray.from_arrays([ids, digests], ["ids", "digest"])

        result = round_trip_texts(text_bytes())
        return docs_df.withColumns(
            {"token_ids": result["ids"], "decoded_sha256": result["digest"]}
        )


class _Encoder:
    def __init__(self, ranks: dict[bytes, int], part_chars: int) -> None:
        self._ranks, self._part_chars = ranks, part_chars
        self.encoding = _build_encoding(ranks, SPLIT_PATTERN)
        self._unsplit: tiktoken.Encoding | None = None

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        return [self._text(text.decode(errors="replace")) for text in texts.to_pylist()]

    def _text(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._part(chunk)
                for chunk in split_at_token_boundaries(text, self._part_chars)
            ]
        )

    def _part(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 4 * self._part_chars:
            return np.array(self.encoding.encode_ordinary(chunk), np.int32)
        # Pre-tokenize here, as a very long run can overflow the stack in tiktoken's regex engine.
        self._unsplit = self._unsplit or _build_encoding(self._ranks, r"(?s).+")
        ids = map(self._unsplit.encode_ordinary, regex.findall(SPLIT_PATTERN, chunk))
        return np.fromiter(chain.from_iterable(ids), np.int32)


def _prefetch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Prefetch input batches, as a loopback socket can stall when full in both directions."""
    return chain.from_iterable(batched(batches, _PREFETCH_BATCHES))


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    row_offsets = offsets(np.array([len(row) for row in rows])).astype(np.int32)
    return pa.ListArray.from_arrays(row_offsets, np.concatenate(rows))


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _try_decode(encoding: tiktoken.Encoding, ids: pa.Array | None) -> bytes | None:
    if ids is None or ids.null_count:
        return None
    try:
        return encoding.decode_bytes(ids.to_numpy().tolist())
    except (KeyError, OverflowError):
        return None
