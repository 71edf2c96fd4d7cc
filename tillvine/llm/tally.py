"""Corpus-wide aggregation over the word windows of every document.

Exploding windows into rows, grouping them and joining the totals back would shuffle about fifty
bytes per word. Instead, documents are grouped into blocks of a few megabytes. Each block
pre-aggregates locally and sends each distinct fingerprint once, packed into one row per hash
bucket. The bucket aggregates and responds in request order, so no positions or ids are shuffled.
Even a hot key, such as a window in a third of all documents, reaches its bucket once per block.

With tens of thousands of blocks, those rows would be nearly empty and even one entry per block
would cause skew. Requests then go through relays for another partial aggregation, which limits
each block's fan-out and each bucket's fan-in to the square root of the number of relays.

Block assignment depends only on ids, so a failed task can be recomputed. Within one query Spark
shuffles the texts once and reuses that exchange for every pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillvine.llm.corpus import BATCH_BYTES, first_per_key, text_bytes
from tillvine.llm.packing import pack_fixed, pack_varint, unpack_fixed, unpack_varint
from tillvine.llm.words import run_starts

_REQUEST_SCHEMA = (
    "block int, bucket int, keys binary, numbers binary, note binary, onward binary"
)
_RESPONSE_SCHEMA = "block int, bucket int, numbers binary, note binary"

_ROW_BYTES = 32
_MIN_TASK_BYTES = 2**18
_MAX_TASK_BLOCKS = 256
_MAX_DIRECT_BLOCKS = 2**15


@dataclass(frozen=True)
class AggregationRequest:
    """A block's ``fingerprints``, including duplicates, each with a scalar or a row of ``values``.

    The high bits of a fingerprint select its bucket, which groups by the low bytes of ``keys``
    (the fingerprints by default). ``flags`` are passed back to the block with the responses.
    """

    fingerprints: np.ndarray
    values: np.ndarray
    keys: np.ndarray | None = None
    flags: np.ndarray | None = None


@dataclass(frozen=True)
class AggregationSpec:
    """How to aggregate values by key and convert the totals into results.

    A bucket holds about a million keys, so with 4 ``key_bytes`` one key in a few thousand collides,
    and with 8 collisions are negligible. ``verdict`` maps totals to results. ``elect`` appends a
    result column that is 1 for exactly one of the blocks containing the key.
    """

    combine: np.ufunc
    key_bytes: int
    verdict: Callable[[np.ndarray], np.ndarray] = np.asarray
    elect: bool = False


class Block:
    """The documents of one block, sorted by id, and the responses to its previous request."""

    def __init__(self, rows: pa.Table, messages: pa.Table | None = None) -> None:
        self.number = rows["block"][0].as_py()
        doc_ids = rows["doc_id"].to_numpy()
        is_marker = rows["text"].is_null().to_numpy()
        order = np.argsort(doc_ids)
        order = order[~is_marker[order]]
        self.doc_ids = doc_ids[order]
        self.texts = rows["text"].take(order).to_pylist()
        self.marked = np.isin(self.doc_ids, doc_ids[is_marker])
        self._messages = messages

    def flags(self, count: int) -> np.ndarray:
        """Return the ``count`` flags sent with the previous request."""
        packed_flags = self._messages["note"].drop_null()[0].as_py()
        return np.unpackbits(np.frombuffer(packed_flags, np.uint8), count=count).view(
            bool
        )

    def answers(self, fingerprints: np.ndarray, width: int = 1) -> np.ndarray:
        """Return a row of ``width`` results for each of the previous request's ``fingerprints``."""
        _, inverse = np.unique(fingerprints, return_inverse=True)
        values = unpack_varint(self._messages.sort_by("bucket")["numbers"])
        return values.reshape(-1, width).take(inverse, axis=0)


class BlockedCorpus:
    """Documents hash-partitioned by id into blocks of about ``block_bytes``.

    Null texts are treated as empty. Rows with a null id are dropped, and duplicate ids resolve to
    the greatest text. The ids in ``marked`` are added as marker rows with a null text, so they
    reach their blocks without a join.
    """

    def __init__(
        self,
        docs: DataFrame,
        marked: DataFrame | None = None,
        block_bytes: int = BATCH_BYTES,
    ) -> None:
        spark = docs.sparkSession
        rows, total_bytes = _deduplicate_by_id(
            _select_rows_with_id(docs, text_bytes().alias("text"))
        )
        if marked is not None:
            rows = rows.unionByName(
                _select_rows_with_id(marked).distinct(), allowMissingColumns=True
            )
        tasks = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        min_blocks = min(
            spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
        )
        self.count = max(math.ceil(total_bytes / block_bytes), min_blocks)
        self._partitions = min(
            self.count, max(tasks, math.ceil(self.count / _MAX_TASK_BLOCKS))
        )
        block = F.pmod(F.xxhash64("doc_id"), F.lit(self.count)).cast("int")
        self._rows = rows.withColumn("block", block).repartitionById(
            self._partitions, "block"
        )

    def ask(
        self,
        build_request: Callable[[Block], AggregationRequest],
        spec: AggregationSpec,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Run one aggregation pass. Blocks can read earlier ``responses`` to build requests."""
        use_relays = self.count > _MAX_DIRECT_BLOCKS
        fan_out = math.ceil(math.sqrt(self.count)) if use_relays else self.count
        requests = self.apply(
            lambda block: _partition_request(
                block, build_request(block), spec, fan_out, use_relays
            ),
            _REQUEST_SCHEMA,
            responses,
        )

        def aggregate_buckets(buckets: GroupedData) -> DataFrame:
            return buckets.applyInArrow(
                lambda rows: _ReceivedEntries(rows, spec).answer(), _RESPONSE_SCHEMA
            )

        receivers = self._dealt(requests, "bucket")
        if not use_relays:
            return aggregate_buckets(receivers)
        partial_aggregates = receivers.applyInArrow(
            lambda rows: _ReceivedEntries(rows, spec).fold(fan_out), _REQUEST_SCHEMA
        )
        relay_responses = self._dealt(
            aggregate_buckets(self._dealt(partial_aggregates, "bucket")), "block"
        )
        return receivers.cogroup(relay_responses).applyInArrow(
            lambda rows, results: _ReceivedEntries(rows, spec).hand_back(results),
            _RESPONSE_SCHEMA,
        )

    def apply(
        self,
        work: Callable[[Block], pa.Table],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``work`` to each block, cogrouped with its ``responses`` if provided."""
        blocks = self._rows.groupBy("block")
        if responses is None:
            return blocks.applyInArrow(lambda rows: work(Block(rows)), schema)
        return blocks.cogroup(self._dealt(responses, "block")).applyInArrow(
            lambda rows, messages: work(Block(rows, messages)), schema
        )

    def _dealt(self, messages: DataFrame, partition_col: str) -> GroupedData:
        return messages.repartitionById(self._partitions, partition_col).groupBy(
            partition_col
        )


def has_requests(responses: DataFrame) -> bool:
    """Return whether any block's request contained a fingerprint."""
    return not responses.filter(F.length("numbers") > 0).isEmpty()


def _select_rows_with_id(rows: DataFrame, *columns: Column) -> DataFrame:
    return rows.select(F.col("doc_id").cast("bigint"), *columns).filter(
        F.col("doc_id").isNotNull()
    )


def _deduplicate_by_id(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per id and the total size in bytes. Texts are shuffled only if ids repeat."""
    size = F.max(F.octet_length("text") + _ROW_BYTES).alias("size")
    id_stats = rows.groupBy("doc_id").agg(size, (F.count("*") > 1).alias("repeats"))
    total, has_duplicates = id_stats.agg(F.sum("size"), F.bool_or("repeats")).first()
    return (
        first_per_key(rows, "doc_id", [F.desc("text")]) if has_duplicates else rows
    ), total or 1


def _partition_request(
    block: Block,
    request: AggregationRequest,
    spec: AggregationSpec,
    fan_out: int,
    use_relays: bool,
) -> pa.Table:
    """Pre-aggregate a block's request and partition it over ``fan_out`` receivers, one row each."""
    order = np.argsort(request.fingerprints)
    group_starts = np.flatnonzero(run_starts(request.fingerprints[order]))
    totals = spec.combine.reduceat(
        request.values.take(order, axis=0), group_starts, dtype=np.int64
    )
    distinct = request.fingerprints[order[group_starts]]
    keys = distinct if request.keys is None else request.keys[order[group_starts]]

    # Treat the fingerprint as a fraction in base fan_out: the first digit selects the receiver,
    # and the second selects the bucket that a relay forwards it to.
    scaled = (distinct >> 32) * fan_out
    receivers = (scaled >> 32).astype(np.int32) + block.number // fan_out * fan_out
    # Always emit a row for the receiver with the block's own number, as it carries the flags.
    buckets = np.union1d(receivers[run_starts(receivers)], np.int32(block.number))
    bounds = np.append(np.searchsorted(receivers, buckets), len(keys))
    extras = {}
    if request.flags is not None:
        flag_indices = pa.array(
            np.zeros(len(buckets), np.int32), mask=buckets != block.number
        )
        extras["note"] = pa.array([np.packbits(request.flags).tobytes()]).take(
            flag_indices
        )
    if use_relays:
        extras["onward"] = pack_fixed((scaled % 2**32 * fan_out) >> 32, bounds, 2)
    return _messages(block.number, buckets, bounds, keys, totals, spec, **extras)


def _messages(
    sender: int,
    buckets: np.ndarray,
    bounds: np.ndarray,
    keys: np.ndarray,
    totals: np.ndarray,
    spec: AggregationSpec,
    **extras: pa.Array,
) -> pa.Table:
    columns = {
        "block": np.full(len(buckets), sender, np.int32),
        "bucket": buckets.astype(np.int32),
        "keys": pack_fixed(keys, bounds, spec.key_bytes),
        "numbers": pack_varint(totals, bounds),
        "note": pa.nulls(len(buckets), pa.binary()),
        "onward": pa.nulls(len(buckets), pa.binary()),
    }
    return pa.table(columns | extras)


class _ReceivedEntries:
    """The entries received by one bucket or relay, sorted so that equal keys are adjacent."""

    def __init__(self, requests: pa.Table, spec: AggregationSpec) -> None:
        self.asked, self.tally = requests, spec
        keys, self.bounds = unpack_fixed(requests["keys"], spec.key_bytes)
        if requests["onward"].null_count:
            self.order = np.argsort(keys)
            self.onward = np.zeros(len(keys), np.uint8)
        else:
            next_hops, _ = unpack_fixed(requests["onward"], 2)
            self.order = np.lexsort((keys, next_hops))
            self.onward = next_hops[self.order]
        self.keys = keys[self.order]
        self.is_first = run_starts(self.keys) | run_starts(self.onward)

    def answer(self) -> pa.Table:
        """Run a bucket's final aggregation and return the result for each entry."""
        results = self.tally.verdict(self._totals())
        if self.tally.elect:
            results = np.column_stack([results, np.ones(len(results), bool)])
        return self._replies(results)

    def fold(self, fan_out: int) -> pa.Table:
        """Partially aggregate a relay's entries into a request for the distinct keys."""
        relay_id = self.asked["bucket"][0].as_py()
        next_hops = self.onward[self.is_first]
        starts = np.flatnonzero(run_starts(next_hops))
        buckets = relay_id % fan_out * fan_out + next_hops[starts]
        keys = self.keys[self.is_first]
        bounds = np.append(starts, len(next_hops))
        return _messages(relay_id, buckets, bounds, keys, self._totals(), self.tally)

    def hand_back(self, responses: pa.Table) -> pa.Table:
        """Map the responses to a relay's request back to its original entries."""
        return self._replies(
            _unpack_values(responses.sort_by("bucket"), self.is_first.sum())
        )

    def _totals(self) -> np.ndarray:
        values = _unpack_values(self.asked, len(self.keys))
        group_starts = np.flatnonzero(self.is_first)
        return self.tally.combine.reduceat(
            values.take(self.order, axis=0), group_starts
        )

    def _replies(self, key_results: np.ndarray) -> pa.Table:
        key_indices = np.empty_like(self.order)
        key_indices[self.order] = np.cumsum(self.is_first) - 1
        entry_results = key_results.take(key_indices, axis=0)
        if self.tally.elect:
            entry_results[self.order[~self.is_first], -1] = 0
        metadata = self.asked.select(["block", "bucket", "note"])
        return metadata.add_column(
            2, "numbers", pack_varint(entry_results, self.bounds)
        )


def _unpack_values(messages: pa.Table, key_count: int) -> np.ndarray:
    """Decode the values in the messages into one row per key."""
    return unpack_varint(messages["numbers"]).reshape(key_count, -1 if key_count else 1)
