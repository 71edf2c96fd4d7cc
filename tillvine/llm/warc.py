"""Write web pages as WARC files and hash WARC records, tolerating corrupt files.

Executors stream the files through Arrow's file systems: local or mounted, HDFS, S3 and GCS.
"""

from __future__ import annotations

import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillvine.llm.corpus import limit_arrow_batches, materialise, text_bytes
from tillvine.operators.joins import lookup
from tillvine.session import checkpoint
from tillvine.sources.files import read_whole_files
from tillvine.sources.storage import open_folder

_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**13
_MAX_HEADER_BYTES = 2**20
_FIELDS = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r]*)", re.I
)


class Extent(NamedTuple):
    """A byte range of a file: one record, or corrupt bytes if ``readable`` is false."""

    offset: int
    length: int
    digest: bytes
    readable: bool
    record_id: str | None
    target_uri: str | None


_EXTENT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "start": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def write_warc(
    pages: DataFrame, folder: str, date: str, file_bytes: int = 2**28
) -> DataFrame:
    """Write (``page_id``, ``url``, ``html``) rows to a new ``folder``, one gzip member per record.

    ``date`` is the capture time in ISO 8601. Every row becomes a record, including duplicates. A
    null ``html`` is written as empty, and a null ``url`` as ``about:blank``. Each task writes its
    partition, without a shuffle, to files of about ``file_bytes``. Files become visible only when
    complete, and task retries write the same files. Returns ``file_path`` and ``record_count``.
    """
    limit_arrow_batches(pages.sparkSession)
    file_system, root = open_folder(pages.sparkSession, folder)
    file_system.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_gzip_member(date=date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            name = f"pages-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
            temp_path = f"{root}/_{uuid.uuid4().hex}.open"
            count = 1
            with file_system.open_output_stream(temp_path, None, 2**20) as sink:
                written = sink.write(first_member)
                while written < file_bytes and (member := next(members, None)):
                    written, count = written + sink.write(member), count + 1
            file_system.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"file_path": [name], "record_count": [count]})

    rows = pages.select(
        "page_id", text_bytes("url").alias("url"), text_bytes("html").alias("html")
    )
    return checkpoint(
        rows.mapInArrow(write_files, "file_path string, record_count bigint")
    )


def hash_records(
    spark: SparkSession, folder: str, split_bytes: int = 2**27
) -> DataFrame:
    """Hash all WARC files in ``folder``, returning ``file_path`` and the :class:`Extent` fields.

    Files are streamed in splits of ``split_bytes``, so large files are read in parallel. If Arrow
    cannot open the storage, Spark reads whole files instead. Empty files are skipped, and a
    missing folder produces no rows.
    """
    files = read_whole_files(spark, folder, "*.warc").union(
        read_whole_files(spark, folder, "*.warc.gz")
    )
    try:
        file_system, root = open_folder(spark, folder)
    except (pa.ArrowException, OSError):
        file_system = root = None
        splits = files.withColumns({"start": F.lit(0), "stop": F.col("size_bytes")})
    else:
        splits = _plan_splits(files.drop("content"), split_bytes)

    def open_split(split: dict) -> BinaryIO:
        if file_system is None:
            return io.BytesIO(split["content"])
        path = f"{root}/{split['stored_path']}"
        return io.BufferedReader(file_system.open_input_file(path), 2**22)

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            path = split["file_path"]
            start = split["start"]
            stop = split["stop"]
            with open_split(split) as source:
                for chunk in batched(
                    scan_extents(source, path.endswith(".gz"), start, stop), 10_000
                ):
                    split_columns = [path] * len(chunk), [start] * len(chunk)
                    yield pa.record_batch(
                        [*split_columns, *zip(*chunk)], schema=_EXTENT_SCHEMA
                    )

    extents = splits.mapInArrow(scan_splits, from_arrow_schema(_EXTENT_SCHEMA))
    return _drop_nested_records(materialise(extents, "warc-extents"))


def scan_extents(
    source: BinaryIO, compressed: bool, start: int = 0, stop: int | None = None
) -> Iterator[Extent]:
    """Yield a file's records and the corrupt byte ranges between them, with SHA-256 digests.

    Digests cover the bytes as stored. After corruption, reading resumes at the next valid record.
    A split from ``start`` to ``stop`` includes the records that begin in it and any corrupt range
    that follows each of them.
    """
    size = source.seek(0, 2)
    stop = size if stop is None else min(stop, size)
    position = (
        _find_next_record(source, compressed, start, stop, size)[0] if start else 0
    )
    if position >= stop:
        return
    while True:
        offset, record = _find_next_record(source, compressed, position, size, size)
        if position < offset:
            yield _hash_extent(source, position, offset, None)
        if offset >= stop:
            return
        yield _hash_extent(source, offset, *record)
        position = record[0]


def _plan_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return one row per file split, with ``start`` and ``stop``, balanced across partitions."""
    total = files.agg(F.sum("size_bytes")).first()[0] or 0
    tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total / split_bytes),
    )
    starts = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    return (
        files.withColumn("start", F.explode(starts))
        .withColumn("stop", F.col("start") + split_bytes)
        .repartitionByRange(tasks, F.xxhash64("file_path", "start"))
    )


def _drop_nested_records(extents: DataFrame) -> DataFrame:
    """Drop spurious extents found when a split starts inside a record holding a nested archive."""
    end = F.col("offset") + F.col("length")
    file_window = Window.partitionBy("file_path").orderBy("start")
    max_previous_end = F.max("end").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = extents.groupBy("file_path", "start").agg(F.max(end).alias("end"))
    splits = splits.select(
        "file_path", "start", F.coalesce(max_previous_end, F.lit(0)).alias("covered")
    )
    joined = lookup(extents, splits, ["file_path", "start"])
    return joined.where(end > F.col("covered")).drop("start", "covered")


class _Header(NamedTuple):
    record_bytes: int
    record_id: str | None
    target_uri: str | None


def _encode_gzip_member(
    page_id: int | None, url: bytes, html: bytes, date: str
) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    target = quote(url, safe=punctuation) or "about:blank"
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {target} {digest}")
    header = (
        "WARC/1.1\r\nWARC-Type: resource\r\n"
        f"WARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {date}\r\nWARC-Target-URI: {target}\r\nWARC-Block-Digest: sha256:{digest}\r\n"
        f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}"
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + html + _BLANK_LINE, 1, _GZIP_FRAMING
    )


def _parse_header(head: bytes) -> _Header | None:
    end = head.find(_BLANK_LINE)
    if end < 0 or not head.startswith(_RECORD_START):
        return None
    fields = {
        name.lower(): value.strip() for name, value in _FIELDS.findall(head, 0, end)
    }
    length = fields.get(b"content-length", b"")
    if not length.isdigit() or len(length) > 18:
        return None
    identifiers = (fields.get(b"warc-record-id"), fields.get(b"warc-target-uri"))
    decoded = (
        None if value is None else value.decode(errors="replace")
        for value in identifiers
    )
    return _Header(end + int(length) + 2 * len(_BLANK_LINE), *decoded)


def _find_next_record(
    source: BinaryIO, compressed: bool, offset: int, stop: int, size: int
) -> tuple[int, tuple[int, _Header] | None]:
    """Return the next valid record's offset and (end, header), or ``(stop, None)`` if not found."""
    while offset < stop:
        record = (
            _read_gzip_record(source, offset)
            if compressed
            else _read_plain_record(source, offset, size)
        )
        if record:
            return offset, record
        offset = _find_marker(
            source, _GZIP_START if compressed else _RECORD_START, offset + 1, stop
        )
    return stop, None


def _read_gzip_record(source: BinaryIO, offset: int) -> tuple[int, _Header] | None:
    """Return the end and header of the gzip member at ``offset`` if it holds an intact record."""
    source.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FRAMING)
    head = b""
    decompressed_bytes = 0
    while not decompressor.eof:
        if not (chunk := source.read(_READ_BYTES)):
            return None
        try:
            content = decompressor.decompress(chunk)
        except zlib.error:
            return None
        head += content[: _MAX_HEADER_BYTES - len(head)]
        decompressed_bytes += len(content)
    header = _parse_header(head)
    if header is None or decompressed_bytes < header.record_bytes:
        return None
    return source.tell() - len(decompressor.unused_data), header


def _read_plain_record(
    source: BinaryIO, offset: int, size: int
) -> tuple[int, _Header] | None:
    """Return the end and header of the record at ``offset`` if its declared length is correct."""
    source.seek(offset)
    head = source.read(_READ_BYTES)
    header = _parse_header(
        head if _BLANK_LINE in head else head + source.read(_MAX_HEADER_BYTES)
    )
    if header is None or offset + header.record_bytes > size:
        return None
    source.seek(offset + header.record_bytes - len(_BLANK_LINE))
    return (
        (source.tell(), header)
        if source.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _find_marker(source: BinaryIO, marker: bytes, offset: int, stop: int) -> int:
    """Return the next position of ``marker`` from ``offset``, or ``stop`` if not found by then."""
    for start in range(offset, stop, _READ_BYTES):
        source.seek(start)
        if (index := source.read(_READ_BYTES + len(marker)).find(marker)) >= 0:
            return start + index
    return stop


def _hash_extent(
    source: BinaryIO, start: int, end: int, header: _Header | None
) -> Extent:
    source.seek(start)
    digest = hashlib.sha256()
    for position in range(start, end, 2**20):
        digest.update(source.read(min(2**20, end - position)))
    identifiers = (header.record_id, header.target_uri) if header else (None, None)
    return Extent(start, end - start, digest.digest(), header is not None, *identifiers)
