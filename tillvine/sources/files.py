"""List directories and read the CSV files in them.

Returned paths are relative to the caller's ``root``. Spark treats names starting with ``_`` or
``.`` as hidden metadata files and skips them. To prevent silent data loss, reading with a pattern
other than ``*`` raises an error that lists any matching hidden files.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillvine.functions.text import column_key, split_csv_line, is_blank
from tillvine.operators.joins import lookup
from tillvine.operators.ordered import accumulate, row_position
from tillvine.session import checkpoint, create_local_df
from tillvine.sources import storage
from tillvine.sources.names import unescape_path, escape_path

CSV_GLOB = "*.csv"

# Exclude ``_temporary``, which holds the output of uncommitted writes.
_HIDDEN_PATH_PATTERN = re.compile(r"(?!(.*/)?_temporary/)(.*/)?[_.]", re.DOTALL)

# Hadoop's default local file system cannot build the checksum path for a name containing a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Broadcast the column positions for up to this many files (tens of megabytes).
MAX_BROADCAST_LAYOUTS = 100_000


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively list non-empty files (``file_path``, ``size_bytes``) without opening them."""
    return read_whole_files(spark, root, pattern).drop("stored_path", "content")


def read_whole_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Like :func:`list_files`, but add the physical ``stored_path`` and lazily read ``content``."""
    if not storage.exists(spark, root):
        schema = (
            "file_path string, size_bytes bigint, stored_path string, content binary"
        )
        return create_local_df(spark, [], schema)
    _check_no_hidden_files(spark, root, pattern)
    files = (
        _recursive_reader(spark, pattern)
        .format("binaryFile")
        .load(storage.escape_glob(root))
    )
    size = F.col("length").alias("size_bytes")
    return files.select(
        _file_path(spark, root), size, _stored_path(spark, root), "content"
    )


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List every file and directory under ``root`` with its total file count and size."""
    depth = F.size(F.split("file_path", "/"))
    return (
        list_files(spark, root)
        .withColumn("level", F.explode(F.sequence(F.lit(1), depth)))
        .groupBy(
            F.expr("substring_index(file_path, '/', level)").alias("entry_path"),
            (F.col("level") < depth).alias("is_folder"),
        )
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes"))
        .withColumn("entry_name", F.substring_index("entry_path", "/", -1))
        .select("entry_path", "entry_name", "is_folder", "file_count", "size_bytes")
    )


def read_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively read files as rows of ``file_path``, 1-based ``line_no`` and ``line_text``."""
    numbered_lines = accumulate(
        _text_lines(spark, root, pattern),
        ["file_path"],
        ["block", "id"],
        line_no=row_position(),
    )
    return numbered_lines.select("file_path", "line_no", "line_text")


def read_csv_text(
    spark: SparkSession,
    root: str,
    columns: Sequence[str],
    *,
    only: Sequence[str] | None = None,
    header: bool = True,
    separator: str = ",",
) -> DataFrame:
    """Recursively read CSV files, returning ``file_path`` followed by ``columns`` as strings.

    Fields are mapped by position. Blank lines are skipped, empty or missing fields are null and
    extra fields are dropped. ``only`` restricts the read to the given paths relative to ``root``.
    """
    lines = _text_lines(spark, root, CSV_GLOB, only)
    if header:
        lines = lines.withColumn("is_first", _is_first_line()).filter(
            ~F.col("is_first")
        )
    # Spark's built-in CSV reader would also drop lines of only tabs or other control characters.
    schema = ", ".join(f"`{name}` string" for name in columns)
    record = F.from_csv("line_text", schema, {"sep": separator, "escape": '"'}).alias(
        "record"
    )
    non_blank_lines = lines.filter(~is_blank(F.col("line_text")))
    # Use a generator: a later filter would be pushed down through a projection and parse twice.
    return non_blank_lines.select("file_path", F.inline(F.array(record)))


def read_csv_by_header(
    spark: SparkSession, root: str, columns: Sequence[str], separator: str
) -> DataFrame:
    """Like :func:`read_csv_text`, but resolve ``columns`` by name from each file's header.

    Spark applies one column order to all files in a scan, so the files are read by position and
    each record is joined to the column positions from its file's header. Name matching is
    case-insensitive and treats spaces as underscores. Columns missing from a file are null.
    """
    header_names = F.transform(split_csv_line(F.col("header"), separator), column_key)
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("names", column_key(name)).cast("int"),
    )
    layouts = checkpoint(
        _read_headers(spark, root)
        .select("file_path", header_names.alias("names"))
        .select("file_path", positions.alias("positions"))
    )
    file_count, max_position = layouts.agg(
        F.count("*"), F.max(F.array_max("positions"))
    ).first()
    if file_count <= MAX_BROADCAST_LAYOUTS:
        layouts = F.broadcast(layouts)

    fields = [f"_c{index}" for index in range(max_position or 1)]
    records = read_csv_text(spark, root, fields, separator=separator).select(
        "file_path", F.array(*fields).alias("fields")
    )
    output_cols = [
        F.get("fields", F.col("positions")[index] - 1).alias(name)
        for index, name in enumerate(columns)
    ]
    return lookup(records, layouts, ["file_path"]).select("file_path", *output_cols)


def _read_headers(spark: SparkSession, root: str) -> DataFrame:
    """Read each CSV file's header. Fall back to a full scan if Arrow cannot open the storage."""
    try:
        file_system, root_path = storage.open_folder(spark, root)
    except (pa.ArrowException, OSError):
        lines = _text_lines(spark, root, CSV_GLOB).withColumn(
            "is_first", _is_first_line()
        )
        return lines.filter("is_first").select(
            "file_path", F.col("line_text").alias("header")
        )

    def read_first_line(path: str) -> str:
        source = file_system.open_input_stream(f"{root_path}/{path}")
        with io.TextIOWrapper(source, "utf-8-sig", "replace") as reader:
            return reader.readline().rstrip("\n")

    @F.arrow_udf("string")
    def read_header_udf(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_first_line, paths.to_pylist()), pa.string())

    files = read_whole_files(spark, root, CSV_GLOB)
    return files.select("file_path", read_header_udf("stored_path").alias("header"))


def _is_first_line() -> Column:
    """Flag each file's first row in :func:`_text_lines`, sending one integer per row to Python."""

    @F.arrow_udf("boolean")
    def is_first_line_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_file_id = 0
        for batch in batches:
            file_ids = batch.to_numpy()
            yield pa.array(
                (np.diff(file_ids, prepend=prev_file_id) != 0) & (file_ids != 0)
            )
            prev_file_id = file_ids[-1]

    return is_first_line_udf.asNondeterministic()(
        F.when(F.col("block") == 0, F.col("file_id")).otherwise(0)
    )


def _check_no_hidden_files(spark: SparkSession, root: str, pattern: str) -> None:
    paths = [] if pattern == "*" else storage.walk(spark, root)
    if hidden := [
        path
        for path in paths
        if _HIDDEN_PATH_PATTERN.match(path) and fnmatchcase(path, pattern)
    ]:
        raise ValueError(
            f"Spark would skip these files of {root}; rename them: {sorted(hidden)}"
        )


def _text_lines(
    spark: SparkSession, root: str, pattern: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read lines with their ``block`` offset and an ``id`` that increases within each block."""
    paths = (
        [root]
        if only is None
        else [_resolve_file_location(spark, root, path) for path in only]
    )
    if not paths or not storage.exists(spark, root):
        schema = "file_path string, file_id bigint, block bigint, id bigint, line_text string"
        return create_local_df(spark, [], schema)
    if only is None:
        _check_no_hidden_files(spark, root, pattern)
    lines = _recursive_reader(spark, pattern).text(
        [storage.escape_glob(path) for path in paths]
    )
    return lines.select(
        _file_path(spark, root),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line_text"),
    )


def _resolve_file_location(spark: SparkSession, root: str, path: str) -> str:
    """Return the escaped path if it exists, else the raw path an external writer would use."""
    escaped = f"{root}/{escape_path(path)}"
    raw = f"{root}/{path}"
    return escaped if escaped == raw or storage.exists(spark, escaped) else raw


def _recursive_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    reader = spark.read.options(**_RAW_LOCAL_FS_OPTIONS)
    return reader.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def _file_path(spark: SparkSession, root: str) -> Column:
    return unescape_path(_stored_path(spark, root)).alias("file_path")


def _stored_path(spark: SparkSession, root: str) -> Column:
    prefix = storage.qualified_uri(spark, root).rstrip("/") + "/"
    encoded = F.substr(F.col("_metadata.file_path"), F.lit(len(prefix) + 1))
    # url_decode uses HTML form encoding, so an unescaped plus would be decoded as a space.
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias(
        "stored_path"
    )
