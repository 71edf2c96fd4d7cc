"""Restore a directory of text files from an archive table with one row per line."""

from __future__ import annotations

import posixpath
import shutil
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvine.sources import storage
from tillvine.sources.names import escape_path


def filter_lines_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Return the archived lines of all files under ``folder``, including subfolders."""
    return lines.filter(F.col("file_path").startswith(f"{folder}/"))


def filter_csv_lines_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Return the archived lines of the CSV files under ``folder``, including subfolders."""
    return filter_lines_by_folder(lines, folder).filter(
        F.col("file_path").endswith(".csv")
    )


def restore_files(lines: DataFrame, root: str, lines_per_piece: int = 50_000) -> None:
    """Restore files under ``root`` from (``file_path``, ``line_no``, ``line_text``) rows.

    Lines are sorted and encoded in bounded chunks, so even a single large file is processed in
    parallel; only the final concatenation runs per file. Each file is published atomically and
    existing files are skipped, so both task retries and repeated calls are idempotent.
    File names that Spark cannot read are escaped; this package's readers unescape them.
    """
    staging_dir = f"_pieces-{uuid.uuid4().hex}"
    file_system, root_path = storage.open_folder(lines.sparkSession, root)
    file_system.create_dir(f"{root_path}/{staging_dir}")

    def write_piece(piece: pa.Table) -> pa.Table:
        return _write_piece(file_system, f"{root_path}/{staging_dir}", piece)

    def publish_file(pieces: pa.Table) -> pa.Table:
        return _publish_file(file_system, root_path, pieces)

    (
        lines.withColumn("piece_no", F.floor(F.col("line_no") / lines_per_piece))
        .groupBy("file_path", "piece_no")
        .applyInArrow(
            write_piece, "file_path string, piece_no bigint, piece_path string"
        )
        .groupBy("file_path")
        .applyInArrow(publish_file, "file_path string")
        .write.save(format="noop", mode="append")
    )
    file_system.delete_dir(f"{root_path}/{staging_dir}")


def _write_piece(
    file_system: fs.FileSystem, staging_dir: str, piece: pa.Table
) -> pa.Table:
    piece_path = f"{staging_dir}/{uuid.uuid4().hex}"
    lines = piece.sort_by("line_no")["line_text"].to_pylist()
    with file_system.open_output_stream(piece_path) as sink:
        sink.write(("\n".join(lines) + "\n").encode())
    return piece.select(["file_path", "piece_no"])[:1].append_column(
        "piece_path", [[piece_path]]
    )


def _publish_file(file_system: fs.FileSystem, root: str, pieces: pa.Table) -> pa.Table:
    file_path = pieces["file_path"][0].as_py()
    if {"", ".", ".."} & set(file_path.split("/")):
        raise ValueError(f"{file_path!r} is not a plain relative path")
    target_path = f"{root}/{escape_path(file_path)}"
    if file_system.get_file_info(target_path).type == fs.FileType.NotFound:
        temp_path = _concatenate(
            file_system, pieces.sort_by("piece_no")["piece_path"].to_pylist()
        )
        file_system.create_dir(posixpath.dirname(target_path))
        file_system.move(temp_path, target_path)
    return pa.table({"file_path": [file_path]})


def _concatenate(file_system: fs.FileSystem, paths: list[str]) -> str:
    if len(paths) == 1:
        return paths[0]
    merged_path = f"{posixpath.dirname(paths[0])}/{uuid.uuid4().hex}"
    with file_system.open_output_stream(merged_path) as sink:
        for path in paths:
            with file_system.open_input_stream(path) as source:
                shutil.copyfileobj(source, sink)
    return merged_path
