"""File metadata helpers that use the Hadoop FileSystem API to support any path Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_fs, jpath = _get_fs_and_path(spark, path)
    return hadoop_fs.exists(jpath)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    hadoop_fs, jpath = _get_fs_and_path(spark, folder)
    if not hadoop_fs.exists(jpath):
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of several per entry.
    statuses = hadoop_fs.listStatus(jpath)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\n") if path)


def walk(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield relative file paths under ``folder``, including those Spark skips."""
    hadoop_fs, jpath = _get_fs_and_path(spark, folder)
    statuses = _java_class(spark, "scala.Predef").genericWrapArray(
        hadoop_fs.listStatus(jpath)
    )
    for name, is_dir in re.findall(
        r"/([^/]+); isDirectory=(\w+)", statuses.mkString("\n")
    ):
        if is_dir == "true":
            yield from (f"{name}/{path}" for path in walk(spark, f"{folder}/{name}"))
        else:
            yield name


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if ``new_path`` already exists."""
    hadoop_fs, jpath = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not hadoop_fs.rename(
        jpath, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    hadoop_fs, jpath = _get_fs_and_path(spark, path)
    hadoop_fs.create(jpath, False).close()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, as resolved by Spark's readers and writers."""
    hadoop_fs, jpath = _get_fs_and_path(spark, path)
    return hadoop_fs.makeQualified(jpath).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI matching Spark's file metadata."""
    _, jpath = _get_fs_and_path(spark, absolute_path(spark, path))
    return jpath.toUri().toString()


def open_folder(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for ``folder``, serializable for use in tasks."""
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", qualified_uri(spark, folder)))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    jpath = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
