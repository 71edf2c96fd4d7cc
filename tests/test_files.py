"""Tests for restoring, listing and reading files."""

from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_rows
from tillvine.session import create_local_df
from tillvine.sources import files as readers
from tillvine.sources import storage
from tillvine.sources.archive import restore_files
from tillvine.sources.datasets import SCHEMAS
from tillvine.sources.files import (
    list_tree,
    read_csv_by_header,
    read_csv_text,
    read_lines,
)


def make_landing_lines_df(spark, files):
    rows = [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return create_local_df(spark, rows[::-1], SCHEMAS["landing_lines"])


def test_restored_files_match_source_lines(spark, tmp_path):
    files = {
        "a/long é.csv": [f"línea {i}" for i in range(250)],
        "a/b/c.gz": ["", " ", "end"],
    }
    root = tmp_path / "landing 100%"
    for _ in range(2):
        restore_files(
            make_landing_lines_df(spark, files), str(root), lines_per_piece=20
        )
    restored = {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }
    assert restored == {
        path: ("\n".join(lines) + "\n").encode() for path, lines in files.items()
    }


def test_preserves_line_numbers_across_file_splits(
    spark, tmp_path, configure, as_if_large
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines_df = make_landing_lines_df(
        spark, {"a/x+y.csv": ["é" * (i % 7) for i in range(300)], "b.txt": ["", " "]}
    )
    restore_files(lines_df, str(tmp_path))
    assert_rows(read_lines(spark, str(tmp_path)), lines_df.collect())
    assert_rows(read_lines(spark, f"{tmp_path}/absent"), [])


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain relative path"):
        restore_files(
            make_landing_lines_df(spark, {"../escaped.txt": ["x"]}),
            str(tmp_path / "landing"),
        )
    assert not (tmp_path / "escaped.txt").exists()


def test_listing_skips_marker_and_checksum_files(spark, tmp_path):
    root = tmp_path / "with space"
    (root / "A/b").mkdir(parents=True)
    for name, text in {
        "A/b/x": "12",
        "A/y": "345",
        "A/_SUCCESS": "ok",
        "A/.y.crc": "0",
    }.items():
        (root / name).write_text(text)
    assert_rows(
        list_tree(spark, f"file://{root}/"),
        [
            ("A", "A", True, 2, 5),
            ("A/b", "b", True, 1, 2),
            ("A/b/x", "x", False, 1, 2),
            ("A/y", "y", False, 1, 3),
        ],
    )


def test_applies_per_file_headers_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "one.csv").write_text(
        "pH;free gas\n" + "".join(f"{n};x\n" for n in range(200))
    )
    (tmp_path / "two.csv").write_text(
        "other;PH\n" + "".join(f"y;{n}\n" for n in range(200))
    )
    assert_rows(
        read_csv_by_header(spark, str(tmp_path), ["free_gas", "ph"], ";"),
        [("one.csv", "x", str(n)) for n in range(200)]
        + [("two.csv", None, str(n)) for n in range(200)],
    )


def test_treats_only_first_line_as_header(spark, tmp_path):
    (tmp_path / "list.csv").write_text("a,b\n1,2\na,b\n")
    records = read_csv_text(spark, str(tmp_path), ["a", "b"]).drop("file_path")
    assert_rows(records, [("1", "2"), ("a", "b")])


def test_hidden_csv_files_raise_error_listing_paths(spark, tmp_path):
    for name in ("a.csv", "_late.csv", ".old/b.csv", "_temporary/0/c.csv", "_SUCCESS"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("a\n1\n")
    with pytest.raises(ValueError, match=r"\['.old/b.csv', '_late.csv'\]"):
        read_csv_text(spark, str(tmp_path), ["a"])


def test_reads_files_with_colon_in_name(spark, tmp_path):
    root, name = str(tmp_path), "day 1/a 08:30.csv"
    (tmp_path / name).parent.mkdir()
    (tmp_path / name).write_text("b,a\n1,2\n")
    assert_rows(readers.list_files(spark, root), [(name, 8)])
    assert_rows(read_lines(spark, root), [(name, 1, "b,a"), (name, 2, "1,2")])
    assert_rows(read_csv_text(spark, root, "ba", only=[name]), [(name, "1", "2")])
    assert_rows(read_csv_by_header(spark, root, "ab", ","), [(name, "2", "1")])


def test_falls_back_to_header_scan_only_when_arrow_cannot_open_files(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes("\ufeffb;a\r\n1;2\r\n".encode())
    with patch.object(readers, "_text_lines", wraps=readers._text_lines) as scan_spy:
        assert_rows(
            read_csv_by_header(spark, str(tmp_path), "ab", ";"), [("one.csv", "2", "1")]
        )
    assert scan_spy.call_count == 1
    with patch.object(storage, "open_folder", side_effect=OSError):
        assert_rows(
            read_csv_by_header(spark, str(tmp_path), "ab", ";"), [("one.csv", "2", "1")]
        )
