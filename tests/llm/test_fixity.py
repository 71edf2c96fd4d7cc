"""WARC files and their audit. The pages, and the damage to them, are made up for the tests."""

import gzip
import io
import random
from unittest.mock import patch

import pytest

from tests.compare import assert_rows
from tests.llm.corpora import with_conflicting_columns
from tillvine.llm.fixity import TreeShape, build_trees
from tillvine.llm.warc import scan_extents, hash_records, write_warc
from tillvine.session import create_local_df

PAGES = "page_id bigint, url string, html string"
DATE = "2024-01-01T00:00:00Z"
SHAPE = TreeShape(range_bytes=(512, 4096), shelves=4)


def make_warc_record(record_id, body=None):
    body = f"page {record_id:04}".encode() * 9 if body is None else body
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id:04}>\r\ncontent-length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


RECORDS = [make_warc_record(record_id) for record_id in range(300)]
RECORD_SIZE = len(RECORDS[0])


def replicas(tmp_path, **files_by_replica):
    for replica, files in files_by_replica.items():
        for name, records in files.items():
            (tmp_path / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / replica / name).write_bytes(b"".join(records))
    return {replica: str(tmp_path / replica) for replica in files_by_replica}


def test_writes_pages_as_complete_records(spark, tmp_path):
    large_html = random.Random(1).randbytes(1_500_000).hex()
    pages = [
        (1, "http://a.example/é x\r\n", "<p>é</p>"),
        (None, None, None),
        (2, "", large_html),
    ] * 2
    docs = with_conflicting_columns(create_local_df(spark, pages, PAGES)).coalesce(1)
    files = write_warc(docs, str(tmp_path), DATE, file_bytes=1000).collect()
    assert [row.record_count for row in files] == [3, 3]
    content = gzip.decompress((tmp_path / files[0].file_path).read_bytes())
    assert content.split(b"\r\n\r\n")[1::2] == [
        "<p>é</p>".encode(),
        b"",
        large_html.encode(),
    ]
    expected_uris = [
        "http://a.example/%C3%A9%20x%0D%0A",
        "about:blank",
        "about:blank",
    ] * 2
    records_df = hash_records(spark, str(tmp_path)).select("target_uri", "readable")
    assert_rows(records_df, [(uri, True) for uri in expected_uris])


@pytest.mark.parametrize("compressed", [False, True])
def test_single_byte_corruption_changes_only_affected_record_digest(compressed):
    records = [
        gzip.compress(record) if compressed else record for record in RECORDS[:3]
    ]
    intact = list(scan_extents(io.BytesIO(b"".join(records)), compressed))
    assert [extent.length for extent in intact] == list(map(len, records))
    for offset in range(len(records[1])):
        corrupted = bytearray(b"".join(records))
        corrupted[len(records[0]) + offset] ^= 0xFF
        first, middle, last = scan_extents(io.BytesIO(corrupted), compressed)
        assert (first, last) == (intact[0], intact[2]) and middle.digest != intact[
            1
        ].digest


@pytest.mark.parametrize("split_bytes", [37, RECORD_SIZE, 1000])
def test_split_reads_match_sequential_scan(spark, tmp_path, split_bytes):
    def make_corrupt_file(encode):
        parts = list(map(encode, RECORDS[:30]))
        nested_archive = encode(make_warc_record(99, b"".join(parts[:12]) + b"rest"))
        return [
            b"??",
            *parts[:9],
            nested_archive,
            b"?" * 1500,
            *parts[9:],
            parts[0][:-9],
        ]

    files = {
        "08:30.warc": make_corrupt_file(bytes),
        "x.warc.gz": make_corrupt_file(
            lambda part: gzip.compress(part, compresslevel=0)
        ),
        "empty.warc": [],
    }
    expected = [
        (name, *extent)
        for name, parts in files.items()
        for extent in scan_extents(io.BytesIO(b"".join(parts)), name.endswith(".gz"))
    ]
    assert [row[2] for row in expected] == [
        len(part) for parts in files.values() for part in parts
    ]
    records_df = hash_records(spark, replicas(tmp_path, a=files)["a"], split_bytes)
    assert sorted(map(tuple, records_df.collect())) == expected


def test_audit_reports_each_corruption_type_and_visits_few_nodes(spark, tmp_path):
    altered, unreadable = list(RECORDS), list(RECORDS)
    altered[7], unreadable[100] = make_warc_record(7, b"x" * 81), b"?" * RECORD_SIZE
    replica_dirs = replicas(
        tmp_path,
        a={"x.warc": altered, "deep/y.warc": RECORDS[:1], "z.warc": RECORDS},
        b={"x.warc": unreadable, "deep/y.warc": RECORDS[:1], "z.warc": RECORDS},
        c={"x.warc": RECORDS[:-1], "z.warc": [*RECORDS, b"junk"]},
    )
    trees = build_trees(spark, replica_dirs, SHAPE)
    assert_rows(
        trees.locate_damage().drop("target_uri"),
        [
            ("a", "x.warc", 7 * RECORD_SIZE, RECORD_SIZE, "<0007>", "b", "altered"),
            (
                "b",
                "x.warc",
                100 * RECORD_SIZE,
                RECORD_SIZE,
                "<0100>",
                "a",
                "unreadable",
            ),
            ("c", "x.warc", 299 * RECORD_SIZE, RECORD_SIZE, "<0299>", "a", "missing"),
            ("c", "deep/y.warc", 0, RECORD_SIZE, "<0000>", "a", "missing"),
            ("c", "z.warc", 300 * RECORD_SIZE, 4, None, None, "unreadable"),
        ],
    )
    assert trees.descend().count() < 50


def test_root_hashes_distinguish_identical_from_reordered_replicas(spark, tmp_path):
    original = {"x.warc": RECORDS[:2]}
    reordered = {"x.warc": RECORDS[1::-1]}
    roots = dict(
        build_trees(spark, replicas(tmp_path, a=original, b=original, c=reordered))
        .roots()
        .collect()
    )
    assert roots["a"] == roots["b"] != roots["c"]


def test_spark_reader_fallback_returns_same_records(spark, tmp_path):
    [replica_dir] = replicas(tmp_path, a={"x.warc": RECORDS}).values()
    streamed_rows = hash_records(spark, replica_dir).collect()
    with patch("tillvine.llm.warc.open_folder", side_effect=OSError):
        assert_rows(hash_records(spark, replica_dir), streamed_rows)


def test_empty_collections_report_no_corruption(spark, tmp_path):
    assert (
        write_warc(
            create_local_df(spark, [], PAGES), str(tmp_path / "a"), DATE
        ).collect()
        == []
    )
    assert (
        build_trees(spark, replicas(tmp_path, a={}, b={})).locate_damage().collect()
        == []
    )
