"""Tests for stored tables, the catalog and the shared directory."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tests.compare import assert_rows
from tests.faults import stopped_at_commit
from tillvine.errors import CheckFailed, ensure
from tillvine.session import create_local_df, new_work_dir, get_shared_dir
from tillvine.sources.tables import (
    KeyedTable,
    LogTable,
    PartitionedTable,
    Table,
    TotalsTable,
)

SCHEMA = "name string, amount bigint"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "a table [1]")


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_replace_keeps_earlier_snapshots_readable(spark, folder, rows, fmt):
    table = Table(spark, folder, SCHEMA, fmt)
    assert_rows(table.read(), [])
    table.replace(rows(("a", 1), ("b", 2)))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("amount > 1"))
    assert_rows(table.read(), [("b", 2)])
    assert_rows(snapshot_df, [("a", 1), ("b", 2)])


def test_interrupted_commit_or_failed_check_leaves_table_unchanged(spark, folder, rows):
    table = Table(spark, folder, SCHEMA)
    table.replace(rows(("old", 1)))
    with stopped_at_commit(folder):
        table.replace(rows(("new", 2)))
    with pytest.raises(CheckFailed):
        table.replace(
            rows(), check=lambda written_df: ensure(written_df.count() > 0, "no rows")
        )
    assert_rows(table.read(), [("old", 1)])


def test_append_is_idempotent_per_committed_label(spark, folder, rows):
    table = LogTable(spark, folder, SCHEMA)
    with stopped_at_commit(folder):
        table.append(rows(("lost", 0)), "first")
    for label in ("first", "first", "second"):
        table.append(rows((label, 1)), label)
    assert_rows(table.read(), [("first", 1), ("second", 1)])
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


def test_partition_overwrite_preserves_other_partition_files(spark, folder, rows):
    table = PartitionedTable(spark, folder, SCHEMA, "name")
    table.replace(rows(("a", 1), ("b", 2), ("b", 3), (None, 4)))
    other_partition_files = {
        path for path in table.read().inputFiles() if "name=b" not in path
    }
    table.replace_partitions(rows(("b", 5), ("c", 6)))
    assert_rows(table.read(), [("a", 1), ("b", 5), ("c", 6), (None, 4)])
    assert other_partition_files < set(table.read().inputFiles())


def test_compaction_preserves_upserts(spark, folder, rows):
    table = KeyedTable(spark, folder, SCHEMA, ["name"], max_commits=3)
    for step in range(6):
        table.upsert(rows((None, -step), (f"key {step % 4}", step)), f"step-{step}")
    table.upsert(rows((None, 100)), "step-0")
    assert len(table.live_commits()) <= 3
    assert_rows(
        table.read(),
        [(None, -5), ("key 0", 4), ("key 1", 5), ("key 2", 2), ("key 3", 3)],
    )


def test_upsert_ignores_stale_rows(spark, folder, rows):
    table = KeyedTable(spark, folder, SCHEMA, ["name"], newest_by=["amount"])
    table.upsert(rows(("a", 5), ("b", None), ("c", 1)))
    table.upsert(rows(("a", 4), ("b", 1), ("c", None)))
    assert_rows(table.read(), [("a", 5), ("b", 1), ("c", 1)])


def test_amounts_are_added_once_per_label(spark, folder, rows):
    table = TotalsTable(spark, folder, SCHEMA, ["name"])
    table.upsert(rows(("a", 1), (None, 2), ("c", None)), "first")
    for _ in range(2):
        table.upsert(rows((None, 10), ("c", 20), ("d", None)), "second")
    assert_rows(table.read(), [("a", 1), (None, 12), ("c", 20), ("d", None)])


def test_compaction_preserves_totals_and_marks_unused_folders_obsolete(
    spark, folder, rows
):
    table = TotalsTable(spark, folder, SCHEMA, ["name"], max_commits=2)
    with stopped_at_commit(folder):
        table.upsert(rows(("a", 100)), "lost")
    for step in range(4):
        table.upsert(rows(("a", 1), (f"key {step % 2}", step)), f"step-{step}")
    assert_rows(table.read(), [("a", 4), ("key 0", 2), ("key 1", 4)])
    live_dirs = [commit.folder for commit in table.live_commits()]
    obsolete_dirs = table.obsolete_folders()
    assert len(live_dirs) == 2
    assert obsolete_dirs + live_dirs == sorted(map(str, Path(folder).iterdir()))


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert Path(new_work_dir(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_never_falls_back_to_local_dir():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
