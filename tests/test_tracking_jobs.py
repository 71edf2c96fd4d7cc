"""Tests for rerunning or interrupting releases, merges and upserts."""

import pytest

from tests.compare import assert_rows
from tillvine.jobs.run_table import merge_metric_history
from tillvine.sources.datasets import SCHEMAS, read_table
from tillvine.sources.tables import Table


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def test_merge_metric_history_is_idempotent(spark, tmp_path, table):
    runs_table = Table(spark, str(tmp_path), SCHEMAS["ml_runs"])
    merge_metric_history(table("ml_runs"), table("run_metrics"), str(tmp_path))
    first_merge_df = runs_table.read()
    merge_metric_history(first_merge_df, table("run_metrics"), str(tmp_path))
    assert_rows(runs_table.read(), first_merge_df.collect())
    assert_rows(
        first_merge_df.drop("metrics"), table("ml_runs").drop("metrics").collect()
    )
