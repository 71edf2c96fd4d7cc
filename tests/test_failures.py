"""Tests that results are unaffected by mid-task failures or loss of an executor's cached data."""

import pytest
from pyspark import TaskContext

from tests.compare import assert_matches_sql
from tillvine.jobs.retail_etl import publish_sales
from tillvine.plans import retail_sql, tracking_sql
from tillvine.sources.datasets import read_table
from tillvine.tracking.runs import search_by_tag


@pytest.fixture
def failing_once(spark, awkward_dir, configure):
    """Return a table reader whose tasks fail after their first batch and succeed on retry."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})

    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("failure made up for the test")

    def read_flaky_table(table_name):
        df = read_table(spark, awkward_dir, table_name)
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    return read_flaky_table


def test_retried_write_stores_and_counts_sales_exactly_once(
    awkward_dir, tmp_path, failing_once
):
    sales = publish_sales(failing_once("retail_lines"), str(tmp_path), "retried_sales")
    assert_matches_sql(sales, retail_sql.CLEAN_SALES, awkward_dir)


def test_row_numbers_stay_contiguous_after_task_retries(
    awkward_dir, failing_once, as_if_large
):
    runs_df = search_by_tag(failing_once("ml_runs"), "source", "nightly_job")
    assert_matches_sql(runs_df, tracking_sql.NIGHTLY_RUNS, awkward_dir)
