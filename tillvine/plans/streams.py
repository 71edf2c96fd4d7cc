"""Streaming queries that read a table and return the stored result after the stream terminates.

By default, a stream starts from scratch and stops after processing all available data. Reusing
the same ``table_dir`` and ``schedule`` resumes it and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillvine.session import new_work_dir
from tillvine.sources.datasets import read_table, stream_table
from tillvine.streaming.models import ProductionModels, ServingParity, WineScoring
from tillvine.streaming.retail import DailyCountryRevenue, SalesIngest, TopCustomers
from tillvine.streaming.sinks import Schedule, StreamJob
from tillvine.tracking.registry import ModelSource


def stream_retail_ingest(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Clean incoming invoice lines and append them to a sales table."""
    job = SalesIngest(spark, table_dir or new_work_dir(spark, "sales"))
    return _run_stream_job(job, stream_table(spark, data_dir, "retail_lines"), schedule)


def stream_top_customers(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Incrementally update the top ten customers by revenue."""
    job = TopCustomers(spark, table_dir or new_work_dir(spark, "top-customers"))
    return _run_stream_job(job, stream_table(spark, data_dir, "retail_lines"), schedule)


def stream_daily_country_revenue(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Aggregate revenue by day and country, updating past days with late-arriving data."""
    job = DailyCountryRevenue(spark, table_dir or new_work_dir(spark, "daily-revenue"))
    return _run_stream_job(job, stream_table(spark, data_dir, "retail_lines"), schedule)


def stream_wine_scoring(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Score each incoming sample once with the production model."""
    model = ModelSource.from_data_folder(spark, data_dir).load()
    job = WineScoring(spark, table_dir or new_work_dir(spark, "predictions"), model)
    return _run_stream_job(job, stream_table(spark, data_dir, "wine_batches"), schedule)


def stream_production_models(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Track each model's production version from events that may arrive out of order."""
    job = ProductionModels(spark, table_dir or new_work_dir(spark, "production-models"))
    return _run_stream_job(job, stream_table(spark, data_dir, "model_events"), schedule)


def stream_serving_parity(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Count daily endpoint failures and mismatches between served and local scores."""
    local_scores = read_table(spark, data_dir, "model_scores")
    job = ServingParity(
        spark, table_dir or new_work_dir(spark, "serving-parity"), local_scores
    )
    return _run_stream_job(
        job, stream_table(spark, data_dir, "served_scores"), schedule
    )


def _run_stream_job(
    job: StreamJob, stream: DataFrame, schedule: Schedule | None
) -> DataFrame:
    schedule = schedule or Schedule(new_work_dir(stream.sparkSession, "stream"))
    job.start(stream, schedule).awaitTermination()
    return job.read()
