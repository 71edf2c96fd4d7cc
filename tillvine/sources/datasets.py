"""Input table schemas and readers. Each table is stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RETAIL_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Laboratory measurements recorded for every wine sample.
MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

_MEASUREMENT_FIELDS = ", ".join(f"{name} double" for name in MEASUREMENTS)
_GRADED_WINE_FIELDS = f"sample_id bigint, {_MEASUREMENT_FIELDS}, quality int"

SCHEMAS = {
    "retail_lines": ", ".join(f"{name} string" for name in RETAIL_COLUMNS),
    "landing_lines": "file_path string, line_no bigint, line_text string",
    "wine_red": _GRADED_WINE_FIELDS,
    "wine_white": _GRADED_WINE_FIELDS,
    "wine_batches": f"""
        sample_id bigint, batch_id bigint, measured_at timestamp_ntz, {_MEASUREMENT_FIELDS},
        is_red int""",
    "ml_runs": """
        run_id string, experiment_id bigint, parent_run_id string, run_name string,
        run_status string, start_time timestamp_ntz, end_time timestamp_ntz,
        params map<string, string>, metrics map<string, double>, tags map<string, string>,
        model_path string""",
    "run_metrics": """
        run_id string, metric_name string, step bigint, metric_value double,
        logged_at timestamp_ntz""",
    "model_events": """
        event_seq bigint, model_name string, model_version int, run_id string, stage string,
        event_time timestamp_ntz""",
    "saved_models": """
        run_id string, model_kind string, input_names array<string>,
        nodes array<struct<
            tree_no int, node_no int, feature string, threshold double, low_node int,
            high_node int, missing_node int, gain double, leaf_value double>>""",
    "model_scores": """
        model_name string, model_version int, is_red int, sample_id bigint, score double""",
    "served_scores": """
        request_id bigint, item_no int, model_name string, model_version int,
        requested_at timestamp_ntz, status_code int, is_red int, sample_id bigint,
        prediction double""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream an input table with its declared schema, picking up new files as they arrive."""
    # The file source rejects a single file path, but accepts a glob matching a file or directory.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
