"""Convert models to and from DataFrame rows, and score with several models in a single scan."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillvine.models.inference import check_inputs
from tillvine.models.linear import LINEAR, LinearModel, Term
from tillvine.models.signature import Signature
from tillvine.models.trees import (
    NODE_SCHEMA,
    NODES_PER_PART,
    NodeSpillFile,
    TreeModel,
    check_node_count,
)
from tillvine.sources.datasets import SCHEMAS

Model = TreeModel | LinearModel

# The ``saved_models`` schema, extended with columns for signatures and linear models.
# The nodes of a large model are split across several rows, ordered by ``part_no``.
MODEL_SCHEMA = f"""{SCHEMAS["saved_models"]}, signature string, intercept double,
    terms array<struct<name string, mean double, deviation double, weight double>>, part_no int"""

# Maximum combined node count of the models that share a scan.
NODES_PER_SCAN = NODES_PER_PART

# Limit the row size, because Spark copies each row several times when writing it to a file.
NODES_PER_ROW = 100_000


def models_to_frame(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Convert models keyed by run ID to a DataFrame with ``MODEL_SCHEMA``."""
    schema = StructType.fromDDL(MODEL_SCHEMA)
    rows = [
        {
            "run_id": run_id,
            "model_kind": model.kind,
            "input_names": model.input_names,
            "signature": model.signature and model.signature.to_json(),
            "intercept": model.intercept if model.kind == LINEAR else None,
            "terms": model.terms if model.kind == LINEAR else None,
        }
        for run_id, model in models.items()
    ]
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    node_tables = [_get_nodes(model) for model in models.values()]
    offsets = np.cumsum([0, *map(len, node_tables)], dtype=np.int32)
    arrays = [
        column.combine_chunks() for column in pa.concat_tables(node_tables).columns
    ]
    nodes = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(arrays, NODE_SCHEMA.names)
    )
    table = table.set_column(schema.names.index("nodes"), "nodes", nodes)
    return spark.createDataFrame(table, schema)


def iter_model_chunks(
    spark: SparkSession, models: Mapping[str, Model]
) -> Iterator[DataFrame]:
    """Like :func:`models_to_frame`, but yield DataFrames of at most ``NODES_PER_ROW`` nodes."""
    node_counts = {run_id: node_count(model) for run_id, model in models.items()}
    for group in filter(None, plan_scan_groups(node_counts, NODES_PER_ROW)):
        if node_counts[group[0]] <= NODES_PER_ROW:
            yield models_to_frame(spark, {run_id: models[run_id] for run_id in group})
            continue
        [run_id] = group
        for part_no, start in enumerate(range(0, node_counts[run_id], NODES_PER_ROW)):
            chunk = replace(
                models[run_id], nodes=models[run_id].nodes.slice(start, NODES_PER_ROW)
            )
            yield models_to_frame(spark, {run_id: chunk}).withColumn(
                "part_no", F.lit(part_no)
            )


def models_from_frame(models_df: DataFrame) -> dict[str, Model]:
    """Load models keyed by run ID from ``saved_models`` or ``MODEL_SCHEMA`` rows.

    The total node count is checked before the rows are collected to the driver.
    """
    check_node_count(models_df.agg(F.sum(F.size("nodes"))).first()[0] or 0)
    table = models_df.toArrow()
    rows = table.drop_columns("nodes").to_pylist()
    models = {}
    for row, nodes in sorted(
        zip(rows, table["nodes"]), key=lambda p: p[0].get("part_no") or 0
    ):
        model = _model_from_row(row, nodes.values)
        if row.get("part_no"):
            previous_nodes = models[row["run_id"]].nodes
            model = replace(
                model, nodes=pa.concat_tables([previous_nodes, model.nodes])
            )
        models[row["run_id"]] = model
    return models


def model_from_chunks(chunks_df: DataFrame) -> Model:
    """Load a single model of any size by collecting its ``MODEL_SCHEMA`` rows one at a time."""
    max_part_no = chunks_df.agg(F.max("part_no")).first()[0]
    if max_part_no is None:
        [model] = models_from_frame(chunks_df).values()
        return model
    with closing(NodeSpillFile()) as spill_file:
        for part_no in range(max_part_no + 1):
            row_df = chunks_df.where(F.col("part_no") == part_no).drop("part_no")
            [chunk] = models_from_frame(row_df).values()
            spill_file.append(chunk.nodes)
        return replace(chunk, nodes=spill_file.finish())


def plan_scan_groups(
    node_counts: Mapping[str, int], limit: int | None = None
) -> list[list[str]]:
    """Group run IDs that can share a scan. Always returns at least one group, possibly empty."""
    limit = limit or NODES_PER_SCAN
    groups, remaining_capacity = [[]], limit
    for run_id, count in node_counts.items():
        if count > remaining_capacity and groups[-1]:
            groups.append([])
            remaining_capacity = limit
        groups[-1].append(run_id)
        remaining_capacity -= count
    return groups


def node_count(model: Model) -> int:
    """Return the number of tree nodes in the model (0 for a linear model)."""
    return len(_get_nodes(model))


def score_with_models(
    df: DataFrame, models: Mapping[str, Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``run_id`` and ``score`` for each pair of input row and model.

    Uses a single scan, unless the only model given exceeds ``NODES_PER_SCAN``.
    """
    for model in models.values():
        check_inputs(df.schema, model.input_names, model.signature)
    input_names = sorted(
        {name for model in models.values() for name in model.input_names}
    )
    df = df.select(*dict.fromkeys([*keep_cols, *input_names]))
    if len(models) == 1 and node_count(*models.values()) > NODES_PER_SCAN:
        [(run_id, model)] = models.items()
        return model.score(df, "score").select(
            *keep_cols, F.lit(run_id).alias("run_id"), "score"
        )
    predictors = {run_id: model.predictor() for run_id, model in models.items()}

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.select(keep_cols)
            pdf = batch.to_pandas()
            for run_id, predict in predictors.items():
                output_batch = passthrough.append_column(
                    "run_id", pa.repeat(run_id, len(batch))
                )
                yield output_batch.append_column("score", pa.array(predict(pdf)))

    schema = StructType([df.schema[name] for name in keep_cols])
    return df.mapInArrow(
        score_batches, schema.add("run_id", "string").add("score", "double")
    )


def _get_nodes(model: Model) -> pa.Table:
    return NODE_SCHEMA.empty_table() if model.kind == LINEAR else model.nodes


def _model_from_row(row: dict, nodes: pa.StructArray) -> Model:
    signature = Signature.from_json(row["signature"]) if row.get("signature") else None
    if row["model_kind"] == LINEAR:
        terms = tuple(Term(**term) for term in row["terms"])
        return LinearModel(terms, row["intercept"], signature)
    input_names = tuple(row["input_names"])
    return TreeModel(
        row["model_kind"], input_names, pa.Table.from_struct_array(nodes), signature
    )
