"""Streams produce the same result regardless of row arrival order or where they are interrupted."""

import math
from datetime import datetime
from unittest.mock import patch

import pytest
from tests.compare import assert_rows
from tillvine.errors import SignatureMismatch
from tillvine.plans import streams
from tillvine.session import create_local_df
from tillvine.sources import storage
from tillvine.sources.datasets import SCHEMAS, stream_table
from tillvine.streaming import models
from tillvine.streaming.models import WineScoring
from tillvine.streaming.sinks import Schedule
from tillvine.tracking import serving
from tillvine.tracking.registry import ModelSource

APPEND_STREAMS = {
    streams.stream_retail_ingest: "retail_lines",
    streams.stream_wine_scoring: "wine_batches",
}
COMMIT_STREAMS = {
    streams.stream_top_customers: "retail_lines",
    streams.stream_daily_country_revenue: "retail_lines",
    streams.stream_production_models: "model_events",
    streams.stream_serving_parity: "served_scores",
}


def test_stream_fails_to_start_when_model_input_is_missing(spark, small_dir, tmp_path):
    model = ModelSource.from_data_folder(spark, small_dir).load()
    job = WineScoring(spark, f"{tmp_path}/table", model)
    wines_df = stream_table(spark, small_dir, "wine_batches").drop("alcohol")
    with pytest.raises(SignatureMismatch, match="alcohol"):
        job.start(wines_df, Schedule(f"{tmp_path}/checkpoint"))


def test_only_hot_keys_are_preaggregated_before_lookup(spark):
    timestamp = datetime(2024, 3, 9)
    sample_ids = [*range(1, 5001), 1, *[0] * 1000]
    rows = [
        (i, 1, "m", 1, timestamp, 200, 0, sample_id, 0.5)
        for i, sample_id in enumerate(sample_ids)
    ]
    scores_df = create_local_df(
        spark, [("m", 1, 0, 0, 0.7), ("m", 1, 0, 1, 0.5)], SCHEMAS["model_scores"]
    )
    with patch.object(serving, "lookup", wraps=serving.lookup) as lookup_spy:
        counts_df = serving.daily_parity(
            create_local_df(spark, rows, SCHEMAS["served_scores"]), scores_df
        )
    lookup_input_df = (
        lookup_spy.call_args.args[0]
        .filter("sample_id <= 1")
        .select("sample_id", "count")
    )
    assert_rows(lookup_input_df, [(0, 1000), (1, 1), (1, 1)])
    assert_rows(counts_df, [("m", 1, timestamp.date(), 6001, 0, 1002, 1000)])


@pytest.mark.parametrize("times", [1, 3], ids=["unfolded", "folded"])
def test_null_keys_match_and_duplicate_scores_count_once(spark, times):
    responses = [
        (200, 0.5),
        (200, 0.9),
        (200, math.nan),
        (200, None),
        (None, 0.5),
    ] * times
    rows = [
        (i, 1, None, 1, None, status, 0, None, prediction)
        for i, (status, prediction) in enumerate(responses)
    ]
    scores_df = create_local_df(
        spark, [(None, 1, 0, None, 0.5)] * 2, SCHEMAS["model_scores"]
    )
    counts_df = serving.daily_parity(
        create_local_df(spark, rows, SCHEMAS["served_scores"]), scores_df
    )
    assert_rows(counts_df, [(None, 1, None, 5 * times, times, 2 * times, times)])
