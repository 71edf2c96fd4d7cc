"""Brute-force and round-trip tests for scoring and search queries that have no reference SQL."""

import json

import pytest

from tests.brute_force import score_by_traversal
from tests.compare import assert_rows
from tillvine.plans import scoring, tracking, wine
from tillvine.sources.datasets import read_table
from tillvine.tracking.registry import ModelSource
from tillvine.tracking.serving import WINES_PER_REQUEST
from tillvine.wine.samples import INPUTS, WINE_KEY, read_wines

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_scores_all_training_samples_without_labels(spark, awkward_dir):
    model = ModelSource.from_data_folder(spark, awkward_dir).load().model
    train_df = wine.wine_stable_split(spark, awkward_dir).filter("split = 'train'")
    wines = read_wines(spark, awkward_dir).join(train_df, list(WINE_KEY), "semi")
    expected = [
        (*row, 2, score_by_traversal(model, row.asDict()))
        for row in wines.select("sample_id", *INPUTS).collect()
    ]
    assert_rows(scoring.training_set_inference_job(spark, awkward_dir), expected)


def test_request_bodies_contain_each_sample_once_in_order(spark, awkward_dir):
    batches_df = read_table(spark, awkward_dir, "wine_batches").replace(
        float("nan"), None
    )
    requests = sorted(scoring.serving_request_bodies(spark, awkward_dir).collect())
    last_request_by_batch = {
        request.batch_id: request.request_no for request in requests
    }
    payload_rows = []
    for request in requests:
        body = json.loads(request.body)
        is_last = request.request_no == last_request_by_batch[request.batch_id]
        assert body["columns"] == list(INPUTS)
        assert request.wine_count == len(body["data"]) <= WINES_PER_REQUEST
        assert is_last or request.wine_count == WINES_PER_REQUEST
        wines = zip(body["index"], body["data"], strict=True)
        payload_rows += [
            (request.batch_id, sample_id, *features) for sample_id, features in wines
        ]
    assert payload_rows == sorted(
        batches_df.select("batch_id", "sample_id", *INPUTS).distinct().collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.training_set_inference_job,
        scoring.serving_request_bodies,
        tracking.sweep_narrowed_candidates,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])
