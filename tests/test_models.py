"""Tests for scoring, tree ensembles, logistic regression and hyperparameter search."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import score_by_traversal
from tests.compare import assert_rows
from tillvine.errors import SignatureMismatch
from tillvine.models import trees
from tillvine.models.comparison import rank_by_auc
from tillvine.models.inference import apply_model
from tillvine.models.linear import L1_PENALTY, L2_PENALTY, fit_logistic
from tillvine.models.saved import models_from_frame, models_to_frame
from tillvine.models.signature import Field, Signature
from tillvine.session import create_local_df
from tillvine.sources.datasets import read_table
from tillvine.wine.samples import INPUTS, read_wines


@pytest.fixture(scope="module")
def saved(spark, awkward_dir):
    return read_table(spark, awkward_dir, "saved_models")


def test_scores_match_reference_tree_traversal(spark, awkward_dir, saved):
    wines = read_table(spark, awkward_dir, "wine_batches")
    for model in models_from_frame(saved).values():
        for row in model.score(wines.select(*sorted(wines.columns))).collect():
            assert row.prediction == pytest.approx(
                score_by_traversal(model, row.asDict()), abs=1e-12
            )


def test_serialisation_round_trip_preserves_models_and_signatures(spark, saved):
    models = models_from_frame(saved)
    models["r3"] = replace(
        models["r3"], signature=Signature((Field("ph", "double", True),))
    )
    assert models_from_frame(models_to_frame(spark, models)) == models


def test_ranks_models_when_combined_size_exceeds_broadcast_limit(
    spark, awkward_dir, saved, monkeypatch
):
    wines = read_wines(spark, awkward_dir)
    expected = rank_by_auc(saved, wines).collect()
    max_nodes = saved.agg(F.max(F.size("nodes"))).first()[0]
    monkeypatch.setattr(trees, "MAX_BROADCAST_NODES", max_nodes)
    monkeypatch.setattr("tillvine.models.saved.NODES_PER_SCAN", max_nodes)
    assert_rows(rank_by_auc(saved, wines), expected)


def test_rejects_missing_or_non_numeric_features(spark, awkward_dir, saved):
    wines = read_wines(spark, awkward_dir).drop("ph").withColumn("alcohol", F.lit("9"))
    with pytest.raises(SignatureMismatch, match="alcohol, ph"):
        models_from_frame(saved)["r1"].score(wines)


def test_apply_model_passes_features_by_name(spark):
    def predict(features):
        return features["low"].fillna(-1) + 10 * features["high"]

    df = create_local_df(
        spark, [(1, "x", 2.5), (3, "y", None)], "high int, note string, low double"
    )
    scored_df = apply_model(df, predict, ["low", "high"])
    assert_rows(scored_df, [(1, "x", 2.5, 12.5), (3, "y", None, 29.0)])


def test_loading_rejects_models_exceeding_broadcast_limit(saved, monkeypatch):
    monkeypatch.setattr(trees, "MAX_BROADCAST_NODES", 10)
    with pytest.raises(ValueError, match="nodes"):
        models_from_frame(saved)


def test_logistic_weights_satisfy_optimality_conditions(spark, small_dir):
    wines = read_wines(spark, small_dir).withColumn("chlorides", F.lit(0.1))
    result = fit_logistic(wines, INPUTS).toPandas().set_index("term")
    wines_pdf = wines.toPandas().dropna(subset=INPUTS)
    features = wines_pdf[list(INPUTS)]
    labels = wines_pdf.label.to_numpy()
    scaled = (
        ((features - features.mean()) / features.std()).assign(chlorides=0).to_numpy()
    )

    weights = result.weight[list(INPUTS)].to_numpy()
    margin = scaled @ weights + result.weight["intercept"]
    residuals = 1 / (1 + np.exp(-margin)) - labels
    gradient = scaled.T @ residuals / len(labels) + L2_PENALTY * weights
    is_nonzero = weights != 0
    assert residuals.mean() == pytest.approx(0, abs=1e-5)
    assert gradient[is_nonzero] == pytest.approx(
        -L1_PENALTY * np.sign(weights[is_nonzero]), abs=1e-5
    )
    assert (np.abs(gradient[~is_nonzero]) <= L1_PENALTY).all()

    penalty = L1_PENALTY * np.abs(weights).sum() + L2_PENALTY / 2 * (weights**2).sum()
    objective = np.mean(np.logaddexp(0, margin) - labels * margin) + penalty
    assert result.objective.tolist() == pytest.approx([objective] * 13, abs=1e-10)
    assert set(result.row_count) == {len(wines_pdf)}
    assert result.weight["chlorides"] == 0


def test_constant_features_yield_intercept_only_model(spark):
    df = spark.range(100).withColumns(
        {"x": F.lit(1.5), "label": (F.col("id") < 20).cast("int")}
    )
    weights = {row.term: row.weight for row in fit_logistic(df, ["x"]).collect()}
    assert weights == pytest.approx({"x": 0, "intercept": math.log(20 / 80)})
    assert fit_logistic(df.where("label = 1"), ["x"]).isEmpty()
