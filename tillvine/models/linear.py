"""Regularised logistic regression, used as an interpretable baseline for the tree models."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvine.errors import ensure
from tillvine.functions.numbers import nan_to_null
from tillvine.models.inference import check_inputs
from tillvine.models.signature import Signature
from tillvine.session import create_local_df

LINEAR = "linear"

# The smallest penalties in the hyperparameter search space.
L1_PENALTY = math.exp(-5)
L2_PENALTY = math.exp(-6)

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-10
_SCHEMA = "term string, weight double, objective double, row_count bigint"


class Term(NamedTuple):
    """A feature's mean, standard deviation (0 if constant) and standardised coefficient."""

    name: str
    mean: float
    deviation: float
    weight: float = 0.0

    def standardised(self) -> Column:
        """Return the feature's z-score, or 0 if the feature is constant or missing."""
        z_score = F.try_divide(
            nan_to_null(F.col(self.name)) - self.mean, F.lit(self.deviation)
        )
        return F.coalesce(z_score, F.lit(0.0))


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model that stores its scaling parameters to accept raw features."""

    terms: tuple[Term, ...]
    intercept: float
    signature: Signature | None = None
    kind: ClassVar[str] = LINEAR

    @property
    def input_names(self) -> tuple[str, ...]:
        """The names of the required numeric input columns."""
        return tuple(term.name for term in self.terms)

    def score(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Validate inputs and add the probability of label 1 to a batch or streaming DataFrame."""
        check_inputs(rows.schema, self.input_names, self.signature)
        margin = self.intercept + sum(
            term.standardised() * term.weight for term in self.terms
        )
        return rows.withColumn(output_col, 1 / (1 + F.exp(-margin)))

    def predictor(self) -> Callable[[pd.DataFrame], np.ndarray]:
        """Return the pandas equivalent of :meth:`score`, for scoring several models together."""
        _, means, stddevs, weights = map(np.array, zip(*self.terms))
        slopes = np.divide(
            weights, stddevs, out=np.zeros_like(weights), where=stddevs > 0
        )

        def predict(pdf: pd.DataFrame) -> np.ndarray:
            centred = np.nan_to_num(pdf[list(self.input_names)].to_numpy(float) - means)
            return (1 + np.tanh((centred @ slopes + self.intercept) / 2)) / 2

        return predict


@dataclass(frozen=True)
class LinearFit:
    """A fitted model with its final objective value and training row count."""

    model: LinearModel
    objective: float
    row_count: int


def fit_linear(
    df: DataFrame,
    input_names: Sequence[str],
    l1: float = L1_PENALTY,
    l2: float = L2_PENALTY,
) -> LinearFit | None:
    """Fit an elastic net logistic regression.

    Minimises mean log loss + ``l1`` * sum(|weight|) + ``l2`` / 2 * sum(weight ** 2). Rows with
    missing inputs are dropped, features are standardised, and the intercept is not penalised.
    Returns None unless both classes are present, since no optimum exists otherwise.
    """
    train_df = df.na.drop(subset=list(input_names))
    row_count, positive_count, *feature_stats = train_df.agg(
        F.count("*"),
        F.count_if(F.col("label") == 1),
        *map(_mean_and_stddev, input_names),
    ).first()
    if not 0 < positive_count < row_count:
        return None

    terms = [
        Term(name, *stats)
        for name, stats in zip(input_names, feature_stats, strict=True)
    ]
    features = array_to_vector(F.array(*(term.standardised() for term in terms)))
    lr_model = LogisticRegression(
        regParam=l1 + l2,
        elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(train_df.select(features.alias("features"), "label"))
    history = lr_model.summary.objectiveHistory
    ensure(len(history) <= _MAX_ITERATIONS, "the logistic regression did not converge")

    weights = lr_model.coefficients.toArray().tolist()
    fitted_terms = tuple(
        term._replace(weight=weight) for term, weight in zip(terms, weights)
    )
    model = LinearModel(fitted_terms, lr_model.intercept)
    signature = Signature.infer(model.score(train_df), input_names, "prediction")
    return LinearFit(replace(model, signature=signature), history[-1], row_count)


def fit_logistic(
    df: DataFrame,
    input_names: Sequence[str],
    l1: float = L1_PENALTY,
    l2: float = L2_PENALTY,
) -> DataFrame:
    """Run :func:`fit_linear` and return the coefficients as a DataFrame.

    The columns are ``term``, ``weight``, ``objective`` and ``row_count``.
    """
    fit = fit_linear(df, input_names, l1, l2)
    if fit is None:
        return create_local_df(df.sparkSession, [], _SCHEMA)
    weights = {term.name: term.weight for term in fit.model.terms}
    weights["intercept"] = fit.model.intercept
    term_rows = [
        (term, weight, fit.objective, fit.row_count) for term, weight in weights.items()
    ]
    return create_local_df(df.sparkSession, term_rows, _SCHEMA)


def _mean_and_stddev(name: str) -> Column:
    stddev = F.when(F.min(name) < F.max(name), F.stddev_samp(name)).otherwise(0.0)
    return F.struct(F.avg(name).alias("mean"), stddev.alias("deviation"))
