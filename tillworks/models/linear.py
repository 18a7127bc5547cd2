"""Generalised linear models: fitted by MLlib, stored as a table, scored as a column expression."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.storage.scratch import materialise
from tillworks.storage.tables import Table

Features = Mapping[str, Column]

_INTERCEPT = "(intercept)"

# L2 regularisation strength, expressed as a prior sample size. It keeps the fit well defined when
# features are collinear or a small sample is perfectly separable.
_PRIOR_SAMPLE_SIZES = {"binomial": 20, "poisson": 0.2}


def fit(
    df: DataFrame, features: Features, label: Column, family: str, model_table: Table
) -> None:
    """Fit a "binomial" or "poisson" model on non-null features and store its weights.

    Iteratively reweighted least squares needs only a few passes, each a single tree aggregation.
    Constant features are dropped. If none remain or the label is constant, fall back to an
    intercept-only model that predicts the smoothed mean.
    """
    columns = {**features, "label": label}
    training_data = df.select(
        *[column.cast("double").alias(name) for name, column in columns.items()]
    )
    training_data = materialise(training_data, "examples")
    variance_checks = [
        f"min({name}) < max({name}) AND min(label) < max(label)" for name in features
    ]
    row_count, label_sum, *has_variance = training_data.selectExpr(
        "count(*)", "sum(label)", *variance_checks
    ).first()

    if feature_cols := list(compress(features, has_variance)):
        reg_param = _PRIOR_SAMPLE_SIZES[family] / row_count
        regression = GeneralizedLinearRegression(
            family=family, regParam=reg_param, tol=1e-3
        )
        fitted = regression.fit(
            training_data.withColumn(
                "features", array_to_vector(F.array(*feature_cols))
            )
        )
        weights = F.lit([fitted.intercept, *fitted.coefficients.tolist()])
    else:
        mean = F.lit(((label_sum or 0) + 0.5) / (row_count + 1))
        weights = F.array(logit(mean) if family == "binomial" else F.ln(mean))
    weights_by_feature = F.map_from_arrays(F.lit([_INTERCEPT, *feature_cols]), weights)
    model_table.replace(
        model_table.spark.tvf.explode(weights_by_feature).toDF("feature", "weight")
    )


def logit(probability: Column) -> Column:
    return F.ln(probability / (1 - probability))


def predict_probability(features: Features, model_table: Table) -> Column:
    """Return the probability predicted by a stored binomial model."""
    return 1 / (1 + F.exp(-_linear_predictor(features, model_table)))


def predict_count(features: Features, model_table: Table) -> Column:
    """Return the count predicted by a stored Poisson model."""
    return F.exp(_linear_predictor(features, model_table))


def _linear_predictor(features: Features, model_table: Table) -> Column:
    weights = dict(model_table.read().collect())
    intercept = F.lit(weights.pop(_INTERCEPT))
    return sum(
        (features[name].cast("double") * w for name, w in weights.items()), intercept
    )
