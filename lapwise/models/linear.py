"""Generalised linear models that are fitted by MLlib and applied as plain column expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, expr, lit

GAUSSIAN, BINOMIAL = "gaussian", "binomial"

# Floating-point sums differ in their last digits between runs. Rounding those digits away keeps
# the fitted model and its predictions reproducible.
_SIGNIFICANT_DIGITS = 7


def _round_significant(number: float) -> float:
    return float(f"{number:.{_SIGNIFICANT_DIGITS}g}")


def _centre_feature(feature: Column, mean: float) -> Column:
    return coalesce(feature.cast("double") - mean, lit(0.0))


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept with per-feature weights and training means. Nulls are mean-imputed."""

    family: str
    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float]

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted label, which is a probability for the binomial family."""
        terms = (
            weight * _centre_feature(features[name], self.means[name])
            for name, weight in self.weights.items()
        )
        score = sum(terms, lit(self.intercept))
        return 1 / (1 + exp(-score)) if self.family == BINOMIAL else score


def _constant_model(family: str, label: float) -> LinearModel:
    if family == BINOMIAL:
        label = (
            math.log(label / (1 - label))
            if 0 < label < 1
            else math.copysign(40, label - 0.5)
        )
    return LinearModel(family, _round_significant(label), {}, {})


def fit_linear(
    training: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: str,
    penalty: float,
    prior: float,
) -> LinearModel:
    """Fit a ridge-penalised model of `label`, also computing the feature means from `training`.

    Constant features are dropped. If `training` is empty, the model predicts `prior`. Each
    iteration aggregates a matrix whose size depends on the feature count, not the row count.
    """
    columns = {**features, "label": label}
    examples = training.select(
        [column.cast("double") for column in columns.values()]
    ).toDF(*columns)
    stats = examples.agg(
        *(
            expr(f"struct(avg({name}), min({name}) < max({name})) AS {name}")
            for name in columns
        )
    ).first()
    means = {
        name: _round_significant(stats[name][0]) for name in features if stats[name][1]
    }
    mean_label, label_varies = stats["label"]
    if not (means and label_varies):
        return _constant_model(family, prior if mean_label is None else mean_label)

    centred = examples.withColumns(
        {name: _centre_feature(col(name), means[name]) for name in means}
    )
    assembled = VectorAssembler(inputCols=list(means), outputCol="features").transform(
        centred
    )
    model = GeneralizedLinearRegression(family=family, regParam=penalty).fit(assembled)
    weights = dict(zip(means, map(_round_significant, model.coefficients)))
    return LinearModel(family, _round_significant(model.intercept), weights, means)
