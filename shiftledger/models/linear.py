"""Linear and logistic models, fitted with MLlib and applied as SQL expressions.

Training rows are pre-aggregated by distinct feature values, so each solver iteration reads the counts
rather than the full table. Weights are rounded to four decimals for reproducibility: task completion order
affects only the last digits of a floating-point sum, so the same input gives the same model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.sql import named_columns
from shiftledger.scratch import checkpoint

_DECIMALS = 4
_REGULARISATION = 1e-4
# Divided by the row count, so smaller training sets are regularised more strongly.
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> str:
        """Return SQL for the linear predictor: the intercept plus the weighted features."""
        terms = [
            f"{self.intercept}D",
            *(f"{weight}D * {name}" for name, weight in self.weights.items()),
        ]
        return f"({' + '.join(terms)})"

    def probability(self) -> str:
        """Return SQL for the predicted probability: the sigmoid of the score."""
        return f"(1 / (1 + exp(-{self.score()})))"


def fit(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    fallback: LinearModel,
    weight: str = "1",
) -> LinearModel:
    """Fit a `binomial` or `gaussian` model, counting each row as `weight` observations.

    There is no minimum sample size. `fallback` is returned only if the label or all features are constant.
    """
    feature_array = f"array({', '.join(f'double({name})' for name in features)})"
    training_df = checkpoint(
        df.filter(f"{weight} > 0")
        .groupBy(*named_columns(label=f"double({label})", values=feature_array))
        .agg(*named_columns(weight=f"double(sum({weight}))"))
    )
    n_rows, label_varies, *feature_varies = training_df.selectExpr(
        "coalesce(sum(weight), 0)",
        "min(label) < max(label)",
        *(
            f"min(values[{index}]) < max(values[{index}])"
            for index in range(len(features))
        ),
    ).first()
    selected_features = {
        name: index for index, name in enumerate(features) if feature_varies[index]
    }
    if not (label_varies and selected_features):
        return fallback

    feature_vector = array_to_vector(
        F.expr(
            f"array({', '.join(f'values[{index}]' for index in selected_features.values())})"
        )
    )
    reg_param = _REGULARISATION + _PRIOR_STRENGTH / n_rows
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=reg_param, tol=1e-3
    )
    model = estimator.fit(training_df.withColumn("features", feature_vector))
    weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(selected_features, model.coefficients)
    }
    return LinearModel(round(model.intercept, _DECIMALS), weights)


def smoothed_rate(successes: str, trials: str, prior: str, prior_trials: float) -> str:
    """Return SQL for a rate smoothed towards `prior` with `prior_trials` pseudo-observations."""
    return f"((coalesce({successes}, 0) + {prior_trials}D * {prior}) / (coalesce({trials}, 0) + {prior_trials}D))"


def log_odds(rate: str) -> str:
    """Return SQL for the log odds of a rate strictly between 0 and 1."""
    return f"ln({rate} / (1 - {rate}))"
