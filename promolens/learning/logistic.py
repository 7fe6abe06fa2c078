"""Logistic regression on named SQL terms, fitted with MLlib and scored as a native column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.session import checkpoint

# L2 regularization on unscaled terms: loss = mean log loss + REG_PARAM * sum of squared coefficients.
REG_PARAM = 0.0005


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: the intercept, then one coefficient per entry in ``terms`` (name to SQL expression)."""

    terms: Mapping[str, str]
    coefficients: list[float]

    @property
    def inputs(self) -> list[str]:
        """The SQL input expression for each coefficient, starting with 1 for the intercept."""
        return ["1", *[f"double({term})" for term in self.terms.values()]]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        log_odds = " + ".join(
            f"{coef!r}D * {x}"
            for coef, x in zip(self.coefficients, self.inputs, strict=True)
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def fit_logistic(
    df: DataFrame, terms: Mapping[str, str], label: str, exact: bool = False
) -> LogisticModel | None:
    """Fit a model for the Boolean ``label``, or return None unless both classes are present.

    Rows with identical terms and label are first aggregated into one weighted row. When the terms are
    flags and small counts, this keeps training iterations cheap regardless of the number of customers.
    The default fit is accurate enough for predictions; set ``exact`` when reporting coefficients.
    """
    feature_cols = [
        F.expr(f"double({term})").alias(name) for name, term in terms.items()
    ]
    weighted_df = checkpoint(
        df.groupBy(*feature_cols, F.expr(f"double({label}) AS label")).count()
    )
    if weighted_df.agg(F.min("label"), F.max("label")).first() != (0, 1):
        return None
    # MLlib scales the L2 penalty by regParam / 2.
    estimator = LogisticRegression(
        regParam=2 * REG_PARAM, standardization=False, weightCol="count"
    )
    fitted = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(F.array(*terms)))
    )
    model = LogisticModel(
        {name: name for name in terms},
        [fitted.intercept, *fitted.coefficients.toArray().tolist()],
    )
    if exact:
        model = _newton_step(weighted_df, _newton_step(weighted_df, model))
    return LogisticModel(terms, model.coefficients)


def _newton_step(weighted_df: DataFrame, model: LogisticModel) -> LogisticModel:
    """Apply one Newton step, computing the gradient and Hessian in a single aggregation.

    Near the optimum, each step roughly doubles the number of correct digits.
    """
    inputs, size = model.inputs, len(model.inputs)
    gradient = [f"(chance - label) * {x}" for x in inputs]
    hessian = [f"chance * (1 - chance) * {x} * {y}" for x in inputs for y in inputs]
    means = [f"sum(count * {expr}) / sum(count)" for expr in gradient + hessian]
    derivatives = np.array(
        weighted_df.withColumn("chance", model.probability()).selectExpr(*means).first()
    )
    penalty = np.diag([0, *[2 * REG_PARAM] * (size - 1)])
    step = np.linalg.solve(
        derivatives[size:].reshape(size, size) + penalty,
        derivatives[:size] + penalty @ model.coefficients,
    )
    return LogisticModel(model.terms, (model.coefficients - step).tolist())
