"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, column, alias_columns
from tillhouse.session import checkpoint_frame

# L2 (ridge) penalty. It is divided by the total sample weight, so its effect shrinks as the training set grows.
REGULARIZATION_STRENGTH = 10.0


def fit_logistic_regression(
    df: DataFrame,
    features: Sequence[Column],
    label: ColumnOrName,
    weight: ColumnOrName | None = None,
) -> Column:
    """Fit a logistic regression and return an expression for the probability that `label` is true.

    The expression works on any DataFrame where `features` resolve and are non-null. If the training data lacks either
    class, no model can be fitted and the result is the Laplace-smoothed positive rate.
    """
    training_df = checkpoint_frame(
        df.select(
            *alias_columns(
                features=array_to_vector(F.array(*features).cast("array<double>")),
                label=column(label).cast("double"),
                weight=F.lit(1.0) if weight is None else column(weight).cast("double"),
            )
        )
    )
    total_weight, positive_weight = (
        value or 0.0
        for value in training_df.selectExpr(
            "sum(weight)", "sum(weight * label)"
        ).first()
    )
    if positive_weight in (0.0, total_weight):
        return F.lit((positive_weight + 1) / (total_weight + 2))

    model = LogisticRegression(
        weightCol="weight",
        regParam=REGULARIZATION_STRENGTH / total_weight,
        maxIter=25,
        tol=1e-5,
    ).fit(training_df)
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
