"""Apply a fitted linear model as a native column expression."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def linear_predictor(
    features_column: str, coefficients: Iterable[float], intercept: float
) -> Column:
    """Return the intercept plus the dot product of `coefficients` and the array in `features_column`.

    This avoids the model's `transform`, which serializes the model to tasks along with its training
    summary and session, and fails once that session has been used with an `Observation`.
    """
    terms = (
        col(features_column)[index] * float(weight)
        for index, weight in enumerate(coefficients)
    )
    return sum(terms, lit(float(intercept)))
