"""Linear regression on a small number of features, using a single aggregation."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    weight: str = "1",
    ridge: float = 1.0,
) -> Column:
    """Regress ``target`` on the features and return the prediction as a column expression.

    Spark aggregates the Gram matrix, and only that small system is solved on the driver. The
    ``ridge`` penalty shrinks the coefficients toward 0. They are also 0 for empty input, so a
    caller that models a correction falls back to no correction.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = df.selectExpr(
        *(
            f"sum(double({weight}) * ({columns[i]}) * ({columns[j]}))"
            for i, j in index_pairs
        )
    ).first()

    gram_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(index_pairs, sums, strict=True):
        gram_matrix[i, j] = gram_matrix[j, i] = total or 0.0
    regularized_gram = gram_matrix[:-1, :-1] + ridge * np.eye(len(features))
    # Floating-point sums vary slightly with task completion order, so round for reproducibility.
    coefficients = np.linalg.lstsq(regularized_gram, gram_matrix[:-1, -1])[0].round(6)
    terms = zip(features, coefficients.tolist(), strict=True)
    return sum(expr(feature) * coefficient for feature, coefficient in terms)
