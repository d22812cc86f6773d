"""Robust linear models, fitted with aggregations and applied as plain column expressions."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import with_column_once
from skyledger.functions.numbers import is_finite
from skyledger.plans.scratch import cached

# Stop after this many iterations, or once the relative change in the median residual is within the tolerance.
_MAX_ITERATIONS = 8
_TOLERANCE = 0.02

# Huber loss: quadratic up to this multiple of the median absolute residual, and linear beyond it.
_OUTLIER_FACTOR = 2.0
_MIN_OUTLIER_THRESHOLD = 1e-9

# L2 penalty towards the `untrained` baseline, in units of examples. It stabilizes fits on very small samples.
_RIDGE_PENALTY = 0.1


def fit_linear(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    untrained: float = 0.0,
) -> Column:
    """Fit a Huber regression by iteratively reweighted least squares and return its prediction expression.

    Features must be finite. All examples with a finite label are used; if there are none, the prediction is
    `untrained`. Each iteration computes the median absolute residual, then aggregates the normal equations
    with outliers downweighted.
    """
    terms = [F.lit(1.0), *features]
    n_terms = len(features) + 1
    row = F.col("row")
    coefs, threshold, triu_indices = (
        np.zeros(n_terms),
        math.inf,
        np.triu_indices(n_terms + 1),
    )
    # Passing the model as a generated array column keeps it out of codegen, so all iterations share one compilation.
    residual = F.abs(
        row[n_terms] - sum(F.col("model")[i] * row[i] for i in range(n_terms))
    )
    weight = F.least(F.lit(1.0), F.try_divide(F.col("model")[n_terms], residual))
    gram_aggs = [
        F.sum(weight * row[int(i)] * row[int(j)])
        for i, j in zip(*triu_indices, strict=True)
    ]

    def with_model(rows: DataFrame) -> DataFrame:
        return with_column_once(rows, "model", F.lit(np.append(coefs, threshold)))

    with cached(
        examples.filter(is_finite(label)).select(
            F.array(*terms, label - untrained).alias("row")
        )
    ) as rows:
        for _ in range(_MAX_ITERATIONS):
            (median_residual,) = (
                with_model(rows).agg(F.percentile_approx(residual, 0.5)).first()
            )
            if median_residual is None or math.isclose(
                _OUTLIER_FACTOR * median_residual, threshold, rel_tol=_TOLERANCE
            ):
                break
            threshold = max(_OUTLIER_FACTOR * median_residual, _MIN_OUTLIER_THRESHOLD)
            coefs = _solve_ridge(with_model(rows).agg(*gram_aggs).first(), triu_indices)
    return sum(
        (float(coef) * term for coef, term in zip(coefs, terms, strict=True)),
        F.lit(untrained),
    )


def _solve_ridge(
    sums: Sequence[float], triu_indices: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Solve for ridge coefficients from the upper triangle of the Gram matrix (terms first, label last)."""
    gram = np.zeros((triu_indices[0][-1] + 1,) * 2)
    gram[triu_indices] = gram[triu_indices[::-1]] = sums
    scales = np.sqrt(gram.diagonal()[:-1])
    scales[scales == 0] = 1
    system = gram[:-1, :-1] / np.outer(scales, scales) + _RIDGE_PENALTY / gram[
        0, 0
    ] * np.eye(len(scales))
    return np.linalg.solve(system, gram[:-1, -1] / scales) / scales
