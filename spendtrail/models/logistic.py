"""Logistic regression for a small number of features, solved to full precision.

MLlib's quasi-Newton solver stops when the loss plateaus, which is sufficient for predictions but leaves errors in the
eighth digit of the coefficients. Newton's method reaches full precision in fewer iterations, each a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p

_MAX_PASSES = 100


def ridge_logistic(
    examples: DataFrame, feature_cols: Sequence[str], penalty: float
) -> dict[str, float]:
    """Fit an L2-regularized logistic regression and return its ``intercept`` and coefficients.

    The objective is the mean log loss plus ``penalty`` times the sum of squared coefficients. ``examples`` must have a
    ``weight`` column and a ``label`` column containing both classes, 0 and 1.
    """
    terms = [lit(1.0), *map(col, feature_cols)]
    weight, label, margin, probability = map(
        col, ("weight", "label", "margin", "chance")
    )
    log_loss = greatest(margin, lit(0)) + log1p(exp(-F.abs(margin))) - label * margin
    weighted_error = weight * (probability - label)
    hessian_weight = weight * probability * (1 - probability)
    agg_exprs = (
        F.sum(weight),
        F.sum(weight * log_loss),
        array(*(F.sum(weighted_error * term) for term in terms)),
        array(
            *(
                array(*(F.sum(hessian_weight * term * other) for other in terms))
                for term in terms
            )
        ),
    )
    ridge_matrix = np.diag([0.0] + [2 * penalty] * len(feature_cols))

    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        candidate = coefficients - step
        scored = examples.withColumn(
            "margin",
            sum(term * value for term, value in zip(terms, candidate.tolist())),
        )
        total_weight, *sums = (
            scored.withColumn("chance", 1 / (1 + exp(-margin))).agg(*agg_exprs).first()
        )
        loss, gradient, hessian = (
            np.array(weighted_sum) / total_weight for weighted_sum in sums
        )
        loss += candidate @ ridge_matrix @ candidate / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        coefficients, best_loss = candidate, loss
        step = np.linalg.solve(
            hessian + ridge_matrix, gradient + ridge_matrix @ candidate
        )
        # Convergence is quadratic, so after a step this small the remaining error is roughly the step size squared.
        if np.abs(step).max() < 1e-6:
            return dict(
                zip(("intercept", *feature_cols), (coefficients - step).tolist())
            )
    raise RuntimeError(
        f"The logistic regression did not converge in {_MAX_PASSES} passes."
    )
