"""Refit the weights of the six risk score components against observed lapses."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lapsewise.functions.columns import alias_columns
from lapsewise.models.newton import OptimizationResult, minimize
from lapsewise.operators.history import scores_with_outcome
from lapsewise.operators.risk import POINT_COLUMNS
from lapsewise.sources.storage import create_small_df

POINTS_PER_UNIT = 10
RIDGE_PENALTY = 0.0005


class WeightFit(NamedTuple):
    """The intercept and weights with a ``converged`` flag, and the fitted lapse probability of each point pattern."""

    weights: DataFrame
    patterns: DataFrame


def fit_score_weights(lines: DataFrame) -> WeightFit:
    """Fit a ridge logistic regression of lapse on the risk components as of 180 days before the latest order date.

    The policy allows at most 480 point patterns (combinations of component points). Customer and lapse counts
    per pattern are sufficient statistics for the likelihood, so the fit needs a single pass over the data.
    """
    pattern_counts = (
        scores_with_outcome(lines)
        .groupBy(*POINT_COLUMNS)
        .agg(
            *alias_columns(
                customer_count="count(*)", lapsed_customers="count_if(lapsed)"
            )
        )
    )
    rows = sorted(pattern_counts.collect())
    data = np.array(rows, dtype=float).reshape(len(rows), len(pattern_counts.columns))
    design_matrix = np.column_stack(
        [np.ones(len(rows)), data[:, :-2] / POINTS_PER_UNIT]
    )
    weights, converged = _fit_logistic_regression(
        design_matrix, customers=data[:, -2], lapsed=data[:, -1]
    )

    spark = lines.sparkSession
    pattern_rows = [
        (*row, probability)
        for row, probability in zip(rows, _sigmoid(design_matrix @ weights).tolist())
    ]
    weight_rows = [
        (term, weight, converged)
        for term, weight in zip(("intercept", *POINT_COLUMNS), weights.tolist())
    ]
    return WeightFit(
        create_small_df(
            spark, weight_rows, "term string, weight double, converged boolean"
        ),
        create_small_df(
            spark,
            pattern_rows,
            f"{pattern_counts.schema.toDDL()}, fitted_probability double",
        ),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    design_matrix: np.ndarray, customers: np.ndarray, lapsed: np.ndarray
) -> OptimizationResult:
    weights = np.zeros(design_matrix.shape[1])
    total_customers = customers.sum()
    if lapsed.sum() in (0, total_customers):
        weights[0] = np.inf if lapsed.any() else -np.inf
        return OptimizationResult(weights, converged=False)

    penalty = np.diag([0] + [RIDGE_PENALTY] * len(POINT_COLUMNS))

    def objective(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        log_odds = design_matrix @ point
        probability = _sigmoid(log_odds)
        return (
            (customers @ np.logaddexp(0, log_odds) - lapsed @ log_odds)
            / total_customers
            + point @ penalty @ point,
            design_matrix.T @ (customers * probability - lapsed) / total_customers
            + 2 * penalty @ point,
            (design_matrix.T * customers * probability * (1 - probability))
            @ design_matrix
            / total_customers
            + 2 * penalty,
        )

    return minimize(objective, weights, tolerance=1e-14)
