"""Driver-side Newton's method for low-dimensional models fitted on Spark aggregates."""

import logging
from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]

MAX_STEP = 2.0
MIN_CURVATURE = 1e-7

# Armijo condition: a step must achieve this fraction of its predicted decrease.
SUFFICIENT_DECREASE = 1e-4


class OptimizationResult(NamedTuple):
    """The optimiser's final point and whether it converged to a minimum."""

    point: np.ndarray
    converged: bool


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    tolerance: float,
    limit: float = np.inf,
) -> OptimizationResult:
    """Minimise ``objective``, which returns its value, gradient and Hessian, using damped Newton steps.

    Iterates until the predicted decrease is below ``tolerance``, halving any step that fails the Armijo condition.
    Reports non-convergence and logs a warning if the line search stalls, the objective is flat at the final point,
    or a coordinate exceeds ``limit`` in magnitude. The last two are symptoms of an objective with no finite minimum.
    """
    point = np.asarray(initial_point, dtype=float)
    value, gradient, hessian = objective(point)
    damping, converged = 1.0, False
    while np.abs(point).max() < limit:
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = -eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), MIN_CURVATURE)
        )
        step *= damping / max(1.0, np.abs(step).max() / MAX_STEP)
        predicted_decrease = -gradient @ step
        if not predicted_decrease >= tolerance:
            point = point + step
            converged = bool(damping == 1 and eigenvalues.min() > MIN_CURVATURE)
            break
        trial = objective(point + step)
        if trial[0] < value - SUFFICIENT_DECREASE * predicted_decrease:
            point, (value, gradient, hessian), damping = point + step, trial, 1.0
        else:
            damping /= 2
    if not converged:
        log.warning(
            "The fit has not converged; the data may give it no finite optimum. It ended at %s",
            point,
        )
    return OptimizationResult(point, converged)


def with_finite_differences(
    evaluate_batch: Callable[[np.ndarray], np.ndarray], step_size: float = 1e-3
) -> Objective:
    """Build an objective with central-difference derivatives. ``evaluate_batch`` receives all points in one call."""

    def objective(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        num_params = len(point)
        basis = np.eye(num_params)
        pairs = list(combinations(range(num_params), 2))
        offsets = step_size * np.vstack(
            [basis, *(basis[i] + basis[j] for i, j in pairs)]
        )
        values = evaluate_batch(np.vstack([point, point + offsets, point - offsets]))
        forward, backward = np.split(values[1:], 2)
        curvatures = (forward + backward - 2 * values[0]) / step_size**2
        hessian = np.diag(curvatures[:num_params])
        for (i, j), curvature in zip(pairs, curvatures[num_params:]):
            hessian[i, j] = hessian[j, i] = (
                curvature - curvatures[i] - curvatures[j]
            ) / 2
        return values[0], (forward - backward)[:num_params] / (2 * step_size), hessian

    return objective
