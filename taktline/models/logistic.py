"""Ridge logistic regression on binomial counts, using Newton's method with one Spark aggregation per iteration.

With a handful of features this needs about six scans of the data where a quasi-Newton solver needs dozens. It
also accepts trial and positive counts per row directly, and stays finite when only one class occurs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, greatest, lit, log

_MAX_ITERATIONS = 200
_MAX_COORDINATE_SWEEPS = 1000

# Cap the L1 norm of each update to the feature coefficients, as early steps overshoot when positives are rare.
_MAX_STEP_SIZE = 2.0


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients (intercept first, then one per feature), with the training row and trial counts."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    rows: int
    trials: int

    def probability(self) -> Column:
        """Return the predicted probability of the positive class. Requires the feature columns."""
        return _sigmoid(_log_odds(self.features, self.coefficients))


def _log_odds(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    intercept, *weights = map(float, coefficients)
    return sum(
        (col(name) * weight for name, weight in zip(features, weights)), lit(intercept)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _solve_nonnegative_step(
    hessian: np.ndarray, gradient: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by coordinate ascent, keeping all coefficients but the intercept non-negative."""
    step = np.zeros_like(coefs)
    lower_bounds = np.append(-np.inf, -coefs[1:])
    for _ in range(_MAX_COORDINATE_SWEEPS):
        for i in range(len(step)):
            unconstrained = step[i] + (gradient[i] - hessian[i] @ step) / hessian[i, i]
            step[i] = max(unconstrained, lower_bounds[i])
    return step


def fit_logistic(
    training_df: DataFrame,
    features: Sequence[str],
    positives: Column,
    trials: Column,
    tolerance: float = 1e-14,
    rising: bool = False,
) -> LogisticModel:
    """Fit the model by maximizing the log-likelihood minus half the sum of all squared coefficients.

    ``training_df`` is scanned once per iteration, so it should be materialized. Fitting stops after the first step
    whose predicted log-likelihood gain is at most ``tolerance`` per trial. If ``rising`` is set, the predicted
    probability is constrained to be non-decreasing in every feature.
    """
    training_df = training_df.select(
        *features, positives.alias("_positives"), trials.alias("_trials")
    )
    n_rows, n_trials, n_positives = training_df.agg(
        count("*"), F.sum("_trials"), F.sum("_positives")
    ).first()
    best_coefs = np.zeros(len(features) + 1)
    if not n_rows:
        return LogisticModel(tuple(features), tuple(best_coefs), 0, 0)
    best_coefs[0] = math.log((n_positives + 0.5) / (n_trials - n_positives + 0.5))

    terms = [lit(1.0), *map(col, features)]
    upper_indices = np.triu_indices(len(terms))
    log_odds, p = col("_log_odds"), col("_p")
    log_normalizer = greatest(log_odds, lit(0.0)) - log(greatest(p, 1 - p))
    residual = col("_positives") - col("_trials") * p
    weight = col("_trials") * p * (1 - p)
    agg_exprs = [
        F.sum(col("_positives") * log_odds - col("_trials") * log_normalizer),
        array(*(F.sum(residual * term) for term in terms)),
        array(*(F.sum(weight * terms[i] * terms[j]) for i, j in zip(*upper_indices))),
    ]

    best_objective = -math.inf
    step = np.zeros_like(best_coefs)
    for _ in range(_MAX_ITERATIONS):
        candidate_coefs = best_coefs + step
        scored = training_df.withColumn(
            "_log_odds", _log_odds(features, candidate_coefs)
        ).withColumn("_p", _sigmoid(log_odds))
        log_likelihood, gradient, hessian_upper = scored.agg(*agg_exprs).first()
        objective = log_likelihood - candidate_coefs @ candidate_coefs / 2
        if objective < best_objective - 1e-10 * abs(objective):
            step = step / 2
            continue
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
        best_coefs = candidate_coefs
        best_objective = objective
        penalized_gradient = np.array(gradient) - best_coefs
        hessian += np.eye(len(terms))
        step = (
            _solve_nonnegative_step(hessian, penalized_gradient, best_coefs)
            if rising
            else np.linalg.solve(hessian, penalized_gradient)
        )
        if penalized_gradient @ step / 2 <= tolerance * n_trials:
            return LogisticModel(
                tuple(features), tuple(map(float, best_coefs + step)), n_rows, n_trials
            )
        step = step / max(1.0, np.abs(step[1:]).sum() / _MAX_STEP_SIZE)
    raise RuntimeError(f"The logistic model didn't converge in {_MAX_ITERATIONS} steps")
