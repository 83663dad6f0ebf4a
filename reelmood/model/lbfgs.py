"""Vector-free L-BFGS with weights stored in a DataFrame (based on Chen, Wang and Zhou, 2014).

Recent steps and gradient deltas are stored as columns alongside the weights. Only their dot
products are collected to the driver, which uses them to compute the next step's coefficients.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from reelmood.plans.lineage import materialize_with
from reelmood.plans.small import sql_double, double_array_sql

_HISTORY_SIZE = 3
_STEP_COLUMNS = [f"step_{lag}" for lag in range(_HISTORY_SIZE)]
_GRADIENT_DELTA_COLUMNS = [f"change_{lag}" for lag in range(_HISTORY_SIZE)]
_GRADIENT_COLUMNS = ["gradient", *_GRADIENT_DELTA_COLUMNS]

_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-12
_MAX_EVALUATIONS = 1000


@dataclass(frozen=True)
class _OptimizerState:
    """Materialized weights and the dot products needed by the two-loop recursion.

    The steps and the preconditioned gradient columns are each dotted with the gradient columns.
    """

    table: DataFrame
    loss: float
    largest_move: float
    steps_by_slopes: np.ndarray
    slopes_by_slopes: np.ndarray


def minimize(
    initial_weights: DataFrame,
    objective_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Return the input rows with the ``weight`` that minimizes a smooth, strictly convex objective.

    ``objective_fn`` must add the columns ``gradient``, ``curvature`` (the Hessian diagonal, used
    as a preconditioner) and ``loss``, which sums to the objective value. The search converges
    when each weight's coordinate-wise Newton step, times its ``scale``, is within ``tolerance``.
    """
    passthrough_columns = [
        column for column in initial_weights.columns if column != "weight"
    ]
    empty_history = (
        f"0D AS {name}" for name in _STEP_COLUMNS + _GRADIENT_DELTA_COLUMNS
    )
    state = _evaluate(objective_fn(initial_weights).selectExpr("*", *empty_history))
    step_size = 1.0
    for _ in range(_MAX_EVALUATIONS):
        if state.largest_move <= tolerance:
            return state.table.select(initial_weights.columns)
        grad_coeffs, step_coeffs, directional_derivative = _compute_search_direction(
            state
        )
        step_expr = (
            f"{_linear_combination_sql(step_size * grad_coeffs, _GRADIENT_COLUMNS)} / curvature"
            f" + {_linear_combination_sql(step_size * step_coeffs, _STEP_COLUMNS)}"
        )
        shifted_history = (
            f"{newer} AS {older}"
            for history in (_STEP_COLUMNS, _GRADIENT_DELTA_COLUMNS)
            for newer, older in zip(history, history[1:])
        )
        trial_weights = state.table.selectExpr(
            *passthrough_columns,
            f"weight + {step_expr} AS weight",
            f"{step_expr} AS step_0",
            "gradient AS before",
            *shifted_history,
        )
        trial_state = _evaluate(
            objective_fn(trial_weights).selectExpr("*", "gradient - before AS change_0")
        )
        if (
            trial_state.loss
            <= state.loss
            + _SUFFICIENT_DECREASE * step_size * directional_derivative
            + _ROUNDING_TOLERANCE
        ):
            state, step_size = trial_state, 1.0
        else:
            step_size /= 3
    raise RuntimeError(f"No minimum was found in {_MAX_EVALUATIONS} evaluations")


def _evaluate(df: DataFrame) -> _OptimizerState:
    def preconditioned_dot_sql(a: str, b: str) -> str:
        return f"sum({min(a, b)} * {max(a, b)} / curvature)"

    step_dot_exprs = [
        [f"sum({step} * {grad})" for grad in _GRADIENT_COLUMNS]
        for step in _STEP_COLUMNS
    ]
    grad_dot_exprs = [
        [preconditioned_dot_sql(other, grad) for grad in _GRADIENT_COLUMNS]
        for other in _GRADIENT_COLUMNS
    ]
    alias_by_expr = {
        sql: f"dot_{i}"
        for i, sql in enumerate(np.ravel(step_dot_exprs + grad_dot_exprs))
    }
    materialized, metrics = materialize_with(
        df,
        total_loss="sum(loss)",
        largest_move="max(abs(gradient) / curvature * scale)",
        **{name: sql for sql, name in alias_by_expr.items()},
    )
    matrices = (
        np.array([[metrics[alias_by_expr[sql]] for sql in row] for row in matrix])
        for matrix in (step_dot_exprs, grad_dot_exprs)
    )
    return _OptimizerState(
        materialized, metrics["total_loss"], metrics["largest_move"], *matrices
    )


def _compute_search_direction(
    state: _OptimizerState,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the two-loop recursion, returning coefficients and the loss's directional derivative."""
    step_dots = state.steps_by_slopes
    grad_dots = state.slopes_by_slopes
    valid_lags = [lag for lag in range(_HISTORY_SIZE) if step_dots[lag, lag + 1] > 0]
    grad_coeffs = np.zeros(_HISTORY_SIZE + 1)
    step_coeffs = np.zeros(_HISTORY_SIZE)
    grad_coeffs[0], alphas = -1.0, {}
    for lag in valid_lags:
        alphas[lag] = step_dots[lag] @ grad_coeffs / step_dots[lag, lag + 1]
        grad_coeffs[lag + 1] -= alphas[lag]
    for latest in valid_lags[:1]:
        grad_coeffs *= step_dots[latest, latest + 1] / grad_dots[latest + 1, latest + 1]
    for lag in reversed(valid_lags):
        delta_dot_direction = (
            grad_dots[lag + 1] @ grad_coeffs + step_dots[:, lag + 1] @ step_coeffs
        )
        step_coeffs[lag] = alphas[lag] - delta_dot_direction / step_dots[lag, lag + 1]
    return (
        grad_coeffs,
        step_coeffs,
        grad_dots[0] @ grad_coeffs + step_dots[:, 0] @ step_coeffs,
    )


def _linear_combination_sql(coefficients: np.ndarray, columns: Sequence[str]) -> str:
    # An array keeps the coefficients out of the generated code, so all iterations can reuse it.
    products = f"zip_with({double_array_sql(map(sql_double, coefficients))}, array({', '.join(columns)})"
    return f"aggregate({products}, (a, x) -> a * x), 0D, (total, x) -> total + x)"
