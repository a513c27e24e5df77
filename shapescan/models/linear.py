"""Train several linear classifiers at once with Newton's method.

Each iteration is one pass over the data that aggregates the loss, gradient and Hessian. Convergence takes
about ten passes, versus a hundred for gradient methods, and all cross-validation folds share those passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from shapescan.operators.sampling import SEED
from shapescan.plans.arrays import register_module_by_value, sum_over_rows
from shapescan.plans.staging import StagedTable

register_module_by_value(__name__)

_MAX_PASSES = 500
_NEWTON_DECREMENT_TOLERANCE = 1e-5
_INITIAL_MARGIN = 8.0
_MARGIN_GROWTH = 3.0
_OUTLIER_THRESHOLD = 50.0


@dataclass
class NewtonSolver:
    """Solver for the weights that minimise the weighted sum of ``softplus(margin - sign * score)``.

    A margin of 0 gives logistic regression. As the margin grows, the loss and weights divided by it approach
    those of the hinge loss. If ``hinge_gap`` is set, the margin grows until the duality gap shows the hinge
    loss is within ``hinge_gap`` of its minimum. ``row_weights`` is indexed by fold and class.
    """

    row_weights: np.ndarray
    trial: np.ndarray
    margin: float = 0.0
    hinge_gap: float | None = None
    ridge: float = 0.0
    accepted: np.ndarray | None = None
    loss: float = np.inf
    is_done: bool = False

    @property
    def weights(self) -> np.ndarray:
        """The coefficient of each input, followed by the intercept."""
        return self.accepted / (self.margin or 1.0)

    def advance(self, sums: np.ndarray) -> None:
        """Compute the next trial weights from the current loss, duality gap, gradient and Hessian."""
        n_params = len(self.trial)
        (loss, gap), gradient, hessian = (
            sums[:2],
            sums[2 : 2 + n_params],
            sums[2 + n_params :].reshape(n_params, n_params),
        )
        loss += self.ridge * self.trial @ self.trial / 2
        gradient = gradient + self.ridge * self.trial
        if loss > self.loss:
            self._step_back(loss - self.loss, gradient)
            return
        damping = np.diag(self.ridge + 1e-10 * np.diag(hessian) + 1e-14)
        step = np.linalg.solve(hessian + damping, gradient)
        self.accepted, self.loss, self.trial = self.trial, loss, self.trial - step
        self._settle(decrement=gradient @ step, gap=gap / (self.margin or 1.0))

    def _step_back(self, loss_increase: float, gradient: np.ndarray) -> None:
        """Backtrack slightly past the point where the tangent at the trial weights cancels the loss increase."""
        step = self.trial - self.accepted
        self.trial = self.accepted + step * np.clip(
            0.8 * (1 - loss_increase / (gradient @ step)), 1e-3, 0.8
        )

    def _settle(self, decrement: float, gap: float) -> None:
        """Check for convergence, or increase the margin, which requires only approximate convergence."""
        if self.hinge_gap is None or (self.margin and gap <= self.hinge_gap):
            self.is_done = decrement < _NEWTON_DECREMENT_TOLERANCE
        elif decrement < 0.05:
            margin = max(_INITIAL_MARGIN, self.margin * _MARGIN_GROWTH)
            self.trial = self.trial * np.hypot(margin, 2) / np.hypot(self.margin, 2)
            self.margin, self.loss = margin, np.inf


def assign_fold(id_column: str, n_folds: int, seed: int = SEED) -> Column:
    """Assign a deterministic, zero-based fold index by hashing the ID."""
    return pmod(xxhash64(lit(seed), id_column), lit(n_folds)).cast("int")


def class_counts(n_folds: int) -> Column:
    """Return an aggregate expression that counts rows by ``fold`` and ``is_positive``, as nested arrays."""
    count_exprs = (
        f"array(count_if(fold = {fold} AND NOT is_positive), count_if(fold = {fold} AND is_positive))"
        for fold in range(n_folds)
    )
    return expr(f"array({', '.join(count_exprs)})")


def prepare_training_rows(
    df: DataFrame, inputs: Column, *extra_columns: Column
) -> DataFrame:
    """Select fold, class (0 or 1) and the ``inputs`` array in the order training expects, then ``extra_columns``."""
    return df.select(
        "fold",
        expr("int(is_positive) AS class"),
        inputs.alias("inputs"),
        *extra_columns,
    )


def train(rows: StagedTable, solvers: Sequence[NewtonSolver]) -> None:
    """Run all ``solvers`` to convergence on rows from ``prepare_training_rows``."""
    for _ in range(_MAX_PASSES):
        active = [solver for solver in solvers if not solver.is_done]
        if not active:
            return
        n_params = len(active[0].trial)
        trials = [
            (solver.row_weights, solver.trial, solver.margin) for solver in active
        ]
        totals = sum_over_rows(
            rows,
            (len(active), 2 + n_params + n_params * n_params),
            partial(_block_sums, trials),
        )
        for solver, sums in zip(active, totals):
            solver.advance(sums)
    raise RuntimeError(f"The fit did not converge in {_MAX_PASSES} passes")


def count_correct(rows: StagedTable, weights: np.ndarray) -> int:
    """Count the rows from ``prepare_training_rows`` that are correctly classified by ``weights``."""

    def count_block(block: np.ndarray) -> np.ndarray:
        return np.sum(
            (block[:, 2:] @ weights[:-1] + weights[-1] > 0) == block[:, 1],
            keepdims=True,
        )

    return int(sum_over_rows(rows, (1,), count_block)[0])


def _block_sums(
    trials: Sequence[tuple[np.ndarray, np.ndarray, float]], block: np.ndarray
) -> np.ndarray:
    """Sum the loss, duality gap, gradient and Hessian over ``block`` for each trial.

    Outlier rows would cause extreme curvature, so their loss is smoothed in proportion to their magnitude.
    """
    fold, label = block[:, :2].astype(int).T
    inputs = (
        np.column_stack([block[:, 2:], np.ones(len(block))]) * (2 * label - 1)[:, None]
    )
    smoothing = np.maximum(1, np.abs(inputs).max(axis=1) / _OUTLIER_THRESHOLD)
    inputs /= smoothing[:, None]
    sums = []
    for row_weights, trial, margin in trials:
        weight = row_weights[fold, label] * smoothing
        violation = margin / smoothing - inputs @ trial
        loss = np.logaddexp(0, violation)
        slope = np.exp(violation - loss)
        gap = np.maximum(violation, 0) - slope * violation
        hessian = inputs.T @ (inputs * (weight * slope * np.exp(-loss))[:, None])
        sums.append(
            np.concatenate(
                [
                    [weight @ loss, weight @ gap],
                    -(weight * slope) @ inputs,
                    hessian.ravel(),
                ]
            )
        )
    return np.array(sums)
