"""Batched fitting of small least-violation hyperplanes with a primal-dual interior-point method.

Each hyperplane solves the linear program of Bennett and Mangasarian (1992): minimise the mean of
max(0, 1 - score) over the positive rows plus the mean of max(0, 1 + score) over the negative rows.
"""

from __future__ import annotations

import numpy as np

from shapescan.plans.arrays import register_module_by_value

register_module_by_value(__name__)

_DUALITY_GAP_TOLERANCE = 0.005
_CENTRING = 0.3
_MAX_STEPS = 80


def fit_least_violation_planes(
    inputs: np.ndarray, labels: np.ndarray, row_masks: np.ndarray
) -> np.ndarray:
    """Return hyperplanes indexed by subset, fit, partition and input, each within about 0.005 of its minimum loss.

    ``inputs`` is indexed by subset, input and row. ``row_masks`` is indexed by subset, fit, partition and row,
    and selects each hyperplane's training rows. The partitions of a fit must be disjoint, so that they can be
    solved as one linear program. A partition that lacks either class gets all-zero coefficients.
    """
    n_subsets, n_inputs, _ = inputs.shape
    shape = (n_subsets, *row_masks.shape[1:3], n_inputs)
    signed_inputs = inputs * np.where(labels, 1, -1).astype(inputs.dtype)
    triu_rows, triu_cols = np.triu_indices(n_inputs)
    pair_indices = np.zeros((n_inputs, n_inputs), int)
    pair_indices[triu_rows, triu_cols] = pair_indices[triu_cols, triu_rows] = range(
        len(triu_rows)
    )
    signed_rows = np.ascontiguousarray(signed_inputs.transpose(0, 2, 1))
    products = np.ascontiguousarray(
        signed_rows[..., triu_rows] * signed_rows[..., triu_cols]
    )
    weights = np.broadcast_to(
        _class_weights(labels, row_masks).astype(inputs.dtype),
        (*shape[:3], len(labels)),
    )
    squared_weights = weights * weights
    row_weights = weights.sum(axis=2)

    def batch_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.reshape(n_subsets, -1, left.shape[-1]) @ right).reshape(
            *shape[:3], -1
        )

    planes = np.zeros(shape)
    dual = np.full_like(row_weights, 0.2)
    violation = 2 * row_weights + 1e-6
    slack = row_weights + 1e-6
    infeasibility = np.ones((*shape[:2], 1), inputs.dtype)
    for _ in range(_MAX_STEPS):
        dual_slack = 1 - dual
        gap = (np.vecdot(dual, slack) + np.vecdot(dual_slack, violation))[..., None]
        active = (gap > _DUALITY_GAP_TOLERANCE) | (
            infeasibility > _DUALITY_GAP_TOLERANCE / 10
        )
        if not active.any():
            break
        barrier_param = gap * (_CENTRING / (2 * len(labels)))
        inv_dual_slack = 1 / dual_slack
        inv_dual = 1 / dual
        scaling = 1 / (violation * inv_dual_slack + slack * inv_dual)
        residual = violation - slack - barrier_param * (inv_dual_slack - inv_dual)
        gram = batch_matmul(squared_weights * scaling[:, :, None], products)[
            ..., pair_indices
        ].astype(float)
        gram[..., range(n_inputs), range(n_inputs)] = (
            gram.diagonal(axis1=-2, axis2=-1) * (1 + 1e-6) + 1e-12
        )
        rhs = batch_matmul(
            weights * (dual + scaling * residual)[:, :, None], signed_rows
        )
        delta_planes = np.linalg.solve(gram, rhs[..., None])[..., 0].astype(
            inputs.dtype
        )
        delta_margin = (batch_matmul(delta_planes, signed_inputs) * weights).sum(axis=2)
        delta_dual = scaling * (residual - delta_margin)
        delta_slack = (barrier_param - slack * delta_dual) * inv_dual - slack
        delta_violation = delta_slack - delta_margin
        dual_step = (
            _max_step_size(
                np.minimum(delta_dual * inv_dual, -delta_dual * inv_dual_slack)
            )
            * active
        )
        primal_step = (
            _max_step_size(np.minimum(delta_slack / slack, delta_violation / violation))
            * active
        )
        dual += dual_step * delta_dual
        slack += primal_step * delta_slack
        violation += primal_step * delta_violation
        planes += primal_step[..., None] * delta_planes
        infeasibility *= 1 - dual_step
    return planes


def _class_weights(labels: np.ndarray, row_masks: np.ndarray) -> np.ndarray:
    n_positive = np.count_nonzero(row_masks & labels, axis=-1, keepdims=True)
    n_negative = np.count_nonzero(row_masks, axis=-1, keepdims=True) - n_positive
    return (
        row_masks
        * (n_positive * n_negative > 0)
        / np.maximum(np.where(labels, n_positive, n_negative), 1)
    )


def _max_step_size(relative_deltas: np.ndarray) -> np.ndarray:
    """Return the largest step size, up to 1, that keeps every variable at or above 5% of its current value."""
    return 0.95 / np.maximum(-relative_deltas.min(axis=-1, keepdims=True), 0.95)
