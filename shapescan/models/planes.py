"""Linear classifier that fits one separating plane between two possibly overlapping classes.

The plane minimises, to within 0.005, a class-balanced hinge loss (the *violation*): the mean of
max(0, 1 - score) over the positive rows plus the mean of max(0, 1 + score) over the negative rows.
Unlabelled rows and rows with a non-finite value are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, percentile_approx, stddev_pop

from shapescan.functions.literals import double, quoted
from shapescan.models.linear import (
    NewtonSolver,
    class_counts,
    assign_fold,
    train,
    prepare_training_rows,
)
from shapescan.models.scaling import Scale, standardize
from shapescan.operators.columns import NUMERIC, resolve_columns_by_kind
from shapescan.plans.staging import StagedTable, stage

_VIOLATION_TOLERANCE = 0.005


def fit_plane(
    table: DataFrame, is_positive: Column, columns: Sequence[str]
) -> DataFrame:
    """Fit a plane and return one row of class counts, ``w_<column>`` weights, intercept, violation and accuracy.

    If either class is empty, everything except the counts is null.
    """
    rows = _stage_valid_rows(
        table.withColumn("fold", lit(0)), is_positive, columns, folds=1
    )
    (plane,) = _fit_planes(rows, columns, [np.ones(1)])
    *weights, intercept = _coefficient_literals(plane, columns)
    violation = """avg(greatest(0, 1 - score)) FILTER (WHERE is_positive)
        + avg(greatest(0, 1 + score)) FILTER (WHERE NOT is_positive)"""
    return rows.frame.withColumn("score", expr(_score_sql(plane, columns))).agg(
        expr("count_if(is_positive) AS n_positive"),
        expr("count_if(NOT is_positive) AS n_negative"),
        *(expr(weight).alias(f"w_{name}") for name, weight in zip(columns, weights)),
        expr(f"{intercept} AS intercept"),
        expr(f"{violation} AS violation"),
        expr("avg(double((score > 0) = is_positive)) AS accuracy"),
    )


def cross_validate_plane(
    table: DataFrame,
    is_positive: Column,
    columns: Sequence[str],
    id_column: str,
    folds: int = 10,
) -> DataFrame:
    """Return the id, ``is_positive``, ``fold`` and out-of-fold ``score`` of each valid row.

    The score is null when a class is missing from the training folds.
    """
    with_folds = table.withColumn("fold", assign_fold(id_column, folds))
    rows = _stage_valid_rows(with_folds, is_positive, columns, folds, carry=[id_column])
    planes = _fit_planes(rows, columns, list(1 - np.eye(folds)))
    score_cases = " ".join(
        f"WHEN {fold} THEN {_score_sql(plane, columns)}"
        for fold, plane in enumerate(planes)
    )
    return rows.frame.selectExpr(
        id_column, "is_positive", "fold", f"CASE fold {score_cases} END AS score"
    )


def fold_accuracies(scored: DataFrame) -> DataFrame:
    """Return the row count and accuracy per cross-validation fold, plus an overall row with a null fold."""
    return scored.rollup("fold").agg(
        expr("count(1) AS n_records"),
        expr("avg(double((score > 0) = is_positive)) AS accuracy"),
    )


def _stage_valid_rows(
    table: DataFrame,
    is_positive: Column,
    columns: Sequence[str],
    folds: int,
    carry: Sequence[str] = (),
) -> StagedTable:
    names = [quoted(name) for name in resolve_columns_by_kind(table, NUMERIC, columns)]
    is_valid = " AND ".join(
        [
            "is_positive IS NOT NULL",
            *(f"abs({name}) < double('Infinity')" for name in names),
        ]
    )
    rows = table.withColumn("is_positive", is_positive).selectExpr(
        *carry, "fold", "is_positive", *(f"double({name}) AS {name}" for name in names)
    )
    return stage(
        rows.filter(is_valid),
        counts=class_counts(folds),
        quartiles=array(
            *(percentile_approx(name, [0.25, 0.5, 0.75], 100) for name in names)
        ),
        stds=array(*map(stddev_pop, names)),
    )


def _fit_planes(
    rows: StagedTable, columns: Sequence[str], fold_masks: Sequence[np.ndarray]
) -> list[np.ndarray | None]:
    """Fit one plane per training-fold mask and return its coefficients on the original scale.

    Newton's method is scale-invariant, so scaling only improves numerical precision and can be approximate.
    """
    solvers = {}
    initial_weights = np.zeros(len(columns) + 1)
    for i, mask in enumerate(fold_masks):
        class_sizes = mask @ np.array(rows.observed["counts"])
        if class_sizes.all():
            solvers[i] = NewtonSolver(
                np.outer(mask, 1 / class_sizes),
                initial_weights,
                hinge_gap=_VIOLATION_TOLERANCE,
            )
    if not solvers:
        return [None] * len(fold_masks)

    q1, centres, q3 = np.transpose(rows.observed["quartiles"])
    scale_factors = np.array(
        [iqr or std or 1.0 for iqr, std in zip(q3 - q1, rows.observed["stds"])]
    )
    scaled = standardize(
        [Scale(*scale) for scale in zip(columns, centres, scale_factors)]
    )
    train(
        rows.projected(prepare_training_rows(rows.frame, scaled)),
        list(solvers.values()),
    )

    def unscale_weights(weights: np.ndarray) -> np.ndarray:
        slopes = weights[:-1] / scale_factors
        return np.append(slopes, weights[-1] - slopes @ centres)

    return [
        unscale_weights(solvers[i].weights) if i in solvers else None
        for i in range(len(fold_masks))
    ]


def _coefficient_literals(
    plane: np.ndarray | None, columns: Sequence[str]
) -> list[str]:
    return (
        ["double(NULL)"] * (len(columns) + 1)
        if plane is None
        else [double(coef) for coef in plane]
    )


def _score_sql(plane: np.ndarray | None, columns: Sequence[str]) -> str:
    *weights, intercept = _coefficient_literals(plane, columns)
    return " + ".join(
        [
            intercept,
            *(f"{weight} * {quoted(name)}" for name, weight in zip(columns, weights)),
        ]
    )
