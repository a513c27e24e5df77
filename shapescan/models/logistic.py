"""Logistic regression that is robust to missing values and outliers, so any row can be scored.

Each feature is centred on its median, divided by its spread and transformed with the inverse
hyperbolic sine, which is nearly linear for typical values and compresses outliers. Missing and
non-finite values are imputed with the median.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asinh,
    col,
    desc,
    exp,
    expr,
    lit,
    transform,
    zip_with,
)

from shapescan.models.linear import (
    NewtonSolver,
    count_correct,
    train,
    prepare_training_rows,
)
from shapescan.models.parameters import create_parameter_table
from shapescan.models.scaling import Scale, fit_robust_scales, standardize
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.plans.ranking import with_ranks
from shapescan.plans.staging import stage

_MODEL_SCHEMA = (
    "term_no int, feature string, centre double, scale double, weight double"
)
_WEIGHT_DECIMALS = 8
_CLIP_IQRS = 100.0


def fit_logistic(
    table: DataFrame, is_positive: Column, columns: Sequence[str]
) -> DataFrame:
    """Fit a logistic model and return one row per term. The last row is the intercept, with a null ``feature``.

    Rows where ``is_positive`` is null are excluded from training. Weights have a standard normal prior and
    are rounded to eight decimals so that they do not depend on summation order. If a single-column threshold
    classifies more rows correctly (e.g. when the labels were derived from one), a step model is returned instead.
    """
    labelled = table.withColumns({"fold": lit(0), "is_positive": is_positive}).filter(
        "is_positive IS NOT NULL"
    )
    features = Features.wide(labelled, columns)
    positives = expr("count_if(is_positive AND value IS NOT NULL) AS positives")
    frequencies = Frequencies.counted(
        features.values(["is_positive"]), features.keys, positives
    )

    scales = fit_robust_scales(frequencies, columns)
    rows = stage(prepare_training_rows(labelled, _scaled_inputs(scales)))
    row_weight = 1 / max(rows.n_rows, 1)
    solver = NewtonSolver(
        np.full((1, 2), row_weight), np.zeros(len(columns) + 1), ridge=row_weight
    )
    train(rows, [solver])
    weights = solver.weights.round(_WEIGHT_DECIMALS)

    rule = _find_best_threshold(frequencies)
    if rule and rule.n_correct > count_correct(rows, weights):
        scales, weights = _threshold_to_step_model(rule, columns[rule.feature_no - 1])
    terms = zip([*scales, (None, None, None)], weights.tolist())
    model = [
        (term_no, *scale, weight) for term_no, (scale, weight) in enumerate(terms, 1)
    ]
    return create_parameter_table(table.sparkSession, model, _MODEL_SCHEMA)


def predict_probability(model: DataFrame) -> Column:
    """Return the positive-class probability under a model from ``fit_logistic``."""
    *terms, intercept = sorted(model.collect())
    inputs = _scaled_inputs(
        [Scale(term.feature, term.centre, term.scale) for term in terms]
    )
    weighted = zip_with(
        inputs,
        lit([term.weight for term in terms]),
        lambda value, weight: value * weight,
    )
    return 1 / (
        1
        + exp(-aggregate(weighted, lit(intercept.weight), lambda acc, term: acc + term))
    )


def _scaled_inputs(scales: Sequence[Scale]) -> Column:
    return transform(standardize(scales, _CLIP_IQRS), lambda value: asinh(value))


def _find_best_threshold(frequencies: Frequencies) -> Row | None:
    """Find the most accurate threshold rule: positive if >= ``value`` (``sign`` 1) or if < ``value`` (-1)."""
    totals = {
        "n_positive": (F.sum, col("positives")),
        "n_judged": (F.sum, col("frequency")),
    }
    net_positives = expr("2 * positives - frequency")
    ranked = with_ranks(
        frequencies.table, frequencies.keys, frequencies.order, net_positives, totals
    )
    rules = (
        ranked.filter("frequency > 0")
        .selectExpr(
            "feature_no", "value", "n_judged", "n_positive - n_before AS upwards"
        )
        .selectExpr("*", "greatest(upwards, n_judged - upwards) AS n_correct")
        .selectExpr("*", "if(n_correct = upwards, 1, -1) AS sign")
    )
    return rules.orderBy(desc("n_correct"), "feature_no", "value").first()


def _threshold_to_step_model(rule: Row, column: str) -> tuple[list[Scale], np.ndarray]:
    """Encode a threshold rule as one term whose scale is so small that every value saturates at a clip limit."""
    epsilon = max(math.ulp(rule.value), 1e-300)
    log_odds = math.log((rule.n_correct + 1) / (rule.n_judged - rule.n_correct + 0.5))
    weight = rule.sign * log_odds / math.asinh(_CLIP_IQRS)
    return [Scale(column, rule.value - epsilon, epsilon / _CLIP_IQRS)], np.array(
        [weight, 0.0]
    )
