"""Assertions that validate estimates and fits against their input values, for both small and stored tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pytest
from pyspark.sql import DataFrame, Row

from tests.brute_force import describe, finite, is_within_rank_error
from tests.support import assert_fields, by

Columns = Mapping[str, Iterable[float | None]]


def has_variance(x: np.ndarray) -> bool:
    return len(x) > 0 and x.min() < x.max()


def check_approx_quantiles(result: DataFrame, columns: Columns) -> None:
    rows = by(result, "feature", "pct")
    assert len(rows) == 5 * len(columns)
    for (name, pct), row in rows.items():
        x = finite(columns[name])
        assert row.n == len(x)
        assert (
            is_within_rank_error(row.estimate, x, pct / 100, 0.001)
            if len(x)
            else row.estimate is None
        )


def check_density_curves(result: DataFrame, columns: Columns) -> None:
    rows = by(result, "feature", "point_no")
    non_constant = {
        name: x
        for name, x in zip(columns, map(finite, columns.values()))
        if has_variance(x)
    }
    assert len(rows) == 201 * len(non_constant)
    for name, x in non_constant.items():
        points = np.linspace(x.min(), x.max(), 201)
        bandwidth = x.std() * len(x) ** -0.2
        exact = np.exp(_normal_log_pdf(points[:, None], x, bandwidth)).mean(axis=1)
        curve = [rows[name, i] for i in range(201)]
        assert [row.x for row in curve] == pytest.approx(points) and curve[
            0
        ].bandwidth == pytest.approx(bandwidth)
        assert [row.density for row in curve] == pytest.approx(
            exact, abs=0.001 * exact.max()
        )


def check_bootstrap(result: DataFrame, columns: Columns, resamples: int) -> None:
    """Assert that the confidence bounds are near the 2.5th and 97.5th percentiles of a naive bootstrap."""
    rows = by(result, "feature", "moment")
    for name, x in zip(columns, map(finite, columns.values())):
        if not has_variance(x):
            assert_fields(
                rows[name, "kurtosis"],
                {"n": len(x), "estimate": None, "ci_low": None, "ci_high": None},
            )
            continue
        samples = np.random.default_rng(0).choice(x - np.median(x), (resamples, len(x)))
        samples = samples[np.ptp(samples, axis=1) > 0]
        z = (samples - samples.mean(axis=1, keepdims=True)) / samples.std(
            axis=1, keepdims=True
        )
        sample_moments = {
            "skewness": (z * z * z).mean(axis=1),
            "kurtosis": (z * z * z * z).mean(axis=1) - 3,
        }
        for moment, estimates in sample_moments.items():
            row = rows[name, moment]
            assert_fields(row, {"n": len(x), "estimate": describe(x)[moment]})
            assert (estimates < row.ci_low - 1e-9).mean() < 0.06 and (
                estimates <= row.ci_low + 1e-9
            ).mean() > 0.005
            assert (estimates > row.ci_high + 1e-9).mean() < 0.06 and (
                estimates >= row.ci_high - 1e-9
            ).mean() > 0.005


def check_box_cox(result: DataFrame, columns: Columns) -> None:
    rows = by(result, "feature")
    for name, x in _filter_positive(columns).items():
        row = rows[name]
        assert_fields(row, {"n": len(x), "skewness_before": describe(x)["skewness"]})
        if not has_variance(x):
            assert_fields(
                row,
                {"best_power": None, "skewness_after": None, "kurtosis_after": None},
            )
            continue
        x = x / np.median(x)
        candidates = [
            *range(-5, 6),
            max(-5, row.best_power - 0.01),
            min(5, row.best_power + 0.01),
        ]
        assert (
            _box_cox_likelihood(x, row.best_power)
            >= max(_box_cox_likelihood(x, power) for power in candidates) - 1e-7
        )
        after = describe(_box_cox(x, row.best_power))
        assert_fields(
            row,
            {"skewness_after": after["skewness"], "kurtosis_after": after["kurtosis"]},
            1e-6,
        )


def check_family_fits(result: DataFrame, columns: Columns) -> None:
    """Assert that each reported log-likelihood is correct and does not improve when the parameters are perturbed."""
    rows = by(result, "feature", "family")
    for name, x in _filter_positive(columns).items():
        fits = [
            rows[name, family] for family in ("normal", "lognormal", "gamma", "weibull")
        ]
        if not has_variance(x):
            assert {(row.n, row.param_a, row.is_best) for row in fits} == {
                (len(x), None, None)
            }
            continue
        assert [row for row in fits if row.is_best] == [
            max(fits, key=lambda row: row.mean_log_likelihood)
        ]
        for row in fits:
            best = _log_likelihood(row.family, x, row.param_a, row.param_b)
            assert_fields(row, {"n": len(x), "mean_log_likelihood": best})
            for a, b in [
                (1e-4, 0),
                (-1e-4, 0),
                (0, 1e-4),
                (0, -1e-4),
                (1e-4, -1e-4),
                (-1e-4, 1e-4),
            ]:
                assert (
                    _log_likelihood(
                        row.family, x, row.param_a * (1 + a), row.param_b * (1 + b)
                    )
                    <= best + 1e-13
                )


def check_mixtures(result: DataFrame, columns: Columns) -> None:
    """Assert that the reported log-likelihood is correct and no worse than 30 EM iterations on the raw values."""
    rows = by(result, "feature")
    for name, x in zip(columns, map(finite, columns.values())):
        row = rows[name]
        if not has_variance(x):
            assert_fields(
                row,
                {
                    "n": len(x),
                    "normal_fit": None,
                    "mixture_fit": None,
                    "std_high": None,
                },
            )
            continue
        weights = [row.weight_low, 1 - row.weight_low]
        fitted_log_pdfs = _weighted_component_log_pdfs(
            x, weights, [row.mean_low, row.mean_high], [row.std_low, row.std_high]
        )
        normal_fit = _normal_log_pdf(x, x.mean(), x.std()).mean()
        assert_fields(
            row,
            {
                "n": len(x),
                "normal_fit": normal_fit,
                "mixture_fit": np.logaddexp(*fitted_log_pdfs).mean(),
            },
        )
        assert (
            row.mean_low <= row.mean_high
            and min(row.std_low, row.std_high) >= 0.01 * x.std()
        )
        log_pdfs = _weighted_component_log_pdfs(
            x, [0.5, 0.5], np.percentile(x, [25, 75]), [x.std()] * 2
        )
        for _ in range(30):
            responsibilities = np.exp(log_pdfs - np.logaddexp(*log_pdfs))
            means = [np.average(x, weights=resp) for resp in responsibilities]
            stds = [
                np.average((x - mean) ** 2, weights=resp) ** 0.5
                for mean, resp in zip(means, responsibilities)
            ]
            log_pdfs = _weighted_component_log_pdfs(
                x,
                responsibilities.mean(axis=1),
                means,
                np.maximum(stds, 0.01 * x.std()),
            )
        assert row.mixture_fit >= np.logaddexp(*log_pdfs).mean() - 0.001


def check_plane(
    plane: Row,
    feature_names: Sequence[str],
    features: np.ndarray,
    is_positive: np.ndarray,
) -> None:
    """Assert that the reported hinge loss is correct and near the minimum from iteratively reweighted least squares."""
    sign = np.where(is_positive, 1.0, -1.0)
    sample_weights = 1 / np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    score = features @ [plane[f"w_{name}"] for name in feature_names] + plane.intercept
    expected = {
        "violation": sample_weights @ np.maximum(0, 1 - sign * score),
        "accuracy": ((score > 0) == is_positive).mean(),
    }
    assert_fields(plane, expected)
    signed_features = (
        np.column_stack(
            [features - np.median(features, axis=0), np.ones(len(features))]
        )
        * sign[:, None]
    )
    residuals = np.ones(len(features))
    for _ in range(300):
        abs_residuals = np.maximum(np.abs(residuals), 1e-6)
        sqrt_weights = np.sqrt(sample_weights / abs_residuals)
        residuals = (
            1
            - signed_features
            @ np.linalg.lstsq(
                signed_features * sqrt_weights[:, None],
                (1 + abs_residuals) * sqrt_weights,
            )[0]
        )
    assert plane.violation <= sample_weights @ np.maximum(0, residuals) + 0.005


def _filter_positive(columns: Columns) -> dict[str, np.ndarray]:
    return {name: x[x > 0] for name, x in zip(columns, map(finite, columns.values()))}


def _normal_log_pdf(x: np.ndarray, mean: float | np.ndarray, std: float) -> np.ndarray:
    return -(((x - mean) / std) ** 2) / 2 - math.log(std * math.sqrt(2 * math.pi))


def _weighted_component_log_pdfs(
    x: np.ndarray,
    weights: Iterable[float],
    means: Iterable[float],
    stds: Iterable[float],
) -> np.ndarray:
    return np.array(
        [
            math.log(weight) + _normal_log_pdf(x, mean, std)
            for weight, mean, std in zip(weights, means, stds)
        ]
    )


def _box_cox(x: np.ndarray, power: float) -> np.ndarray:
    return np.expm1(power * np.log(x)) / power if power else np.log(x)


def _box_cox_likelihood(x: np.ndarray, power: float) -> float:
    """Return the Box-Cox log-likelihood, scaling by the max or min value so the variance cannot overflow."""
    scale = x.max() if power > 0 else x.min()
    logs = np.log(x) - math.log(scale)
    log_variance = math.log(
        np.var(np.expm1(power * logs) / power if power else logs)
    ) + 2 * power * math.log(scale)
    return (power - 1) * np.log(x).sum() - len(x) / 2 * log_variance


def _log_likelihood(family: str, x: np.ndarray, a: float, b: float) -> float:
    if family == "normal":
        return _normal_log_pdf(x, a, b).mean()
    if family == "lognormal":
        return (_normal_log_pdf(np.log(x), a, b) - np.log(x)).mean()
    if family == "gamma":
        return ((a - 1) * np.log(x) - x / b).mean() - a * math.log(b) - math.lgamma(a)
    return (math.log(a / b) + (a - 1) * np.log(x / b) - (x / b) ** a).mean()
