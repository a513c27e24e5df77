"""Maximum-likelihood fits of the normal, log-normal, gamma and Weibull distributions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, exp, expr

from shapescan.models.parameters import (
    create_parameter_table,
    lookup_by_feature,
    positive_frequencies,
)
from shapescan.operators.features import Features

FAMILIES = ("normal", "lognormal", "gamma", "weibull")

_SCHEMA = (
    "feature_no int, family string, n bigint, param_a double, param_b double, "
    "mean_log_likelihood double, is_best boolean"
)
_NEWTON_STEP_TOLERANCE = 1e-6
_SERIES_START = 30


class _Fit(NamedTuple):
    param_a: float
    param_b: float
    mean_log_likelihood: float


def distribution_family_fit(
    table: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return one row per column and family, fitted to the positive values. ``is_best`` marks the highest likelihood.

    The parameters are mean and standard deviation (of the logarithms, for the log-normal), or shape
    and scale. The normal, log-normal and gamma fits need only sums. The Weibull shape takes a few Newton
    steps, each a single aggregation over the frequency table for all columns.
    """
    features = Features.wide(table, columns, exclude)
    frequencies = positive_frequencies(features)
    column_stats = (
        frequencies.moments().select("feature_no", "n", "mean", "std").collect()
    )
    relative_diff = "(value - mean) / mean"
    log_ratios_df = (
        frequencies.frame.withColumn(
            "mean",
            lookup_by_feature(
                {row.feature_no: row.mean for row in column_stats if row.std}
            ),
        )
        .filter("frequency > 0 AND mean IS NOT NULL")
        .selectExpr(
            "*",
            f"if(abs({relative_diff}) < 0.5D, log1p({relative_diff}), ln(value) - ln(mean)) AS log_ratio",
        )
    )
    log_stats_df = log_ratios_df.groupBy("feature_no").agg(
        expr("sum(frequency * log_ratio) / sum(frequency) AS centre"),
        expr("sum(frequency * log_ratio * log_ratio) / sum(frequency) AS square"),
        expr(
            f"sum(frequency * ({relative_diff} - log_ratio)) / sum(frequency) AS log_gap"
        ),
        expr("max(log_ratio) AS top"),
    )
    log_stats_df = log_stats_df.selectExpr(
        "*", "sqrt(abs(square - centre * centre)) AS std"
    ).filter("top > centre AND std > 0")
    log_stats = {row.feature_no: row for row in log_stats_df.collect()}
    solvers = _fit_weibull(log_ratios_df, log_stats)
    rows = (
        row
        for stats in column_stats
        for row in _build_family_rows(
            stats, log_stats.get(stats.feature_no), solvers.get(stats.feature_no)
        )
    )
    return features.named(create_parameter_table(table.sparkSession, rows, _SCHEMA))


@dataclass
class _WeibullSolver:
    """Bracketed Newton's method on the log of the Weibull shape k.

    Solves k * E[u] = 1, where u is the centred log value and the mean is weighted by exp(k * u).
    """

    shape: float
    low: float
    high: float = math.inf
    log_mean_power: float = math.nan
    is_done: bool = False

    def advance(self, log_mean_power: float, mean: float, variance: float) -> None:
        if self.shape * mean > 1:
            self.high = self.shape
        else:
            self.low = self.shape
        step = -math.log(self.shape * mean) / (1 + self.shape * variance / mean)
        next_shape = self.shape * math.exp(step)
        self.is_done = not (
            abs(step) > _NEWTON_STEP_TOLERANCE and self.high > self.low * (1 + 1e-12)
        )
        if not (self.is_done or self.low < next_shape < self.high):
            next_shape = math.sqrt(self.low * self.high)
        delta = next_shape - self.shape
        self.log_mean_power = log_mean_power + delta * (mean + delta * variance / 2)
        self.shape = next_shape


def _fit_weibull(
    log_ratios_df: DataFrame, log_stats: Mapping[int, Row]
) -> dict[int, _WeibullSolver]:
    solvers = {}
    for feature_no, row in log_stats.items():
        low = 1 / (row.top - row.centre)
        solvers[feature_no] = _WeibullSolver(
            max(low, math.pi / math.sqrt(6) / row.std), low
        )
    shifted_df = log_ratios_df.withColumn(
        "u",
        col("log_ratio")
        - lookup_by_feature({feature_no: r.top for feature_no, r in log_stats.items()}),
    )
    while shapes := {
        feature_no: solver.shape
        for feature_no, solver in solvers.items()
        if not solver.is_done
    }:
        weighted_moments_df = (
            shifted_df.filter(col("feature_no").isin(*shapes))
            .withColumn(
                "weight", col("frequency") * exp(lookup_by_feature(shapes) * col("u"))
            )
            .groupBy("feature_no")
            .agg(
                expr("ln(sum(weight) / sum(frequency))"),
                expr("sum(weight * u) / sum(weight)"),
                expr("sum(weight * u * u) / sum(weight)"),
            )
        )
        for feature_no, log_mean, mean, mean_square in weighted_moments_df.collect():
            shift = log_stats[feature_no].top - log_stats[feature_no].centre
            solvers[feature_no].advance(
                log_mean + shapes[feature_no] * shift,
                mean + shift,
                max(mean_square - mean * mean, 0.0),
            )
    return solvers


def _build_family_rows(
    stats: Row, log_stats: Row | None, weibull: _WeibullSolver | None
) -> Iterator[tuple]:
    if log_stats is None or weibull is None:
        yield from (
            (stats.feature_no, family, stats.n, None, None, None, None)
            for family in FAMILIES
        )
        return
    mean_log = math.log(stats.mean) + log_stats.centre
    normal_constant = -0.5 * math.log(2 * math.pi * math.e)
    fits = [
        _Fit(stats.mean, stats.std, normal_constant - math.log(stats.std)),
        _Fit(
            mean_log,
            log_stats.std,
            normal_constant - math.log(log_stats.std) - mean_log,
        ),
        _fit_gamma(stats.mean, mean_log, log_stats.log_gap or log_stats.square / 2),
        _Fit(
            weibull.shape,
            math.exp(mean_log + weibull.log_mean_power / weibull.shape),
            math.log(weibull.shape) - weibull.log_mean_power - mean_log - 1,
        ),
    ]
    best = max(fits, key=lambda fit: fit.mean_log_likelihood)
    yield from (
        (stats.feature_no, family, stats.n, *fit, fit is best)
        for family, fit in zip(FAMILIES, fits)
    )


def _fit_gamma(mean: float, mean_log: float, log_gap: float) -> _Fit:
    """Solve ln(k) - digamma(k) = ln(mean) - mean_log by bisection. The left side lies between 1/(2k) and 1/k."""
    low, high = 0.5 / log_gap, 1 / log_gap
    while low < (shape := (low + high) / 2) < high:
        low, high = (
            (shape, high) if _log_minus_digamma(shape) > log_gap else (low, shape)
        )
    if shape < _SERIES_START:
        normaliser = shape * math.log(shape) - shape - math.lgamma(shape)
    else:
        normaliser = (
            0.5 * math.log(shape / (2 * math.pi))
            - 1 / (12 * shape)
            + shape**-3 / 360
            - shape**-5 / 1260
        )
    return _Fit(shape, mean / shape, normaliser - shape * log_gap - mean_log)


def _log_minus_digamma(k: float) -> float:
    if k < _SERIES_START:
        return _log_minus_digamma(k + 1) + 1 / k - math.log1p(1 / k)
    return 1 / (2 * k) + k**-2 / 12 - k**-4 / 120 + k**-6 / 252 - k**-8 / 240
