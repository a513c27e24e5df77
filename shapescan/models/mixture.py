"""Unsupervised fitting of two-component Gaussian mixtures."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from shapescan.operators.features import Features
from shapescan.operators.frequencies import QUARTILES, Frequencies
from shapescan.plans.arrays import register_module_by_value
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import stage

register_module_by_value(__name__)

_PARAMETERS = ("weight_low", "mean_low", "std_low", "mean_high", "std_high")
_MIN_COMPONENT_STD = 0.01
_BINS_PER_STD = 250
_MIN_STEPS = 30
_MAX_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-6


def two_normal_mixture(source: Features | DataFrame) -> DataFrame:
    """Fit a two-component mixture per feature and report its mean log density alongside a single normal's.

    Spark aggregates the values into bins narrower than the minimum component width (1% of the feature's
    standard deviation). Bins widen only far from the mean, and there are at most a few thousand.
    Expectation-maximisation runs on the bin counts, means and variances, and a final pass scores
    the fit on the unbinned values.
    """
    features = Features.of(source)
    frequencies = Frequencies.of(features)
    keys = features.keys
    stats = stage(
        frequencies.describe(QUARTILES).select(
            *keys, "n_distinct", "mean", "std", "q1", "q3"
        )
    )
    components = stage(
        _fit_components(
            skew_aware_join(frequencies.frame, stats, keys, "n_distinct"), keys
        )
    )
    scored = _mean_log_density(
        skew_aware_join(frequencies.frame, components, keys, "n_distinct"), keys
    )
    return features.named(scored, "n", "normal_fit", "mixture_fit", *_PARAMETERS)


def _fit_components(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit mixture parameters per group from frequency rows joined with the group's mean, std and quartiles."""

    @pandas_udf("array<double>")
    def fit(bins: pd.Series, q1: pd.Series, q3: pd.Series) -> pd.Series:
        return pd.Series(
            [_fit_standardized(*group) for group in zip(bins, q1, q3)], dtype=object
        )

    group_stats = [
        expr(f"max({name}) AS {name}")
        for name in ("n_distinct", "mean", "std", "q1", "q3")
    ]
    return (
        df.withColumn("z", expr("try_divide(value - mean, std)"))
        .groupBy(*keys, expr(f"floor(asinh(z) * {_BINS_PER_STD})").alias("cell"))
        .agg(
            expr(
                "array(sum(frequency), sum(frequency * z), sum(frequency * z * z)) AS sums"
            ),
            *group_stats,
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
        .groupBy(*keys)
        .agg(
            expr(
                "flatten(sort_array(collect_list(if(cell IS NULL, NULL, sums)))) AS cells"
            ),
            *group_stats,
        )
        .withColumn(
            "fit",
            fit(
                "cells",
                expr("try_divide(q1 - mean, std)"),
                expr("try_divide(q3 - mean, std)"),
            ),
        )
        .selectExpr(
            *keys,
            "n_distinct",
            "-ln(std) - ln(2 * pi() * e()) / 2 AS normal_fit",
            "fit[0] AS weight_low",
            "mean + std * fit[1] AS mean_low",
            "std * fit[2] AS std_low",
            "mean + std * fit[3] AS mean_high",
            "std * fit[4] AS std_high",
        )
    )


def _mean_log_density(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean log density per group from frequency rows joined with the group's parameters."""
    component_log_densities = df.selectExpr(
        "*",
        "ln(weight_low / std_low) - pow((value - mean_low) / std_low, 2) / 2 AS low",
        "ln((1 - weight_low) / std_high) - pow((value - mean_high) / std_high, 2) / 2 AS high",
    )
    log_density = (
        "greatest(low, high) + log1p(exp(-abs(low - high))) - ln(2 * pi()) / 2"
    )
    return component_log_densities.groupBy(*keys).agg(
        expr("sum(frequency) AS n"),
        expr(
            f"try_divide(sum(frequency * ({log_density})), sum(frequency)) AS mixture_fit"
        ),
        *(expr(f"max({name}) AS {name}") for name in ("normal_fit", *_PARAMETERS)),
    )


def _fit_standardized(bins: np.ndarray, q1: float, q3: float) -> np.ndarray | None:
    """Return the better EM fit of two initializations: means at the quartiles, or a narrow and a wide component."""
    if not len(bins):
        return None
    counts, sums, sum_squares = bins.reshape(-1, 3).T
    bin_moments = np.stack([np.ones_like(counts), sums / counts, sum_squares / counts])
    bin_weights = counts / counts.sum()
    initial_params = (([q1, q3], [1.0, 1.0]), ([(q1 + q3) / 2, 0.0], [0.3, 1.5]))
    fits = [
        _expectation_maximisation(bin_moments, bin_weights, np.array(m), np.array(s))
        for m, s in initial_params
    ]
    _, weights, means, stds = max(fits, key=lambda fit: fit[0])
    low, high = np.argsort(means)
    return np.array([weights[low], means[low], stds[low], means[high], stds[high]])


def _expectation_maximisation(
    bin_moments: np.ndarray,
    bin_weights: np.ndarray,
    means: np.ndarray,
    stds: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Run EM on ``bin_moments``: each bin's mean of 1, z and z squared, in which a normal log density is linear."""
    weights, score = np.array([0.5, 0.5]), -np.inf
    for step in range(1, _MAX_STEPS + 1):
        precision = stds**-2
        constant = np.log(weights / stds) - precision * means**2 / 2
        component_log_densities = (
            np.stack([constant, precision * means, -precision / 2], axis=1)
            @ bin_moments
        )
        log_density = np.logaddexp(*component_log_densities)
        mass, sum_z, sum_z2 = (
            bin_moments
            @ (np.exp(component_log_densities - log_density) * bin_weights).T
        )
        mass = np.maximum(mass, 1e-15)
        weights, means = mass / mass.sum(), sum_z / mass
        stds = np.maximum(
            np.sqrt(np.abs(sum_z2 / mass - means**2)), _MIN_COMPONENT_STD * (1 + 1e-9)
        )
        score, previous_score = bin_weights @ log_density, score
        if step >= _MIN_STEPS and score - previous_score < _CONVERGENCE_TOLERANCE:
            break
    return score, weights, means, stds
