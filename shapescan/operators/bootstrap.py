"""Bootstrap confidence intervals for skewness and kurtosis."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.operators.moments import (
    power_sums,
    summaries_from_sums,
    with_moment_statistics,
)
from shapescan.operators.sampling import SEED
from shapescan.plans.arrays import register_module_by_value

register_module_by_value(__name__)

_BINS_PER_LOGIT = 50
_MOMENTS = ("skewness", "kurtosis")


def bootstrap_shape_intervals(
    source: Features | DataFrame,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Return ``skewness`` and ``kurtosis`` rows per feature, with the exact estimate and its confidence interval.

    Resampling n values only changes their frequencies, so Spark ranks all values and aggregates them
    into bins evenly spaced in the logit of the rank. Extreme values, which dominate these moments,
    get their own bins, and a trillion values need fewer than 3000 bins. Each resample is then a
    single multinomial draw over the bins, regardless of n.
    """
    features = Features.of(source)

    @pandas_udf("array<double>")
    def compute_margins(values: pd.Series, frequencies: pd.Series) -> pd.Series:
        groups = zip(values, frequencies)
        return pd.Series(
            [_bootstrap_margins(*bins, confidence, resamples, seed) for bins in groups],
            dtype=object,
        )

    moment_structs = ", ".join(
        f"""struct('{name}' AS moment, {name} AS estimate,
            {name} + get(margins, {2 * i}) AS ci_low, {name} + get(margins, {2 * i + 1}) AS ci_high)"""
        for i, name in enumerate(_MOMENTS)
    )
    intervals = (
        _moments_and_bins(Frequencies.of(features))
        .withColumn("margins", compute_margins("cells.value", "cells.n"))
        .selectExpr(*features.keys, "n", f"inline(array({moment_structs}))")
    )
    return features.named(intervals, "moment", "n", "estimate", "ci_low", "ci_high")


def _moments_and_bins(frequencies: Frequencies) -> DataFrame:
    """Compute exact moment statistics per group, plus a ``cells`` array of each bin's mean value and count."""
    midrank = "(n_before + frequency / 2)"
    bin_index = expr(
        f"floor({_BINS_PER_LOGIT} * ln(try_divide({midrank}, n - {midrank})))"
    )
    sums = (
        frequencies.ranked()
        .groupBy(*frequencies.keys, bin_index.alias("cell"))
        .agg(
            *power_sums(),
            expr("try_divide(sum(frequency * value), sum(frequency)) AS value"),
        )
        .groupBy(*frequencies.keys)
        .agg(
            expr("min(minimum) AS minimum"),
            *(expr(f"max({name}) AS {name}") for name in ("maximum", "centre")),
            *(expr(f"sum({name}) AS {name}") for name in ("n", "s1", "s2", "s3", "s4")),
            expr(
                "sort_array(collect_list(if(n > 0, struct(cell, value, n), NULL))) AS cells"
            ),
        )
    )
    return with_moment_statistics(summaries_from_sums(sums))


def _bootstrap_margins(
    values: np.ndarray,
    frequencies: np.ndarray,
    confidence: float,
    resamples: int,
    seed: int,
) -> np.ndarray | None:
    """Return each moment's lower and upper confidence bounds as offsets from its estimate."""
    if len(values) < 2:
        return None
    n = frequencies.sum()
    draws = np.random.default_rng(seed).multinomial(n, frequencies / n, size=resamples)
    non_constant = draws[np.count_nonzero(draws, axis=1) > 1]
    tail = (1 - confidence) / 2
    bounds = np.quantile(
        _skewness_and_kurtosis(values, non_constant),
        [tail, 1 - tail],
        axis=1,
        method="inverted_cdf",
    )
    return (bounds.T - _skewness_and_kurtosis(values, frequencies[None, :])).ravel()


def _skewness_and_kurtosis(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute skewness and excess kurtosis for each row of ``counts``."""
    weights = counts / counts.sum(axis=1, keepdims=True)
    centred = values - values[len(values) // 2]
    deviations = centred - (weights * centred).sum(axis=1, keepdims=True)
    squares = weights * deviations * deviations
    m2, m3, m4 = (
        terms.sum(axis=1)
        for terms in (squares, squares * deviations, squares * deviations**2)
    )
    return np.stack([m3 / m2**1.5, m4 / m2**2 - 3])
