"""Exact descriptive statistics of numeric features.

Null, NaN and infinite values are skipped per feature, and ``n`` counts the remaining values.
Undefined statistics are null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shapescan.operators.features import Features
from shapescan.operators.frequencies import (
    EXTREMES,
    QUARTILES,
    Frequencies,
    describe_ranked,
)
from shapescan.operators.ordered import rank_small_groups
from shapescan.plans.staging import frees_scratch

PROFILE_QUANTILES = {"median": 0.5, "q25": 0.25, "q50": 0.5, "q75": 0.75}
PROFILE_COLUMNS = ("n", "mode", "median", "mean", "variance", "q25", "q50", "q75")
SPREAD_QUANTILES = {"p05": 0.05, **QUARTILES, "p95": 0.95}


@frees_scratch
def numeric_profile(source: Features | DataFrame) -> DataFrame:
    """Compute each feature's mode (the smallest on ties), median, mean, sample variance and quartiles."""
    features = Features.of(source)
    return features.named(
        Frequencies.of(features).describe(PROFILE_QUANTILES), *PROFILE_COLUMNS
    )


def small_group_profile(features: Features) -> DataFrame:
    """Compute ``numeric_profile`` in one shuffle, for groups known to be within ``small_group_limit``."""
    stats = describe_ranked(
        rank_small_groups(features), features.keys, PROFILE_QUANTILES
    )
    return features.named(stats, *PROFILE_COLUMNS)


def numeric_mode(source: Features | DataFrame) -> DataFrame:
    """Compute the mode, its frequency and the number of tied modes, without sorting."""
    features = Features.of(source)
    counts = (
        features.values()
        .groupBy(*features.keys, "value")
        .agg(expr("count(value) AS frequency"))
    )
    frequency_groups = counts.groupBy(*features.keys, "frequency").agg(
        expr("count(value) AS n_values"), expr("min(value) AS minimum")
    )
    modes = frequency_groups.groupBy(*features.keys).agg(
        expr("sum(frequency * n_values) AS n"),
        expr("sum(n_values) AS n_distinct"),
        expr("max_by(minimum, frequency) AS mode"),
        expr("max(frequency) AS mode_count"),
        expr("max_by(n_values, frequency) AS n_modes"),
    )
    return features.named(modes)


def quantiles(
    source: Features | DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles, with one column for each name in ``probabilities``."""
    features = Features.of(source)
    quantiles_df = Frequencies.for_quantiles(features, probabilities).quantiles(
        probabilities
    )
    return features.named(quantiles_df, "n", *probabilities)


def quantile_spread(source: Features | DataFrame) -> DataFrame:
    """Compute the range, five quantiles, the interquartile range and its ratio to the central 90% range."""
    features = Features.of(source)
    probabilities = SPREAD_QUANTILES | EXTREMES
    stats = with_spread(
        Frequencies.for_quantiles(features, probabilities).quantiles(probabilities)
    )
    return features.named(
        stats, "n", "minimum", *SPREAD_QUANTILES, "maximum", "iqr", "iqr_ratio"
    )


def with_spread(quantiles_df: DataFrame) -> DataFrame:
    """Add ``iqr`` and ``iqr_ratio`` to a DataFrame that has the ``SPREAD_QUANTILES`` columns."""
    return quantiles_df.selectExpr(
        "*", "q3 - q1 AS iqr", "try_divide(q3 - q1, p95 - p05) AS iqr_ratio"
    )
