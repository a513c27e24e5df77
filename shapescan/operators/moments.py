"""Mergeable counts, ranges and central moments, computed in one scan without sorting.

A *moment summary* has the columns ``n``, ``minimum``, ``maximum``, ``mean`` and ``m2`` to ``m4``,
the second to fourth central moments. Powers are always taken around a centre close to the mean,
which avoids precision loss for large values (around a million, say) with little spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from shapescan.operators.features import Features


def moments(source: Features | DataFrame) -> DataFrame:
    """Compute n, minimum, maximum, mean, variance, std, skewness and kurtosis per feature.

    ``variance`` divides by n - 1. ``std``, ``skewness`` and the excess ``kurtosis`` are population
    statistics; the last two are null when there are fewer than two distinct values.
    """
    features = Features.of(source)
    stats = with_moment_statistics(moment_summaries(features.values(), features.keys))
    return features.named(stats.drop("m2", "m3", "m4"))


def moment_summaries(
    values: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the moment summary of ``value`` and any ``extra_aggs`` per group. Supports streaming input."""
    return values.groupBy(*keys).agg(
        expr("count(value) AS n"),
        expr("min(value) AS minimum"),
        expr("max(value) AS maximum"),
        expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
        expr("if(min(value) = max(value), 0, var_pop(value)) AS m2"),
        expr("coalesce(skewness(value), 0) * pow(var_pop(value), 1.5D) AS m3"),
        expr("(coalesce(kurtosis(value), 0) + 3) * pow(var_pop(value), 2) AS m4"),
        *extra_aggs,
    )


def merge_summaries(
    partial_summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Combine the moment summaries of disjoint sets of values into one summary per group.

    A single task processes all of a group's summaries, so their number must be bounded
    (for example, one per day or bucket).
    """
    group_window = Window.partitionBy(*keys)
    centre = try_divide(
        F.sum(col("n") * col("mean")).over(group_window), F.sum("n").over(group_window)
    )
    sums = (
        partial_summaries.withColumn("centre", centre)
        .withColumn("d", expr("mean - centre"))
        .groupBy(*keys)
        .agg(
            expr("sum(n) AS n"),
            expr("min(minimum) AS minimum"),
            expr("max(maximum) AS maximum"),
            expr("max(centre) AS centre"),
            expr("sum(n * d) AS s1"),
            expr("sum(n * (m2 + d * d)) AS s2"),
            expr("sum(n * (m3 + d * (3 * m2 + d * d))) AS s3"),
            expr("sum(n * (m4 + d * (4 * m3 + d * (6 * m2 + d * d)))) AS s4"),
            *extra_aggs,
        )
    )
    return summaries_from_sums(sums)


def power_sums() -> list[Column]:
    """Return count, range and power-sum aggregates over ``value``, ``frequency`` and the group's ``centre``."""
    powers = {k: " * ".join(["(value - centre)"] * k) for k in range(1, 5)}
    return [
        expr("sum(frequency) AS n"),
        expr("min(value) AS minimum"),
        expr("max(value) AS maximum"),
        expr("max(centre) AS centre"),
        *(expr(f"sum(frequency * ({power})) AS s{k}") for k, power in powers.items()),
    ]


def summaries_from_sums(sums: DataFrame) -> DataFrame:
    """Convert the power sums ``s1`` to ``s4`` around ``centre`` into the mean and central moments."""
    shifted_moments = {f"s{k}": expr(f"try_divide(s{k}, n)") for k in range(1, 5)}
    central_moments = {
        "mean": expr("if(minimum = maximum, minimum, centre + s1)"),
        "m2": expr("if(minimum = maximum, 0, abs(s2 - s1 * s1))"),
        "m3": expr("s3 - s1 * (3 * s2 - 2 * s1 * s1)"),
        "m4": expr("s4 - s1 * (4 * s3 - s1 * (6 * s2 - 3 * s1 * s1))"),
    }
    return (
        sums.withColumns(shifted_moments)
        .withColumns(central_moments)
        .drop("centre", *shifted_moments)
    )


def with_moment_statistics(summaries: DataFrame) -> DataFrame:
    """Add variance, std, skewness and kurtosis. The last two are null if undefined or if the powers overflow."""
    return summaries.withColumns(
        {
            "variance": expr("if(n > 1, m2 * n / (n - 1), NULL)"),
            "std": expr("sqrt(m2)"),
            "skewness": expr("nanvl(try_divide(m3, m2 * sqrt(m2)), NULL)"),
            "kurtosis": expr("nanvl(try_divide(m4, m2 * m2) - 3, NULL)"),
        }
    )
