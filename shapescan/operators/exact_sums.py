"""Exact sums and sums of squares of doubles, so that values can be retracted without rounding error.

A finite double is an integer mantissa times a power of two. Mantissas are summed per exponent, in
decimals wide enough for 10^20 rows, and only the final mean and variance are rounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, expr, struct

from shapescan.plans.arrays import register_module_by_value

register_module_by_value(__name__)

_LOW_BITS = 27
_TERMS = {
    "n_records": "1",
    "n": "int(value IS NOT NULL)",
    "total": "whole",
    "high_high": "high * high",
    "high_low": "high * low",
    "low_low": "low * low",
}


def exact_sums(values: DataFrame, keys: Sequence[str], sign: str = "1") -> DataFrame:
    """Compute exact sums of ``value`` per group and exponent (``power``).

    Values must be finite or null. Rows with a ``sign`` of -1 are subtracted.
    """
    terms = (
        values.selectExpr(
            "*", "greatest(int(floor(log2(abs(value)))) - 53, -1074) AS power"
        )
        .selectExpr("*", "coalesce(bigint(value / pow(2, power)), 0) AS whole")
        .selectExpr(
            "*",
            f"whole >> {_LOW_BITS} AS high",
            f"whole & {(1 << _LOW_BITS) - 1} AS low",
        )
    )
    signed_exprs = (
        f"cast({sign} * {term} AS decimal(38)) AS {name}"
        for name, term in _TERMS.items()
    )
    return merge_exact_sums(terms.selectExpr(*keys, "power", *signed_exprs), keys)


def merge_exact_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial results of ``exact_sums``, dropping rows in which every term is zero."""
    merged = sums.groupBy(*keys, "power").agg(
        *(F.sum(name).alias(name) for name in _TERMS)
    )
    return merged.filter(" OR ".join(f"{name} != 0" for name in _TERMS))


def exact_statistics(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_records``, ``n`` and the correctly rounded mean and sample variance of each non-empty group."""
    groups = (
        merge_exact_sums(sums, keys)
        .groupBy(*keys)
        .agg(
            expr("bigint(sum(n_records)) AS n_records"),
            expr("bigint(sum(n)) AS n"),
            collect_list(struct("power", *_TERMS)).alias("powers"),
        )
    )

    def finalize_stats(powers: pa.Array) -> pa.Array:
        return pa.array(
            map(_mean_and_variance, powers.to_pylist()), pa.list_(pa.float64())
        )

    stats = groups.withColumn(
        "rounded", arrow_udf(finalize_stats, "array<double>")("powers")
    )
    return stats.selectExpr(
        *keys, "n_records", "n", "rounded[0] AS mean", "rounded[1] AS variance"
    )


def _mean_and_variance(powers: list[dict]) -> list[float | None]:
    n, total, sum_sq = 0, Fraction(), Fraction()
    for row in powers:
        scale = Fraction(2) ** row["power"]
        high_high, high_low, low_low = (
            int(row[name]) for name in ("high_high", "high_low", "low_low")
        )
        mantissa_sum_sq = (
            (high_high << 2 * _LOW_BITS) + (2 * high_low << _LOW_BITS) + low_low
        )
        n = n + int(row["n"])
        total = total + int(row["total"]) * scale
        sum_sq = sum_sq + mantissa_sum_sq * scale * scale
    mean = float(total / n) if n else None
    try:
        return [mean, float((sum_sq - total * total / n) / (n - 1)) if n > 1 else None]
    except OverflowError:
        return [mean, math.inf]
