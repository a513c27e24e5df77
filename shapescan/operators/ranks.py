"""Percentile ranks and normal Q-Q plot points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from shapescan.functions.missing import is_finite
from shapescan.functions.normal import with_normal_quantile
from shapescan.operators.columns import validate_passthrough_columns
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies, quantile_at
from shapescan.plans.lookup import skew_aware_join, null_safe_join
from shapescan.plans.staging import frees_scratch

_PERCENTILES = 100


def percentile_ranks(
    source: Features | DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return every finite value with its exact percentile rank, using the midrank for ties."""
    features = Features.of(source)
    validate_passthrough_columns(features.table, carry)
    frequencies = Frequencies.of(features)
    join_keys = [*features.keys, "value"]
    ranks = frequencies.ranked().selectExpr(
        *join_keys,
        "n_before AS n_below",
        "frequency AS n_equal",
        "try_divide(100 * (n_before + frequency / 2), n) AS percentile_rank",
    )
    values = features.raw_values(carry).filter(is_finite("value"))
    return features.named(
        skew_aware_join(values, frequencies.table.reworked(ranks), join_keys, "n_equal")
    )


@frees_scratch
def normal_qq_points(source: Features | DataFrame) -> DataFrame:
    """Pair each feature's percentiles 1 to 99 with those of a normal distribution with the same mean and std."""
    features = Features.of(source)
    frequencies = Frequencies.of(features)
    keys = features.keys
    candidates = values_near_percentiles(frequencies)
    observed = candidates.groupBy(*keys, "pct").agg(
        quantile_at(f"(pct / {_PERCENTILES})").alias("observed")
    )
    points = null_safe_join(
        observed, frequencies.moments().select(*keys, "mean", "std"), keys
    )
    points = with_normal_quantile(points, "z", col("pct") / _PERCENTILES)
    return features.named(points, "pct", "z", "observed", "mean + z * std AS expected")


def values_near_percentiles(frequencies: Frequencies) -> DataFrame:
    """Return the few ranked rows that may be needed to interpolate each percentile ``pct``."""
    first_pct, last_pct = _percentile_bounds(col("n_before"), col("frequency"))
    ranked = frequencies.ranked(_is_near_percentile).filter("n_before IS NOT NULL")
    return ranked.withColumn(
        "pct", explode(when(first_pct <= last_pct, sequence(first_pct, last_pct)))
    )


def _percentile_bounds(n_before: Column, weight: Column) -> tuple[Column, Column]:
    """Return the first and last percentiles that can fall within or next to this rank range."""
    pct_per_rank = try_divide(lit(_PERCENTILES), greatest(col("n") - 1, lit(0)))
    first_pct = greatest(ceil((n_before - 2) * pct_per_rank), lit(1))
    last_pct = least(
        floor((n_before + weight + 1) * pct_per_rank), lit(_PERCENTILES - 1)
    )
    return first_pct.cast("int"), last_pct.cast("int")


def _is_near_percentile(n_before: Column, weight: Column) -> Column:
    first_pct, last_pct = _percentile_bounds(n_before, weight)
    return first_pct <= last_pct
