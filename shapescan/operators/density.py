"""Gaussian kernel density estimation (KDE)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shapescan.operators.features import Features
from shapescan.operators.moments import moment_summaries
from shapescan.plans.lookup import skew_aware_join, null_safe_join
from shapescan.plans.staging import stage

_BINS_PER_BANDWIDTH = 48
_KERNEL_RADIUS = 9


def density_curves(source: Features | DataFrame, steps: int = 200) -> DataFrame:
    """Estimate the density at ``steps`` + 1 evenly spaced points over each non-constant feature's range.

    The bandwidth follows Scott's rule. Values are first grouped into bins much narrower than the
    bandwidth, each represented by its mean, and the kernel is truncated at nine bandwidths. This adds
    under 0.5% relative error at any point and makes kernel evaluation cost independent of the row count.
    """
    features = Features.of(source)
    values, keys = features.values(), features.keys
    grid_params = stage(
        moment_summaries(values, keys).selectExpr(
            *keys,
            "n",
            "minimum",
            "maximum - minimum AS span",
            "sqrt(m2) * pow(n, -0.2D) AS bandwidth",
        )
    )
    bin_index = expr(
        f"floor(try_divide((value - minimum) * {_BINS_PER_BANDWIDTH}, bandwidth))"
    )
    bins = (
        skew_aware_join(values.filter("value IS NOT NULL"), grid_params, keys, "n")
        .groupBy(*keys, bin_index.alias("cell"))
        .agg(expr("count(1) AS weight"), expr("avg(value - minimum) AS offset"))
    )
    radius = f"{_KERNEL_RADIUS} * bandwidth"
    first_point = f"greatest(0, ceil((offset - {radius}) / span * {steps}))"
    last_point = f"least({steps}, floor((offset + {radius}) / span * {steps}))"
    distance = f"(point_no * span / {steps} - offset) / bandwidth"
    kernel_sums = (
        skew_aware_join(bins, grid_params, keys, "n")
        .filter("bandwidth > 0")
        .selectExpr("*", f"int({first_point}) AS first", f"int({last_point}) AS last")
        .selectExpr(
            "*", "explode(if(first <= last, sequence(first, last), NULL)) AS point_no"
        )
        .groupBy(*keys, "point_no")
        .agg(expr(f"sum(weight * exp(-pow({distance}, 2) / 2)) AS height"))
    )
    points = grid_params.frame.filter("bandwidth > 0").selectExpr(
        "*", f"explode(sequence(0, {steps})) AS point_no"
    )
    return features.named(
        null_safe_join(points, kernel_sums, [*keys, "point_no"], "left"),
        "point_no",
        f"minimum + point_no * span / {steps} AS x",
        "bandwidth",
        "coalesce(height, 0) / (n * bandwidth * sqrt(2 * pi())) AS density",
    )
