"""Approximate statistics from fixed-size sketches, computed in one scan that shuffles only the sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    get,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from shapescan.functions.literals import double, quoted
from shapescan.functions.missing import nan_as_null
from shapescan.operators.columns import OTHER, get_column_kind, name_at, require_columns
from shapescan.operators.features import Features
from shapescan.operators.frequencies import QUARTILES

_HLL_LOG_BUCKETS = 14
_KLL_SIZE = 512
_TRACKED_PER_RECIPROCAL_SHARE = 32


def approx_quantiles(
    source: Features | DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one estimate per feature and percentile, with a rank error of at most ``rank_error * n``."""
    features = Features.of(source)
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(2 / rank_error)
    estimates = (
        features.values()
        .groupBy(*features.keys)
        .agg(
            count("value").alias("n"),
            percentile_approx("value", probabilities, accuracy).alias("all"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
    )
    return features.named(
        estimates.withColumn("estimate", get("all", "position")), "pct", "n", "estimate"
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the non-missing count and distinct count (to about 1%) of each numeric or categorical column."""
    fields = [field for field in df.schema if get_column_kind(field.dataType) != OTHER]
    hashes = (
        when(value.isNotNull(), xxhash64(value)) for value in map(nan_as_null, fields)
    )
    hashed_df = df.select(*(column.alias(f"h{i}") for i, column in enumerate(hashes)))
    feature_structs = ", ".join(
        f"""struct({i + 1} AS feature_no, count(h{i}) AS n,
            hll_sketch_estimate(hll_sketch_agg(h{i}, {_HLL_LOG_BUCKETS})) AS estimate)"""
        for i in range(len(fields))
    )
    return (
        hashed_df.agg(expr(f"array({feature_structs}) AS entries"))
        .selectExpr("inline(entries)")
        .select(
            name_at([field.name for field in fields], "feature_no").alias("feature"),
            "n",
            expr("least(n, estimate) AS distinct_estimate"),
        )
    )


def approx_frequent_categories(
    df: DataFrame, columns: Sequence[str] | None = None, min_share: float = 0.01
) -> DataFrame:
    """Find the frequent values (heavy hitters) of string columns.

    Returns every value with a relative frequency of at least ``min_share``, and none with half that or less.
    A frequent-items sketch estimates frequencies to within ``min_share / 4``, in fixed memory.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    names = string_columns if columns is None else list(columns)
    require_columns(df, names)
    max_frequent_items = math.ceil(1 / min_share)
    feature_structs = ", ".join(
        f"""struct({feature_no} AS feature_no, count({quoted(name)}) AS n,
            approx_top_k(string({quoted(name)}), {2 * max_frequent_items + 1}, {_TRACKED_PER_RECIPROCAL_SHARE * max_frequent_items})
                AS top)""" for feature_no, name in enumerate(names, 1)
    )
    return (
        df.agg(expr(f"array({feature_structs}) AS entries"))
        .selectExpr("inline(entries)")
        .selectExpr("feature_no", "n", "inline(top) AS (category, frequency_estimate)")
        .filter(
            f"category IS NOT NULL AND frequency_estimate >= {double(0.75 * min_share)} * n"
        )
        .select(
            name_at(names, "feature_no").alias("feature"),
            "category",
            "n",
            "frequency_estimate",
        )
    )


def quantile_summaries(source: Features | DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and a KLL sketch of a few kilobytes, per feature and non-empty group."""
    features = Features.of(source)
    summaries = (
        features.values()
        .filter("value IS NOT NULL")
        .groupBy(*features.keys)
        .agg(
            expr("count(1) AS n"),
            expr("min(value) AS minimum"),
            expr("max(value) AS maximum"),
            kll_sketch_agg_double("value", _KLL_SIZE).alias("sketch"),
        )
    )
    return features.named(summaries)


def merge_quantile_summaries(
    summaries: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Roll up stored summaries by ``keys`` and estimate quantiles, with a rank error of about 0.5%."""
    merged_df = summaries.groupBy(*keys).agg(
        expr("sum(n) AS n"),
        expr("min(minimum) AS minimum"),
        expr("max(maximum) AS maximum"),
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(p))
        for name, p in quantiles.items()
    }
    return merged_df.withColumns(estimates).drop("sketch")
