"""Exact profiles over hierarchies and time periods, where one value contributes to several groups.

Values are counted once at the finest grain. Only those counts are replicated for coarser groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, col, date_add, expr, lag, lit, when

from shapescan.operators.columns import working_name
from shapescan.operators.columnwise import stage_columnar
from shapescan.operators.features import Features
from shapescan.operators.frequencies import QUARTILES, Frequencies
from shapescan.operators.numeric import PROFILE_COLUMNS, PROFILE_QUANTILES
from shapescan.plans.staging import frees_scratch, stage


@frees_scratch
def rollup_profile(features: Features) -> DataFrame:
    """Compute the numeric profile at every level of the ``features.by`` hierarchy (listed coarsest first).

    ``depth`` is the number of ``by`` columns a row is grouped by; the others are null. Each level
    is rolled up from the already aggregated counts of the next finer level.
    """
    keys = ("depth", *features.keys)
    finest_counts = _finest_grain_counts(stage_columnar(features)).withColumn(
        "depth", lit(len(features.by))
    )
    level = Frequencies(stage(finest_counts), keys)
    all_levels = level.table
    for depth, name in reversed(list(enumerate(features.by))):
        typed_null = lit(None).cast(finest_counts.schema[name].dataType)
        level = Frequencies.summed(
            level.frame.withColumns({"depth": lit(depth), name: typed_null}), keys
        )
        all_levels = all_levels.union(level.table)
    stats = Frequencies(all_levels, keys).describe(PROFILE_QUANTILES)
    return features.named(stats, "depth", *PROFILE_COLUMNS)


@frees_scratch
def rolling_profile(features: Features, day: str, days: int = 7) -> DataFrame:
    """Compute n, mean, std, median and iqr over the trailing ``days`` for each day that has a finite value.

    ``day`` names a date column in ``features.by``.
    """
    if days < 1:
        raise ValueError(f"A window needs at least one day, got {days}")
    day = working_name(day)
    window_counts = (
        _finest_grain_counts(features)
        .filter(f"value IS NOT NULL AND {day} IS NOT NULL")
        .withColumn("age", expr(f"explode(sequence(0, {days - 1}))"))
        .withColumn(day, date_add(day, col("age")))
        .groupBy(*features.keys, "value")
        .agg(expr("sum(frequency) AS frequency"), expr("min(age) AS age"))
    )
    stats = Frequencies(stage(window_counts), features.keys).describe(
        QUARTILES, expr("min(age) AS age")
    )
    return features.named(
        stats.filter("age = 0"), "n", "mean", "std", "median", "q3 - q1 AS iqr"
    )


@frees_scratch
def monthly_trend(features: Features, month: str) -> DataFrame:
    """Compute monthly median, iqr, skewness, kurtosis and the change in median from the previous calendar month.

    ``month`` names a column in ``features.by`` that holds the first day of each month.
    """
    month = working_name(month)
    month_window = Window.partitionBy(
        *(key for key in features.keys if key != month)
    ).orderBy(month)
    is_consecutive_month = add_months(lag(month).over(month_window), 1) == col(month)
    median_change = when(
        is_consecutive_month, col("median") - lag("median").over(month_window)
    )
    stats = (
        Frequencies.of(stage_columnar(features))
        .describe(QUARTILES)
        .withColumn("median_change", median_change)
    )
    return features.named(
        stats, "n", "median", "q3 - q1 AS iqr", "skewness", "kurtosis", "median_change"
    )


def _finest_grain_counts(features: Features) -> DataFrame:
    return (
        features.values()
        .groupBy(*features.keys, "value")
        .agg(expr("count(value) AS frequency"))
    )
