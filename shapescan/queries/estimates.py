"""Approximate and iterative statistics for the lab tables, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapescan.jobs.readings import store_daily_summaries, estimate_weekly_quartiles
from shapescan.operators import bootstrap, clipping, density, sketches
from shapescan.plans.staging import new_scratch_path
from shapescan.queries.inputs import (
    read_biopsy_features,
    read_nucleus_measures,
    read_scanner_features,
)
from shapescan.sources.tables import read_table


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each nucleus measure with at most 0.1% rank error."""
    return sketches.approx_quantiles(read_nucleus_measures(spark, data_dir)).drop(
        "feature_no"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each specimen column to distinguish identifiers from categories."""
    return sketches.approx_distinct_counts(
        read_table(spark, data_dir, "specimens", spread=False)
    )


def approx_frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values, such as placeholders, that account for at least 1% of a specimen string column."""
    return sketches.approx_frequent_categories(
        read_table(spark, data_dir, "specimens", spread=False)
    )


def merged_quantile_summaries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and all-time quartiles of the scanner features by merging stored daily sketches."""
    readings = read_table(spark, data_dir, "scanner_readings", spread=False)
    return estimate_weekly_quartiles(
        store_daily_summaries(readings, new_scratch_path(spark, output_dir))
    )


def bootstrap_shape_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each biopsy feature's skewness and kurtosis."""
    return bootstrap.bootstrap_shape_intervals(
        read_biopsy_features(spark, data_dir)
    ).drop("feature_no")


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each nucleus measure to overlay on its histogram."""
    return density.density_curves(read_nucleus_measures(spark, data_dir)).drop(
        "feature_no"
    )


def sigma_clipped_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scanner feature's mean and spread, excluding readings beyond three standard deviations."""
    return clipping.sigma_clipped_profile(read_scanner_features(spark, data_dir))
