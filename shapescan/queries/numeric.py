"""Exact descriptive statistics of the lab tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapescan.jobs.readings import to_daily_features, get_dated_readings
from shapescan.jobs.reports import publish_table_profiles
from shapescan.operators import numeric, outliers, ranks, rollups
from shapescan.operators.correlations import correlations
from shapescan.operators.features import Features
from shapescan.operators.moments import moments
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import measure_table, new_scratch_path
from shapescan.queries.inputs import (
    read_biopsy_features,
    read_nucleus_measures,
    union_table_reports,
    read_scanner_features,
)
from shapescan.sources.layout import FEATURES, MEASURES
from shapescan.sources.tables import read_table

SALES_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode, median, mean, variance and quartiles of each numeric column in specimens and nuclei."""
    return union_table_reports(
        spark, data_dir, ["specimens", "nuclei"], numeric.numeric_profile
    ).drop("feature_no")


def numeric_profile_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each biopsy feature, grouped by diagnosis."""
    profile_df = numeric.numeric_profile(
        read_biopsy_features(spark, data_dir, by=["diagnosis"])
    )
    return profile_df.select(
        "diagnosis", "feature", "n", "mode", "mean", "variance", "q25", "median", "q75"
    )


def multi_table_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile each column of six unrelated tables as numeric or categorical, based only on its data type."""
    tables = {name: read_table(spark, data_dir, name) for name in SALES_TABLES}
    return publish_table_profiles(tables, new_scratch_path(spark, output_dir))


def numeric_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode and its frequency for each scanner feature to help detect stuck sensors."""
    return numeric.numeric_mode(read_scanner_features(spark, data_dir))


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, quantiles and spread of each nucleus measure."""
    return numeric.quantile_spread(
        read_nucleus_measures(spark, data_dir, spread=False)
    ).drop("feature_no")


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th, 25th, 50th, 75th and 95th percentiles of each biopsy feature."""
    return numeric.quantiles(
        read_biopsy_features(spark, data_dir), numeric.SPREAD_QUANTILES
    ).drop("feature_no")


def median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of each scanner feature."""
    return numeric.quantiles(read_scanner_features(spark, data_dir), {"median": 0.5})


def iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interquartile range of each scanner feature."""
    return numeric.quantile_spread(read_scanner_features(spark, data_dir)).select(
        "feature", "n", "q1", "q3", "iqr"
    )


def iqr_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the interquartile range to the central 90% range for each biopsy feature."""
    return numeric.quantile_spread(read_biopsy_features(spark, data_dir)).select(
        "feature", "n", "iqr_ratio"
    )


def mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each biopsy feature."""
    return moments(read_biopsy_features(spark, data_dir)).select("feature", "n", "mean")


def sample_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample variance (denominator n - 1) of each biopsy feature."""
    return moments(read_biopsy_features(spark, data_dir)).select(
        "feature", "n", "variance"
    )


def population_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation (denominator n) of each biopsy feature."""
    return moments(read_biopsy_features(spark, data_dir)).select("feature", "n", "std")


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population skewness of each biopsy feature."""
    return moments(read_biopsy_features(spark, data_dir)).select(
        "feature", "n", "skewness"
    )


def kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population excess kurtosis of each biopsy feature."""
    return moments(read_biopsy_features(spark, data_dir)).select(
        "feature", "n", "kurtosis"
    )


def lab_profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each nucleus measure per lab, per district and overall, with exact quartiles at each level."""
    districts = measure_table(
        read_table(spark, data_dir, "labs").select("lab_id", "district")
    )
    nuclei_df = skew_aware_join(
        read_table(spark, data_dir, "nuclei"), districts, ["lab_id"], how="left"
    )
    profile_df = rollups.rollup_profile(
        Features.wide(nuclei_df, MEASURES, by=["district", "lab_id"])
    )
    grain_expr = "array('all', 'district', 'lab')[depth] AS grain"
    return profile_df.selectExpr(
        grain_expr,
        "district",
        "lab_id",
        "feature",
        "n",
        "mean",
        "variance",
        "q25",
        "median",
        "q75",
    )


def rolling_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scanner feature over a trailing seven-day window for every day it was measured."""
    readings_df = get_dated_readings(
        read_table(spark, data_dir, "scanner_readings")
    ).distinct()
    profile_df = rollups.rolling_profile(
        to_daily_features(readings_df), "measured_on", days=7
    )
    return profile_df.select(
        "feature", "measured_on", "n", "mean", "std", "median", "iqr"
    )


def box_plot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each lab and nucleus measure."""
    return outliers.box_plot_summary(
        read_nucleus_measures(spark, data_dir, by=["lab_id"])
    ).drop("feature_no")


def outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return biopsies with values outside the IQR fences, with the outlying features and maximum distance."""
    return outliers.outlier_records(
        read_biopsy_features(spark, data_dir), ["id", "diagnosis"]
    )


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile rank of each biopsy measurement within its feature."""
    ranked_df = ranks.percentile_ranks(
        read_biopsy_features(spark, data_dir), carry=["id"]
    )
    return ranked_df.selectExpr(
        "id", "feature", "value AS measurement", "n_below", "n_equal", "percentile_rank"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between biopsy features to help identify redundant features."""
    return correlations(read_table(spark, data_dir, "biopsies"), FEATURES)
