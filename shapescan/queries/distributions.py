"""Histograms, shape statistics and distribution comparisons for the lab tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shapescan.functions import labels
from shapescan.jobs.diagnosis import CLASS_COUNT_ALIASES, is_malignant
from shapescan.operators import comparisons, histograms, numeric, ranks, rollups, shape
from shapescan.operators.moments import moments
from shapescan.queries.inputs import (
    read_biopsy_features,
    read_biopsy_features_by_specimen_attribute,
    read_nucleus_measures,
    read_scanner_features,
)
from shapescan.sources.layout import FEATURES
from shapescan.sources.tables import read_table


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, moments and shape labels for each scanner feature."""
    return shape.distribution_shape(read_scanner_features(spark, data_dir))


def tail_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scanner feature as symmetric, right-skewed or left-skewed."""
    label = labels.classify_skewness(col("skewness")).alias("tail_description")
    return moments(read_scanner_features(spark, data_dir)).select(
        "feature", "skewness", label
    )


def iqr_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scanner feature's IQR as large, medium or small relative to its central range."""
    label = labels.classify_iqr_ratio(col("iqr_ratio")).alias("iqr_description")
    return numeric.quantile_spread(read_scanner_features(spark, data_dir)).select(
        "feature", "iqr_ratio", label
    )


def normality_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the normality of each biopsy feature using only its skewness and kurtosis."""
    label = labels.classify_normality(col("skewness"), col("kurtosis")).alias(
        "normality_description"
    )
    return moments(read_biopsy_features(spark, data_dir)).select(
        "feature", "skewness", "kurtosis", label
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each scanner feature between its own minimum and maximum."""
    return histograms.histogram(read_scanner_features(spark, data_dir)).drop("share")


def annotated_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each biopsy feature's histogram bins and quartile markers for a grid of plots."""
    return histograms.annotated_histogram(read_biopsy_features(spark, data_dir)).drop(
        "feature_no"
    )


def histogram_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each biopsy feature's histogram per diagnosis, using shared bins so the classes can be overlaid."""
    bins = histograms.histogram(read_biopsy_features(spark, data_dir, by=["diagnosis"]))
    return bins.select(
        "feature", "diagnosis", "bin", "bin_lower", "bin_upper", "frequency", "share"
    )


def monthly_shape_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each biopsy feature by collection month to show when its distribution changed."""
    monthly = read_biopsy_features_by_specimen_attribute(
        spark, data_dir, "trunc(collected_on, 'month')", "month_start"
    )
    return rollups.monthly_trend(monthly, "month_start").drop("feature_no")


def normal_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for each biopsy feature."""
    return ranks.normal_qq_points(read_biopsy_features(spark, data_dir)).drop(
        "feature_no"
    )


def transform_shape_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a square root or log transform brings each biopsy feature closer to normal."""
    return shape.compare_transformations(read_biopsy_features(spark, data_dir)).drop(
        "feature_no"
    )


def lab_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution drift of each lab's nucleus measures against all other labs combined."""
    drift = comparisons.distribution_drift(
        read_nucleus_measures(spark, data_dir, by=["lab_id"])
    )
    return (
        drift.filter("lab_id IS NOT NULL")
        .withColumnRenamed("n_group", "n_lab")
        .drop("feature_no")
    )


def diagnosis_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the biopsy features by how well they separate the malignant and benign classes."""
    separation = comparisons.class_separation(
        read_table(spark, data_dir, "biopsies"), is_malignant(), FEATURES
    )
    return separation.withColumnsRenamed(CLASS_COUNT_ALIASES).drop("feature_no")
