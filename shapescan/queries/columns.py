"""Reports that inspect and select columns, and reshape tables for per-feature analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapescan.operators import columns, features, overview
from shapescan.operators.features import Features
from shapescan.queries.inputs import union_table_reports
from shapescan.sources.layout import (
    FIELDS,
    MEASURES,
    STATISTIC_FIRST_FEATURES,
    STATISTIC_FIRST_FIELDS,
)
from shapescan.sources.tables import read_table


def name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the biopsy columns to use the statistic as a prefix, such as ``mean_radius``."""
    return columns.name_columns(
        read_table(spark, data_dir, "biopsies", spread=False), STATISTIC_FIRST_FIELDS
    )


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the specimens table."""
    return columns.select_numeric(
        read_table(spark, data_dir, "specimens", spread=False)
    )


def select_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the categorical columns of the specimens table."""
    return columns.select_categorical(
        read_table(spark, data_dir, "specimens", spread=False)
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each biopsy's ID and diagnosis."""
    return columns.select_columns(
        read_table(spark, data_dir, "biopsies", spread=False), ["id", "diagnosis"]
    )


def exclude_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the biopsies without the diagnosis column."""
    return columns.exclude_columns(
        read_table(spark, data_dir, "biopsies", spread=False), ["diagnosis"]
    )


def unpivot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the biopsies to one row per biopsy and non-missing measurement."""
    biopsies = Features.wide(name_columns(spark, data_dir), STATISTIC_FIRST_FEATURES)
    non_missing = features.drop_missing(
        features.unpivot_features(biopsies, carry=["id", "diagnosis"])
    )
    return non_missing.selectExpr(
        "id", "feature", "feature_no", "diagnosis", "value AS measurement"
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the nucleus measurements and drop null and NaN values, keeping each nucleus's other values."""
    nuclei = Features.wide(
        read_table(spark, data_dir, "nuclei", spread=False), MEASURES
    )
    non_missing = features.drop_missing(
        features.unpivot_features(nuclei, carry=["nucleus_id"])
    )
    return non_missing.selectExpr("nucleus_id", "feature", "value AS measurement")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and feature counts of the biopsies table."""
    return overview.table_shape(
        read_table(spark, data_dir, "biopsies", spread=False), exclude=["id"]
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kind and missing value count of each column in the three main tables."""
    return union_table_reports(
        spark,
        data_dir,
        ["specimens", "biopsies", "nuclei"],
        overview.table_overview,
        spread=False,
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count biopsies by their combination of missing fields."""
    return overview.missing_value_patterns(
        read_table(spark, data_dir, "biopsies", spread=False), FIELDS[1:]
    )
