"""Category dictionaries, value counts and ordinal code statistics for the specimens table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapescan.operators import categorical
from shapescan.sources.tables import read_table

LOW_CARDINALITY_COLUMNS = ("side", "stain", "is_repeat")
TEXT_COLUMNS = ("patient_ref", "side", "stain")
ENCODED_COLUMNS = ("patient_ref", "collected_on", "side", "stain", "is_repeat")


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per low-cardinality column with its dictionary, counts, mode and code statistics."""
    return categorical.categorical_profile(
        _read_specimens(spark, data_dir), LOW_CARDINALITY_COLUMNS
    ).drop("feature_no")


def categorical_profile_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute code statistics per lab, using a shared dictionary so that labs are comparable."""
    statistics = categorical.code_statistics(
        _read_specimens(spark, data_dir), TEXT_COLUMNS, by=["lab_id"]
    )
    return statistics.select(
        "lab_id",
        "feature",
        "n",
        "n_categories",
        "mode",
        "mode_count",
        "mean_code",
        "median_code",
        "variance_code",
    )


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical column in ascending order."""
    return categorical.distinct_categories(_read_specimens(spark, data_dir)).drop(
        "feature_no"
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the sorted categories of each categorical column to zero-based codes."""
    return categorical.category_dictionary(_read_specimens(spark, data_dir)).select(
        "feature", "code", "category"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per category for each categorical column, most frequent first."""
    return categorical.value_counts(_read_specimens(spark, data_dir)).drop("feature_no")


def categorical_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each categorical column, breaking ties by the smallest value."""
    return categorical.categorical_mode(_read_specimens(spark, data_dir)).drop(
        "feature_no"
    )


def code_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode and code statistics of each categorical column, regardless of cardinality."""
    return categorical.code_statistics(_read_specimens(spark, data_dir)).select(
        "feature",
        "n",
        "n_categories",
        "mode",
        "mean_code",
        "variance_code",
        "q25_code",
        "median_code",
        "q75_code",
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each specimen's categorical values with their ordinal codes."""
    specimens = _read_specimens(spark, data_dir).select("specimen_id", *ENCODED_COLUMNS)
    return categorical.ordinal_encode(specimens).drop(*ENCODED_COLUMNS)


def _read_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")
