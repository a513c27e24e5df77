"""Normality tests on the lab tables and the reports that include them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shapescan.functions.labels import conclusion
from shapescan.jobs.reports import export_group_summaries
from shapescan.operators import normality, sampling, shape
from shapescan.plans.staging import new_scratch_path
from shapescan.queries.inputs import (
    read_biopsy_features,
    read_biopsy_features_by_specimen_attribute,
    read_nucleus_measures,
    read_scanner_features,
    read_specimen_measures,
)


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample of at most 5000 values per nucleus measure."""
    sample_df = sampling.capped_sample(
        read_nucleus_measures(spark, data_dir, spread=False), "nucleus_id"
    )
    return sample_df.selectExpr("feature", "nucleus_id", "value AS measurement")


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on all deduplicated readings of each scanner feature."""
    return normality.shapiro_wilk(read_scanner_features(spark, data_dir), "reading_id")


def shapiro_wilk_by_specimen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test for each specimen and measure."""
    return normality.shapiro_wilk(
        read_specimen_measures(spark, data_dir), "nucleus_id"
    ).drop("feature_no")


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each biopsy feature for normality on a sample that auditors can reproduce from the record IDs."""
    return normality.normality_test(read_biopsy_features(spark, data_dir), "id").drop(
        "feature_no"
    )


def normality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scanner feature's normality test result as a boolean, a Yes/No label and a sentence."""
    results_df = normality.normality_test(read_scanner_features(spark, data_dir))
    conclusion_col = conclusion(col("is_normal")).alias("conclusion")
    return results_df.select(
        "feature", "p_value", "is_normal", "verdict", conclusion_col
    )


def normality_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the cheaper moment-based label agrees with the normality test across all specimens."""
    return normality.label_agreement(
        read_specimen_measures(spark, data_dir), "nucleus_id"
    ).drop("feature_no")


def full_data_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the normality of each nucleus measure on the full dataset, without sampling."""
    return normality.full_data_normality(read_nucleus_measures(spark, data_dir)).drop(
        "feature_no"
    )


def distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics, shape labels, normality test result and conclusion for each biopsy feature."""
    return shape.distribution_report(read_biopsy_features(spark, data_dir)).drop(
        "feature_no", "is_normal", "verdict"
    )


def format_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution report with numbers formatted as fixed-point strings for display."""
    return shape.format_statistics(distribution_report(spark, data_dir))


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six string columns of the biopsy summary CSV with their headers, in feature order."""
    summary_df = shape.distribution_summary(
        shape.distribution_report(read_biopsy_features(spark, data_dir))
    )
    return (
        summary_df.orderBy("feature_no")
        .select(*shape.SUMMARY_HEADINGS)
        .toDF(*shape.SUMMARY_HEADINGS.values())
    )


def lab_summary_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export biopsy distribution summaries as one CSV file per lab."""
    features_by_lab = read_biopsy_features_by_specimen_attribute(
        spark, data_dir, "lab_id", "lab_id"
    )
    return export_group_summaries(
        features_by_lab, new_scratch_path(spark, output_dir)
    ).select(
        "lab_id",
        "feature",
        "n",
        "n_tested",
        "skewness",
        "kurtosis",
        "iqr_ratio",
        "p_value",
        "verdict",
    )
