"""Human-readable labels for distribution shape. Null statistics produce null labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, when

SIGNIFICANCE_LEVEL = 0.05

# Labels used in published reports for skewness, spread, normality and test conclusions.
SYMMETRIC = "symmetric"
RIGHT_TAILED = "right tail longer (positive skewness)"
LEFT_TAILED = "left tail longer (negative skewness)"
LARGE_SPREAD = "large (more than 50% of interquartile range)"
MEDIUM_SPREAD = "medium (30-50% of interquartile range)"
SMALL_SPREAD = "small (less than 30% of interquartile range)"
CLOSE_TO_NORMAL = "close to normal"
SIMILAR_TO_NORMAL = "moderately similar to normal"
DIFFERS_FROM_NORMAL = "differs from normal"
TEST_PASSED = "Distribution does NOT differ from normal (p > {significance})"
TEST_FAILED = "Distribution DIFFERS from normal (p ≤ {significance})"

NORMALITY_CLASSES = (CLOSE_TO_NORMAL, SIMILAR_TO_NORMAL, DIFFERS_FROM_NORMAL)


def classify_skewness(skewness: Column) -> Column:
    """Label the skew direction. Both comparisons are strict, so exactly 0.5 is classified as left-tailed."""
    return (
        when(F.abs(skewness) < 0.5, SYMMETRIC)
        .when(skewness > 0.5, RIGHT_TAILED)
        .when(skewness.isNotNull(), LEFT_TAILED)
    )


def classify_iqr_ratio(iqr_ratio: Column) -> Column:
    """Label the spread by the ratio of the interquartile range to the central 90% range."""
    return (
        when(iqr_ratio > 0.5, LARGE_SPREAD)
        .when(iqr_ratio > 0.3, MEDIUM_SPREAD)
        .when(iqr_ratio.isNotNull(), SMALL_SPREAD)
    )


def classify_normality(skewness: Column, kurtosis: Column) -> Column:
    """How close to normal the larger of the two shape moments is."""
    max_deviation = when(
        (skewness + kurtosis).isNotNull(), greatest(F.abs(skewness), F.abs(kurtosis))
    )
    return (
        when(max_deviation < 0.5, CLOSE_TO_NORMAL)
        .when(max_deviation < 1.0, SIMILAR_TO_NORMAL)
        .when(max_deviation.isNotNull(), DIFFERS_FROM_NORMAL)
    )


def verdict(is_normal: Column) -> Column:
    """Format a normality test result as Yes or No."""
    return when(is_normal, "Yes").when(~is_normal, "No")


def conclusion(is_normal: Column, significance: float = SIGNIFICANCE_LEVEL) -> Column:
    """Format a normality test result as a sentence."""
    passed_message, failed_message = (
        template.format(significance=significance)
        for template in (TEST_PASSED, TEST_FAILED)
    )
    return when(is_normal, passed_message).when(~is_normal, failed_message)
