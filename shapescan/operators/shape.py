"""Distribution shape: moments, spread, labels and the reports built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shapescan.functions import labels
from shapescan.functions.digits import format_fixed_point, format_percentage
from shapescan.functions.literals import quoted
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.operators.normality import run_sampled_test
from shapescan.operators.numeric import SPREAD_QUANTILES, with_spread
from shapescan.operators.sampling import SAMPLE_CAP, SEED
from shapescan.plans.lookup import null_safe_join
from shapescan.plans.staging import frees_scratch

_STATISTICS = ("q1", "q3", "iqr", "median", "mean", "std", "skewness", "kurtosis")
_LABELS = ("tail_description", "iqr_description", "normality_description")
SHAPE_COLUMNS = ("n", *_STATISTICS, "iqr_ratio", *_LABELS)
TEST_COLUMNS = (
    "n_tested",
    "statistic",
    "p_value",
    "is_normal",
    "verdict",
    "conclusion",
)

# Maps report column names to summary CSV headers.
SUMMARY_HEADINGS = {
    "feature": "Feature",
    "skewness": "Skewness",
    "kurtosis": "Kurtosis",
    "iqr_range": "IQR/Range",
    "p_value": "Shapiro-Wilk p-value",
    "verdict": "Normal?",
}

_TRANSFORMATIONS = {"identity": "value", "sqrt": "sqrt(value)", "log": "ln(value)"}
_SKEWNESS_TIE_TOLERANCE = 1e-9


@frees_scratch
def distribution_shape(source: Features | DataFrame) -> DataFrame:
    """Compute quartiles, population moments, and tail, spread and normality labels for each feature."""
    features = Features.of(source)
    return features.named(shape_from_frequencies(Frequencies.of(features)))


@frees_scratch
def distribution_report(
    source: Features | DataFrame,
    cap: int = SAMPLE_CAP,
    seed: int = SEED,
    significance: float = labels.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compute each feature's shape statistics and a Shapiro-Wilk test on a capped sample, in one scan."""
    features = Features.of(source)
    return features.named(
        report_from_frequencies(Frequencies.of(features), cap, seed, significance)
    )


def shape_from_frequencies(
    frequencies: Frequencies, also: Sequence[str] = ()
) -> DataFrame:
    """Compute ``distribution_shape`` from a shared frequency table, plus the statistics named in ``also``."""
    skewness = col("skewness")
    kurtosis = col("kurtosis")
    stats_df = with_spread(frequencies.describe(SPREAD_QUANTILES)).withColumns(
        {
            "tail_description": labels.classify_skewness(skewness),
            "iqr_description": labels.classify_iqr_ratio(col("iqr_ratio")),
            "normality_description": labels.classify_normality(skewness, kurtosis),
        }
    )
    return stats_df.selectExpr(*frequencies.keys, *SHAPE_COLUMNS, *also)


def report_from_frequencies(
    frequencies: Frequencies,
    cap: int = SAMPLE_CAP,
    seed: int = SEED,
    significance: float = labels.SIGNIFICANCE_LEVEL,
    also: Sequence[str] = (),
) -> DataFrame:
    """Compute ``distribution_report`` from a shared frequency table."""
    normality_df = run_sampled_test(frequencies, cap, seed, significance).withColumns(
        {
            "verdict": labels.verdict(col("is_normal")),
            "conclusion": labels.conclusion(col("is_normal"), significance),
        }
    )
    return null_safe_join(
        shape_from_frequencies(frequencies, also), normality_df, frequencies.keys
    )


def format_statistics(report: DataFrame) -> DataFrame:
    """Format the statistics of a distribution report as strings for display."""
    formatted = {name: format_fixed_point(col(name), 4) for name in _STATISTICS}
    formatted |= {
        name: format_fixed_point(col(name), 6) for name in ("statistic", "p_value")
    }
    return report.withColumns(
        {**formatted, "iqr_ratio": format_percentage(col("iqr_ratio"))}
    )


def distribution_summary(report: DataFrame) -> DataFrame:
    """Reduce a distribution report to its keys, ``n`` and the summary CSV columns formatted as strings."""
    keys = [
        quoted(name)
        for name in report.columns
        if name not in (*SHAPE_COLUMNS, *TEST_COLUMNS)
    ]
    return report.select(
        *keys,
        "n",
        format_fixed_point(col("skewness"), 3).alias("skewness"),
        format_fixed_point(col("kurtosis"), 3).alias("kurtosis"),
        format_percentage(col("iqr_ratio")).alias("iqr_range"),
        format_fixed_point(col("p_value"), 6).alias("p_value"),
        "verdict",
    )


def with_headings(summary: DataFrame) -> DataFrame:
    """Drop ``n`` and rename the ``distribution_summary`` columns to the summary CSV headers."""
    return summary.drop("n").withColumnsRenamed(SUMMARY_HEADINGS)


def compare_transformations(source: Features | DataFrame) -> DataFrame:
    """Compare the shape of each feature's positive values under identity, square root and log transformations.

    ``is_best`` marks the transformation with the lowest absolute skewness; ties go to the first listed.
    """
    features = Features.of(source)
    positive_df = features.values().withColumn(
        "value", F.expr("if(value > 0, value, NULL)")
    )
    transformed_df = positive_df.selectExpr(
        *features.keys,
        *(f"{expr} AS _{name}" for name, expr in _TRANSFORMATIONS.items()),
    )
    has_variance = "min(_identity) < max(_identity)"
    shape_structs = ", ".join(
        f"""struct('{name}' AS transformation,
            if({has_variance}, skewness(_{name}), NULL) AS skewness,
            if({has_variance}, kurtosis(_{name}), NULL) AS kurtosis)"""
        for name in _TRANSFORMATIONS
    )
    min_abs_skewness = "array_min(transform(shapes, shape -> abs(shape.skewness)))"
    best_shape = f"get(filter(shapes, shape -> abs(shape.skewness) <= {min_abs_skewness} + {_SKEWNESS_TIE_TOLERANCE}), 0)"
    comparison_df = (
        transformed_df.groupBy(*features.keys)
        .agg(
            F.expr("count(_identity) AS n"), F.expr(f"array({shape_structs}) AS shapes")
        )
        .selectExpr(
            *features.keys,
            "n",
            f"{best_shape}.transformation AS best",
            "inline(shapes)",
        )
        .withColumn(
            "normality_description",
            labels.classify_normality(col("skewness"), col("kurtosis")),
        )
        .withColumn("is_best", F.expr("transformation = best"))
    )
    return features.named(
        comparison_df,
        "transformation",
        "n",
        "skewness",
        "kurtosis",
        "normality_description",
        "is_best",
    )
