"""End-to-end profiling of headerless CSV files with any schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shapescan.operators.category_counts import (
    CategoryCounts,
    unpivot_categories,
    mode_category,
)
from shapescan.operators.columns import (
    CATEGORICAL,
    NUMERIC,
    resolve_columns_by_kind,
    name_at,
)
from shapescan.operators.features import Features
from shapescan.operators.frequencies import QUARTILES, Frequencies
from shapescan.operators.histograms import annotated_histogram_from_frequencies
from shapescan.operators.shape import (
    distribution_summary,
    format_statistics,
    report_from_frequencies,
    with_headings,
)
from shapescan.plans.concurrency import run_concurrently
from shapescan.plans.staging import scratch_scope, stage
from shapescan.sources.csv import scan_csv, write_csv, write_small_csv
from shapescan.sources.stores import replace_table

_SUMMARY_COLUMNS = ("n", "mode", "mean", "variance", "q1 AS q25", "median", "q3 AS q75")
_SHAPE_COLUMNS = ("skewness", "kurtosis", "iqr_ratio", "p_value", "is_normal")


def profile_csv(
    spark: SparkSession, input_path: str, field_names: Sequence[str], output_dir: str
) -> DataFrame:
    """Infer the type of each field in ``field_names``, profile it, and return one row per field.

    Categorical statistics are computed on ordinal codes. CSV reports are written in column order to these
    subdirectories of ``output_dir``: ``numeric_summary``, ``categorical_summary``, ``category_codes``,
    ``histograms``, ``report`` and ``distribution_summary``. Malformed rows are written to ``quarantine``
    and the result to ``field_summary``.
    """
    with scratch_scope(spark):
        scan = scan_csv(
            spark,
            input_path,
            [str(field_no) for field_no in range(1, len(field_names) + 1)],
        )
        numeric_df, categorical_df, _ = run_concurrently(
            spark,
            lambda: _publish_numeric(scan.records, field_names, output_dir),
            lambda: _publish_categorical(scan.records, field_names, output_dir),
            lambda: replace_table(scan.malformed, f"{output_dir}/quarantine"),
        )
        summary_df = numeric_df.unionByName(
            categorical_df, allowMissingColumns=True
        ).selectExpr("int(feature) AS field_no", "*")
        return replace_table(
            _restore_field_names(summary_df, field_names), f"{output_dir}/field_summary"
        )


def _restore_field_names(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Map field positions back to names. Using positions internally allows arbitrary or duplicate names."""
    return df.withColumn("feature", col("feature").cast("int")).withColumn(
        "feature", name_at(field_names, "feature")
    )


def _publish_numeric(
    records: DataFrame, field_names: Sequence[str], output_dir: str
) -> DataFrame:
    spark = records.sparkSession
    features = Features.wide(records)
    frequencies = Frequencies.of(features)

    def publish(df: DataFrame, name: str, *sort_keys: str) -> None:
        write_small_csv(
            df, f"{output_dir}/{name}", ["feature_no", *sort_keys], ["feature_no"]
        )

    report_df, _ = run_concurrently(
        spark,
        lambda: stage(
            features.named(
                report_from_frequencies(frequencies, also=("mode", "variance"))
            )
        ).frame,
        lambda: publish(
            _restore_field_names(
                features.named(annotated_histogram_from_frequencies(frequencies)),
                field_names,
            ),
            "histograms",
            "bin",
        ),
    )
    named_report_df = _restore_field_names(report_df, field_names)
    shape_df = named_report_df.drop("mode", "variance")
    run_concurrently(
        spark,
        lambda: publish(
            named_report_df.selectExpr("feature", "feature_no", *_SUMMARY_COLUMNS),
            "numeric_summary",
        ),
        lambda: publish(format_statistics(shape_df), "report"),
        lambda: publish(
            with_headings(distribution_summary(shape_df)), "distribution_summary"
        ),
    )
    return report_df.selectExpr(
        "feature", f"'{NUMERIC}' AS kind", *_SUMMARY_COLUMNS, *_SHAPE_COLUMNS
    )


def _publish_categorical(
    records: DataFrame, field_names: Sequence[str], output_dir: str
) -> DataFrame:
    columns = resolve_columns_by_kind(records, CATEGORICAL)
    feature = name_at(columns, "feature_no").alias("feature")
    code_frequencies = CategoryCounts.counted(
        unpivot_categories(records, columns), ["feature_no"]
    ).code_frequencies()
    observed_codes_df = code_frequencies.frame.filter("frequency > 0").orderBy(
        "feature_no", "value"
    )
    dictionary_df = observed_codes_df.select(
        feature, expr("bigint(value) AS code"), "category", "frequency"
    )
    stats_df, _ = run_concurrently(
        records.sparkSession,
        lambda: stage(
            code_frequencies.describe(QUARTILES, mode_category()).select(feature, "*")
        ).frame,
        lambda: write_csv(
            _restore_field_names(dictionary_df, field_names),
            f"{output_dir}/category_codes",
        ),
    )
    summary_df = _restore_field_names(stats_df, field_names).selectExpr(
        "feature", "feature_no", "mode_category", *_SUMMARY_COLUMNS
    )
    write_small_csv(
        summary_df, f"{output_dir}/categorical_summary", ["feature_no"], ["feature_no"]
    )
    return stats_df.selectExpr("feature", f"'{CATEGORICAL}' AS kind", *_SUMMARY_COLUMNS)
