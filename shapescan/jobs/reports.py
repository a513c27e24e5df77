"""End-to-end jobs that read input data and publish reports.

Each output is a subdirectory of the output directory, which is created if needed. A rerun overwrites
those subdirectories and leaves the rest of the output directory untouched.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shapescan.functions.literals import quoted
from shapescan.operators.category_counts import mode_category, with_codes
from shapescan.operators.columns import name_at
from shapescan.operators.columnwise import stage_columnar
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.operators.histograms import annotated_histogram_from_frequencies
from shapescan.operators.numeric import PROFILE_COLUMNS, PROFILE_QUANTILES
from shapescan.operators.overview import profile_tables
from shapescan.operators.shape import (
    distribution_report,
    distribution_summary,
    format_statistics,
    report_from_frequencies,
    with_headings,
)
from shapescan.plans.concurrency import run_concurrently
from shapescan.plans.staging import StagedTable, measure_table, scratch_scope, stage
from shapescan.sources.csv import write_csv, write_small_csv
from shapescan.sources.layout import (
    FIELDS,
    STATISTIC_FIRST_FEATURES,
    STATISTIC_FIRST_FIELDS,
)
from shapescan.sources.records import read_lines, parse_and_validate_lines
from shapescan.sources.stores import replace_table

_IS_DIAGNOSIS = f"field_no = {FIELDS.index('diagnosis') + 1}"

_log = logging.getLogger(__name__)


def describe_records(
    spark: SparkSession, input_path: str, output_dir: str, line_sep: str | None = "\n"
) -> DataFrame:
    """Compute the mode, median, mean, variance and quartiles of every field in headerless CSV records.

    Writes ``numeric_summary``, ``diagnosis_summary`` and ``diagnosis_codes`` as CSV, the malformed
    lines as ``quarantine``, and all 32 fields as the table ``field_summary``, which it returns.
    """
    with scratch_scope(spark):
        parsed = parse_and_validate_lines(read_lines(spark, input_path, line_sep))
        counts, _ = run_concurrently(
            spark,
            lambda: _count_field_values(parsed.records),
            lambda: replace_table(parsed.malformed, f"{output_dir}/quarantine"),
        )
        numeric_summary, diagnosis_summary = run_concurrently(
            spark,
            lambda: _summarize_numbers(counts),
            lambda: _summarize_diagnosis(counts, f"{output_dir}/diagnosis_codes"),
        )
        combined = numeric_summary.unionByName(
            diagnosis_summary, allowMissingColumns=True
        )
        field_summary = combined.select(
            name_at(FIELDS, "field_no").alias("feature"), "*"
        )
        summary = replace_table(field_summary, f"{output_dir}/field_summary")

    def write_summary(name: str, condition: str, *drop_columns: str) -> None:
        write_small_csv(
            summary.filter(condition),
            f"{output_dir}/{name}",
            ["field_no"],
            ["field_no", *drop_columns],
        )

    run_concurrently(
        spark,
        lambda: write_summary(
            "numeric_summary", "feature != 'diagnosis'", "mode_category"
        ),
        lambda: write_summary("diagnosis_summary", "feature = 'diagnosis'"),
    )
    return summary


def analyze_distributions(
    spark: SparkSession, input_path: str, output_dir: str, line_sep: str | None = "\n"
) -> DataFrame:
    """Bin, describe and test the 30 features of headerless CSV records; return the summary.

    Writes ``histograms``, ``report``, ``distribution_summary`` and ``input_size`` as CSV, the
    malformed lines as ``quarantine``, and the unrounded report as the table ``statistics``. The
    records are parsed once into a frequency table, from which the reports are computed.
    """

    def write_report(df: DataFrame, name: str, *sort_columns: str) -> None:
        write_small_csv(
            df, f"{output_dir}/{name}", ["feature_no", *sort_columns], ["feature_no"]
        )

    with scratch_scope(spark):
        parsed = parse_and_validate_lines(
            read_lines(spark, input_path, line_sep), STATISTIC_FIRST_FIELDS
        )
        features = Features.wide(parsed.records, STATISTIC_FIRST_FEATURES)
        frequencies, *_ = run_concurrently(
            spark,
            lambda: Frequencies.of(features),
            lambda: _write_input_size(
                spark, parsed.n_records, f"{output_dir}/input_size"
            ),
            lambda: replace_table(parsed.malformed, f"{output_dir}/quarantine"),
        )
        report, _ = run_concurrently(
            spark,
            lambda: replace_table(
                features.named(report_from_frequencies(frequencies)),
                f"{output_dir}/statistics",
            ),
            lambda: write_report(
                features.named(annotated_histogram_from_frequencies(frequencies)),
                "histograms",
                "bin",
            ),
        )
    summary = distribution_summary(report)
    run_concurrently(
        spark,
        lambda: write_report(format_statistics(report), "report"),
        lambda: write_report(with_headings(summary), "distribution_summary"),
    )
    return summary


def export_group_summaries(features: Features, output_dir: str) -> DataFrame:
    """Write one summary CSV per group under ``summaries``; return the stored, unrounded report."""
    spark = features.table.sparkSession
    with scratch_scope(spark):
        report = replace_table(
            distribution_report(stage_columnar(features)), f"{output_dir}/statistics"
        )
    group_columns = report.columns[: len(features.by)]
    quoted_columns = list(map(quoted, group_columns))
    partitioned = distribution_summary(report).repartition(
        spark.sparkContext.defaultParallelism, *quoted_columns
    )
    sorted_summary = with_headings(
        partitioned.sortWithinPartitions(*quoted_columns, features.feature_key)
    ).drop("feature_no")
    write_csv(sorted_summary, f"{output_dir}/summaries", partition_by=group_columns)
    return report


def publish_table_profiles(
    tables: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Profile every column of ``tables``, write the results to a single ``profiles`` table, and return it."""
    with scratch_scope(next(iter(tables.values())).sparkSession):
        return replace_table(profile_tables(tables), f"{output_dir}/profiles")


def _count_field_values(records: DataFrame) -> StagedTable:
    """Build one frequency table for all fields: numeric fields by ``value``, the diagnosis by ``category``."""
    numeric_records = records.withColumns(
        {"text": col("diagnosis"), "diagnosis": lit(None).cast("double")}
    )
    values = (
        Features.wide(numeric_records, FIELDS)
        .values(carry=["text"])
        .withColumnRenamed("feature_no", "field_no")
    )
    grouped = values.groupBy(
        "field_no", "value", expr(f"if({_IS_DIAGNOSIS}, text, NULL)").alias("category")
    )
    return stage(
        grouped.agg(
            expr(
                f"count(value) + count_if({_IS_DIAGNOSIS} AND text IS NOT NULL) AS frequency"
            )
        )
    )


def _summarize_numbers(counts: StagedTable) -> DataFrame:
    numeric_counts = counts.projected(counts.frame.filter(f"NOT {_IS_DIAGNOSIS}"))
    return (
        Frequencies(numeric_counts, ("field_no",))
        .describe(PROFILE_QUANTILES)
        .select("field_no", *PROFILE_COLUMNS)
    )


def _summarize_diagnosis(counts: StagedTable, codes_path: str) -> DataFrame:
    categories = measure_table(counts.frame.filter(_IS_DIAGNOSIS))
    encoded = with_codes(categories, ["field_no"], ["category"]).withColumn(
        "value", expr("double(code)")
    )
    codes = Frequencies(categories.reworked(encoded), ("field_no",))
    write_csv(
        codes.frame.filter("frequency > 0")
        .select("code", "category", "frequency")
        .orderBy("code"),
        codes_path,
    )
    return codes.describe(PROFILE_QUANTILES, mode_category()).select(
        "field_no", *PROFILE_COLUMNS, "mode_category"
    )


def _write_input_size(spark: SparkSession, n_records: int, path: str) -> None:
    n_features = len(STATISTIC_FIRST_FEATURES)
    _log.info("Analysing %d features of %d records", n_features, n_records)
    write_csv(
        spark.sql(f"SELECT {n_records} AS n_records, {n_features} AS n_features"), path
    )
