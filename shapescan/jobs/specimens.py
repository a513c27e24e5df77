"""Derive a specimen's 30 features from the measurements of its cell nuclei."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shapescan.operators.features import Features
from shapescan.operators.moments import power_sums, summaries_from_sums
from shapescan.operators.ordered import aggregate_in_order
from shapescan.sources.csv import write_csv
from shapescan.sources.layout import FEATURES, MEASURES, SIGNIFICANT_DIGITS, STATISTICS
from shapescan.sources.stores import replace_table

_WORST_TOP_N = 3
_FLOAT_FORMAT = f"%.{SIGNIFICANT_DIGITS}g"


def compute_specimen_features(nuclei: DataFrame) -> DataFrame:
    """Compute the mean, its standard error and the mean of the three largest values per specimen and measure.

    Duplicate nuclei are counted once, and non-finite values are ignored.
    """
    measures = Features.wide(nuclei, MEASURES, by=["specimen_id"])

    def aggregate_measures(sorted_values: DataFrame) -> DataFrame:
        top_n_mean = expr(
            f"avg(if(n_before >= n - {_WORST_TOP_N}, value, NULL)) AS largest"
        )
        return sorted_values.groupBy(*measures.keys).agg(
            *power_sums(), expr("count(1) AS n_nuclei"), top_n_mean
        )

    measure_stats = summaries_from_sums(
        aggregate_in_order(measures, "nucleus_id", aggregate_measures)
    ).selectExpr(
        "*", "sqrt(try_divide(m2, n - 1)) AS se", "greatest(largest, mean) AS worst"
    )
    feature_exprs = (
        expr(
            f"max(if(feature_no = {feature_no}, {statistic}, NULL)) AS {measure}_{statistic}"
        )
        for statistic in STATISTICS
        for feature_no, measure in enumerate(MEASURES, 1)
    )
    return measure_stats.groupBy("specimen_id").agg(
        expr("max(n_nuclei) AS n_nuclei"), *feature_exprs
    )


def publish_specimen_features(nuclei: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``features`` table, and export it as CSV ``records`` with a null diagnosis."""
    features = replace_table(
        compute_specimen_features(nuclei), f"{output_dir}/features"
    )
    format_exprs = (
        f"if({name} IS NULL, NULL, format_string('{_FLOAT_FORMAT}', {name})) AS {name}"
        for name in FEATURES
    )
    records = features.selectExpr(
        "specimen_id AS id", "string(NULL) AS diagnosis", *format_exprs
    )
    write_csv(records, f"{output_dir}/records", header=False)
    return features
