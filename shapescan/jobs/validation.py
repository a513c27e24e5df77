"""Validate biopsy records against the data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, expr, get, lit

from shapescan.functions.digits import round_significant_sql
from shapescan.plans.concurrency import run_concurrently
from shapescan.plans.projections import with_non_inlined_column
from shapescan.sources.layout import BENIGN, FEATURES, MALIGNANT, SIGNIFICANT_DIGITS
from shapescan.sources.stores import replace_table

_WORST_OFFSET = FEATURES.index("radius_worst") - FEATURES.index("radius_mean")
_MATCHING_MEAN_SQL = f"get(_values, position - {_WORST_OFFSET})"
_FEATURE_RULES = {
    "missing": "value IS NULL OR isnan(value)",
    "out_of_range": "value < 0 OR value = double('Infinity')",
    "too_precise": f"{round_significant_sql('value', SIGNIFICANT_DIGITS)} != value",
    "worst_below_mean": f"double('-Infinity') < value AND value < {_MATCHING_MEAN_SQL} AND {_MATCHING_MEAN_SQL} < double('Infinity')",
}
_RULES = (*_FEATURE_RULES, "unknown_diagnosis")


def find_rule_violations(records: DataFrame) -> DataFrame:
    """Return one row per record id, field (``feature``) and violated rule, without a shuffle."""
    rule_names_sql = ", ".join(
        f"if(flags & {1 << bit} > 0, '{rule}', NULL)" for bit, rule in enumerate(_RULES)
    )
    feature = get(lit(["diagnosis", *FEATURES]), "position").alias("feature")
    return (
        _with_violation_flags(records)
        .selectExpr("id", "posexplode(_flags) AS (position, flags)")
        .filter("flags > 0")
        .select(
            "id",
            feature,
            expr(f"explode(array_compact(array({rule_names_sql}))) AS broken_rule"),
        )
    )


def split_by_validity(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and invalid DataFrames. All rules are row-level, so no join is needed."""
    flagged = with_non_inlined_column(
        _with_violation_flags(records), "_is_clean", array_max("_flags") == 0
    )
    valid_df = flagged.filter("_is_clean")
    invalid_df = flagged.filter("NOT _is_clean")
    return valid_df.drop("_flags", "_is_clean"), invalid_df.drop("_flags", "_is_clean")


def validate_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Write records unchanged to the ``clean`` or ``quarantine`` table, and return the ``findings`` table."""
    valid_df, invalid_df = split_by_validity(records)

    def quarantine_and_report() -> DataFrame:
        return replace_table(
            find_rule_violations(replace_table(invalid_df, f"{output_dir}/quarantine")),
            f"{output_dir}/findings",
        )

    return run_concurrently(
        records.sparkSession,
        quarantine_and_report,
        lambda: replace_table(valid_df, f"{output_dir}/clean"),
    )[0]


def _with_violation_flags(records: DataFrame) -> DataFrame:
    """Add ``_flags``, an array with a bitmask of violated rules for the diagnosis and each feature."""
    diagnosis_mask_sql = f"""CASE
        WHEN diagnosis IS NULL THEN {1 << _RULES.index("missing")}
        WHEN diagnosis IN ('{BENIGN}', '{MALIGNANT}') THEN 0
        ELSE {1 << _RULES.index("unknown_diagnosis")}
    END"""
    feature_mask_sql = " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(_FEATURE_RULES.values())
    )
    flags_sql = f"array_prepend(transform(_values, (value, position) -> {feature_mask_sql}), {diagnosis_mask_sql}) AS _flags"
    return (
        records.withColumn("_values", array(*FEATURES))
        .selectExpr("*", flags_sql)
        .drop("_values")
    )
