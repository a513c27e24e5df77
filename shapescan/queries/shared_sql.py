"""Shared DuckDB SQL fragments with naive, single-node implementations of the statistics."""

from __future__ import annotations

from collections.abc import Sequence

from shapescan.functions import labels
from shapescan.functions.fields import MISSING_MARKERS
from shapescan.sources.layout import FEATURES, MEASURES


def sql_string_list(values: Sequence[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def raw_values(table: str, columns: Sequence[str], carry: Sequence[str] = ()) -> str:
    """Build a subquery that unpivots ``columns`` to feature, feature_no and value, keeping the ``carry`` columns."""
    double_casts = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""(
        SELECT {"".join(f"{name}, " for name in carry)}
               unnest({sql_string_list(columns)}) AS feature,
               unnest(range(1, {len(columns) + 1}))::INTEGER AS feature_no,
               unnest([{double_casts}]) AS value
        FROM {table}
    )"""


def finite_values(table: str, columns: Sequence[str], carry: Sequence[str] = ()) -> str:
    """Build the ``raw_values`` subquery with NaN and infinite values replaced by null."""
    values_sql = raw_values(table, columns, carry)
    return f"(SELECT * REPLACE (if(isfinite(value), value + 0e0, NULL) AS value) FROM {values_sql})"


def quantile_sql(p: str, sorted_values: str = "sorted") -> str:
    position = f"((len({sorted_values}) - 1) * {p})"
    lower, upper = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def summary_statistics_sql(values_sql: str, keys: str) -> str:
    """Build a subquery that computes all descriptive statistics of ``value``, grouped by ``keys``."""
    return f"""(
        WITH counted AS (
            SELECT {keys}, value,
                   count(value) OVER (PARTITION BY {keys}, value) AS frequency,
                   value - favg(value) OVER (PARTITION BY {keys}) AS deviation
            FROM {values_sql}
        ), peaked AS (
            SELECT *, frequency = max(frequency) OVER (PARTITION BY {keys}) AS is_modal FROM counted
        ), grouped AS (
            SELECT {keys}, count(value) AS n, count(DISTINCT value) AS n_distinct,
                   min(value) AS minimum, max(value) AS maximum, favg(value) AS mean,
                   min(value) FILTER (is_modal) AS mode, max(frequency) AS mode_count,
                   count(DISTINCT value) FILTER (is_modal) AS n_modes,
                   if(min(value) = max(value), 0, avg(deviation ^ 2)) AS m2,
                   avg(deviation ^ 3) AS m3, avg(deviation ^ 4) AS m4,
                   list_sort(list(value) FILTER (value IS NOT NULL)) AS sorted
            FROM peaked GROUP BY {keys}
        )
        SELECT *, m2 * n / nullif(n - 1, 0) AS variance, sqrt(m2) AS std,
               m3 / nullif(m2, 0) ^ 1.5 AS skewness, m4 / nullif(m2, 0) ^ 2 - 3 AS kurtosis,
               {quantile_sql("0.05e0")} AS p05, {quantile_sql("0.25e0")} AS q1, {quantile_sql("0.5e0")} AS median,
               {quantile_sql("0.75e0")} AS q3, {quantile_sql("0.95e0")} AS p95,
               q1 AS q25, median AS q50, q3 AS q75, q3 - q1 AS iqr, iqr / nullif(p95 - p05, 0) AS iqr_ratio
        FROM grouped
    )"""


def coded_categories(
    table: str, columns: Sequence[str], carry: Sequence[str] = ()
) -> str:
    """Build a subquery with the ``carry`` columns, feature, category string and its ordinal code as ``value``."""
    selects = (
        f"""SELECT {"".join(f"{name}, " for name in carry)} '{column}' AS feature,
                   CASE WHEN typeof({column}) = 'TIMESTAMP'
                        THEN strftime(try_cast({column}::VARCHAR AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
                        ELSE {column}::VARCHAR END AS category,
                   if({column} IS NULL, NULL, dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1)::DOUBLE AS value
            FROM {table}""" for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def revised_records_sql(predicate: str = "true") -> str:
    """Build a subquery that returns the biopsies after applying the revisions matching ``predicate``."""
    fields = f"id, diagnosis, {', '.join(FEATURES)}"
    return f"""(
        SELECT {fields}, NULL::BIGINT AS revision_id FROM biopsies
        WHERE id NOT IN (SELECT id FROM biopsy_revisions WHERE {predicate})
        UNION ALL
        SELECT {fields}, revision_id FROM (
            SELECT * FROM biopsy_revisions WHERE {predicate}
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, revision_id DESC) = 1
        ) WHERE revision_kind != 'withdraw'
    )"""


BIOPSY_VALUES = finite_values("biopsies", FEATURES, ["id", "diagnosis"])
NUCLEUS_VALUES = finite_values("nuclei", MEASURES, ["lab_id"])
SCANNER_VALUES = "(SELECT feature, if(isfinite(reading), reading + 0e0, NULL) AS value FROM scanner_readings)"
DATED_READINGS = """(
    SELECT DISTINCT reading_id, feature, measured_at::DATE AS measured_on, reading AS value
    FROM scanner_readings WHERE isfinite(reading) AND measured_at IS NOT NULL
)"""

BIOPSY_STATISTICS = summary_statistics_sql(BIOPSY_VALUES, "feature")
NUCLEUS_STATISTICS = summary_statistics_sql(NUCLEUS_VALUES, "feature")
SCANNER_STATISTICS = summary_statistics_sql(SCANNER_VALUES, "feature")

TAIL_CLASS = f"""CASE WHEN abs(skewness) < 0.5 THEN '{labels.SYMMETRIC}'
    WHEN skewness > 0.5 THEN '{labels.RIGHT_TAILED}' WHEN skewness IS NOT NULL THEN '{labels.LEFT_TAILED}' END"""
IQR_CLASS = f"""CASE WHEN iqr_ratio > 0.5 THEN '{labels.LARGE_SPREAD}'
    WHEN iqr_ratio > 0.3 THEN '{labels.MEDIUM_SPREAD}' WHEN iqr_ratio IS NOT NULL THEN '{labels.SMALL_SPREAD}' END"""
NORMALITY_CLASS = f"""CASE WHEN abs(skewness) < 0.5 AND abs(kurtosis) < 0.5 THEN '{labels.CLOSE_TO_NORMAL}'
    WHEN abs(skewness) < 1 AND abs(kurtosis) < 1 THEN '{labels.SIMILAR_TO_NORMAL}'
    WHEN skewness IS NOT NULL THEN '{labels.DIFFERS_FROM_NORMAL}' END"""

LINE_FIELDS = rf"""(
    SELECT *, CASE
        WHEN text IS NULL OR list_contains({sql_string_list(MISSING_MARKERS)}, text) THEN 'missing'
        WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(text AS DOUBLE)) THEN 'number'
        ELSE 'text' END AS class
    FROM (
        SELECT delivery_id, line_no, len(texts) AS n_fields,
               unnest(range(1, 33))::INTEGER AS field_no, unnest(texts[1:32]) AS text
        FROM (SELECT *, string_split(line_text, ',') AS texts FROM biopsy_lines WHERE trim(line_text, ' ') != '')
    )
)"""
PARSED_LINES = f"""(
    SELECT delivery_id, line_no, max(n_fields)::INTEGER AS n_fields,
           min(field_no) FILTER (if(field_no = 1, class IN ('number', 'text'), field_no > 2 AND class = 'text'))
               AS bad_field,
           max(n_fields) > 32 OR bad_field IS NOT NULL AS is_malformed,
           list(if(class = 'missing', NULL, text) ORDER BY field_no) AS texts
    FROM {LINE_FIELDS} GROUP BY delivery_id, line_no
)"""
RECORDS = f"""(
    SELECT delivery_id, line_no, try_cast(texts[1] AS BIGINT) AS id, texts[2] AS diagnosis,
           {", ".join(f"try_cast(texts[{field_no}] AS DOUBLE) AS {name}" for field_no, name in enumerate(FEATURES, 3))}
    FROM {PARSED_LINES} WHERE NOT is_malformed
)"""
