"""DuckDB reference queries for the reports in ``columns``."""

from shapescan.queries.shared_sql import raw_values, sql_string_list
from shapescan.sources.layout import (
    FEATURES,
    MEASURES,
    STATISTIC_FIRST_FEATURES,
    STATISTIC_FIRST_FIELDS,
)

NAME_COLUMNS = f"SELECT * FROM biopsies AS renamed({', '.join(STATISTIC_FIRST_FIELDS)})"

SELECT_NUMERIC = (
    "SELECT specimen_id, lab_id, age_years, mass_mm, fixative_ph FROM specimens"
)

SELECT_CATEGORICAL = "SELECT patient_ref, collected_on, registered_at, side, stain, is_repeat, note FROM specimens"

SELECT_COLUMNS = "SELECT id, diagnosis FROM biopsies"

EXCLUDE_COLUMNS = "SELECT * EXCLUDE (diagnosis) FROM biopsies"

UNPIVOT_FEATURES = f"""
SELECT id, {sql_string_list(STATISTIC_FIRST_FEATURES)}[feature_no] AS feature, feature_no, diagnosis, value AS measurement
FROM {raw_values("biopsies", FEATURES, ["id", "diagnosis"])} WHERE NOT isnan(value)
"""

DROP_MISSING = f"""
SELECT nucleus_id, feature, value AS measurement
FROM {raw_values("nuclei", MEASURES, ["nucleus_id"])} WHERE NOT isnan(value)
"""

TABLE_SHAPE = "SELECT count(*) AS n_observations, 30 AS n_features FROM biopsies"

TABLE_OVERVIEW = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, column_name AS feature, column_no::INTEGER AS column_no,
       CASE WHEN regexp_full_match(column_type, 'BIGINT|INTEGER|DOUBLE|FLOAT|DECIMAL.*') THEN 'numeric'
            WHEN column_type IN ('VARCHAR', 'BOOLEAN', 'DATE', 'TIMESTAMP') THEN 'categorical' ELSE 'other' END AS kind,
       (count(*) OVER (PARTITION BY kind))::INTEGER AS n_of_kind, (SELECT count(*) FROM {table}) AS n_rows,
       (SELECT count(*) FROM {table})
           - coalesce(if(column_type IN ('DOUBLE', 'FLOAT'), n_not_nan, n_not_null), 0) AS n_missing
FROM (SELECT *, row_number() OVER () AS column_no FROM (DESCRIBE {table})) LEFT JOIN (
    SELECT column_name, count(*) AS n_not_null, count(*) FILTER (text NOT LIKE '%nan') AS n_not_nan
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE text)
    GROUP BY column_name
) USING (column_name)
""" for table in ("specimens", "biopsies", "nuclei"))

MISSING_VALUE_PATTERNS = f"""
WITH patterns AS (
    SELECT concat_ws(',', if(diagnosis IS NULL, 'diagnosis', NULL),
                     {", ".join(f"if({name} IS NULL OR isnan({name}), '{name}', NULL)" for name in FEATURES)}
           ) AS missing_fields
    FROM biopsies
)
SELECT missing_fields, if(missing_fields = '', 0, len(string_split(missing_fields, ',')))::INTEGER AS n_missing,
       count(*) AS n_records, count(*) / sum(count(*)) OVER () AS share
FROM patterns GROUP BY missing_fields
"""
