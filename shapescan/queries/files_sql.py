"""DuckDB reference queries for the reports in ``files``."""

from shapescan.queries.shared_sql import (
    LINE_FIELDS,
    PARSED_LINES,
    RECORDS,
    SCANNER_STATISTICS,
    summary_statistics_sql,
    finite_values,
    sql_string_list,
)
from shapescan.sources.layout import FEATURES, FIELDS, MEASURES, STATISTICS

CSV_INGEST = f"SELECT * FROM {RECORDS}"

CSV_QUARANTINE = f"""
SELECT delivery_id, line_no, line_text, n_fields,
       CASE WHEN n_fields > 32 THEN 'too_many_fields' WHEN bad_field = 1 THEN 'bad_id' ELSE 'bad_number' END AS reason,
       if(n_fields > 32, NULL, bad_field) AS field_no, texts[field_no] AS field_text
FROM {PARSED_LINES} JOIN biopsy_lines USING (delivery_id, line_no) WHERE is_malformed
"""

INFER_CSV_TYPES = f"""
SELECT delivery_id, field_no, {sql_string_list(FIELDS)}[field_no] AS feature,
       count(*) FILTER (class = 'missing') AS n_missing, count(*) FILTER (class = 'integer') AS n_integer,
       count(*) FILTER (class = 'number') AS n_number, count(*) FILTER (class = 'text') AS n_text,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_number = 0 THEN 'bigint' ELSE 'double' END
           AS inferred_type
FROM {LINE_FIELDS} WHERE n_fields <= 32 GROUP BY delivery_id, field_no
"""

AUDIT_DELIVERIES = f"""
SELECT delivery_id, lab_id, file_name, count(line_no) AS n_lines,
       count(line_no) FILTER (is_malformed IS NULL) AS n_blank, count(*) FILTER (is_malformed) AS n_malformed,
       count(*) FILTER (NOT is_malformed) AS n_records,
       count(*) FILTER (NOT is_malformed AND n_fields < 32) AS n_short,
       coalesce(sum(30 - list_count(texts[3:])) FILTER (NOT is_malformed), 0)::BIGINT AS n_missing_values,
       count(DISTINCT try_cast(texts[1] AS BIGINT)) FILTER (NOT is_malformed) AS n_distinct_ids
FROM (SELECT * FROM biopsy_lines LEFT JOIN {PARSED_LINES} USING (delivery_id, line_no))
FULL JOIN deliveries USING (delivery_id) GROUP BY ALL
"""

_CONFLICTING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in FIELDS[1:]
)
REPORT_DUPLICATE_IDS = f"""
SELECT id, count(*) AS n_records, count(DISTINCT delivery_id) AS n_deliveries,
       count(DISTINCT ({", ".join(FIELDS[1:])})) AS n_versions,
       [name FOR name IN [{_CONFLICTING_FIELDS}] IF name IS NOT NULL] AS differing_fields
FROM {RECORDS} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

BACKFILL_DELIVERY_PROFILES = f"""
SELECT delivery_id, feature, n, mode, mean, variance, q25, median, q75
FROM {summary_statistics_sql(finite_values(RECORDS, FEATURES, ["delivery_id"]), "delivery_id, feature")}
"""

CSV_EXPORT = """
SELECT specimen_id, lab_id, nullif(patient_ref, '') AS patient_ref, collected_on, registered_at, age_years, mass_mm,
       if(isnan(fixative_ph), NULL, fixative_ph) AS fixative_ph, nullif(side, '') AS side, nullif(stain, '') AS stain,
       is_repeat, nullif(note, '') AS note
FROM specimens
"""

EXPORT_SCANNER_PROFILE_CSV = f"""
SELECT nullif(feature, '') AS feature, n, mode, median, mean, variance, q25, q50, q75 FROM {SCANNER_STATISTICS}
"""

_SPECIMEN_VALUES = finite_values(
    "(SELECT DISTINCT * FROM nuclei)", MEASURES, ["specimen_id"]
)
_SPECIMEN_FEATURES = ", ".join(
    f"max({statistic}) FILTER (feature = '{measure}') AS {measure}_{statistic}"
    for statistic in STATISTICS
    for measure in MEASURES
)
DERIVE_SPECIMEN_FEATURES = f"""
SELECT specimen_id, max(n_nuclei) AS n_nuclei, {_SPECIMEN_FEATURES}
FROM (
    SELECT specimen_id, feature, count(*) AS n_nuclei, avg(value) AS mean,
           stddev_samp(value) / sqrt(count(value)) AS se, list_avg(max(value, 3)) AS worst
    FROM {_SPECIMEN_VALUES} GROUP BY specimen_id, feature
) GROUP BY specimen_id
"""
