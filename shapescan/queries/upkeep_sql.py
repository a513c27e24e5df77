"""DuckDB queries for the reports in ``upkeep``, each fully recomputed from all rows."""

from shapescan.queries.categorical import TEXT_COLUMNS
from shapescan.queries.shared_sql import (
    DATED_READINGS,
    coded_categories,
    summary_statistics_sql,
    finite_values,
    raw_values,
    revised_records_sql,
)
from shapescan.queries.upkeep import DICTIONARY_CUTOFF
from shapescan.sources.layout import FEATURES

RECORD_VALIDATION = f"""
WITH measured AS {raw_values("biopsies", FEATURES, ["id"])}
SELECT id, 'diagnosis' AS feature, if(diagnosis IS NULL, 'missing', 'unknown_diagnosis') AS broken_rule
FROM biopsies WHERE diagnosis IS NULL OR diagnosis NOT IN ('B', 'M')
UNION ALL SELECT id, feature, 'missing' FROM measured WHERE value IS NULL OR isnan(value)
UNION ALL SELECT id, feature, 'out_of_range' FROM measured WHERE value < 0 OR isinf(value)
UNION ALL SELECT id, feature, 'too_precise' FROM measured
WHERE isfinite(value) AND try_cast(printf('%.3e', value) AS DOUBLE) != value
UNION ALL SELECT worst.id, worst.feature, 'worst_below_mean'
FROM measured AS worst JOIN measured AS mean ON mean.id = worst.id AND mean.feature_no = worst.feature_no - 20
WHERE isfinite(worst.value) AND isfinite(mean.value) AND worst.value < mean.value
"""

MERGE_BIOPSY_REVISIONS = f"SELECT * FROM {revised_records_sql()}"

_RECORDS_BY_DAY = f"""(
    SELECT * FROM (SELECT DISTINCT received_at::DATE AS as_of FROM biopsy_revisions),
    LATERAL {revised_records_sql("received_at::DATE <= as_of")}
)"""
REFRESH_BIOPSY_PROFILE = f"""
SELECT as_of, feature, count(value) AS n, avg(value) AS mean, var_samp(value) AS variance
FROM {finite_values(_RECORDS_BY_DAY, FEATURES, ["as_of"])} GROUP BY as_of, feature
"""

INCREMENTAL_DAILY_PROFILE = f"""
SELECT feature, measured_on, n, mean, variance, q25, median, q75
FROM {summary_statistics_sql(DATED_READINGS, "feature, measured_on")}
"""

REFRESH_CATEGORY_DICTIONARY = f"""
SELECT feature, new_code, category,
       if(n_old > 0, count(*) FILTER (n_old > 0) OVER (PARTITION BY feature ORDER BY new_code) - 1, NULL) AS old_code,
       if(old_code != new_code, n_old, 0) AS n_rows_to_recode
FROM (
    SELECT feature, value::BIGINT AS new_code, category,
           count(*) FILTER (registered_at < TIMESTAMP '{DICTIONARY_CUTOFF}') AS n_old
    FROM {coded_categories("specimens", TEXT_COLUMNS, ["registered_at"])} WHERE category IS NOT NULL GROUP BY ALL
)
"""
