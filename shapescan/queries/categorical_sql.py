"""DuckDB reference queries for the reports in ``categorical``."""

from shapescan.queries.categorical import (
    ENCODED_COLUMNS,
    LOW_CARDINALITY_COLUMNS,
    TEXT_COLUMNS,
)
from shapescan.queries.shared_sql import coded_categories, summary_statistics_sql

_CODED_CATEGORIES = coded_categories(
    "specimens", (*ENCODED_COLUMNS, "registered_at", "note")
)
_DICTIONARY_ENTRIES = f"""(
    SELECT feature, value::BIGINT AS code, category, count(*) AS frequency
    FROM {_CODED_CATEGORIES} WHERE category IS NOT NULL GROUP BY ALL
)"""
_MODE_JOIN = f"""AS codes
LEFT JOIN {_DICTIONARY_ENTRIES} AS modal ON modal.feature = codes.feature AND modal.code = codes.mode"""

CATEGORICAL_PROFILE = f"""
WITH lists AS (
    SELECT feature, list(category ORDER BY code) AS categories, list(frequency ORDER BY code) AS counts
    FROM {_DICTIONARY_ENTRIES} GROUP BY feature
)
SELECT codes.feature, n, coalesce(categories, []) AS categories, coalesce(counts, []) AS category_counts,
       category AS mode, mean AS mean_code, median AS median_code, variance AS variance_code,
       q25 AS q25_code, q50 AS q50_code, q75 AS q75_code
FROM {summary_statistics_sql(coded_categories("specimens", LOW_CARDINALITY_COLUMNS), "feature")} {_MODE_JOIN}
LEFT JOIN lists ON lists.feature = codes.feature
"""

CATEGORICAL_PROFILE_BY_LAB = f"""
SELECT lab_id, codes.feature, n, n_distinct AS n_categories, category AS mode, mode_count,
       mean AS mean_code, median AS median_code, variance AS variance_code
FROM {summary_statistics_sql(coded_categories("specimens", TEXT_COLUMNS, ["lab_id"]), "lab_id, feature")} {_MODE_JOIN}
"""

DISTINCT_CATEGORIES = f"SELECT feature, category FROM {_DICTIONARY_ENTRIES}"

CATEGORY_DICTIONARY = f"SELECT feature, code, category FROM {_DICTIONARY_ENTRIES}"

VALUE_COUNTS = f"""
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, code) AS frequency_rank,
       category, frequency, frequency / sum(frequency) OVER (PARTITION BY feature) AS share
FROM {_DICTIONARY_ENTRIES}
"""

CATEGORICAL_MODE = f"""
SELECT codes.feature, category AS mode, mode_count FROM {summary_statistics_sql(_CODED_CATEGORIES, "feature")} {_MODE_JOIN}
"""

CODE_STATISTICS = f"""
SELECT codes.feature, n, n_distinct AS n_categories, category AS mode, mean AS mean_code,
       variance AS variance_code, q25 AS q25_code, median AS median_code, q75 AS q75_code
FROM {summary_statistics_sql(_CODED_CATEGORIES, "feature")} {_MODE_JOIN}
"""

_CODES = ", ".join(
    f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1) AS {name}_code"
    for name in ENCODED_COLUMNS
)
ORDINAL_ENCODE = f"SELECT specimen_id, {_CODES} FROM specimens"
