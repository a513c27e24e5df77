"""DuckDB queries for the reports in ``numeric``."""

from shapescan.queries.shared_sql import (
    BIOPSY_STATISTICS,
    BIOPSY_VALUES,
    DATED_READINGS,
    NUCLEUS_STATISTICS,
    NUCLEUS_VALUES,
    SCANNER_STATISTICS,
    coded_categories,
    summary_statistics_sql,
    finite_values,
)
from shapescan.sources.layout import MEASURES

_NUMERIC_COLUMNS = {
    "specimens": ("specimen_id", "lab_id", "age_years", "mass_mm", "fixative_ph"),
    "nuclei": ("nucleus_id", "specimen_id", "lab_id", *MEASURES),
}
_SALES_COLUMNS = {
    "customer": ("c_custkey c_nationkey c_acctbal", "c_name c_mktsegment"),
    "supplier": ("s_suppkey s_nationkey s_acctbal", "s_name"),
    "part": ("p_partkey p_size p_retailprice", "p_name p_brand p_type"),
    "orders": (
        "o_orderkey o_custkey o_totalprice",
        "o_orderstatus o_orderdate o_orderpriority",
    ),
    "lineitem": (
        "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax",
        "l_returnflag l_linestatus l_shipdate",
    ),
    "events": ("event_id user_id events.value", "ts event_type props"),
}
_IS_LOW = "(q1 - 1.5 * iqr) - value > 1e-9"
_IS_HIGH = "value - (q3 + 1.5 * iqr) > 1e-9"

NUMERIC_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, feature, n, mode, median, mean, variance, q25, q50, q75
        FROM {summary_statistics_sql(finite_values(table, columns), "feature")}"""
    for table, columns in _NUMERIC_COLUMNS.items()
)

NUMERIC_PROFILE_BY_DIAGNOSIS = f"""
SELECT diagnosis, feature, n, mode, mean, variance, q25, median, q75
FROM {summary_statistics_sql(BIOPSY_VALUES, "diagnosis, feature")}
"""

MULTI_TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, replace(feature, '{table}.', '') AS feature, '{kind}' AS kind,
               n, n_distinct, mode, mean, variance, q25, median, q75
        FROM {summary_statistics_sql(build_values_sql(table, columns.split()), "feature")}"""
    for table, column_groups in _SALES_COLUMNS.items()
    for kind, build_values_sql, columns in zip(
        ("numeric", "categorical"), (finite_values, coded_categories), column_groups
    )
)

NUMERIC_MODE = f"SELECT feature, n, n_distinct, mode, mode_count, n_modes FROM {SCANNER_STATISTICS}"

EXACT_QUANTILES = f"""
SELECT feature, n, minimum, p05, q1, median, q3, p95, maximum, iqr, iqr_ratio FROM {NUCLEUS_STATISTICS}
"""

QUANTILES = f"SELECT feature, n, p05, q1, median, q3, p95 FROM {BIOPSY_STATISTICS}"

MEDIAN = f"SELECT feature, n, median FROM {SCANNER_STATISTICS}"

IQR = f"SELECT feature, n, q1, q3, iqr FROM {SCANNER_STATISTICS}"

IQR_RATIO = f"SELECT feature, n, iqr_ratio FROM {BIOPSY_STATISTICS}"

MEAN = f"SELECT feature, count(value) AS n, avg(value) AS mean FROM {BIOPSY_VALUES} GROUP BY feature"

SAMPLE_VARIANCE = f"""
SELECT feature, count(value) AS n, var_samp(value) AS variance FROM {BIOPSY_VALUES} GROUP BY feature
"""

POPULATION_STD = f"SELECT feature, count(value) AS n, stddev_pop(value) AS std FROM {BIOPSY_VALUES} GROUP BY feature"

SKEWNESS = f"SELECT feature, n, skewness FROM {BIOPSY_STATISTICS}"

KURTOSIS = f"SELECT feature, n, kurtosis FROM {BIOPSY_STATISTICS}"

_ROLLUP_VALUES = f"""(
    WITH located AS (SELECT district, lab_id, feature, value FROM {NUCLEUS_VALUES} LEFT JOIN labs USING (lab_id))
    SELECT 'lab' AS grain, * FROM located
    UNION ALL SELECT 'district', district, NULL, feature, value FROM located
    UNION ALL SELECT 'all', NULL, NULL, feature, value FROM located
)"""
LAB_PROFILE_ROLLUP = f"""
SELECT grain, district, lab_id, feature, n, mean, variance, q25, median, q75
FROM {summary_statistics_sql(_ROLLUP_VALUES, "grain, district, lab_id, feature")}
"""

_TRAILING_WEEKS = f"""(
    SELECT days.feature, days.measured_on, value
    FROM (SELECT DISTINCT feature, measured_on FROM {DATED_READINGS}) AS days JOIN {DATED_READINGS} AS readings
      ON readings.feature = days.feature AND days.measured_on - readings.measured_on BETWEEN 0 AND 6
)"""
ROLLING_WEEKLY_PROFILE = f"""
SELECT feature, measured_on, n, mean, std, median, iqr FROM {summary_statistics_sql(_TRAILING_WEEKS, "feature, measured_on")}
"""

BOX_PLOT_SUMMARY = f"""
SELECT boxes.lab_id, boxes.feature, n, q1, median, q3,
       min(value) FILTER (NOT {_IS_LOW}) AS whisker_low, max(value) FILTER (NOT {_IS_HIGH}) AS whisker_high,
       count(*) FILTER ({_IS_LOW}) AS n_low, count(*) FILTER ({_IS_HIGH}) AS n_high
FROM {summary_statistics_sql(NUCLEUS_VALUES, "lab_id, feature")} AS boxes JOIN {NUCLEUS_VALUES} AS measured
  ON boxes.feature = measured.feature AND boxes.lab_id IS NOT DISTINCT FROM measured.lab_id
GROUP BY ALL
"""

OUTLIER_RECORDS = f"""
SELECT id, diagnosis, count(*)::INTEGER AS n_outlying, list(feature ORDER BY feature_no) AS outlying_features,
       max(least(abs(value - q1), abs(value - q3)) / iqr) AS max_distance
FROM {BIOPSY_VALUES} JOIN {BIOPSY_STATISTICS} USING (feature)
WHERE iqr > 0 AND ({_IS_LOW} OR {_IS_HIGH}) GROUP BY id, diagnosis
"""

PERCENTILE_RANKS = f"""
SELECT id, feature, value AS measurement, rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS n_below,
       count(*) OVER (PARTITION BY feature, value) AS n_equal,
       100 * (n_below + n_equal / 2) / count(*) OVER (PARTITION BY feature) AS percentile_rank
FROM {BIOPSY_VALUES} WHERE value IS NOT NULL
"""

FEATURE_CORRELATIONS = f"""
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
       covar_samp(a.value, b.value) AS covariance, nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM {BIOPSY_VALUES} AS a JOIN {BIOPSY_VALUES} AS b ON a.id = b.id AND a.feature_no < b.feature_no
GROUP BY a.feature, b.feature
"""
