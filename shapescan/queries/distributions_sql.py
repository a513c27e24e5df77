"""DuckDB reference queries for the reports in ``distributions``."""

from statistics import NormalDist

from shapescan.queries import shared_sql
from shapescan.queries.shared_sql import (
    BIOPSY_STATISTICS,
    BIOPSY_VALUES,
    NUCLEUS_VALUES,
    SCANNER_STATISTICS,
    SCANNER_VALUES,
    summary_statistics_sql,
    quantile_sql,
)


def _bins(statistics: str) -> str:
    return f"""(
        SELECT *, bin * ((high - low) / 30) + low AS bin_lower,
               if(bin = 29, high, (bin + 1) * ((high - low) / 30) + low) AS bin_upper
        FROM (
            SELECT feature, q1, median, q3, iqr, unnest(range(30)) AS bin,
                   CASE n_distinct WHEN 0 THEN 0 WHEN 1 THEN minimum - 0.5 ELSE minimum END AS low,
                   CASE n_distinct WHEN 0 THEN 1 WHEN 1 THEN maximum + 0.5 ELSE maximum END AS high
            FROM {statistics}
        )
    )"""


_FREQUENCY = "count(*) FILTER (bin_lower <= value AND (value < bin_upper OR bin = 29))"

DISTRIBUTION_SHAPE = f"""
SELECT feature, n, q1, q3, iqr, median, mean, std, skewness, kurtosis, iqr_ratio,
       {shared_sql.TAIL_CLASS} AS tail_description, {shared_sql.IQR_CLASS} AS iqr_description,
       {shared_sql.NORMALITY_CLASS} AS normality_description
FROM {SCANNER_STATISTICS}
"""

TAIL_CLASS = f"SELECT feature, skewness, tail_description FROM ({DISTRIBUTION_SHAPE})"

IQR_CLASS = f"SELECT feature, iqr_ratio, iqr_description FROM ({DISTRIBUTION_SHAPE})"

NORMALITY_CLASS = f"""
SELECT feature, skewness, kurtosis, {shared_sql.NORMALITY_CLASS} AS normality_description FROM {BIOPSY_STATISTICS}
"""

HISTOGRAM = f"""
SELECT feature, bin, bin_lower, bin_upper, {_FREQUENCY} AS frequency
FROM {_bins(SCANNER_STATISTICS)} JOIN {SCANNER_VALUES} USING (feature) GROUP BY ALL
"""

ANNOTATED_HISTOGRAM = f"""
SELECT feature, bin, bin_lower, bin_upper, {_FREQUENCY} AS frequency, q1, median, q3, iqr
FROM {_bins(BIOPSY_STATISTICS)} JOIN {BIOPSY_VALUES} USING (feature) GROUP BY ALL
"""

HISTOGRAM_BY_DIAGNOSIS = f"""
SELECT feature, diagnosis, bin, bin_lower, bin_upper, {_FREQUENCY} AS frequency,
       {_FREQUENCY} / nullif(count(value), 0) AS share
FROM {_bins(BIOPSY_STATISTICS)} JOIN {BIOPSY_VALUES} USING (feature) GROUP BY ALL
"""

_MONTHLY_VALUES = f"""(
    SELECT date_trunc('month', collected_on)::DATE AS month_start, feature, value
    FROM {BIOPSY_VALUES} LEFT JOIN specimens ON specimen_id = id
)"""
MONTHLY_SHAPE_TREND = f"""
WITH months AS {summary_statistics_sql(_MONTHLY_VALUES, "month_start, feature")}
SELECT own.month_start, own.feature, own.n, own.median, own.iqr, own.skewness, own.kurtosis,
       own.median - earlier.median AS median_change
FROM months AS own LEFT JOIN months AS earlier
  ON earlier.feature = own.feature AND earlier.month_start + INTERVAL 1 MONTH = own.month_start
"""

_NORMAL_PERCENTILES = ", ".join(
    f"{NormalDist().inv_cdf(pct / 100):.17e}" for pct in range(1, 100)
)
NORMAL_QQ_POINTS = f"""
SELECT feature, pct, z, observed, mean + z * std AS expected
FROM (
    SELECT feature, mean, std, unnest(range(1, 100))::INTEGER AS pct, unnest([{_NORMAL_PERCENTILES}]) AS z,
           unnest([{quantile_sql("(k / 100)")} FOR k IN range(1, 100)]) AS observed
    FROM {BIOPSY_STATISTICS}
)
"""

_TRANSFORMED_VALUES = f"""(
    SELECT feature, unnest([1, 2, 3]) AS place, unnest([positive, sqrt(positive), ln(positive)]) AS value
    FROM (SELECT feature, if(value > 0, value, NULL) AS positive FROM {BIOPSY_VALUES})
)"""
TRANSFORM_SHAPE_COMPARISON = f"""
SELECT feature, ['identity', 'sqrt', 'log'][place] AS transformation, n, skewness, kurtosis,
       {shared_sql.NORMALITY_CLASS} AS normality_description,
       place = min(place) FILTER (abs(skewness) <= least_skewness + 1e-9) OVER (PARTITION BY feature) AS is_best
FROM (
    SELECT *, min(abs(skewness)) OVER (PARTITION BY feature) AS least_skewness
    FROM {summary_statistics_sql(_TRANSFORMED_VALUES, "feature, place")}
)
"""

LAB_DISTRIBUTION_DRIFT = f"""
WITH own AS (SELECT lab_id, feature, value, count(value) AS at_lab FROM {NUCLEUS_VALUES} GROUP BY ALL),
pooled AS (SELECT feature, value, count(value) AS at_all FROM {NUCLEUS_VALUES} GROUP BY ALL),
every_value AS (
    SELECT labs.lab_id, pooled.feature, pooled.value,
           coalesce(own.at_lab, 0) AS at_own, at_all - at_own AS at_rest
    FROM (SELECT DISTINCT lab_id, feature FROM own WHERE lab_id IS NOT NULL) AS labs
    JOIN pooled USING (feature)
    LEFT JOIN own ON own.lab_id = labs.lab_id AND own.feature = pooled.feature AND own.value = pooled.value
), gaps AS (
    SELECT *, sum(at_own) OVER so_far / nullif(sum(at_own) OVER whole, 0)
              - sum(at_rest) OVER so_far / nullif(sum(at_rest) OVER whole, 0) AS gap
    FROM every_value
    WINDOW whole AS (PARTITION BY lab_id, feature), so_far AS (PARTITION BY lab_id, feature ORDER BY value)
)
SELECT lab_id, feature, sum(at_own)::BIGINT AS n_lab, sum(at_rest)::BIGINT AS n_rest, max(abs(gap)) AS ks_distance,
       fsum(at_own * value) / nullif(n_lab, 0) - fsum(at_rest * value) / nullif(n_rest, 0) AS mean_shift
FROM gaps GROUP BY lab_id, feature
"""

DIAGNOSIS_SEPARATION = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
              + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM (SELECT * REPLACE (if(diagnosis IN ('B', 'M'), value, NULL) AS value) FROM {BIOPSY_VALUES})
), compared AS (
    SELECT feature, feature_no,
           count(value) FILTER (diagnosis = 'M') AS n_malignant, count(value) FILTER (diagnosis = 'B') AS n_benign,
           (sum(mid_rank) FILTER (diagnosis = 'M' AND value IS NOT NULL) - n_malignant * (n_malignant + 1) / 2)
               / nullif(n_malignant * n_benign, 0) AS auc,
           median(value) FILTER (diagnosis = 'M') - median(value) FILTER (diagnosis = 'B') AS median_gap
    FROM ranked GROUP BY feature, feature_no
)
SELECT * EXCLUDE (feature_no),
       (row_number() OVER (ORDER BY round(abs(auc - 0.5), 12) DESC NULLS LAST, feature_no))::INTEGER AS separation_rank
FROM compared
"""
