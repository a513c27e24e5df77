"""Exact column profiles, distribution shapes and normality tests for tables of any size."""

from shapescan.operators.categorical import (
    categorical_mode,
    categorical_profile,
    category_dictionary,
    code_statistics,
    distinct_categories,
    ordinal_encode,
    value_counts,
)
from shapescan.operators.features import Features, drop_missing, unpivot_features
from shapescan.operators.histograms import annotated_histogram, histogram
from shapescan.operators.moments import moments
from shapescan.operators.normality import (
    full_data_normality,
    normality_test,
    shapiro_wilk,
)
from shapescan.operators.numeric import (
    numeric_mode,
    numeric_profile,
    quantile_spread,
    quantiles,
)
from shapescan.operators.overview import profile_tables, table_overview, table_shape
from shapescan.operators.sampling import capped_sample
from shapescan.operators.shape import (
    distribution_report,
    distribution_shape,
    distribution_summary,
    format_statistics,
)
from shapescan.plans.staging import scratch_scope
from shapescan.sources.csv import read_csv, scan_csv, write_csv

__all__ = [
    "Features",
    "annotated_histogram",
    "capped_sample",
    "categorical_mode",
    "categorical_profile",
    "category_dictionary",
    "code_statistics",
    "distinct_categories",
    "distribution_report",
    "distribution_shape",
    "distribution_summary",
    "drop_missing",
    "format_statistics",
    "full_data_normality",
    "histogram",
    "moments",
    "normality_test",
    "numeric_mode",
    "numeric_profile",
    "ordinal_encode",
    "profile_tables",
    "quantile_spread",
    "quantiles",
    "read_csv",
    "scan_csv",
    "scratch_scope",
    "shapiro_wilk",
    "table_overview",
    "table_shape",
    "unpivot_features",
    "value_counts",
    "write_csv",
]
