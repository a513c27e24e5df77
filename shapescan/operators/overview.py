"""Table-level profiling: dimensions, column kinds and missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, count, expr, get, lit, size

from shapescan.functions.missing import nan_as_null
from shapescan.operators.category_counts import CategoryCounts, unpivot_categories
from shapescan.operators.columns import (
    CATEGORICAL,
    NUMERIC,
    resolve_columns_by_kind,
    get_column_kind,
    name_at,
    require_columns,
)
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.operators.numeric import PROFILE_QUANTILES
from shapescan.plans.concurrency import run_concurrently
from shapescan.plans.staging import stage

_STATISTICS = ("n", "n_distinct", "mode", "mean", "variance", "q25", "median", "q75")


def table_shape(table: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Return a single row with the observation count and the numeric feature count."""
    n_features = len(resolve_columns_by_kind(table, NUMERIC, exclude=exclude))
    return table.agg(
        expr("count(1) AS n_observations"), lit(n_features).alias("n_features")
    )


def table_overview(table: DataFrame) -> DataFrame:
    """Return one row per column with its position, kind and missing-value count."""
    kinds = [get_column_kind(field.dataType) for field in table.schema]
    non_missing_counts = array(*(count(nan_as_null(field)) for field in table.schema))
    counts = table.agg(expr("count(1) AS n_rows"), non_missing_counts.alias("present"))
    column_counts = counts.selectExpr(
        "n_rows", "posexplode(present) AS (position, n_present)"
    )
    return column_counts.withColumn("column_no", expr("position + 1")).select(
        name_at(table.columns, "column_no").alias("feature"),
        "column_no",
        name_at(kinds, "column_no").alias("kind"),
        get(lit([kinds.count(kind) for kind in kinds]), "position").alias("n_of_kind"),
        "n_rows",
        expr("n_rows - n_present AS n_missing"),
    )


def missing_value_patterns(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count the rows for each combination of columns that are null or NaN together."""
    columns = table.columns if columns is None else columns
    require_columns(table, columns)
    missing_flags = [nan_as_null(table.schema[name]).isNull() for name in columns]
    counts = table.groupBy(array(*missing_flags).alias("is_missing")).agg(
        expr("count(1) AS n_records")
    )
    patterns = stage(counts, n_all=F.sum("n_records"))
    missing_columns = F.filter(
        lit(list(columns)), lambda _, position: get("is_missing", position)
    )
    return patterns.frame.withColumn("missing", missing_columns).select(
        array_join("missing", ",").alias("missing_fields"),
        size("missing").alias("n_missing"),
        "n_records",
        (col("n_records") / (patterns.observed["n_all"] or 1)).alias("share"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the numeric profile of every column in several tables, using codes for categorical columns.

    All numeric columns share one frequency table, and all categorical columns share another, so the
    number of Spark jobs does not grow with the number of tables.
    """
    numeric, categorical = run_concurrently(
        next(iter(tables.values())).sparkSession,
        lambda: _profile_kind(tables, NUMERIC),
        lambda: _profile_kind(tables, CATEGORICAL),
    )
    return numeric.union(categorical)


def _profile_kind(tables: Mapping[str, DataFrame], kind: str) -> DataFrame:
    table_names = []
    feature_names = []
    unpivoted_dfs = []
    for table_name, table in tables.items():
        columns = resolve_columns_by_kind(table, kind)
        values = (
            Features.wide(table, columns).values()
            if kind == NUMERIC
            else unpivot_categories(table, columns)
        )
        unpivoted_dfs.append(
            values.withColumn("feature_no", col("feature_no") + len(feature_names))
        )
        table_names += [table_name] * len(columns)
        feature_names += columns
    values = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), unpivoted_dfs
    )
    if kind == NUMERIC:
        frequencies = Frequencies.counted(values, ["feature_no"])
    else:
        frequencies = CategoryCounts.counted(values, ["feature_no"]).code_frequencies()
    return frequencies.describe(PROFILE_QUANTILES).select(
        name_at(table_names, "feature_no").alias("table_name"),
        name_at(feature_names, "feature_no").alias("feature"),
        lit(kind).alias("kind"),
        *_STATISTICS,
    )
