"""Aggregations over each group's sorted values, for skewed data with many small groups and a few huge ones.

A frequency table has no benefit for groups of a few dozen values. Such groups are shuffled once
as whole records and sorted as arrays, which is much cheaper than ranking long-format rows. Only
groups too large for that are ranked as rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_list, expr, sort_array

from shapescan.functions.literals import quoted
from shapescan.functions.missing import finite_or_null
from shapescan.operators.columns import validate_passthrough_columns
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.plans.groups import split_by_size
from shapescan.plans.settings import get_task_rows
from shapescan.plans.staging import stage

_GROUPS_PER_TASK = 4


def aggregate_in_order(
    features: Features, id_column: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which must group by ``features.keys``, to one row per record and feature.

    Each row has ``value`` (null unless finite), ``frequency`` (1, or 0 for null), ``n_before`` (the
    number of preceding values), the group's ``n`` and a ``centre`` taken from the group's values.
    Rows that share an ``id_column`` value must be duplicates, and are counted once.
    """
    validate_passthrough_columns(features.table, [id_column])
    group_keys = features.record_keys
    table = features.table.selectExpr(
        *map(quoted, dict.fromkeys([*group_keys, id_column, *features.value_columns]))
    )
    limit = small_group_limit(table.sparkSession, len(features.value_columns))
    small_groups, large_groups = (
        split_by_size(table, group_keys, limit) if group_keys else (None, table)
    )
    results = [
        aggregate(rank_fn(replace(features, table=df), id_column))
        for df, rank_fn in (
            (small_groups, _rank_as_arrays),
            (large_groups, _rank_as_rows),
        )
        if df is not None
    ]
    return reduce(DataFrame.unionByName, results)


def small_group_limit(spark: SparkSession, n_features: int) -> int:
    """Return the maximum number of records per group for array-based sorting."""
    return get_task_rows(spark) // (_GROUPS_PER_TASK * max(1, n_features))


def rank_small_groups(features: Features) -> DataFrame:
    """Compute the rows of ``Frequencies.ranked`` for groups known to be within ``small_group_limit``.

    Emits one row per run of equal values, plus a trailing zero-length run. Uses an outer explode
    because Spark would add a filter before an inner one that re-evaluates these expressions for every run.
    """
    run_starts_sql = (
        "filter(sequence(0, int(n)), i -> i IN (0, n) OR _sorted[i] != _sorted[i - 1])"
    )
    run_lengths_sql = "transform(_starts, (start, run) -> bigint(coalesce(get(_starts, run + 1), start) - start))"
    return (
        _collect_sorted_values(
            features.table.repartition(*features.record_keys), features
        )
        .selectExpr("*", f"{run_starts_sql} AS _starts")
        .selectExpr("*", f"{run_lengths_sql} AS _lengths")
        .selectExpr("*", "array_max(_lengths) AS mode_count")
        .selectExpr("*", "posexplode_outer(_lengths) AS (_run, frequency)")
        .selectExpr(
            "*",
            "bigint(_starts[_run]) AS n_before",
            "get(_sorted, _starts[_run]) + 0D AS value",
        )
        .select(
            *features.keys,
            "value",
            "frequency",
            "n_before",
            "n",
            "centre",
            "mode_count",
        )
    )


def _collect_sorted_values(records: DataFrame, features: Features) -> DataFrame:
    """Return one row per group and feature, with the group's ``_size`` and its ``n`` finite values in ``_sorted``."""
    values = (
        finite_or_null(col(quoted(name)).cast("double"))
        for name in features.value_columns
    )
    sorted_arrays = array(*(sort_array(collect_list(value)) for value in values))
    return (
        records.groupBy(*features.record_keys)
        .agg(expr("count(1) AS _size"), sorted_arrays.alias("_lists"))
        .selectExpr(
            *features.record_keys, "_size", "posexplode(_lists) AS (_position, _sorted)"
        )
        .selectExpr("*", "_position + 1 AS feature_no", "bigint(size(_sorted)) AS n")
        .selectExpr("*", "get(_sorted, int(n div 2)) AS centre")
    )


def _rank_as_arrays(features: Features, id_column: str) -> DataFrame:
    group_keys = features.record_keys
    return (
        _collect_sorted_values(
            features.table.repartition(*group_keys).dropDuplicates(
                [*group_keys, id_column]
            ),
            features,
        )
        .selectExpr("*", "explode(sequence(0L, _size - 1)) AS n_before")
        .selectExpr(
            "*",
            "get(_sorted, int(n_before)) AS value",
            "bigint(n_before < n) AS frequency",
        )
        .select(*features.keys, "value", "frequency", "n_before", "n", "centre")
    )


def _rank_as_rows(features: Features, id_column: str) -> DataFrame:
    """Rank long-format rows, breaking ties by id so a long run of equal values can be split across tasks."""
    deduplicated = stage(
        features.table.dropDuplicates([*features.record_keys, id_column])
    )
    values = replace(features, table=deduplicated.frame).values([id_column])
    frequency_table = deduplicated.projected(
        values.selectExpr("*", "bigint(value IS NOT NULL) AS frequency"),
        len(features.value_columns),
    )
    return Frequencies(frequency_table, features.keys, ("value", id_column)).ranked()
