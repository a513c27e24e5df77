"""Sigma clipping: summary statistics after iterative outlier removal."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, pandas_udf, xxhash64

from shapescan.functions.literals import double
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.plans.arrays import register_module_by_value
from shapescan.plans.groups import split_by_size
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.ranking import with_slices
from shapescan.plans.settings import estimate_task_count, get_task_rows
from shapescan.plans.staging import StagedTable, frees_scratch, stage

register_module_by_value(__name__)

_CLIP_TOLERANCE = 1e-9
_RESULT_TYPES = {
    "n": "bigint",
    "n_kept": "bigint",
    "n_rounds": "int",
    "mean": "double",
    "std": "double",
    "minimum": "double",
    "maximum": "double",
}


@frees_scratch
def sigma_clipped_profile(
    source: Features | DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Profile features after clipping values beyond ``sigmas`` standard deviations of the mean until convergence.

    A group whose distinct values fit in one task runs all its iterations in that task. Larger
    groups are processed together, using summary statistics of their sorted slices.
    """
    if sigmas <= 1:
        raise ValueError(
            f"Clipping at {sigmas} standard deviations could remove every value"
        )
    features = Features.of(source)
    frequencies = Frequencies.of(features)
    keys = features.keys
    spark = features.table.sparkSession
    small_df, large_df = frequencies.frame, None
    if frequencies.table.n_rows > get_task_rows(spark):
        small_df, large_df = split_by_size(
            frequencies.frame, keys, get_task_rows(spark)
        )
    clipped = _clip_in_tasks(
        small_df.repartition(
            estimate_task_count(spark, frequencies.table.n_rows), *keys
        ),
        keys,
        sigmas,
    )
    if large_df is not None:
        clipped = clipped.unionByName(
            _clip_distributed(stage(large_df.where("frequency > 0")), keys, sigmas)
        )
    return features.named(clipped)


def _clip_in_tasks(df: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    @pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()))
    def clip(values: pd.Series, frequencies: pd.Series) -> pd.DataFrame:
        results = [_clip(*group, sigmas) for group in zip(values, frequencies)]
        return pd.DataFrame(results, columns=list(_RESULT_TYPES))

    entries_sql = (
        "sort_array(collect_list(if(frequency > 0, struct(value, frequency), NULL)))"
    )
    groups = df.groupBy(*keys).agg(expr(entries_sql).alias("entries"))
    clipped = groups.select(
        *keys, clip("entries.value", "entries.frequency").alias("clipped")
    )
    return clipped.select(*keys, "clipped.*")


def _clip(values: np.ndarray, frequencies: np.ndarray, sigmas: float) -> tuple:
    n, n_iterations = frequencies.sum(), 0
    if not n:
        return 0, 0, 0, None, None, None, None
    while True:
        pivot = values[len(values) // 2]
        mean = pivot + np.average(values - pivot, weights=frequencies)
        std = np.sqrt(np.average((values - mean) ** 2, weights=frequencies))
        is_outlier = np.abs(values - mean) - sigmas * std > _CLIP_TOLERANCE
        if not is_outlier.any():
            return n, frequencies.sum(), n_iterations, mean, std, values[0], values[-1]
        values = values[~is_outlier]
        frequencies = frequencies[~is_outlier]
        n_iterations = n_iterations + 1


def _clip_distributed(
    table: StagedTable, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Sigma-clip groups that are too large for a single task.

    The retained values always form an interval, so each iteration rescans at most a group's two boundary slices.
    """
    slice_keys = [*keys, "_slice"]
    sliced = with_slices(table, keys, ["value"]).withColumn(
        "_slice_key", xxhash64(*slice_keys)
    )
    partitioned = sliced.repartition(
        estimate_task_count(sliced.sparkSession, table.n_rows), "_slice_key"
    )
    staged_df = stage(partitioned.sortWithinPartitions("_slice_key")).frame
    slices = _summarize_slices(staged_df, slice_keys).withColumns(
        {"n": F.sum("n_in_slice").over(Window.partitionBy(*keys)), "n_rounds": lit(0)}
    )
    while True:
        classified = stage(
            _classify_slices(slices, keys, sigmas),
            edges=collect_list(expr("if(fate = 'cut', _slice_key, NULL)")),
            n_changing=expr("count_if(fate != 'kept')"),
        )
        if not classified.observed["n_changing"]:
            return classified.frame.select(*keys, *_RESULT_TYPES).distinct()
        boundary_slices = classified.projected(
            classified.frame.where("fate = 'cut'").drop("_slice_key")
        )
        boundary_df = skew_aware_join(
            staged_df.where(col("_slice_key").isin(classified.observed["edges"])),
            boundary_slices,
            slice_keys,
        )
        inliers = boundary_df.where(
            f"value BETWEEN low AND high AND NOT {_is_outlier_sql('value', sigmas)}"
        )
        unchanged_slices = classified.frame.where("fate = 'kept'").select(
            *slices.columns
        )
        slices = unchanged_slices.unionByName(
            _summarize_slices(inliers, [*slice_keys, "n", "n_rounds"])
        )


def _summarize_slices(df: DataFrame, slice_keys: Sequence[str]) -> DataFrame:
    """Compute each slice's count, bounds (``low``, ``high``), mean (``centre``) and sum of squared deviations."""
    slice_window = Window.partitionBy(*slice_keys, "_slice_key")
    pivot = F.sum(expr("frequency * value")).over(slice_window) / F.sum(
        "frequency"
    ).over(slice_window)
    correction = "(sum(frequency * (value - _pivot)) / sum(frequency))"
    return (
        df.withColumn("_pivot", pivot)
        .groupBy(*slice_keys, "_slice_key")
        .agg(
            expr("sum(frequency) AS n_in_slice"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr(f"max(_pivot) + {correction} AS centre"),
            expr(
                f"abs(sum(frequency * pow(value - _pivot, 2)) - sum(frequency) * pow({correction}, 2)) AS squares"
            ),
        )
    )


def _classify_slices(
    slices: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Add group statistics and label each slice as kept, cut (partially clipped) or removed in this iteration."""
    group_window = f"OVER (PARTITION BY {', '.join(keys)})"
    low_is_outlier = _is_outlier_sql("low", sigmas)
    high_is_outlier = _is_outlier_sql("high", sigmas)
    status_sql = f"""CASE
        WHEN NOT {low_is_outlier} AND NOT {high_is_outlier} THEN 'kept'
        WHEN (low > mean AND {low_is_outlier}) OR (high < mean AND {high_is_outlier}) THEN 'removed'
        ELSE 'cut'
    END"""
    correction = f"sum(n_in_slice * (centre - _pivot)) {group_window} / n_kept"
    std_sql = f"sqrt(sum(squares + n_in_slice * pow(centre - mean, 2)) {group_window} / n_kept)"
    return (
        slices.selectExpr(
            "*",
            f"sum(n_in_slice) {group_window} AS n_kept",
            f"min(low) {group_window} AS minimum",
            f"max(high) {group_window} AS maximum",
            f"sum(n_in_slice * centre) {group_window} / sum(n_in_slice) {group_window} AS _pivot",
        )
        .selectExpr(
            "*", f"if(minimum = maximum, minimum, _pivot + {correction}) AS mean"
        )
        .selectExpr("*", f"if(minimum = maximum, 0, {std_sql}) AS std")
        .selectExpr("*", f"{status_sql} AS fate")
        .withColumn(
            "n_rounds", expr(f"n_rounds + max(int(fate != 'kept')) {group_window}")
        )
    )


def _is_outlier_sql(value: str, sigmas: float) -> str:
    return f"(nanvl(abs({value} - mean) - {double(sigmas)} * std, 0) > {double(_CLIP_TOLERANCE)})"
