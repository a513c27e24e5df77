"""Exact ranks within groups of any size.

A window function processes each group in a single task, so oversized groups are first
range-partitioned into slices. The slices are ranked in parallel, and a small table of slice
offsets converts their local ranks into group-wide ranks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from shapescan.plans.lookup import null_safe_join
from shapescan.plans.projections import with_bucket
from shapescan.plans.settings import (
    get_broadcast_bytes,
    estimate_task_count,
    get_slice_rows,
    get_task_rows,
)
from shapescan.plans.staging import StagedTable

GroupTotal = tuple[Callable[[Column], Column], Column]

_MAX_CUTS = 1 << 17
_MIN_CUTS_PER_GROUP = 2


class CutPoints(NamedTuple):
    """One row per oversized group with the sorted array ``_cuts``, and an upper bound on that array's length."""

    frame: DataFrame
    longest: int


def with_ranks(
    table: StagedTable,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    aggregates: Mapping[str, GroupTotal] | None = None,
    rank_filter: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Add ``n``, the group's total weight, and ``n_before``, the cumulative weight of preceding rows.

    Rows must be unique on ``keys`` and ``order_by`` combined. ``aggregates`` maps additional column names
    to an aggregate function (``sum``, ``min`` or ``max``) and the expression to aggregate over the group.

    ``rank_filter(n_before, weight)`` optionally selects the row ranges that need ranks; it can also
    reference ``n``. Rejected slices are neither shuffled nor sorted and get a null ``n_before``.
    """
    aggregates = {"n": (F.sum, weight), **(aggregates or {})}
    n_partitions = estimate_task_count(table.frame.sparkSession, table.n_rows)
    cut_points = compute_cut_points(table, keys, order_by)
    if cut_points is None:
        return _ranked(
            table.frame.repartition(n_partitions, *keys),
            keys,
            order_by,
            weight,
            aggregates,
        )

    slice_keys = [*keys, "_slice"]
    oversized_df = _assign_slices(table.frame, cut_points, keys, order_by, "inner")
    offsets = _offsets(oversized_df, keys, aggregates, rank_filter)
    sliced_df = _assign_slices(table.frame, cut_points, keys, order_by, "left")

    def rank_slices(df: DataFrame) -> DataFrame:
        local_ranks_df = _ranked(
            df.repartition(n_partitions, *slice_keys),
            slice_keys,
            order_by,
            weight,
            aggregates,
        )
        group_stats = {name: coalesce(f"_whole.{name}", name) for name in aggregates}
        group_stats["n_before"] = F.expr("n_before + coalesce(_whole.n_before, 0)")
        return (
            null_safe_join(local_ranks_df, offsets, slice_keys, "left")
            .withColumns(group_stats)
            .drop("_whole")
        )

    if rank_filter is None:
        return rank_slices(sliced_df)
    selected_df = null_safe_join(sliced_df, offsets, slice_keys, "left").filter(
        "coalesce(_whole.is_wanted, true)"
    )
    skipped_df = null_safe_join(oversized_df, offsets, slice_keys).filter(
        "NOT _whole.is_wanted"
    )
    skipped_df = skipped_df.withColumns(
        {name: col(f"_whole.{name}") for name in aggregates}
    )
    return rank_slices(selected_df.drop("_whole")).unionByName(
        skipped_df.drop("_whole"), allowMissingColumns=True
    )


def with_slices(
    table: StagedTable, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, which splits each oversized group into ranges that fit in one task."""
    cut_points = compute_cut_points(table, keys, order_by)
    if cut_points is None:
        return table.frame.withColumn("_slice", lit(0))
    return _assign_slices(table.frame, cut_points, keys, order_by, "left")


def compute_cut_points(
    table: StagedTable, keys: Sequence[str], order_by: Sequence[str]
) -> CutPoints | None:
    """Return the slice boundaries of oversized groups, or None if no group is oversized.

    One row in ``stride`` is sampled by hash as a cut point, so slices are balanced regardless of the
    value distribution. The stride grows with the table, keeping the count and total size of the cut
    points small enough to collect and broadcast.
    """
    spark = table.frame.sparkSession
    if table.n_rows <= get_task_rows(spark):
        return None
    stride = max(
        get_slice_rows(spark),
        table.n_rows // _MAX_CUTS,
        table.n_bytes // get_broadcast_bytes(spark),
    )
    is_cut_point = xxhash64(*keys, *order_by) <= ((1 << 64) - 1) // stride - (1 << 63)
    group_hash = xxhash64(struct(*keys).cast("string")).alias("_group")
    sampled = (
        table.frame.filter(is_cut_point)
        .select(*keys, group_hash, _sort_key(order_by).alias("_cut"))
        .toArrow()
        .sort_by("_group")
    )
    _, starts, counts = np.unique(
        sampled["_group"], return_index=True, return_counts=True
    )
    is_oversized = counts >= max(_MIN_CUTS_PER_GROUP, get_task_rows(spark) // stride)
    if not is_oversized.any():
        return None
    cut_point_lists = pa.ListArray.from_arrays(
        [*starts, len(sampled)], sampled["_cut"].combine_chunks()
    )
    group_cut_points = (
        sampled.select(list(keys))
        .take(starts)
        .append_column("_cuts", cut_point_lists)
        .filter(is_oversized)
    )
    return CutPoints(
        spark.createDataFrame(group_cut_points).withColumn(
            "_cuts", sort_array("_cuts")
        ),
        int(counts.max()),
    )


def _sort_key(order_by: Sequence[str]) -> Column:
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def _assign_slices(
    df: DataFrame,
    cut_points: CutPoints,
    keys: Sequence[str],
    order_by: Sequence[str],
    how: str,
) -> DataFrame:
    df = null_safe_join(df, broadcast(cut_points.frame), keys, how).withColumn(
        "_place", _sort_key(order_by)
    )
    sliced_df = with_bucket(
        df, "_slice", cut_points.longest, lambda k: f"get(_cuts, {k} - 1) <= _place"
    )
    return sliced_df.drop("_cuts", "_place")


def _offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, GroupTotal],
    rank_filter: Callable[[Column, Column], Column] | None,
) -> DataFrame:
    """Compute each slice's ``_whole`` struct: the weight of preceding slices and the group aggregates.

    There is about one slice per cut point, so the result is small. It is collected once so that every
    task sees the same sums.
    """
    partials_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(
            agg_fn(expr).alias(f"_part_{name}")
            for name, (agg_fn, expr) in aggregates.items()
        )
    )
    final_aggregates = {
        name: (agg_fn, col(f"_part_{name}")) for name, (agg_fn, _) in aggregates.items()
    }
    needs_rank = (
        rank_filter(col("n_before"), col("_part_n")) if rank_filter else lit(True)
    )
    offsets = _ranked(
        partials_df, keys, ["_slice"], col("_part_n"), final_aggregates
    ).select(
        *keys,
        "_slice",
        struct("n_before", *aggregates, needs_rank.alias("is_wanted")).alias("_whole"),
    )
    return broadcast(offsets.sparkSession.createDataFrame(offsets.toArrow()))


def _ranked(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    aggregates: Mapping[str, GroupTotal],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_stats = {
        name: agg_fn(expr).over(group_window)
        for name, (agg_fn, expr) in aggregates.items()
    }
    return df.withColumns(
        {"n_before": F.sum(weight).over(cumulative_window) - weight, **group_stats}
    )
