"""Running totals over groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, shiftrightunsigned, xxhash64

from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import StagedTable, stage


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def with_offsets(
    table: StagedTable,
    value_col: str,
    sort_key: Column,
    by: Sequence[str],
    ties: Sequence[str],
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``value_col`` within each group, and the group's ``total``.

    Rows are ordered by ``sort_key``, which should be uniformly distributed over [0, 1), and then by ``ties``.
    That range is split into sqrt(row count) buckets. One window runs over a group's bucket subtotals and
    another over the rows of each bucket, so no window partition has to hold an entire group.
    """
    keys = [*by, "_stretch"]
    n_buckets = max(1, math.isqrt(table.n_rows))
    bucketed = table.frame.withColumn("_place", sort_key).withColumn(
        "_stretch", floor(col("_place") * n_buckets)
    )
    subtotals = bucketed.groupBy(*keys).agg(F.sum(value_col).alias("_subtotal"))
    group_window = Window.partitionBy(*by)
    base_offset = F.sum("_subtotal").over(group_window.orderBy("_stretch")) - col(
        "_subtotal"
    )
    bucket_offsets = stage(
        subtotals.select(
            *keys,
            base_offset.alias("_base"),
            F.sum("_subtotal").over(group_window).alias("total"),
        )
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy("_place", *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets = bucketed.withColumn(
        "offset", F.sum(value_col).over(bucket_window) - col(value_col)
    )
    joined = skew_aware_join(local_offsets, bucket_offsets, keys).withColumn(
        "offset", col("_base") + col("offset")
    )
    return joined.drop("_place", "_stretch", "_base")
