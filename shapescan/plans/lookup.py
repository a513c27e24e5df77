"""Many-to-one joins against a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from shapescan.plans.settings import get_broadcast_bytes
from shapescan.plans.staging import StagedTable

_MAX_HOT_KEYS = 8192


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    operators = {
        key: "<=>" if left.schema[key].nullable and right.schema[key].nullable else "="
        for key in keys
    }
    condition = expr(
        " AND ".join(
            f"{key} {operators[key]} {right_key}"
            for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def skew_aware_join(
    df: DataFrame,
    lookup: StagedTable,
    keys: Sequence[str],
    weight: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` to ``df`` without sending all rows of a hot key to one task.

    ``lookup`` has one row per key, and its ``weight`` column holds the number of rows with that key.
    It is broadcast if its measured size is small. Otherwise only the hot keys, those with over 1/8192 of
    the total weight, are broadcast, so there are fewer than 8192 of them. Their rows are not shuffled,
    and the remaining rows use a shuffle join that no key can dominate. Without ``weight``, skew
    handling for a large lookup table is left to adaptive query execution.
    """
    if lookup.fits_broadcast():
        return null_safe_join(df, broadcast(lookup.frame), keys, how)
    if weight is None:
        return null_safe_join(df, with_shuffle_join_hint(lookup), keys, how)
    total_weight = lookup.frame.agg(F.sum(weight)).first()[0] or 0
    hot_keys_df = lookup.frame.filter(
        col(weight) > max(1, total_weight / _MAX_HOT_KEYS)
    )
    hot_joined_df = null_safe_join(df, broadcast(hot_keys_df), keys)
    remaining_df = null_safe_join(
        df, broadcast(hot_keys_df.select(*keys)), keys, "left_anti"
    )
    return null_safe_join(
        remaining_df, with_shuffle_join_hint(lookup), keys, how
    ).unionByName(hot_joined_df)


def with_shuffle_join_hint(table: StagedTable) -> DataFrame:
    """Force a shuffle join: Spark estimates unpivoted data at its source's row count and might broadcast it.

    A shuffle hash join avoids a sort, but requires each partition of the table to fit in memory.
    """
    spark = table.frame.sparkSession
    partition_bytes = table.n_bytes / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return table.frame.hint(
        "shuffle_hash" if partition_bytes <= get_broadcast_bytes(spark) else "merge"
    )
