"""Separate groups that fit in a single task from oversized groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType

from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import stage


def split_by_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with at most ``max_rows`` rows and larger groups (None if there are none).

    Computing group sizes reads only the key columns. The min/max range of the large groups' integer keys
    is pushed down to their scan, which enables data skipping on tables clustered by such a key.
    """
    integer_keys = [
        key for key in keys if isinstance(df.schema[key].dataType, IntegralType)
    ]
    key_bounds = {
        f"{agg}_{key}": expr(f"{agg}({key})")
        for key in integer_keys
        for agg in ("min", "max")
    }
    large_groups = stage(
        df.groupBy(*keys).agg(expr("count(1) AS _size")).filter(f"_size > {max_rows}"),
        **key_bounds,
    )
    if not large_groups.n_rows:
        return df, None
    small_groups_df = skew_aware_join(df, large_groups, keys, "_size", "left").filter(
        "_size IS NULL"
    )
    for key in integer_keys:
        in_range = col(key).between(
            large_groups.observed[f"min_{key}"], large_groups.observed[f"max_{key}"]
        )
        df = df.filter(in_range | col(key).isNull())
    return small_groups_df.drop("_size"), skew_aware_join(
        df, large_groups, keys, "_size"
    ).drop("_size")
