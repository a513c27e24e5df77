"""Calculations built from chained projections, which whole-stage codegen fuses into one loop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit


def with_non_inlined_column(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that downstream filters reference instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projection's expressions. When each step
    in a chain references the previous one several times, the predicate grows exponentially. Filters are
    never pushed below the generator that produces their column, so ``explode`` acts as a pushdown barrier.
    """
    return df.withColumn(name, explode(array(column)))


def with_bucket(
    df: DataFrame, name: str, n_bounds: int, bound_predicate: Callable[[str], str]
) -> DataFrame:
    """Add the bucket index as column ``name``, by binary search over ``n_bounds`` ascending bounds.

    ``bound_predicate(k)`` returns the SQL condition for a row being at or above bound ``k`` (1-based).
    The bucket index is the number of bounds for which it holds.
    """
    df = df.withColumn(name, lit(0))
    for power in reversed(range(n_bounds.bit_length())):
        probe = f"({name} + {1 << power})"
        df = df.withColumn(
            name,
            expr(
                f"if({probe} <= {n_bounds} AND {bound_predicate(probe)}, {probe}, {name})"
            ),
        )
    return with_non_inlined_column(df, name, col(name))
