"""Split a stored feed into incremental batches by its ``received_at`` column."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date, trunc


def filter_received_between(
    df: DataFrame, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Return rows where ``after < received_at <= until``. A bound of None is ignored."""
    for operator, bound in ((">", after), ("<=", until)):
        if bound is not None:
            df = df.filter(
                f"received_at {operator} TIMESTAMP_NTZ '{bound.isoformat()}'"
            )
    return df


def period_start(date_col: Column, period: str) -> Column:
    """Truncate ``date_col`` to the start of its calendar ``period`` (day, week, month or year)."""
    if period not in ("day", "week", "month", "year"):
        raise ValueError(f"Unknown period {period!r}; use day, week, month or year")
    return date_col if period == "day" else trunc(date_col, period)


def get_batch_cutoffs(df: DataFrame, period: str) -> list[datetime]:
    """Return the latest ``received_at`` of each non-empty calendar ``period``, in ascending order."""
    cutoffs_df = df.groupBy(period_start(to_date("received_at"), period)).agg(
        F.max("received_at").cast("timestamp_ntz").alias("last_arrival")
    )
    return sorted(row.last_arrival for row in cutoffs_df.collect())


def iter_incremental_batches(df: DataFrame, period: str) -> Iterator[DataFrame]:
    """Yield one batch per calendar ``period`` of ``received_at``, in chronological order."""
    cutoffs = get_batch_cutoffs(df, period)
    for after, until in zip([None, *cutoffs], cutoffs):
        yield filter_received_between(df, after, until)
