"""Column-wise scans of wide tables, for more effective partial aggregation before the shuffle.

A task that unpivots entire rows sees only a few values per group and feature. These contain few
duplicates, so it shuffles nearly one row per value. A task that reads the same number of values
from a single column covers many more rows, and shuffles each distinct value only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shapescan.operators.columns import select_columns
from shapescan.operators.features import Features
from shapescan.plans.staging import stage

# Each scan is planned and compiled separately, so short or very wide tables read several columns per scan.
_MIN_SCANS, _MAX_SCANS = 8, 64
# Spark would run a union of single-partition scans as one task.
_MIN_TASKS_PER_SCAN = 2


def stage_columnar(features: Features) -> Features:
    """Stage the group and feature columns once so that each column can be scanned independently.

    Useful when there are many groups with repeated values, such as limited-precision measurements.
    Columns other than groups and features are dropped.
    """
    if len(features.value_columns) < 2:
        return features
    columns = list(dict.fromkeys([*features.by, *features.names]))
    staged_df = stage(select_columns(features.table, columns)).frame
    return _ColumnarFeatures(
        staged_df, features.by, features.names, len(staged_df.inputFiles())
    )


@dataclass(frozen=True)
class _ColumnarFeatures(Features):
    """Features of a staged table written by ``n_parts`` tasks and read back by at least as many."""

    n_parts: int

    def raw_values(self, carry: Sequence[str] = (), padded: bool = False) -> DataFrame:
        n_scans = max(_MIN_SCANS, self.n_parts // _MIN_TASKS_PER_SCAN)
        cols_per_scan = max(
            len(self.names) // n_scans, math.ceil(len(self.names) / _MAX_SCANS)
        )
        df = self.table.coalesce(
            max(
                _MIN_TASKS_PER_SCAN,
                math.ceil(self.n_parts * cols_per_scan / len(self.names)),
            )
        )
        scans = (
            Features(df, self.by, self.names[start : start + cols_per_scan])
            .raw_values(carry, padded)
            .withColumn("feature_no", col("feature_no") + start)
            for start in range(0, len(self.names), cols_per_scan)
        )
        return reduce(DataFrame.union, scans)
