"""Feature scaling for classifier inputs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit, when, zip_with

from shapescan.functions.literals import double, quoted
from shapescan.functions.missing import is_finite
from shapescan.operators.frequencies import QUARTILES, Frequencies


class Scale(NamedTuple):
    """Scaling parameters for one column, applied as ``(value - centre) / unit``."""

    column: str
    centre: float
    unit: float


def fit_robust_scales(frequencies: Frequencies, columns: Sequence[str]) -> list[Scale]:
    """Compute each column's median and interquartile range (falling back to its standard deviation, then 1)."""
    stats = frequencies.describe(QUARTILES)
    rows = sorted(stats.selectExpr("feature_no", "median", "q3 - q1", "std").collect())
    return [
        Scale(name, median or 0.0, iqr or std or 1.0)
        for name, (_, median, iqr, std) in zip(columns, rows)
    ]


def standardize(scales: Sequence[Scale], limit: float = math.inf) -> Column:
    """Return an array of scaled values clipped to ``[-limit, limit]``. Missing and non-finite values become 0."""
    values = ", ".join(f"double({quoted(scale.column)})" for scale in scales)
    params = ", ".join(
        f"array({double(scale.centre)}, {double(scale.unit)})" for scale in scales
    )

    def scale_value(value: Column, scale: Column) -> Column:
        clipped = greatest(
            lit(-limit), least(lit(limit), (value - scale[0]) / scale[1])
        )
        return when(is_finite(value), clipped).otherwise(0.0)

    return zip_with(expr(f"array({values})"), expr(f"array({params})"), scale_value)
