"""Missing value handling. Spark skips nulls automatically but treats NaN as larger than any other number."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from shapescan.functions.literals import quoted


def is_finite(column: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return F.abs(column) < math.inf


def finite_or_null(column: Column) -> Column:
    return when(is_finite(column), column)


def nan_as_null(field: StructField) -> Column:
    """Return the column with NaN replaced by null. Non-floating-point columns are unchanged."""
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return expr(f"if(isnan({name}), NULL, {name})")
    return expr(name)
