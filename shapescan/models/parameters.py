"""Helpers for passing fitted per-column parameters between the driver and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shapescan.functions.literals import double
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies


def lookup_by_feature(values_by_feature: Mapping[int, float | None]) -> Column:
    """Look up the value for each row's ``feature_no``, returning null if there is none."""
    values = (
        values_by_feature.get(feature_no)
        for feature_no in range(max(values_by_feature, default=0) + 1)
    )
    literals = ", ".join(
        "double(NULL)" if value is None else double(value) for value in values
    )
    return expr(f"get(array({literals}), feature_no)")


def create_parameter_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters that the optimizer treats as a local relation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def positive_frequencies(features: Features) -> Frequencies:
    """Build a frequency table that treats non-positive values as missing, since their logarithm is undefined."""
    values = features.values().withColumn("value", expr("if(value > 0, value, NULL)"))
    return Frequencies.counted(values, features.keys)
