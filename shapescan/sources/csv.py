"""Read CSV files of any schema with type inference, and write them losslessly."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, count, expr, posexplode, transform, when
from pyspark.sql.types import StructType

from shapescan.functions.fields import (
    FIELD_CLASSES,
    classify_field,
    is_integer,
    is_number,
    unless_missing,
)
from shapescan.functions.literals import quoted
from shapescan.functions.missing import nan_as_null
from shapescan.plans.settings import packing_small_files
from shapescan.plans.staging import stage
from shapescan.sources.csv_rows import read_rows
from shapescan.sources.files import replacing_own_output

# Use RFC 4180 quoting, and preserve whitespace and microsecond timestamp precision.
_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_ROWS_PER_FILE = 1_000_000
_INTEGER, _NUMBER, _BOOLEAN, _TEXT = 1, 2, 4, 8
_TYPE_BY_CLASS_MASK = {_INTEGER: "bigint", _BOOLEAN: "boolean"} | dict.fromkeys(
    [0, _NUMBER, _INTEGER | _NUMBER], "double"
)


class CsvScan(NamedTuple):
    """CSV scan result: typed records, plus the ``file_path``, ``row_text`` and ``reason`` of malformed rows."""

    records: DataFrame
    malformed: DataFrame
    n_malformed: int


def scan_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> CsvScan:
    """Parse headerless CSV files, naming columns by position. Pass exactly one of ``names`` or ``schema``.

    Short rows are padded with nulls, and all ``MISSING_MARKERS`` are read as null. Rows with too many fields
    or an unclosed quote are returned separately. Without a schema, each column is inferred from all its values
    as bigint, double, boolean or string. With a schema, a value that cannot be cast raises an error.
    """
    if (names is None) == (schema is None):
        raise ValueError("Give either the names of the fields or their schema")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = list(schema.names if schema else names)
    if not names or len({name.lower() for name in names}) < len(names):
        raise ValueError(f"The fields need different names, got {names}")
    with packing_small_files(spark):
        rows_df = read_rows(spark, path, len(names), multi_line)
        staged = stage(
            rows_df.withColumn("fields", transform("fields", unless_missing)),
            n_malformed=count("reason"),
        )
    valid_df = staged.frame.filter("reason IS NULL")
    types = (
        [field.dataType.simpleString() for field in schema]
        if schema
        else _infer_types(valid_df, len(names))
    )
    cast_exprs = (
        f"cast(get(fields, {i}) AS {types[i]}) AS {quoted(name)}"
        for i, name in enumerate(names)
    )
    malformed_df = staged.frame.filter("reason IS NOT NULL").drop("fields")
    return CsvScan(
        valid_df.selectExpr(*cast_exprs), malformed_df, staged.observed["n_malformed"]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Return the records from ``scan_csv``, raising ``ValueError`` if any row is malformed."""
    scan = scan_csv(spark, path, names, schema, multi_line)
    if scan.n_malformed:
        row = scan.malformed.first()
        raise ValueError(
            f"{scan.n_malformed} malformed rows; {row.file_path} has {row.reason}: {row.row_text[:200]!r}"
        )
    return scan.records


def _infer_types(df: DataFrame, n_fields: int) -> list[str]:
    values_df = df.select(posexplode("fields").alias("no", "text")).dropna()
    class_masks = dict(
        values_df.groupBy("no").agg(bit_or(_classify_value(col("text")))).collect()
    )
    return [
        _TYPE_BY_CLASS_MASK.get(class_masks.get(i, 0), "string")
        for i in range(n_fields)
    ]


def _classify_value(text: Column) -> Column:
    return (
        when(is_integer(text), _INTEGER)
        .when(is_number(text) | text.rlike(r"(?i)\A[+-]?inf(?:inity)?\z"), _NUMBER)
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), _BOOLEAN)
        .otherwise(_TEXT)
    )


def infer_field_types(
    df: DataFrame, n_fields: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count values by class and infer a type for each group and position in the ``fields`` string array.

    A field with any text value is inferred as string. A field with only missing values defaults to double.
    """
    inferred_type_expr = """CASE
        WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_number = 0 THEN 'bigint' ELSE 'double'
    END"""
    return (
        df.selectExpr(
            *group_cols, "fields", f"explode(sequence(1, {n_fields})) AS field_no"
        )
        .withColumn("text", expr("get(fields, field_no - 1)"))
        .withColumn("class", classify_field(col("text")))
        .groupBy(*group_cols, "field_no")
        .agg(
            *(expr(f"count_if(class = '{name}') AS n_{name}") for name in FIELD_CLASSES)
        )
        .withColumn("inferred_type", expr(inferred_type_expr))
    )


def write_csv(
    table: DataFrame, path: str, header: bool = True, partition_by: Sequence[str] = ()
) -> None:
    """Write a directory of UTF-8 CSV files, overwriting previous output. Null and NaN become empty fields.

    Rows per file are capped because a multiline CSV file is not splittable and is read by a single task.
    """
    cleaned_df = table.select(
        *(nan_as_null(field).alias(field.name) for field in table.schema)
    )
    writer = cleaned_df.write.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE)
    with replacing_own_output(table.sparkSession, path):
        writer.partitionBy(*partition_by).csv(path, mode="overwrite", header=header)


def write_small_csv(
    table: DataFrame, path: str, sort_cols: Sequence[str], drop_cols: Sequence[str] = ()
) -> None:
    """Write a single sorted CSV file without ``drop_cols``. Use for tables whose size is bounded by the schema."""
    write_csv(
        table.repartition(1).sortWithinPartitions(*sort_cols).drop(*drop_cols), path
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output that includes a header. Empty fields are read as null."""
    options = {name: value for name, value in _DIALECT.items() if name != "emptyValue"}
    return spark.read.options(**options).csv(
        path, schema, header=True, multiLine=True, mode="FAILFAST"
    )
