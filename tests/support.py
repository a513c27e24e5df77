"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shapescan.sources import stores
from shapescan.sources.files import OwnFolder

NAN = math.nan
INF = math.inf


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from the rows, repartitioned so that partial results have to be merged."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
    return df.repartition(partitions)


def make_wide_table(
    spark: SparkSession, columns: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Create a DataFrame of double columns, padding shorter columns with nulls."""
    schema = ", ".join(f"`{name}` double" for name in columns)
    return table(spark, schema, zip_longest(*columns.values()))


def by(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    """Inject a failure before a write to the named versioned table, and assert that the block triggers it."""

    def create_folder_or_fail(spark: SparkSession, path: str) -> OwnFolder:
        if Path(path).parent.name == table_name:
            raise InterruptedError("stopped on purpose")
        return OwnFolder(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(stores, "OwnFolder", create_folder_or_fail)
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan)
        yield plans


@contextmanager
def shuffled_rows() -> Iterator[list[float]]:
    """Capture each shuffle's row count, to three significant digits, for Parquet writes inside the block."""
    counts = []
    original_write = DataFrameWriter.parquet

    def capture_shuffle_counts(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        original_write(writer, *args, **kwargs)
        writer._df.collect()
        matches = re.findall(
            r"ShuffleQueryStage \(\d+\), Statistics\(.*?rowCount=([\d.E+]+)",
            get_physical_plan(writer._df),
        )
        counts.extend(map(float, matches))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_shuffle_counts)
        yield counts


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(plan: str) -> set[str]:
    """Return the names of all shuffled columns in a plan from ``get_physical_plan``."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        name for columns in exchange_inputs for name in re.findall(r"(\w+)#", columns)
    }


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def is_close(actual: object, expected: object, tolerance: float = 1e-9) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


class _Optional(str):
    """Marker for the name of a field that may be absent from a row."""


def optional(statistics: Mapping[str, object]) -> dict[str, object]:
    """Mark statistics as optional for ``assert_fields``, since each result contains only a subset of them."""
    return {_Optional(name): value for name, value in statistics.items()}


def assert_fields(
    row: Row, expected: Mapping[str, object], tolerance: float = 1e-9
) -> None:
    """Assert that ``row`` has the ``expected`` field values. Only fields marked ``optional`` may be absent."""
    missing = [
        name
        for name in expected
        if name not in row.asDict() and not isinstance(name, _Optional)
    ]
    assert not missing, f"{row} lacks {missing}"
    common = [name for name in row.asDict() if name in expected]
    diffs = {
        name: (row[name], expected[name])
        for name in common
        if not is_close(row[name], expected[name], tolerance)
    }
    assert common and not diffs, f"{diffs} in {row}"


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles within ``tolerance``."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    actual, expected = sorted(map(tuple, actual), key=sort_key), sorted(
        map(tuple, expected), key=sort_key
    )
    diffs = [
        pair for pair in zip_longest(actual, expected) if not is_close(*pair, tolerance)
    ]
    assert (
        not diffs
    ), f"{len(actual)} rows, expected {len(expected)}; first differences: {diffs[:2]}"


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``.

    Statistics propagation is disabled because Parquet statistics omit NaN, so DuckDB would infer that ``isnan`` is
    always false.
    """
    connection = duckdb.connect(
        config={"disabled_optimizers": "statistics_propagation"}
    )
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    with open_tables(data_dir) as connection:
        expected = connection.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(df.collect(), expected.fetchall(), tolerance)
