"""Materialize intermediate results to shared storage, collecting size metrics during the write.

A staged table survives executor loss and can be reused by downstream steps without
recomputation. Its size is known, so those steps can use it to choose an execution strategy.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import wraps
from inspect import signature
from pathlib import Path
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shapescan.functions.literals import quoted
from shapescan.plans.settings import get_broadcast_bytes, get_task_rows
from shapescan.sources.files import OwnFolder

_process_folders: dict[str, OwnFolder] = {}
_process_folders_lock = threading.Lock()
_scope_folder: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class StagedTable:
    """A DataFrame that is cheap to re-read, with its row count and uncompressed size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    observed: Mapping[str, Any] = field(default_factory=dict)

    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_broadcast_bytes(self.frame.sparkSession)

    def projected(self, frame: DataFrame, fanout: int = 1) -> StagedTable:
        """Wrap ``frame``, a narrow transformation of this table with at most ``fanout`` rows per input row."""
        return StagedTable(frame, self.n_rows * fanout, self.n_bytes * fanout)

    def union(self, other: StagedTable) -> StagedTable:
        """Union this table by name with ``other``, which must have the same columns."""
        return StagedTable(
            self.frame.unionByName(other.frame),
            self.n_rows + other.n_rows,
            self.n_bytes + other.n_bytes,
        )

    def reworked(self, frame: DataFrame) -> StagedTable:
        """Wrap ``frame``, a more expensive result of similar size, staging it only if it is large."""
        if self.n_rows <= get_task_rows(frame.sparkSession):
            return self.projected(frame)
        return stage(frame)


def stage(frame: DataFrame, **metrics: Column) -> StagedTable:
    """Eagerly write ``frame`` to scratch space, computing the ``metrics`` aggregates in the same pass."""
    spark, schema = frame.sparkSession, frame.schema
    path = scratch_path(spark, "stage")
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    frame.observe(
        observation, *_size_aggregates(schema), *aliased_metrics
    ).write.parquet(path)
    observed = observation.get
    staged_df = (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*map(_restore_nullability_sql, schema))
    )
    return StagedTable(staged_df, observed["n_rows"], observed["n_bytes"], observed)


def measure_table(df: DataFrame) -> StagedTable:
    """Compute the row count and size of an already materialized table."""
    return StagedTable(df, *df.agg(*_size_aggregates(df.schema)).first())


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing scratch scope ends, or else at process exit."""
    folder = _scope_folder.get() or _get_process_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique scratch path for a job's outputs."""
    return output_dir or scratch_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit. Write or collect results before the block ends."""
    with _new_scratch_scope(spark) as folder:
        try:
            yield
        finally:
            folder.remove()


def frees_scratch[**P](summarize: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame or ``Features`` operator whose result is much smaller than the data it stages.

    If the staged data exceeds the broadcast threshold, the result is materialized eagerly and the intermediate
    data is deleted, so that repeated calls outside a ``scratch_scope`` do not fill shared storage.
    """

    @wraps(summarize)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        source = signature(summarize).bind(*args, **kwargs).args[0]
        spark = (source if isinstance(source, DataFrame) else source.table).sparkSession
        with _new_scratch_scope(spark) as folder:
            result = summarize(*args, **kwargs)
        if folder.total_size() > get_broadcast_bytes(spark):
            result = stage(result).frame
            folder.remove()
        return result

    return wrapper


def resolve_scratch_root(checkpoint_dir: str | None, master: str) -> str:
    """Return the scratch root directory, falling back to the local temp directory only in local mode."""
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", master):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


@contextmanager
def _new_scratch_scope(spark: SparkSession) -> Iterator[OwnFolder]:
    folder = OwnFolder(spark, scratch_path(spark, "scope"))
    token = _scope_folder.set(folder)
    try:
        yield folder
    finally:
        _scope_folder.reset(token)


def _get_process_folder(spark: SparkSession) -> OwnFolder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    root = resolve_scratch_root(checkpoint_dir, sc.master)
    with _process_folders_lock:
        if root not in _process_folders:
            _process_folders[root] = OwnFolder(
                spark, f"{root}/shapescan-{uuid.uuid4().hex}"
            )
        return _process_folders[root]


@atexit.register
def _remove_process_folders() -> None:
    for folder in _process_folders.values():
        with suppress(Py4JError, OSError):
            folder.remove()


def _restore_nullability_sql(column: StructField) -> str:
    """Build SQL that restores non-nullable integer keys for faster joins; file reads make every column nullable."""
    name = quoted(column.name)
    return (
        f"coalesce({name}, 0) AS {name}"
        if column.dataType == IntegerType() and not column.nullable
        else name
    )


def _size_aggregates(schema: StructType) -> list[Column]:
    return [
        F.expr("count(1) AS n_rows"),
        F.expr(f"coalesce(sum({_row_bytes_sql(schema)}), 0) AS n_bytes"),
    ]


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL for a row or struct's size: 8 bytes per field, 8 for the null bitmap, plus variable-length data."""
    size_exprs = (
        _content_bytes_sql(prefix + quoted(column.name), column.dataType)
        for column in schema
    )
    return " + ".join([f"{8 * (len(schema) + 1)}L", *filter(None, size_exprs)])


def _content_bytes_sql(expr: str, data_type: DataType) -> str | None:
    """Build SQL for a value's size beyond its fixed 8 bytes, or return None for fixed-width types."""
    match data_type:
        case StringType() | BinaryType():
            return f"coalesce(octet_length({expr}), 0)"
        case StructType():
            return _row_bytes_sql(data_type, f"{expr}.")
        case MapType():
            key_bytes = _content_bytes_sql(
                f"map_keys({expr})", ArrayType(data_type.keyType)
            )
            return f"{key_bytes} + {_content_bytes_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
        case ArrayType() if element_bytes := _content_bytes_sql(
            "item", data_type.elementType
        ):
            return f"coalesce(aggregate({expr}, 0L, (total, item) -> total + 8 + {element_bytes}), 0)"
        case ArrayType():
            return f"8L * coalesce(array_size({expr}), 0)"
    return None
