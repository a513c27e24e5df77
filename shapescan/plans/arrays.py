"""Executor-side NumPy helpers for the few steps that SQL cannot express, or only with one expression per term."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shapescan.plans.staging import StagedTable

_CHUNK_LENGTH = 1 << 16
_SMALL_TABLE_MAX_ROWS = 1 << 24
_CHUNK_SCHEMA = "piece int, numbers binary"


def register_module_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack a batch's numeric and fixed-length array columns into a float matrix, with NaN for null."""
    flat_columns = (
        column.flatten() if pa.types.is_list(column.type) else column
        for column in batch.columns
    )
    return np.hstack(
        [
            array.to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            for array in flat_columns
        ],
        dtype=float,
    )


def sum_over_rows(
    table: StagedTable,
    shape: tuple[int, ...],
    batch_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn(matrix)``, an array of a fixed ``shape``, over all batches of numeric rows.

    Each task computes a partial sum. Unless both the table and the array are small, the partial sums
    are aggregated in chunks on the cluster, so only the total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(as_matrix(batch))
        for chunk_index, start in enumerate(range(0, total.size, _CHUNK_LENGTH)):
            yield _piece(chunk_index, total.ravel()[start : start + _CHUNK_LENGTH])

    total = np.zeros(shape).ravel()
    chunks_df = table.frame.mapInArrow(sum_partition, _CHUNK_SCHEMA)
    if total.size > _CHUNK_LENGTH or table.n_rows > _SMALL_TABLE_MAX_ROWS:
        chunks_df = chunks_df.groupBy("piece").applyInArrow(_sum_chunks, _CHUNK_SCHEMA)
    for chunk_index, chunk_bytes in chunks_df.collect():
        total[
            chunk_index * _CHUNK_LENGTH : (chunk_index + 1) * _CHUNK_LENGTH
        ] += np.frombuffer(chunk_bytes)
    return total.reshape(shape)


def deduplicate_within_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id within each Arrow batch.

    Streaming ``dropDuplicates`` shuffles every input row, so all duplicates of a hot key would go to
    one task. Deduplicating before the shuffle has the same effect as partial aggregation in a batch query.
    """

    def keep_first_per_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch[id_column].to_numpy(zero_copy_only=False), return_index=True
                )[1]
            )

    return df.mapInArrow(keep_first_per_id, df.schema)


def _piece(chunk_index: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"piece": pa.array([chunk_index], pa.int32()), "numbers": [values.tobytes()]}
    )


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        chunk_index = batch["piece"][0].as_py()
        total = total + sum(
            np.frombuffer(chunk_bytes.as_buffer()) for chunk_bytes in batch["numbers"]
        )
    yield _piece(chunk_index, total)
