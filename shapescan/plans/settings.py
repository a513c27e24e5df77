"""Size limits, read from the Spark session config so they can be tuned per cluster."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SLICE_ROWS = "spark.shapescan.sliceRows"
BROADCAST_BYTES = "spark.shapescan.broadcastBytes"

_SLICES_PER_TASK = 16
_MIN_ROWS_PER_TASK = 4096
_MAX_TASKS = 100_000
_OPEN_COST = "spark.sql.files.openCostInBytes"
_SMALL_OPEN_COST = 64 << 10

_packing_sessions: list[SparkSession] = []
_packing_lock = threading.Lock()


def get_slice_rows(spark: SparkSession) -> int:
    """Return the average number of rows per slice of an oversized group."""
    return int(spark.conf.get(SLICE_ROWS, "16384"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the number of rows that one task can sort efficiently."""
    return _SLICES_PER_TASK * get_slice_rows(spark)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks needed to sort ``n_rows`` rows.

    Adaptive query execution sizes partitions by bytes, so it would use too few for a frequency
    table, whose narrow rows are cheap to shuffle but expensive to sort.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, min(_MAX_TASKS, n_rows // (1 << 20)))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost so scans pack up to about 2000 small files into each task.

    Does nothing if the session sets its own open cost. Spark's default of 4 MB per file would launch a
    task, and stage a file, for every 32 input files. Contexts may overlap across threads; the last to
    exit restores the default.
    """
    with _packing_lock:
        if (
            is_packing := spark in _packing_sessions
            or spark.conf.get(_OPEN_COST, None) is None
        ):
            spark.conf.set(_OPEN_COST, _SMALL_OPEN_COST)
            _packing_sessions.append(spark)
    try:
        yield
    finally:
        if is_packing:
            with _packing_lock:
                _packing_sessions.remove(spark)
                if spark not in _packing_sessions:
                    spark.conf.unset(_OPEN_COST)
