"""Direct binary file I/O from Spark tasks, on any filesystem that PyArrow supports.

Each task attempt writes uniquely named files, and Spark commits a manifest listing the files from
successful attempts. Files left behind by failed or speculative attempts are therefore never read.
"""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shapescan.sources.files import Location, OwnFolder

_MANIFEST = "manifest"
_MAX_TASKS = 100_000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create ``path``, which must not exist yet, and return its URI."""
    return OwnFolder(spark, path).uri()


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Return a file name unique to the current task attempt and ``file_index``. Names sort by partition."""
    task = TaskContext.get()
    return f"{task.partitionId():07d}-{file_index:05d}-{task.taskAttemptId()}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def write_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Run the job behind ``manifest``, commit its rows (one per ``file``) and return the committed manifest."""
    manifest.write.parquet(f"{path}/{_MANIFEST}")
    return manifest.sparkSession.read.parquet(f"{path}/{_MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Return the committed manifest and the URI of the folder containing its files."""
    return spark.read.parquet(f"{path}/{_MANIFEST}"), Location(spark, path).uri()


def has_manifest(spark: SparkSession, path: str) -> bool:
    return Location(spark, path).holds(_MANIFEST)


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest to about one task per file, since its rows are small but expensive to process."""
    return manifest.repartitionByRange(
        min(_MAX_TASKS, max(1, manifest.count())), "file"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and path, mapping Hadoop's ``s3a`` and ``s3n`` schemes to ``s3``."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
