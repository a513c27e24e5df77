"""Result storage: Parquet directories that are overwritten in full, by partition, or by version."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import StructType

from shapescan.sources.files import (
    Location,
    OwnFolder,
    claim_output_dir,
    replacing_own_output,
)

_VERSION_FOLDER = re.compile(r"stored_version=(\d+)-(all|add)-[0-9a-f]+")
_FOLD = "stored_fold"
_SMALL_FILE_BYTES = 8 << 20
_FOLDED_FILE_BYTES = 64 << 20


def replace_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite any previous output with ``table`` and return the stored copy."""
    with replacing_own_output(table.sparkSession, path):
        table.write.parquet(path, mode="overwrite")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all other partitions unchanged."""
    claim_output_dir(df.sparkSession, path)
    writer = df.hint("rebalance", partition_column).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)


class DatePartitionedTable:
    """An append-only table partitioned by the date column ``day``.

    An interrupted ``add`` may leave a partial write, so callers must use a key to find the missing rows.
    A partition with more than ``fold_after`` excess small files is compacted into a few large ones. The compacted
    copy is the partition's next generation (``fold``) and becomes visible once complete. Concurrent writers
    are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, day: str, fold_after: int = 16
    ) -> None:
        self._spark = spark
        self._path = path
        self._day = day
        self._fold_after = fold_after
        self._written: dict[str, OwnFolder] = {}

    def read(self, days: Iterable[str], schema: StructType) -> DataFrame:
        """Read the partitions for ``days`` without listing any other partition directories."""
        paths = (self._folder(day, self._current_fold(day)) for day in days)
        existing_paths = [
            path for path in paths if Location(self._spark, path).exists()
        ]
        reader = self._spark.read.schema(schema).options(
            **{"basePath": self._path} if existing_paths else {}
        )
        return reader.parquet(*existing_paths).drop(_FOLD)

    def add(self, df: DataFrame, days: Iterable[str]) -> None:
        """Append ``df``. Every row must belong to one of ``days``."""
        generations = {day: self._current_fold(day) for day in days}
        generation_map = from_json(lit(json.dumps(generations)), "map<string,int>")
        output_df = df.withColumn(_FOLD, generation_map[col(self._day).cast("string")])
        output_df.hint("rebalance", self._day).write.parquet(
            self._path, mode="append", partitionBy=[self._day, _FOLD]
        )
        for day, generation in generations.items():
            self._fold_if_scattered(day, generation)

    def _fold_if_scattered(self, day: str, fold: int) -> None:
        path = self._folder(day, fold)
        location = Location(self._spark, path)
        if (
            not location.exists()
            or (n_excess_files := location.n_files() - self._fold_after) <= 0
        ):
            return
        n_bytes = location.total_size()
        if n_excess_files <= n_bytes // _SMALL_FILE_BYTES:
            return
        compacted_dir = OwnFolder(
            self._spark, self._folder(day, max(self._folds(day)) + 1)
        )
        _write_with_success_marker(
            self._spark.read.parquet(path).coalesce(1 + n_bytes // _FOLDED_FILE_BYTES),
            compacted_dir,
        )
        if day in self._written:
            self._written[day].remove()
        self._written[day] = compacted_dir

    def _folder(self, day: str, fold: int) -> str:
        return f"{self._path}/{self._day}={day}/{_FOLD}={fold}"

    def _folds(self, day: str) -> list[int]:
        names = Location(self._spark, f"{self._path}/{self._day}={day}").names()
        return [
            int(name.removeprefix(f"{_FOLD}="))
            for name in names
            if not name.startswith(("_", "."))
        ]

    def _current_fold(self, day: str) -> int:
        compacted_generations = sorted(filter(None, self._folds(day)), reverse=True)
        return next(
            (
                gen
                for gen in compacted_generations
                if Location(self._spark, self._folder(day, gen)).holds("_SUCCESS")
            ),
            0,
        )


def _write_with_success_marker(df: DataFrame, output_dir: OwnFolder) -> None:
    """Write ``df`` to ``output_dir``, with a ``_SUCCESS`` marker once the write completes."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        output_dir.path, mode="append"
    )


class _Version(NamedTuple):
    number: int
    is_complete: bool
    path: str


class VersionedTable:
    """A table that is updated through atomic, numbered versions.

    Each version is a new subdirectory containing either appended rows or a full snapshot, and is
    committed once Spark writes its success marker. An interrupted write therefore leaves the previous
    version readable. Writes at or below the latest committed version are skipped, which makes replays
    idempotent. Concurrent writers are not supported.

    If ``fold`` is given, an append that finds more than ``fold_after`` active subdirectories uses it to
    compact all rows into a single snapshot, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        fold_after: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._fold = fold
        self._fold_after = fold_after
        self._schema: StructType | None = None
        self._written: list[tuple[int, OwnFolder]] = []

    def last_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        versions = self._current_versions()
        return versions[0].number if versions else None

    def exists(self) -> bool:
        return self.last_version() is not None

    def read(self) -> DataFrame:
        """Read the table as of the latest committed version."""
        versions = self._current_versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored at {self._path} yet")
        reader = self._spark.read.option("basePath", self._path)
        reader = reader if self._schema is None else reader.schema(self._schema)
        return reader.parquet(*(version.path for version in versions)).drop(
            "stored_version"
        )

    def replace(self, table: DataFrame, version: int | None = None) -> None:
        """Write ``table`` as a full snapshot. The previous contents stay on disk for in-flight readers."""
        previous_versions = self._current_versions()
        if self._write(table, version, "all") and previous_versions:
            self._remove_own_versions(below=previous_versions[-1].number)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` as ``version``, which defaults to the next version number."""
        if self._fold and len(self._current_versions()) > self._fold_after:
            self.replace(self._fold(self.read().unionByName(df)), version)
        else:
            self._write(df, version, "add")

    def _write(self, df: DataFrame, version: int | None, kind: str) -> bool:
        last_version = self.last_version()
        next_version = 0 if last_version is None else last_version + 1
        target_version = next_version if version is None else version
        if target_version < next_version:
            return False
        version_dir = OwnFolder(
            self._spark,
            f"{self._path}/stored_version={target_version}-{kind}-{uuid.uuid4().hex[:8]}",
        )
        _write_with_success_marker(df, version_dir)
        self._written.append((target_version, version_dir))
        self._schema = df.schema
        return True

    def _remove_own_versions(self, below: int) -> None:
        while self._written and self._written[0][0] < below:
            self._written.pop(0)[1].remove()

    def _current_versions(self) -> list[_Version]:
        """Return the committed versions that make up the current table, newest first."""
        location = Location(self._spark, self._path)
        matches = filter(None, map(_VERSION_FOLDER.fullmatch, location.names()))
        versions: list[_Version] = []
        for match in sorted(matches, key=lambda match: -int(match[1])):
            if location.holds(f"{match[0]}/_SUCCESS"):
                versions.append(
                    _Version(
                        int(match[1]), match[2] == "all", f"{self._path}/{match[0]}"
                    )
                )
                if versions[-1].is_complete:
                    break
        return versions
