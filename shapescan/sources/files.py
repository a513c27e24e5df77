"""Directory operations on any file system supported by Spark (local, HDFS, object stores)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_OWNERSHIP_MARKER = "_SHAPESCAN"


class Location:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._apache = spark._jvm.org.apache
        self._new_path = self._apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme and authority that other libraries require."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def matches_anything(self) -> bool:
        """Return whether the path or glob pattern matches at least one file or directory."""
        return len(self._files.globStatus(self._path) or ()) > 0

    def holds(self, relative_path: str) -> bool:
        return self._files.exists(self._new_path(self._path, relative_path))

    def file_size(self) -> int:
        """Return the size in bytes if the path is a file, otherwise 0."""
        status = self._files.getFileStatus(self._path)
        return status.getLen() if status.isFile() else 0

    def total_size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def n_files(self) -> int:
        """Return the number of files at or below this path."""
        return self._files.getContentSummary(self._path).getFileCount()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file, which bounds its read parallelism."""
        footer = self._apache.parquet.hadoop.ParquetFileReader.readFooter(
            self._files.getConf(), self._path
        )
        return footer.getBlocks().size()

    def names(self) -> list[str]:
        """Return the names of this directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file in this directory."""
        with closing(self._files.open(self._new_path(self._path, name))) as stream:
            return self._apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create(self._new_path(self._path, name))) as stream:
            stream.write(text.encode())


class OwnFolder(Location):
    """A directory created by this process. These are the only directories the library can delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} already exists")
        self._files.mkdirs(self._path)
        self.path = path

    def remove(self) -> None:
        self._files.delete(self._path, True)


def require_input(spark: SparkSession, path: str) -> None:
    if not Location(spark, path).matches_anything():
        raise FileNotFoundError(f"No input found at {path}")


def claim_output_dir(spark: SparkSession, path: str) -> None:
    """Mark a new or empty directory as safe for partition overwrites. Reject a non-empty, unmarked directory.

    The ownership marker is written before any data, so a job interrupted at any point can resume there.
    """
    location = Location(spark, path)
    if not location.holds(_OWNERSHIP_MARKER):
        if unowned_names := sorted(location.names()):
            raise FileExistsError(
                f"{path} holds {unowned_names[:3]}, which is not earlier output; choose another folder"
            )
        location.write_text(_OWNERSHIP_MARKER, "")


@contextmanager
def replacing_own_output(spark: SparkSession, path: str) -> Iterator[None]:
    """Prevent an overwrite of ``path`` from deleting data that this library did not write.

    A marker file records the directory's entries after each write. A directory with any entry not listed
    in its marker raises ``FileExistsError``, even if Spark wrote that entry.
    """
    location = Location(spark, path)
    names = set(location.names())
    owned_names = (
        {_OWNERSHIP_MARKER, *location.read_text(_OWNERSHIP_MARKER).split("/")}
        if _OWNERSHIP_MARKER in names
        else set()
    )
    if unowned_names := sorted(names - owned_names):
        raise FileExistsError(
            f"{path} holds {unowned_names[:3]}, which is not earlier output; choose another folder"
        )
    try:
        yield
    finally:
        location.write_text(_OWNERSHIP_MARKER, "/".join(location.names()))
