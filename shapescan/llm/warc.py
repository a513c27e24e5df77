"""Read and write WARC (ISO 28500) records and files. DataFrames hold whole records in a binary ``record`` column."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Generator, Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from shapescan.llm.gzip_members import GZIP_MAGIC, GzipMemberReader, seek_member
from shapescan.llm.storage import (
    attempt_file_name,
    create_file,
    has_manifest,
    create_folder,
    open_file,
    read_manifest,
    repartition_by_file,
    write_manifest,
)
from shapescan.sources.files import require_input

Fields = list[tuple[str, str]]

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_BATCH_BYTES = 4 << 20
_MAX_LINE_BYTES = 1 << 20


def split_message(message: bytes) -> tuple[str, Fields, bytes]:
    """Split a WARC record or HTTP message into its start line, ordered header fields and body."""
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    start_line, *lines = _HEADER_CONTINUATION.sub(" ", text).split("\n")
    parts = (line.partition(":") for line in lines)
    return (
        start_line.strip(),
        [(name.strip(), value.strip()) for name, colon, value in parts if colon],
        b"".join(body),
    )


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lower-cased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC 1.1 record, omitting ``None`` fields and adding the ``Content-Length`` of ``block``."""
    lines = (
        f"{name}: {_escape_line_breaks(value)}\r\n"
        for name, value in fields
        if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            b"\r\n\r\n",
        ]
    )


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def is_digest_mismatch(expected: str | None, content: bytes) -> bool:
    """Return whether a base32 or hex digest fails to match ``content``. Missing or unsupported digests return False."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value != actual.hex() and value.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def record_id(name: str) -> str:
    """Derive a deterministic record ID from ``name``, so that reruns produce identical records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files at a path or glob pattern into ``file`` and ``record`` columns.

    Each file is streamed by one task. Bytes between records are skipped, and a truncated final record is
    returned as is. A corrupt section of a gzipped file produces one row with a null ``record``, and reading
    resumes at the next gzip member that starts a record. For a folder written by ``write_archives``, only
    committed files are read.
    """
    require_input(spark, path)
    if has_manifest(spark, path):
        manifest, folder = read_manifest(spark, path)
        files_df = manifest.select(concat(lit(f"{folder}/"), "file").alias("file"))
    else:
        files_df = (
            spark.read.format("binaryFile")
            .load(path)
            .select(col("_metadata.file_path").alias("file"))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with io.BufferedReader(open_file(uri), 1 << 20) as source:
                records = _records(source)
                while chunk := list(_take_until_byte_limit(records, _BATCH_BYTES)):
                    yield pa.record_batch(
                        {
                            "file": [uri] * len(chunk),
                            "record": pa.array(chunk, pa.binary()),
                        }
                    )

    return repartition_by_file(files_df).mapInArrow(
        read_partition, "file string, record binary"
    )


def write_archives(
    records: DataFrame, path: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write the non-null values of ``record`` into the new folder ``path``, and return its manifest.

    Each record is a separate gzip member, and files roll over after about ``file_bytes`` uncompressed bytes.
    """
    folder = create_folder(records.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = (record.as_py() for batch in batches for record in batch["record"])
        for file_index, first_record in enumerate(pending):
            name = attempt_file_name(file_index, ".warc.gz")
            n_records = 0
            with create_file(f"{folder}/{name}") as sink:
                for n_records, record in enumerate(
                    _take_until_byte_limit(chain([first_record], pending), file_bytes),
                    1,
                ):
                    sink.write(gzip.compress(record, compresslevel=6, mtime=0))
            yield pa.record_batch({"file": [name], "n_records": [n_records]})

    return write_manifest(
        records.select("record")
        .dropna()
        .mapInArrow(write_partition, "file string, n_records long"),
        path,
    )


def parse_content_length(fields: dict[str, str]) -> int | None:
    length = fields.get("content-length", "")
    return int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None


def _escape_line_breaks(value: str) -> str:
    return (
        value.translate(_LINE_BREAK_ESCAPES)
        if "\r" in value or "\n" in value
        else value
    )


def _take_until_byte_limit(
    records: Iterator[bytes | None], remaining_bytes: int
) -> Iterator[bytes | None]:
    for record in records:
        yield record
        remaining_bytes -= len(record or b"")
        if remaining_bytes <= 0:
            return


def _records(source: io.BufferedReader) -> Iterator[bytes | None]:
    is_gzipped = source.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
    truncated_record = yield from (
        _read_gzip_records if is_gzipped else _read_complete_records
    )(source)
    if truncated_record:
        yield truncated_record


def _read_gzip_records(source: BinaryIO) -> Generator[bytes | None, None, bytes]:
    """Yield records from a gzip stream, with ``None`` for each corrupt section.

    Reading a corrupt member may consume later members, so recovery scans from just after its start.
    """
    while True:
        reader = GzipMemberReader(source)
        truncated_record = yield from _read_complete_records(
            io.BufferedReader(reader, 1 << 20)
        )
        has_next_member = seek_member(source, reader.last_start + 1, b"WARC/")
        if has_next_member or reader.is_damaged:
            yield None
        if not has_next_member:
            return b"" if reader.is_damaged else truncated_record


def _read_complete_records(source: BinaryIO) -> Generator[bytes, None, bytes]:
    """Yield complete records, then return the truncated final record, or empty bytes if there is none."""
    record = bytearray()
    while line := source.readline(_MAX_LINE_BYTES):
        if record or line.startswith(b"WARC/"):
            record += line
        if record and not line.strip(b"\r\n"):
            end = len(record) + (
                parse_content_length(fields_to_dict(split_message(bytes(record))[1]))
                or 0
            )
            while len(record) < end and (
                chunk := source.read(min(_BATCH_BYTES, end - len(record)))
            ):
                record += chunk
            if len(record) < end:
                break
            yield bytes(record) + b"\r\n\r\n"
            record.clear()
    return bytes(record)
