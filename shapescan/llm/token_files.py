"""Token id storage in seekable Zstandard files, with random access to individual documents.

Each document is one frame: its token ids followed by the EOS id as little-endian integers, two bytes each if
the vocabulary fits and four otherwise. A skippable metadata frame lists the document ids, and the seek table
comes last. Running ``zstd -d`` on the files in manifest order therefore produces the raw token stream.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from shapescan.llm.buffers import (
    split_at_offsets,
    split_batches,
    lengths_to_offsets,
    iter_slices_by_size,
)
from shapescan.llm.seekable import SeekableReader, SeekableWriter
from shapescan.llm.storage import (
    attempt_file_name,
    create_file,
    create_folder,
    open_file,
    read_manifest,
    repartition_by_file,
    write_manifest,
)
from shapescan.llm.texts import document_id, document_text, text_key
from shapescan.llm.token_encoder import TokenEncoder

_ENCODE_BATCH_BYTES = 4 << 20
_MAX_DOCUMENTS_PER_FILE = 1 << 20
_MANIFEST_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        *(
            (name, pa.int64())
            for name in ("first_id", "last_id", "n_documents", "n_tokens")
        ),
    ]
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    file_tokens: int = 1 << 27,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each full text, write it to the new folder ``path`` in ``doc_id`` order, and return the manifest.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, and rows that share an id are all
    written, ordered by text hash. Each task streams one ``doc_id`` range into files that roll over after
    about ``file_tokens`` tokens. The manifest records each file's ``start`` offset in the overall token stream.
    """
    encoder = TokenEncoder(
        Path(tokenizer_path).read_text(encoding="utf-8"), special_as_text
    )
    if not 0 <= end_id < encoder.n_ids:
        raise ValueError(
            f"The end id {end_id} is not one of the tokenizer's {encoder.n_ids} ids"
        )
    eos_bytes = np.array([end_id], encoder.dtype).tobytes()
    folder = create_folder(docs.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (doc_id, ids + eos_bytes)
            for batch in split_batches(batches, size=_ENCODE_BATCH_BYTES)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]).to_pylist()
            )
        )
        for file_index, first_doc in enumerate(documents):
            name = attempt_file_name(file_index, ".zst")
            yield _write_file(
                folder, name, chain([first_doc], documents), encoder.dtype, file_tokens
            )

    sort_cols = "doc_id", "text_key"
    partitioned_df = docs.select(
        document_id(), text_key(), document_text()
    ).repartitionByRange(*sort_cols)
    files = partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
        write_partition,
        "file string, first_id long, last_id long, n_documents long, n_tokens long",
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    return write_manifest(files.withColumn("start", start), path)


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or only those in ``doc_ids``.

    Files whose id range contains no requested id are pruned. Only the requested frames are fetched and
    decompressed, and a corrupt frame raises ``CorruptFileError``.
    ``ids`` is an array or, if ``packed``, binary with four little-endian bytes per token id.
    """
    manifest, folder = read_manifest(spark, path)
    requested_ids = (
        None if doc_ids is None else np.unique(np.array(list(doc_ids), np.int64))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids_in_range = (
                None
                if requested_ids is None
                else _get_ids_in_range(
                    requested_ids, entry["first_id"], entry["last_id"]
                )
            )
            yield from _read_file(
                f"{folder}/{entry['file']}", entry["start"], ids_in_range, packed
            )

    def overlaps_requested_ids(first_ids: pa.Array, last_ids: pa.Array) -> pa.Array:
        id_ranges = zip(first_ids.to_pylist(), last_ids.to_pylist())
        return pa.array(
            [bool(_get_ids_in_range(requested_ids, *bounds)) for bounds in id_ranges],
            pa.bool_(),
        )

    if requested_ids is not None:
        manifest = manifest.filter(
            arrow_udf(overlaps_requested_ids, "boolean")("first_id", "last_id")
        )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return repartition_by_file(manifest).mapInArrow(read_partition, schema)


def _write_file(
    folder: str,
    name: str,
    documents: Iterator[tuple[int | None, bytes]],
    dtype: np.dtype,
    file_tokens: int,
) -> pa.RecordBatch:
    doc_ids, n_tokens = [], 0
    with create_file(f"{folder}/{name}") as sink:
        writer = SeekableWriter(sink)
        for doc_id, ids in documents:
            writer.add(ids)
            doc_ids.append(doc_id)
            n_tokens += len(ids) // dtype.itemsize
            if n_tokens >= file_tokens or len(doc_ids) == _MAX_DOCUMENTS_PER_FILE:
                break
        writer.finish(json.dumps({"dtype": dtype.str, "doc_ids": doc_ids}).encode())
    return pa.record_batch(
        [[name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [n_tokens]],
        _MANIFEST_SCHEMA,
    )


def _get_ids_in_range(
    sorted_ids: np.ndarray, first_id: int | None, last_id: int | None
) -> set[int]:
    start = 0 if first_id is None else np.searchsorted(sorted_ids, first_id)
    end = 0 if last_id is None else np.searchsorted(sorted_ids, last_id, "right")
    return set(sorted_ids[start:end].tolist())


def _read_file(
    uri: str, start: int, requested_ids: set[int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    with open_file(uri) as source:
        reader = SeekableReader(source)
        metadata = json.loads(reader.note)
        dtype = np.dtype(metadata["dtype"])
        doc_ids = pa.array(metadata["doc_ids"], pa.int64())
        n_tokens = reader.sizes // dtype.itemsize
        starts = start + lengths_to_offsets(n_tokens)
        frame_indices = np.flatnonzero(
            [
                requested_ids is None or doc_id in requested_ids
                for doc_id in metadata["doc_ids"]
            ]
        )
        frames = reader.frames(frame_indices)
        for chunk in iter_slices_by_size(reader.sizes[frame_indices]):
            indices = frame_indices[chunk]
            flat_ids = np.frombuffer(
                b"".join(islice(frames, len(indices))), dtype
            ).astype("<i4")
            offsets = lengths_to_offsets(n_tokens[indices])
            if packed:
                ids = split_at_offsets(flat_ids.view(np.uint8), 4 * offsets).cast(
                    pa.binary()
                )
            else:
                ids = pa.ListArray.from_arrays(offsets, flat_ids)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(indices),
                    "start": starts[indices],
                    "n_tokens": n_tokens[indices],
                    "ids": ids,
                }
            )
