"""Flat byte buffers for processing text batches in NumPy without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 19


def iter_chunk_slices(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each at most ``size`` bytes plus one text, to bound task memory usage."""
    return iter_slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def iter_slices_by_size(
    byte_lengths: np.ndarray, size: int = _CHUNK_BYTES
) -> Iterator[slice]:
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(byte_lengths)[:-1] // size, prepend=-1)
    )
    return (
        slice(*bounds)
        for bounds in pairwise([*chunk_starts.tolist(), len(byte_lengths)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty batches that each hold one size-bounded chunk of ``column``."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch[column], size):
            yield batch[chunk_slice]
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def flatten_bytes(
    values: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, each followed by ``terminator``, and the value offsets."""
    values = values.cast(pa.large_binary())
    if terminator:
        values = pc.binary_join_element_wise(
            values, pa.scalar(b"", values.type), pa.scalar(terminator, values.type)
        )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the segments of ``data`` between consecutive offsets as a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_byte_runs(
    data: np.ndarray, byte_mask: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the start offsets and binary values of the maximal byte runs matching a ``build_byte_mask`` mask."""
    is_match = byte_mask[data]
    boundaries = np.flatnonzero(np.diff(is_match, prepend=False, append=False))
    return boundaries[::2], split_at_offsets(
        data[is_match], lengths_to_offsets(boundaries[1::2] - boundaries[::2])
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each input's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. The last offset must equal ``len(values)``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=sums.dtype
    )
    return sums


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of every position up to the last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask
