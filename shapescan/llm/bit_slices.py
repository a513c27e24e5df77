"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_BLOCK_PAIRS = 1 << 14


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, _LANES)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: word ``[b, w]`` holds bit ``b`` of the 64 fingerprints in block ``w``, one per lane."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    queries: np.ndarray, targets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all query-target pairs within Hamming distance ``radius``, in bounded batches."""
    planes = to_bit_planes(targets)
    batch_size = max(1, _BLOCK_PAIRS // max(1, planes.shape[1]))
    for start in range(0, len(queries), batch_size):
        query_idx, block_idx, lane_masks = _find_lanes_within_radius(
            queries[start : start + batch_size], planes, radius
        )
        pair_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
        target_idx = block_idx[pair_idx] * _LANES + lane_idx
        in_bounds = target_idx < len(targets)
        yield start + query_idx[pair_idx[in_bounds]], target_idx[in_bounds]


def _find_lanes_within_radius(
    queries: np.ndarray, planes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, block index and lane mask of each query-block pair with a lane within ``radius``.

    Each lane has a binary counter whose bits are stored in separate words. Counters are initialized to
    overflow when the distance exceeds the radius, and a block is pruned once all its lanes have overflowed.
    """
    n_counter_bits = max(3, radius.bit_length())
    query_planes = unpack_bits(queries).T * _ALL_LANES_MASK
    query_idx, block_idx = np.divmod(
        np.arange(len(queries) * planes.shape[1]), max(1, planes.shape[1])
    )
    initial_count = (1 << n_counter_bits) - 1 - radius
    counters = [
        np.full(len(block_idx), _ALL_LANES_MASK * np.uint64(initial_count >> bit & 1))
        for bit in range(n_counter_bits)
    ]
    overflow = np.zeros(len(block_idx), np.uint64)
    for start in range(0, len(planes), 1 << n_counter_bits):
        bits = slice(start, start + (1 << n_counter_bits))
        carries = planes[bits].take(block_idx, axis=1) ^ query_planes[bits].take(
            query_idx, axis=1
        )
        for counter in counters:
            carries = [
                _carry_save_add(counter, a, b)
                for a, b in zip(carries[::2], carries[1::2])
            ]
        overflow |= carries[0]
        active_idx = np.flatnonzero(overflow != _ALL_LANES_MASK)
        if len(active_idx) < len(block_idx):
            query_idx, block_idx, overflow, *counters = (
                arr[active_idx] for arr in (query_idx, block_idx, overflow, *counters)
            )
        if not len(active_idx):
            break
    return query_idx, block_idx, ~overflow


def _carry_save_add(acc: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add ``a`` and ``b`` to ``acc`` in place using a full adder per lane, and return the carry bits."""
    partial_sum = a ^ b
    carries = (a & b) | (partial_sum & acc)
    acc ^= partial_sum
    return carries
