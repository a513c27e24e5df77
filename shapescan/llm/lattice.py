"""Segmentation lattices for a batch of texts, with nodes shared between identical word suffixes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shapescan.llm.buffers import (
    split_at_offsets,
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices_by_size,
)
from shapescan.llm.gumbel_search import PathLattice, Segmentation, sample_distinct_paths
from shapescan.llm.lean_lattice import LowMemoryLattice
from shapescan.llm.pieces import PieceVocabulary

_WALK_BYTES = 1 << 17


class _SampledPath(NamedTuple):
    """A sampled path through one text: its edges and their starting byte offsets in the text."""

    edges: np.ndarray
    starts: np.ndarray


class Lattice:
    """Shared segmentation lattice for a batch of texts.

    Texts are split into *segments* at byte boundaries that no piece can span. The paths from a position then
    depend only on the suffix of its segment, so there is one node per distinct suffix; node 0 is terminal.

    The outgoing edges of node ``v`` are ``_first[v]:_first[v + 1]``. ``_surprise`` holds each edge's negative
    log-probability given its source node, with complete paths sampled in proportion to ``probability ** alpha``.

    Texts with a segment longer than ``shared_bytes`` are excluded from these arrays and fall back to a
    ``LowMemoryLattice``, which has the same paths and probabilities.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        texts: pa.Array,
        alpha: float,
        shared_bytes: int = 1024,
    ) -> None:
        self._vocabulary = vocabulary
        self._alpha = alpha
        self._texts = vocabulary.normalize(texts)
        data, self._text_offsets, self._cuts = _split_into_segments(
            vocabulary, self._texts
        )
        long_segment_starts = self._cuts[:-1][np.diff(self._cuts) > shared_bytes]
        self._is_lean = (
            np.diff(long_segment_starts.searchsorted(self._text_offsets)) > 0
        )
        if len(long_segment_starts):
            data, self._text_offsets, self._cuts = _split_into_segments(
                vocabulary, pc.if_else(self._is_lean, b"", self._texts)
            )
        segments, self._segment_nos = distinct(split_at_offsets(data, self._cuts))
        entry_nodes, n_edges, self._length, self._piece, targets, self._surprise = (
            _build_edges(vocabulary, segments, alpha)
        )

        self._first = lengths_to_offsets(np.append(0, n_edges))
        first_edge_by_node = np.append(-1, self._first[1:])
        self._entry_edge = first_edge_by_node.take(entry_nodes)
        self._onward = first_edge_by_node.take(targets)
        cum_probs = np.cumsum(np.exp(-self._surprise))
        self._threshold = (
            cum_probs - np.repeat(np.append(0.0, cum_probs)[self._first[1:-1]], n_edges)
        ).astype(np.float32)
        self._threshold[self._first[2:] - 1] = np.inf

    def sample(
        self, seeds: Sequence[int], n_samples: int
    ) -> Iterator[list[Segmentation]]:
        """Yield ``n_samples`` distinct segmentations per text (all if it has fewer), using only that text's seed."""
        for chunk in iter_slices_by_size(np.diff(self._text_offsets), _WALK_BYTES):
            rngs = [np.random.default_rng(seed) for seed in seeds[chunk]]
            offsets = self._text_offsets[chunk.start : chunk.stop + 1]
            walks = [self._walks(rngs, offsets) for _ in range(n_samples)]
            for text_idx, (rng, *text_walks) in enumerate(
                zip(rngs, *walks), chunk.start
            ):
                yield sample_distinct_paths(
                    self._paths(text_idx, iter(text_walks)), rng, n_samples
                )

    def _paths(self, text_idx: int, walks: Iterator[_SampledPath]) -> PathLattice:
        if self._is_lean[text_idx]:
            return LowMemoryLattice(
                self._vocabulary, self._texts[text_idx].as_py(), self._alpha
            ).paths()
        return PathLattice(
            self._piece.take,
            self._surprise.take,
            self._rivals,
            partial(self._extend, walks),
        )

    def _walks(
        self, rngs: Sequence[np.random.Generator], offsets: np.ndarray
    ) -> Iterator[_SampledPath]:
        """Sample one path per text for a contiguous range of texts, vectorized across all segments."""
        bounds = (offsets - offsets[0]).tolist()
        segments = slice(*self._cuts.searchsorted(offsets[[0, -1]]))
        random_values = np.empty(bounds[-1], np.float32)
        edge_by_pos = np.full(bounds[-1], -1, np.int32)
        for rng, (start, end) in zip(rngs, pairwise(bounds)):
            rng.random(dtype=np.float32, out=random_values[start:end])
        starts, edges = self._cuts[segments] - offsets[0], self._entry_edge.take(
            self._segment_nos[segments]
        )
        while len(starts):
            draws = random_values.take(starts)
            (pending,) = (draws >= self._threshold.take(edges)).nonzero()
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                pending = pending.compress(
                    draws.take(pending) >= self._threshold.take(next_edges)
                )
            edge_by_pos[starts] = edges
            starts, edges = starts + self._length.take(edges), self._onward.take(edges)
            (active,) = (edges >= 0).nonzero()
            starts, edges = starts.take(active), edges.take(active)
        (starts,) = (edge_by_pos >= 0).nonzero()
        edges, ranges = edge_by_pos.take(starts).astype(np.intp), pairwise(
            starts.searchsorted(bounds).tolist()
        )
        return (
            _SampledPath(edges[lo:hi], starts[lo:hi] - base)
            for base, (lo, hi) in zip(bounds, ranges)
        )

    def _extend(
        self,
        walks: Iterator[_SampledPath],
        prefix: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample a path starting with ``prefix``, reusing the next path in ``walks`` after the current segment."""
        walk = next(walks)
        if not len(prefix):
            return walk.edges
        branch_edges = [prefix.item(-1)]
        while (edge := self._onward.item(branch_edges[-1])) >= 0:
            draw = rng.random()
            while draw >= self._threshold.item(edge):
                edge += 1
            branch_edges.append(edge)
        head = np.concatenate([prefix[:-1], branch_edges])
        return np.concatenate(
            [
                head,
                walk.edges[walk.starts.searchsorted(self._length.take(head).sum()) :],
            ]
        )

    def _rivals(self, edge: int) -> range:
        next_node = self._first.searchsorted(edge, "right")
        return range(*self._first[next_node - 1 : next_node + 1].tolist())


def _split_into_segments(
    vocabulary: PieceVocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, the text offsets and the segment offsets."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    return data, text_offsets, np.flatnonzero(is_boundary)


def _build_edges(
    vocabulary: PieceVocabulary, segments: pa.Array, alpha: float
) -> tuple[np.ndarray, ...]:
    """Return each segment's entry node, each node's out-degree, and each edge's length, piece, target and surprisal.

    All segments are scanned backward in lockstep, so the backward sum of an edge's target is already computed.
    """
    data, offsets = flatten_bytes(segments, terminator=b" ")
    node_by_pos, states, log_sums = (
        np.zeros(len(data) + 1, dtype) for dtype in (np.int32, np.int32, float)
    )
    starts = offsets[:-1]
    positions = offsets[1:] - 2
    n_nodes = 1
    levels = []
    while len(positions) or not levels:
        suffixes, suffix_ids = distinct(
            pa.array(
                node_by_pos.take(positions + 1).astype(np.int64) << 8
                | data.take(positions)
            )
        )
        suffixes, new_nodes, suffix_starts = (
            suffixes.to_numpy(),
            slice(n_nodes, n_nodes + len(suffixes)),
            np.empty(len(suffixes), np.intp),
        )
        node_by_pos[positions], suffix_starts[suffix_ids] = (
            n_nodes + suffix_ids,
            positions,
        )
        states[new_nodes] = vocabulary.states_before(
            states.take(suffixes >> 8), suffixes & 0xFF
        )
        n_edges, lengths, pieces = vocabulary.matches(states[new_nodes])
        targets = node_by_pos.take(suffix_starts.repeat(n_edges) + lengths)
        log_weights = alpha * vocabulary.scores.take(pieces) + log_sums.take(targets)
        log_sums[new_nodes] = np.logaddexp.reduceat(
            log_weights, lengths_to_offsets(n_edges)[:-1]
        )
        levels.append(
            (
                n_edges,
                lengths,
                pieces,
                targets,
                log_sums[new_nodes].repeat(n_edges) - log_weights,
            )
        )
        (active,) = (positions > starts).nonzero()
        starts = starts.take(active)
        positions = positions.take(active) - 1
        n_nodes = new_nodes.stop
    return node_by_pos.take(offsets[:-1]), *map(np.concatenate, zip(*levels))
