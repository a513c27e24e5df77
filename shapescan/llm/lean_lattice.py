"""Low-memory segmentation lattice for a single text, with no per-edge storage.

A megabyte of dashes or spaces has over ten million edges and no split point shared by all paths. This
lattice stores only the automaton state and backward sum for each byte, and computes edges on demand.
"""

from __future__ import annotations

from array import array
from functools import cache
from math import exp, log1p

import numpy as np

from shapescan.llm.gumbel_search import PathLattice
from shapescan.llm.pieces import PieceVocabulary

_EDGE_ID_STRIDE = 1 << 32

# (match index, length in bytes, piece score)
_Choice = tuple[int, int, float]


class LowMemoryLattice:
    """Lattice with implicit edges. An edge ID is its byte offset times 2 ** 32 plus its vocabulary match index."""

    def __init__(
        self, vocabulary: PieceVocabulary, normalized_text: bytes, alpha: float
    ) -> None:
        @cache
        def get_choices(state: int) -> tuple[list[_Choice], _Choice]:
            *longer_choices, shortest_choice = (
                (
                    match_idx,
                    vocabulary.match_lengths.item(match_idx),
                    alpha * vocabulary.scores.item(vocabulary.match_ids[match_idx]),
                )
                for match_idx in vocabulary.match_range(state)
            )
            return longer_choices, shortest_choice

        self._vocabulary = vocabulary
        self._alpha = alpha
        self._choices = get_choices
        self._states = vocabulary.states_of(normalized_text)
        self._log_sums = self._backward_sums()

    def paths(self) -> PathLattice:
        return PathLattice(self._pieces, self._surprises, self._rivals, self._extend)

    def _backward_sums(self) -> array[float]:
        """Compute the log of the total weight of all paths from each byte offset to the end of the text."""
        log_sums = array("d", [0.0]) * (len(self._states) + 1)
        reversed_choices = zip(
            reversed(range(len(self._states))),
            map(self._choices, reversed(self._states)),
        )
        for pos, (longer_choices, (_, length, score)) in reversed_choices:
            log_sum = score + log_sums[pos + length]
            for _, length, score in longer_choices:
                log_weight = score + log_sums[pos + length]
                if log_weight > log_sum:
                    log_sum, log_weight = log_weight, log_sum
                log_sum += log1p(exp(log_weight - log_sum))
            log_sums[pos] = log_sum
        return log_sums

    def _pieces(self, edges: np.ndarray) -> np.ndarray:
        return self._vocabulary.match_ids.take(edges % _EDGE_ID_STRIDE)

    def _lengths(self, edges: np.ndarray) -> np.ndarray:
        return self._vocabulary.match_lengths.take(edges % _EDGE_ID_STRIDE)

    def _surprises(self, edges: np.ndarray) -> np.ndarray:
        starts = edges // _EDGE_ID_STRIDE
        log_sums = np.asarray(self._log_sums)
        log_weights = self._alpha * self._vocabulary.scores.take(self._pieces(edges))
        log_weights += log_sums.take(starts + self._lengths(edges))
        return log_sums.take(starts) - log_weights

    def _rivals(self, edge: int) -> range:
        pos = edge // _EDGE_ID_STRIDE
        matches = self._vocabulary.match_range(self._states[pos])
        return range(
            pos * _EDGE_ID_STRIDE + matches.start, pos * _EDGE_ID_STRIDE + matches.stop
        )

    def _extend(self, prefix: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        pos = int(self._lengths(prefix).sum())
        end = len(self._states)
        suffix = array("q")
        get_choices = self._choices
        states = self._states
        log_sums = self._log_sums
        random_values = memoryview(rng.random(end, np.float32))
        while pos < end:
            longer_choices, choice = get_choices(states[pos])
            draw = random_values[pos]
            for candidate in longer_choices:
                _, length, score = candidate
                draw -= exp(score + log_sums[pos + length] - log_sums[pos])
                if draw < 0:
                    choice = candidate
                    break
            match_idx, length, _ = choice
            suffix.append(pos * _EDGE_ID_STRIDE + match_idx)
            pos += length
        return np.concatenate([prefix, np.asarray(suffix)])
