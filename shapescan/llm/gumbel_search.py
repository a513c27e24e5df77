"""Sample paths without replacement from the segmentation lattice of a single text.

Uses A* search with Gumbel noise (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019).
A hypothesis is a set of paths with a common prefix, prioritized by the maximum perturbed log-probability
in the set. Backward sums give the set's exact probability mass, so the maximum can be sampled without
enumerating its paths. The best child inherits that maximum, so every hypothesis popped from the priority
queue expands directly to a complete path. Paths are therefore produced in descending order of perturbed
score, which is equivalent to sampling without replacement.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Double-precision Gumbel noise spans about 40 nats, so hypotheses this far below the best can be pruned.
_MAX_SURPRISAL = 100.0


class Segmentation(NamedTuple):
    piece_ids: np.ndarray
    log_probability: float
    log_inclusion: float


class PathLattice(NamedTuple):
    """Lattice interface required by the search. Paths are arrays of edge IDs.

    ``pieces`` returns each edge's piece ID, and ``surprises`` its surprisal (negative log-probability given
    its source node). ``rivals`` returns all outgoing edges of an edge's source node. ``extend`` samples a
    complete path that starts with a given prefix.
    """

    pieces: Callable[[np.ndarray], np.ndarray]
    surprises: Callable[[np.ndarray], np.ndarray]
    rivals: Callable[[int], range]
    extend: Callable[[np.ndarray, np.random.Generator], np.ndarray]


class _Hypothesis(NamedTuple):
    """The set of paths that start with ``prefix`` and whose next edge is not in ``barred``."""

    cost: float
    order: tuple[int, int]
    prefix: np.ndarray
    barred: tuple[int, ...]


def sample_distinct_paths(
    lattice: PathLattice, rng: np.random.Generator, n_samples: int
) -> list[Segmentation]:
    """Sample ``n_samples`` paths without replacement, or return all paths if there are fewer."""
    heap = [_Hypothesis(-rng.gumbel(), (0, 0), np.empty(0, np.int64), ())]
    samples = []
    while heap and len(samples) < n_samples:
        best = heapq.heappop(heap)
        path = _sample_best_path(lattice, best, rng)
        cum_surprisal = np.zeros(len(path) + 1)
        lattice.surprises(path).cumsum(out=cum_surprisal[1:])
        samples.append((lattice.pieces(path), -cum_surprisal[-1]))
        for step, score, excluded in _iter_best_branches(
            lattice, best, path, cum_surprisal, rng, n_samples + 1 - len(samples)
        ):
            cost = float(np.logaddexp(best.cost, -score))
            heapq.heappush(
                heap, _Hypothesis(cost, (len(samples), step), path[:step], excluded)
            )
    threshold = -heap[0].cost if heap else -math.inf
    return [
        Segmentation(ids, log_p, _log_inclusion_probability(log_p - threshold))
        for ids, log_p in samples
    ]


def _sample_best_path(
    lattice: PathLattice, hypothesis: _Hypothesis, rng: np.random.Generator
) -> np.ndarray:
    """Sample the path that attains the hypothesis's perturbed score, which is a random draw from its paths."""
    if not hypothesis.barred:
        return lattice.extend(hypothesis.prefix, rng)
    next_edge, _ = max(
        _iter_allowed_edges(lattice, hypothesis.barred),
        key=lambda edge: rng.gumbel() - edge[1],
    )
    return lattice.extend(np.concatenate([hypothesis.prefix, [next_edge]]), rng)


def _iter_best_branches(
    lattice: PathLattice,
    parent: _Hypothesis,
    path: np.ndarray,
    cum_surprisal: np.ndarray,
    rng: np.random.Generator,
    n_best: int,
) -> Iterator[tuple[int, float, tuple[int, ...]]]:
    """Yield (step, perturbed log mass, excluded edges) for the top branches off ``path`` within ``parent``."""
    start = len(parent.prefix)
    if start == len(path):
        return
    end = min(
        len(path), cum_surprisal.searchsorted(cum_surprisal[start + 1] + _MAX_SURPRISAL)
    )
    excluded_at_start = (*parent.barred, path.item(start))
    branch_probs = -np.expm1(-lattice.surprises(path[start:end]))
    branch_probs[0] = sum(
        math.exp(-surprisal)
        for _, surprisal in _iter_allowed_edges(lattice, excluded_at_start)
    )
    (branch_offsets,) = (branch_probs > 0).nonzero()
    scores = (
        np.log(branch_probs.take(branch_offsets))
        - cum_surprisal[start:].take(branch_offsets)
        + rng.gumbel(size=len(branch_offsets))
    )
    for idx in scores.argsort()[-n_best:].tolist():
        step = start + branch_offsets.item(idx)
        yield step, scores[idx], (
            excluded_at_start if step == start else (path.item(step),)
        )


def _iter_allowed_edges(
    lattice: PathLattice, excluded: tuple[int, ...]
) -> Iterator[tuple[int, float]]:
    """Return (edge, surprisal) pairs for the remaining outgoing edges of the ``excluded`` edges' source node."""
    edges = [edge for edge in lattice.rivals(excluded[0]) if edge not in excluded]
    return zip(edges, lattice.surprises(np.array(edges, np.int64)).tolist())


def _log_inclusion_probability(margin: float) -> float:
    """Return log P(score + Gumbel noise > threshold), where ``margin`` is score minus threshold."""
    return (
        margin if margin < -36 else math.log(-math.expm1(-math.exp(min(margin, 36.0))))
    )
