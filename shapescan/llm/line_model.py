"""A linear-chain conditional random field that labels lines as boilerplate (0) or content (1)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shapescan.llm.line_features import FEATURES
from shapescan.llm.optimize import minimize


@dataclass(frozen=True)
class LineModel:
    """CRF parameters. The score of a label sequence is the sum of ``features @ weights`` over its content
    lines, plus ``transitions[a, b]`` for each transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence and return a boolean mask of content lines. Ties resolve to content."""
        scores = (features @ self.weights).tolist()
        transitions = self.transitions.tolist()
        labels = np.zeros(len(scores), bool)
        for start, end in pairwise(bounds.tolist()):
            if end > start:
                labels[start:end] = _viterbi(scores[start:end], transitions)
        return labels


# Prior: content lines are long or end like a sentence, and adjacent lines tend to share a label.
_PRIOR_WEIGHTS = {
    "bias": 0.0,
    "length": 3.5,
    "fragment": -3.5,
    "symbol_density": -10.0,
    "exclamations_per_word": -4.0,
    "capital_share": -5.0,
    "digit_share": -3.0,
    "punctuation_share": -4.0,
    "repeats_earlier_line": -3.0,
    "repeated_word_share": -2.0,
    "site_phrase": -3.5,
    "link": -1.5,
}
PRIOR_MODEL = LineModel(
    np.array([_PRIOR_WEIGHTS[name] for name in FEATURES]),
    np.array([[0.0, -1.0], [-1.0, 0.0]]),
)


def fit_sequences(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    prior: LineModel = PRIOR_MODEL,
    prior_strength: float = 5.0,
) -> LineModel:
    """Fit a MAP estimate to (features, labels) sequences, using a Gaussian prior with mean ``prior``.

    Features that never occur keep their prior weights. Returns ``prior`` if there is no training data.
    """
    sequences = [sequence for sequence in sequences if len(sequence[1])]
    if not sequences:
        return prior
    features, labels = map(np.concatenate, zip(*sequences))
    lengths = np.array([len(sequence[1]) for sequence in sequences])
    mask = np.arange(lengths.max()) < lengths[:, None]
    transition_ids = np.concatenate(
        [2 * seq_labels[:-1] + seq_labels[1:] for _, seq_labels in sequences]
    ).astype(int)
    observed = np.append(labels @ features, np.bincount(transition_ids, minlength=4))
    prior_mean = np.append(prior.weights, prior.transitions)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = np.zeros((*mask.shape, 2))
        emissions[mask, 1] = features @ parameters[:-4]
        log_partition, content_probs, transitions = _forward_backward(
            emissions, parameters[-4:].reshape(2, 2), mask
        )
        expected = np.append(content_probs[mask] @ features, transitions)
        delta = parameters - prior_mean
        loss = (
            log_partition - parameters @ observed + prior_strength * (delta @ delta) / 2
        )
        return loss, expected - observed + prior_strength * delta

    optimum = minimize(objective, prior_mean, tolerance=1e-7)
    return LineModel(optimum[:-4], optimum[-4:].reshape(2, 2))


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition, content marginals and expected transition counts for padded sequences."""
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    log_potentials = transitions + emissions[:, 1:, None, :]
    for t in range(log_potentials.shape[1]):
        scores = forward[:, t, :, None] + log_potentials[:, t]
        forward[:, t + 1] = np.where(
            mask[:, t + 1, None],
            np.logaddexp(scores[:, 0], scores[:, 1]),
            forward[:, t],
        )
    for t in reversed(range(log_potentials.shape[1])):
        scores = log_potentials[:, t] + backward[:, t + 1, None, :]
        backward[:, t] = np.where(
            mask[:, t + 1, None], np.logaddexp(scores[..., 0], scores[..., 1]), 0.0
        )
    log_partitions = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
    forward -= log_partitions[:, None, None]
    pair_log_probs = (
        forward[:, :-1, :, None] + log_potentials + backward[:, 1:, None, :]
    )[mask[:, 1:]]
    return (
        log_partitions.sum(),
        np.exp(forward + backward)[..., 1],
        np.exp(pair_log_probs).sum(axis=0),
    )


def _viterbi(scores: list[float], transitions: list[list[float]]) -> list[bool]:
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    boilerplate_score, content_score = 0.0, scores[0]
    backpointers = []
    for score in scores[1:]:
        score_10 = content_score + trans_10
        score_00 = boilerplate_score + trans_00
        score_11 = content_score + trans_11
        score_01 = boilerplate_score + trans_01
        backpointers.append((score_10 >= score_00, score_11 >= score_01))
        boilerplate_score = max(score_10, score_00)
        content_score = max(score_11, score_01) + score
    labels = [content_score >= boilerplate_score]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]
