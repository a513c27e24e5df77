"""Generative model of labeling function (LF) votes, conditioned on a text's latent class.

Each vote depends on the class and on at most one other LF. Expectation-maximization estimates the vote
rates and selects the dependency forest that maximizes conditional mutual information (Chow and Liu,
1968). This prevents correlated LFs from being counted as independent evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shapescan.llm.optimize import sigmoid

_PSEUDO_COUNT = 1.0
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``rates[c, j, v]`` is the probability that LF ``j`` votes, given class ``c`` and parent vote ``v``. An LF
    with no parent has -1 in ``parents`` and uses only ``v = 0``. ``accuracies[j]`` is the probability of class 1
    given that ``j`` votes, and ``correlations[i, j]`` is the within-class correlation of two LFs.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of binary votes."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            log_likelihood_1
            - log_likelihood_0
            + np.log(self.prevalence / (1 - self.prevalence))
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of ``votes`` weighted by ``counts``. ``labels`` is NaN for unlabeled rows.

    All rows may be unlabeled. The first phase assumes conditionally independent LFs, so that the classes
    separate before any agreement can be attributed to dependencies.
    """
    is_unlabeled = np.isnan(labels)
    posterior = np.where(is_unlabeled, sigmoid(3.0 * votes.sum(axis=1) - 4.0), labels)
    for learn_dependencies in (False, True):
        for _ in range(_MAX_ITERATIONS):
            model = _estimate_parameters(
                votes, np.stack([1 - posterior, posterior]) * counts, learn_dependencies
            )
            previous = posterior
            posterior = np.where(is_unlabeled, model.posterior(votes), labels)
            if np.abs(posterior - previous) @ counts <= 1e-7 * counts.sum():
                break
    return model


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, learn_dependencies: bool
) -> LabelModel:
    """Run the M-step, where ``weights[c]`` holds the row weights for class ``c``. Rates are smoothed toward the
    pooled rate of both classes, so an LF that never votes contributes no evidence."""
    one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
    flat = one_hot.reshape(len(votes), 2 * votes.shape[1])
    joint = np.stack(
        [(flat.T * row_weights) @ flat for row_weights in weights]
    ).reshape(2, *one_hot.shape[1:], *one_hot.shape[1:])
    parents = (
        _maximum_spanning_forest(
            _conditional_mutual_information(joint), np.log(weights.sum() + 2)
        )
        if learn_dependencies
        else np.full(votes.shape[1], -1)
    )
    parent_one_hot = _parent_votes(votes, parents)[..., None] == np.arange(2)
    total_counts = np.tensordot(weights, parent_one_hot, 1)
    vote_counts = np.tensordot(weights, parent_one_hot * votes[..., None], 1)
    pooled_rates = (vote_counts.sum(axis=0) + 1e-3) / (total_counts.sum(axis=0) + 2e-3)
    prevalence = (weights[1].sum() + 0.1) / (weights.sum() + 1)
    votes_by_class = vote_counts.sum(axis=2)
    return LabelModel(
        prevalence,
        parents,
        (vote_counts + _PSEUDO_COUNT * pooled_rates) / (total_counts + _PSEUDO_COUNT),
        (votes_by_class[1] + _PSEUDO_COUNT * prevalence)
        / (votes_by_class.sum(axis=0) + _PSEUDO_COUNT),
        _correlations(joint[:, :, 1, :, 1], weights.sum(axis=1)),
    )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from linking each pair of LFs, given ``joint[class, lf, vote, lf, vote]``."""
    joint = joint + 1e-9
    expected = (
        joint.sum(2, keepdims=True)
        * joint.sum(4, keepdims=True)
        / joint.sum((2, 4), keepdims=True)
    )
    return (joint * np.log(joint / expected)).sum(axis=(0, 2, 4))


def _maximum_spanning_forest(gains: np.ndarray, min_gain: float) -> np.ndarray:
    """Return parent indices of a maximum spanning forest over edges with gain above ``min_gain`` (Prim's algorithm)."""
    parents = np.full(len(gains), -1)
    best_gains = np.full(len(gains), min_gain)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents


def _correlations(cooccurrences: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    expected = [
        np.outer(np.diag(counts), np.diag(counts)) / max(n, 1e-9)
        for counts, n in zip(cooccurrences, class_totals)
    ]
    covariance = (cooccurrences - expected).sum(axis=0)
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    return covariance / np.outer(std, std)
