"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from bankmart.llm.batches import lengths_to_offsets

Features = Sequence[Sequence[str]]

_ITERATIONS, _LEARNING_RATE = 150, 0.15
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF that scores labels by summing positive items' feature weights and transition scores."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: Features) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm."""
        from_false, from_true = self.transitions
        scores, backpointers = [0.0, 0.0], []
        for index, features in enumerate(sequence):
            if index:
                path_scores = [
                    (scores[0] + from_false[label], scores[1] + from_true[label])
                    for label in (0, 1)
                ]
                backpointers.append(
                    [via_true > via_false for via_false, via_true in path_scores]
                )
                scores = [max(candidates) for candidates in path_scores]
            scores[1] += sum(self.weights.get(feature, 0.0) for feature in features)
        labels = [scores[1] > scores[0]] if sequence else []
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: Sequence[Features],
    labels: Sequence[Sequence[bool]],
    l2_penalty: float = 1.0,
) -> LinearChainCrf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with Adam."""
    items = [features for sequence in sequences for features in sequence]
    targets = np.array([label for sequence in labels for label in sequence], np.int64)
    lengths = np.array([len(sequence) for sequence in sequences if sequence], np.int64)
    vocab: dict[str, int] = {}
    feature_ids = (
        vocab.setdefault(name, len(vocab)) for features in items for name in features
    )
    columns = np.fromiter(feature_ids, np.int64)
    rows = np.repeat(np.arange(len(items)), [len(features) for features in items])
    next_indices = np.setdiff1d(np.arange(len(items)), lengths_to_offsets(lengths))
    observed_counts = np.bincount(
        2 * targets[next_indices - 1] + targets[next_indices], minlength=4
    )

    params, first_moment, second_moment = np.zeros((3, len(vocab) + 4))
    for iteration in range(1, _ITERATIONS + 1):
        scores = np.bincount(rows, params[columns], len(items))
        marginals, expected_counts = compute_marginals(
            scores, params[-4:].reshape(2, 2), lengths
        )
        feature_gradient = np.bincount(columns, (targets - marginals)[rows], len(vocab))
        gradient = (
            np.append(feature_gradient, observed_counts - expected_counts.ravel())
            - l2_penalty * params
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - _SCALE_MEMORY**iteration)) + 1e-8
        params += (
            _LEARNING_RATE * first_moment / (1 - _MOMENTUM**iteration) / gradient_rms
        )
    weights = dict(zip(vocab, params.tolist()))
    return LinearChainCrf(weights, params[-4:].reshape(2, 2).tolist())


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's positive-label probability and the expected transition counts.

    Sequences are concatenated, and the forward-backward passes are vectorized across them.
    """
    emissions = np.exp(-np.logaddexp(0, np.outer(scores, [1, -1])))
    transition_factors = np.exp(transitions)
    starts = lengths_to_offsets(lengths)[:-1]
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    expected_counts = np.zeros((2, 2))
    for idx in indices_by_step:
        forward[idx] = _normalise_rows(
            forward[idx - 1] @ transition_factors * emissions[idx]
        )
    for idx in reversed(indices_by_step):
        messages = emissions[idx] * backward[idx]
        normalizers = (forward[idx - 1] @ transition_factors * messages).sum(
            axis=1, keepdims=True
        )
        expected_counts += transition_factors * (
            forward[idx - 1].T @ (messages / normalizers)
        )
        backward[idx - 1] = _normalise_rows(messages @ transition_factors.T)
    return _normalise_rows(forward * backward)[:, 1], expected_counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
