"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tidemark.llm.fitting import minimise_with_adam
from tidemark.llm.words import lengths_to_offsets, positions_within_items


@dataclass(frozen=True)
class Features:
    """Sparse binary features of ``count`` words, as parallel arrays of word and feature indices."""

    words: np.ndarray
    numbers: np.ndarray
    count: int


@dataclass(frozen=True)
class Crf:
    """CRF log-potentials: ``weights[label, feature]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Features) -> np.ndarray:
        """Compute each word's emission potential per label, scaled to a maximum of 1 per word."""
        scores = np.stack(
            [
                np.bincount(features.words, weights[features.numbers], features.count)
                for weights in self.weights
            ]
        )
        return np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T)

    def forward_backward(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the label marginals at each position and the expected transition counts.

        The sequences are concatenated and delimited by ``offsets``. They are packed in time-major
        order, longest first, so that one matrix product advances all active sequences.
        """
        lengths = np.diff(offsets)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        timesteps = positions_within_items(offsets)
        step_offsets = lengths_to_offsets(np.bincount(timesteps))
        packed_indices = step_offsets[timesteps] + np.repeat(ranks, lengths)
        step_slices = [slice(*pair) for pair in pairwise(step_offsets.tolist())]
        step_pairs = [
            (slice(a.start, a.start + b.stop - b.start), b)
            for a, b in pairwise(step_slices)
        ]

        transitions = np.exp(self.transitions)
        ones = np.ones((len(transitions), 1))
        scaled = np.empty_like(emissions)
        scaled[packed_indices] = emissions
        forward = scaled / (scaled @ ones)
        for previous, current in step_pairs:
            predicted = forward[previous] @ transitions
            scaled[current] /= (predicted * scaled[current]) @ ones
            forward[current] = predicted * scaled[current]

        backward = np.ones_like(scaled)
        pair_sums = np.zeros_like(transitions)
        for previous, current in reversed(step_pairs):
            message = scaled[current] * backward[current]
            backward[previous] = message @ transitions.T
            pair_sums += forward[previous].T @ message
        return (forward * backward)[packed_indices], pair_sums * transitions


def fit_crf(
    features: Features,
    word_ids: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    steps: int = 40,
    l2_penalty: float = 1.0,
) -> Crf:
    """Maximise the L2-penalised conditional likelihood of ``labels`` for sequences of ``word_ids``.

    ``shape`` is ``(number of labels, number of features)``.
    """
    one_hot = np.eye(shape[0])[labels]
    non_initial_positions = np.flatnonzero(positions_within_items(offsets) > 0)
    observed_counts = (
        one_hot[non_initial_positions - 1].T @ one_hot[non_initial_positions]
    )

    def compute_gradients(
        weights: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        crf = Crf(weights, transitions)
        marginals, expected_counts = crf.forward_backward(
            crf.emissions(features)[word_ids], offsets
        )
        word_grads = [
            np.bincount(word_ids, residual, features.count)
            for residual in (marginals - one_hot).T
        ]
        feature_grads = [
            np.bincount(features.numbers, grad[features.words], shape[1])
            for grad in word_grads
        ]
        return [
            feature_grads + l2_penalty * weights,
            expected_counts - observed_counts + l2_penalty * transitions,
        ]

    initial_params = [
        np.zeros(shape),
        np.log((observed_counts + 1) / (observed_counts + 1).sum(axis=1)[:, None]),
    ]
    weights, transitions = minimise_with_adam(
        compute_gradients, initial_params, steps, rate=0.15
    )
    return Crf(weights.astype(np.float32), transitions)
