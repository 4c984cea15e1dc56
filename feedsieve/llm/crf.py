"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each time step is vectorized with numpy across all chains in a batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from feedsieve.llm.optimize import minimize
from feedsieve.llm.words import counts_to_offsets, counts_to_run_ids


class ChainItem(NamedTuple):
    """One position in a chain: its feature names and incoming transition type (``link``)."""

    features: Sequence[str]
    link: int


class _ChainBatch:
    """Chains concatenated into flat arrays, with known features encoded as integer ids."""

    def __init__(
        self, chains: Sequence[Sequence[ChainItem]], feature_index: dict[str, int]
    ):
        items = [item for chain in chains for item in chain]
        lengths = np.array([len(chain) for chain in chains], np.int64)
        self.bounds = counts_to_offsets(lengths)
        self.lasts = self.bounds[1:][lengths > 0] - 1
        self.links = np.array([item.link for item in items], np.int64)
        feature_ids = [
            feature_index.get(name, -1) for item in items for name in item.features
        ]
        features = np.array(feature_ids, np.int64)
        item_ids = counts_to_run_ids(
            np.array([len(item.features) for item in items], np.int64)
        )
        self.features = features[features >= 0]
        self.owners = item_ids[features >= 0]
        self.steps = list(self._steps())

    def _steps(self) -> Iterator[np.ndarray]:
        """Yield the item positions for each time step after the first, skipping finished chains."""
        positions = self.bounds[:-1] + 1
        ends = self.bounds[1:]
        while (active := positions < ends).any():
            positions, ends = positions[active], ends[active]
            yield positions
            positions = positions + 1

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores: the sum of feature weights for each item and state."""
        sums = [
            np.bincount(self.owners, w[self.features], len(self.links))
            for w in weights.T
        ]
        return np.stack(sums, axis=1).astype(np.float64)


@dataclass(frozen=True)
class CRFModel:
    """A fitted CRF: ``weights[feature, state]`` and ``transitions[link, prev_state, state]``."""

    feature_numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, chains: Sequence[Sequence[ChainItem]]) -> list[np.ndarray]:
        """Return each chain's most likely states using Viterbi. Ties go to the lower state."""
        batch = _ChainBatch(chains, self.feature_numbers)
        best_scores = batch.scores(self.weights)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for pos in batch.steps:
            path_scores = (
                best_scores[pos - 1, :, None] + self.transitions[batch.links[pos]]
            )
            backpointers[pos] = path_scores.argmax(axis=1)
            best_scores[pos] += path_scores.max(axis=1)
        states = best_scores.argmax(axis=1)
        for pos in reversed(batch.steps):
            states[pos - 1] = backpointers[pos, states[pos]]
        return [states[start:end] for start, end in zip(batch.bounds, batch.bounds[1:])]


def fit_crf(
    chains: Sequence[Sequence[ChainItem]],
    states: Sequence[Sequence[int]],
    n_states: int,
    n_links: int,
    l2_penalty: float = 0.1,
    max_iter: int = 80,
) -> CRFModel:
    """Fit a CRF by maximizing the conditional likelihood of ``states`` with L2 regularization."""
    names = sorted(
        {name for chain in chains for item in chain for name in item.features}
    )
    feature_index = {name: index for index, name in enumerate(names)}
    batch = _ChainBatch(chains, feature_index)
    targets = np.eye(n_states)[
        np.array([state for seq in states for state in seq], np.int64)
    ]
    non_initial = np.concatenate([np.zeros(0, np.int64), *batch.steps])
    pair_targets = targets[non_initial - 1, :, None] * targets[non_initial, None, :]
    link_one_hot = np.eye(n_links)[batch.links[non_initial]]

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, transitions = np.split(params, [len(names) * n_states])
        return weights.reshape(-1, n_states), transitions.reshape(
            n_links, n_states, n_states
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(params)
        emissions = batch.scores(weights)
        pair_scores = transitions[batch.links]
        forward, backward = _forward_backward(batch, emissions, pair_scores)
        log_z = np.logaddexp.reduce(forward + backward, axis=1, keepdims=True)
        errors = np.exp(forward + backward - log_z) - targets
        suffix_scores = (emissions + backward - log_z)[non_initial, None, :]
        pair_errors = (
            np.exp(
                forward[non_initial - 1, :, None]
                + pair_scores[non_initial]
                + suffix_scores
            )
            - pair_targets
        )
        weight_grad = [
            np.bincount(batch.features, e[batch.owners], len(names)) for e in errors.T
        ]
        transition_grad = np.tensordot(link_one_hot, pair_errors, (0, 0))
        gradient = np.concatenate(
            [np.stack(weight_grad, axis=1).ravel(), transition_grad.ravel()]
        )
        target_score = (emissions * targets).sum() + (
            pair_scores[non_initial] * pair_targets
        ).sum()
        loss = log_z[batch.lasts].sum() - target_score
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    initial_params = np.zeros((len(names) + n_links * n_states) * n_states)
    return CRFModel(
        feature_index, *unpack(minimize(objective, initial_params, max_iter))
    )


def _forward_backward(
    batch: _ChainBatch, emissions: np.ndarray, pair_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward scores for each item and state in log space."""
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for pos in batch.steps:
        forward[pos] += np.logaddexp.reduce(
            forward[pos - 1, :, None] + pair_scores[pos], axis=1
        )
    for pos in reversed(batch.steps):
        suffix_scores = (emissions[pos] + backward[pos])[:, None, :]
        backward[pos - 1] = np.logaddexp.reduce(
            pair_scores[pos] + suffix_scores, axis=2
        )
    return forward, backward
