"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary labels.

An item's emission score is the sum of its feature weights for label 1, and zero for label 0. Adjacent items also get a
transition score per label pair, from a matrix selected by their edge type. Computation is vectorised across chains.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from careledger.llm import arrays
from careledger.llm.learning import Adam

# Clip emission logits to this magnitude so that products of potentials do not underflow.
_MAX_LOGIT = 200


@dataclass(frozen=True)
class ChainBatch:
    """A batch of concatenated chains, delimited by ``bounds``.

    ``features`` holds each item's feature indices, delimited by ``feature_bounds``. ``edges`` holds the type of the
    edge from the previous item.
    """

    features: np.ndarray
    feature_bounds: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @cached_property
    def before(self) -> np.ndarray:
        """The number of items that precede each item in its chain."""
        return np.arange(len(self.edges)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )

    @cached_property
    def after(self) -> np.ndarray:
        """The number of items that follow each item in its chain."""
        return np.repeat(self.bounds[1:] - 1, np.diff(self.bounds)) - np.arange(
            len(self.edges)
        )


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with ``weights`` indexed by feature and ``transitions`` by (edge type, previous label, current label)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: ChainBatch,
        labels: np.ndarray,
        n_features: int,
        n_edge_kinds: int,
        n_steps: int = 120,
        penalty: float = 0.3,
    ) -> ChainCRF:
        """Maximise the conditional log likelihood with an L2 term of ``penalty / 2`` times the squared norm."""
        model = cls(np.zeros(n_features), np.zeros((n_edge_kinds, 2, 2)))
        optimiser = Adam(model.weights, model.transitions)
        for step in range(n_steps):
            weight_grad, transition_grad = model.gradients(chains, labels)
            optimiser.step(
                0.3 * (1 - step / n_steps),
                weight_grad + penalty * model.weights,
                transition_grad + penalty * model.transitions,
            )
        return model

    def gradients(
        self, chains: ChainBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log likelihood with respect to the weights and transitions."""
        node_probs, pair_probs = self._forward_backward(chains)
        edge_idx = np.flatnonzero(chains.before)
        labels = labels.astype(np.int64)
        pair_probs[
            labels[edge_idx - 1], labels[edge_idx], np.arange(len(edge_idx))
        ] -= 1
        errors = np.repeat(node_probs - labels, np.diff(chains.feature_bounds))
        transition_grad = (
            pair_probs @ np.eye(len(self.transitions))[chains.edges[edge_idx]]
        )
        return np.bincount(
            chains.features, errors, len(self.weights)
        ), transition_grad.transpose(2, 0, 1)

    def marginals(self, chains: ChainBatch) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        return self._forward_backward(chains)[0]

    def decode(self, chains: ChainBatch) -> np.ndarray:
        """Return the most likely label sequence for each chain using Viterbi decoding. Ties resolve to label 0."""
        best_scores = np.column_stack(
            [np.zeros(len(chains.edges)), self._scores(chains)]
        )
        backpointers = np.zeros(best_scores.shape, np.int64)
        timesteps = np.split(
            np.argsort(chains.before, kind="stable"),
            np.cumsum(np.bincount(chains.before)),
        )[1:-1]
        for idx in timesteps:
            path_scores = (
                best_scores[idx - 1, :, None] + self.transitions[chains.edges[idx]]
            )
            backpointers[idx] = path_scores.argmax(axis=1)
            best_scores[idx] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for idx in reversed(timesteps):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels

    def _scores(self, chains: ChainBatch) -> np.ndarray:
        return arrays.segment_sums(
            self.weights.take(chains.features), chains.feature_bounds
        ).clip(-_MAX_LOGIT, _MAX_LOGIT)

    def _forward_backward(self, chains: ChainBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's marginal for label 1 and the pairwise label marginals of adjacent items."""
        odds = np.exp(self._scores(chains))
        emissions = np.stack([1 / (1 + odds), odds / (1 + odds)])
        transitions = np.where(
            chains.before > 0,
            np.exp(self.transitions).transpose(1, 2, 0)[:, :, chains.edges],
            1.0,
        )
        incoming = transitions * emissions
        outgoing = np.where(chains.after > 0, np.roll(incoming, -1, axis=2), 1.0)
        forward = _compute_prefix_products(incoming, chains.before)[0]
        backward = _compute_prefix_products(
            outgoing.transpose(1, 0, 2)[:, :, ::-1], chains.after[::-1]
        )[0, :, ::-1]
        edge_idx = np.flatnonzero(chains.before)
        node_probs = forward * backward
        pair_probs = (
            forward[:, None, edge_idx - 1]
            * incoming[:, :, edge_idx]
            * backward[None, :, edge_idx]
        )
        return node_probs[1] / node_probs.sum(axis=0), pair_probs / pair_probs.sum(
            axis=(0, 1)
        )


def _compute_prefix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute the prefix products of each chain's 2x2 matrices along the last axis, up to a scale factor.

    Uses an up-sweep/down-sweep parallel scan (Brent and Kung, 1982), so a chain of n items takes 2 log n steps.
    """
    products, levels, stride = matrices.copy(), [], 1

    def combine(idx: np.ndarray, stride: int) -> None:
        left = products.take(idx - stride, axis=2)
        right = products.take(idx, axis=2)
        product = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, idx] = product / product.sum(axis=(0, 1))

    idx = np.arange(len(positions))
    while len(idx):
        is_even = (positions[idx] + 1) & stride == 0
        levels.append((idx[~is_even & (positions[idx] >= stride)], stride))
        idx = idx[is_even]
        combine(idx, stride)
        stride *= 2
    for idx, stride in reversed(levels):
        combine(idx, stride)
    return products
