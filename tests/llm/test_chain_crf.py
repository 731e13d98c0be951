"""Tests that compare the linear-chain CRF with brute-force enumeration of all label sequences."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from careledger.llm.arrays import lengths_to_bounds
from careledger.llm.chain_crf import ChainCRF, ChainBatch

RNG = np.random.default_rng(0)
BOUNDS = lengths_to_bounds([3, 0, 1, 2, 11, 4, 5, 0, 6, 7, 8, 9])
FEATURES = RNG.integers(0, 4, (BOUNDS[-1], 2))
CHAINS = ChainBatch(
    FEATURES.ravel(),
    np.arange(BOUNDS[-1] + 1) * 2,
    RNG.integers(0, 2, BOUNDS[-1]),
    BOUNDS,
)
CRF = ChainCRF(RNG.normal(size=4), RNG.normal(size=(2, 2, 2)))


def enumerate_labellings(
    crf: ChainCRF, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all label sequences of a chain, one per row, and their probabilities."""
    labels = np.array([*product((0, 1), repeat=stop - start)], np.int64)
    transition_scores = crf.transitions[
        CHAINS.edges[start + 1 : stop], labels[:, :-1], labels[:, 1:]
    ].sum(axis=1)
    potentials = np.exp(
        labels @ crf.weights[FEATURES[start:stop]].sum(axis=1) + transition_scores
    )
    return labels, potentials / potentials.sum()


def labelling_probability(
    crf: ChainCRF, labels: np.ndarray, start: int, stop: int
) -> float:
    labellings, probs = enumerate_labellings(crf, start, stop)
    return probs[(labellings == labels[start:stop]).all(axis=1)].item()


def test_viterbi_finds_most_probable_labelling():
    labels = CRF.decode(CHAINS)
    for span in pairwise(BOUNDS):
        assert labelling_probability(CRF, labels, *span) == pytest.approx(
            enumerate_labellings(CRF, *span)[1].max()
        )


def test_marginals_match_brute_force():
    expected = [
        probs @ labellings
        for labellings, probs in (
            enumerate_labellings(CRF, *span) for span in pairwise(BOUNDS)
        )
    ]
    assert CRF.marginals(CHAINS) == pytest.approx(np.concatenate(expected))


def test_gradients_match_finite_differences():
    labels = np.random.default_rng(1).integers(0, 2, BOUNDS[-1])

    def loss(delta: np.ndarray) -> float:
        crf = ChainCRF(
            CRF.weights + delta[:4], CRF.transitions + delta[4:].reshape(2, 2, 2)
        )
        return -sum(
            np.log(labelling_probability(crf, labels, *span))
            for span in pairwise(BOUNDS)
        )

    expected = [(loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(12)]
    assert np.append(*CRF.gradients(CHAINS, labels)) == pytest.approx(
        expected, abs=1e-5
    )


def test_long_chain_with_extreme_scores_does_not_underflow():
    size = 100_001
    chains = ChainBatch(
        np.arange(size) % 2,
        np.arange(size + 1),
        np.zeros(size, np.int64),
        np.array([0, size]),
    )
    crf = ChainCRF(np.array([-1e4, 1e4]), CRF.transitions)
    assert np.allclose(crf.marginals(chains), np.arange(size) % 2)


def test_fit_learns_to_propagate_label_along_chain():
    def make_chains(length: int, n_pairs: int) -> ChainBatch:
        features = np.tile([1, *[2] * (length - 1), 0, *[2] * (length - 1)], n_pairs)
        size = len(features)
        return ChainBatch(
            features,
            np.arange(size + 1),
            np.zeros(size, np.int64),
            np.arange(0, size + 1, length),
        )

    crf = ChainCRF.fit(
        make_chains(4, 20), np.tile([1] * 4 + [0] * 4, 20), n_features=3, n_edge_kinds=1
    )
    assert crf.decode(make_chains(7, 1)).tolist() == [1] * 7 + [0] * 7
