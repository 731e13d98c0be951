"""A :class:`~careledger.llm.chain_crf.ChainCRF` with features identified by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from careledger.llm.arrays import lengths_to_bounds
from careledger.llm.chain_crf import ChainCRF, ChainBatch


@dataclass(frozen=True)
class Chain:
    """An input sequence: each item's feature names, and the type of the edge from the previous item."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]


@dataclass(frozen=True)
class NamedFeatureCRF:
    """A CRF (``field``) and its feature name-to-id mapping (``numbers``). Features unseen in training are ignored."""

    numbers: dict[str, int]
    field: ChainCRF

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[bool],
        n_edge_kinds: int,
        penalty: float = 0.3,
        cuts: float = 0,
    ) -> NamedFeatureCRF:
        """Train on chains and the concatenated labels of all their items.

        ``cuts`` is the edge dropout rate. Dropping edges forces the model to learn from each item's own features
        instead of relying entirely on its neighbours.
        """
        names = sorted(
            {name for chain in chains for item in chain.features for name in item}
        )
        feature_ids = {name: feature_id for feature_id, name in enumerate(names)}
        batch = _encode_chains(chains, feature_ids)
        is_dropped = np.random.default_rng(0).random(len(labels)) < cuts
        segments = replace(
            batch, bounds=np.union1d(batch.bounds, np.flatnonzero(is_dropped))
        )
        return cls(
            feature_ids,
            ChainCRF.fit(
                segments,
                np.array(labels, bool),
                len(names),
                n_edge_kinds,
                penalty=penalty,
            ),
        )

    def decode(self, chains: Sequence[Chain]) -> list[np.ndarray]:
        """Return the most likely label sequence for each chain."""
        batch = _encode_chains(chains, self.numbers)
        return np.split(self.field.decode(batch), batch.bounds[1:-1])

    def score(self, features: Sequence[str]) -> float:
        """Return the log odds of label 1 for an item in isolation."""
        return sum(
            self.field.weights[self.numbers[name]]
            for name in features
            if name in self.numbers
        )


def _encode_chains(chains: Sequence[Chain], feature_ids: dict[str, int]) -> ChainBatch:
    items = [
        [feature_ids[name] for name in names if name in feature_ids]
        for chain in chains
        for names in chain.features
    ]
    return ChainBatch(
        np.array([feature_id for item in items for feature_id in item], np.int64),
        lengths_to_bounds([*map(len, items)]),
        np.array([edge for chain in chains for edge in chain.edges], np.int64),
        lengths_to_bounds([len(chain.features) for chain in chains]),
    )
