"""Predict boilerplate from an HTML element's class and id. The vocabulary is learned entirely from labelled pages."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

from careledger.llm.named_field import Chain, NamedFeatureCRF

_UNKNOWN_TOKEN = "?"
# Minimum document frequency for a word to be included in the vocabulary.
_MIN_PAGES = 3


class BoilerplateHint(IntEnum):
    """How strongly an element's class and id names indicate boilerplate."""

    NAMELESS, CONTENT, UNKNOWN, NEUTRAL, LIKELY, CERTAIN = range(6)


# Each hint's exclusive upper bound on the log odds that the element contains main content.
_HINT_THRESHOLDS = (
    (-3.2, BoilerplateHint.CERTAIN),
    (-1.2, BoilerplateHint.LIKELY),
    (1.5, BoilerplateHint.NEUTRAL),
    (np.inf, BoilerplateHint.CONTENT),
)


@dataclass(frozen=True)
class NameModel:
    """Logistic regression on an element's tag and class/id words, implemented as a CRF with single-item chains."""

    known: frozenset[str]
    field: NamedFeatureCRF

    @classmethod
    def fit(cls, pages: Iterable[set[tuple[str, tuple[str, ...], bool]]]) -> NameModel:
        """Train on each page's distinct elements, given as (tag, names, contains main content) tuples."""
        pages = [sorted(page) for page in pages]
        doc_freq = Counter(
            word
            for page in pages
            for word in {w for _, names, _ in page for w in _words(names)}
        )
        vocab = frozenset(
            word for word, count in doc_freq.items() if count >= _MIN_PAGES
        )
        examples = [example for page in pages for example in page]
        chains = [
            Chain([_extract_features(tag, _replace_unknown_words(names, vocab))], [0])
            for tag, names, _ in examples
        ]
        return cls(
            vocab,
            NamedFeatureCRF.fit(
                chains, [is_main for *_, is_main in examples], n_edge_kinds=1
            ),
        )

    def hint(self, tag: str, names: tuple[str, ...]) -> BoilerplateHint:
        """Return the boilerplate hint for an element with the given tag and names."""
        words = _replace_unknown_words(names, self.known)
        if words in ([], [_UNKNOWN_TOKEN]):
            return BoilerplateHint.UNKNOWN if words else BoilerplateHint.NAMELESS
        log_odds = self.field.score(_extract_features(tag, words))
        return next(
            hint for threshold, hint in _HINT_THRESHOLDS if log_odds < threshold
        )


def _extract_features(tag: str, words: list[str]) -> list[str]:
    """Return tag and word features. A ``div`` gets no tag feature, so only its words can mark it as boilerplate."""
    return words if tag == "div" else [f"<{tag}>", *words]


def _words(names: tuple[str, ...]) -> list[str]:
    return [word for name in names for word in name.split("-")]


def _replace_unknown_words(names: tuple[str, ...], vocab: frozenset[str]) -> list[str]:
    """Return the sorted distinct words, with out-of-vocabulary words mapped to the unknown token.

    Unknown words still carry signal: "side-effects" is weaker evidence than "side".
    """
    return sorted({word if word in vocab else _UNKNOWN_TOKEN for word in _words(names)})
