"""Unsupervised mixture model for scoring record pairs.

This is the Fellegi-Sunter model fitted by expectation-maximisation (Winkler, 1988). It works on the counts of
distinct comparison patterns, whose number is bounded regardless of how many pairs Spark compared.

A pair is a match, a related non-match (two people sharing a phone or patient number) or an unrelated non-match. Nearly
all possible pairs are unrelated, so their count is known, as is their rate of chance agreement on values of a given
rarity. The remaining parameters are estimated.

A pair's *evidence* is the log2 likelihood ratio of a match versus an unrelated pair. A fuzzy agreement never outweighs
an exact one, and a disagreement never has positive weight.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, log2, when

from careledger.identity.comparison import CLOSE, DIFFERENT, FIELDS, MISSING, SAME

LEVEL_NAMES = ("different", "close", "same")

# Classes of related non-matches: the shared field, mapped to other fields that are likely to agree. A clinic may
# assign the same number to two patients by mistake, and relatives and neighbours share phones.
_RELATED_FIELDS_BY_CONTACT = {
    "number": ("district",),
    "phone": ("family_name", "district", "neighbourhood"),
}
# Correlated fields. When both agree, only the rarer agreement contributes to the pair's rarity.
_DEPENDENT_FIELD_PAIRS = (("given_name", "sex"), ("district", "neighbourhood"))

# Indexed by class and field. Class 0 is the match class; the others are the related non-match classes.
_LEARNED_FIELD_MASK = np.array(
    [
        np.isin(FIELDS, related)
        for related in (FIELDS, *_RELATED_FIELDS_BY_CONTACT.values())
    ]
)
_KEY_FIELD_MASK = np.array(
    [np.isin(FIELDS, shared) for shared in ("", *_RELATED_FIELDS_BY_CONTACT)]
)

_INITIAL_LEVEL_PROBABILITIES = np.array([0.1, 0.1, 0.8])
_EXACT_MATCH_PROBABILITIES = np.array([0.0, 0.0, 1.0])
_NON_MATCH_PRIOR = np.array([1.0, 0.1, 0.1])
_INITIAL_DUPLICATE_RATE = 0.1
_MIN_EVIDENCE = 1.0
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LinkageModel:
    """Per-field comparison level probabilities for each of the ``classes`` and for unrelated pairs (``strangers``).

    ``n_matches`` is the estimated number of matching pairs among ``n_records`` records.
    """

    classes: np.ndarray
    strangers: np.ndarray
    n_records: int
    n_matches: float

    @classmethod
    def first_guess(cls, random_pairs: DataFrame, n_records: int) -> LinkageModel:
        """Initialise a model, estimating only the u-probabilities from comparisons of randomly sampled pairs."""
        _, indicators, counts, _ = _collect_comparison_patterns(random_pairs, lit(0))
        u_probs = _estimate_level_probabilities(counts, indicators, _NON_MATCH_PRIOR)
        class_probs = np.where(
            _KEY_FIELD_MASK[:, :, None],
            _EXACT_MATCH_PROBABILITIES,
            np.where(
                _LEARNED_FIELD_MASK[:, :, None], _INITIAL_LEVEL_PROBABILITIES, u_probs
            ),
        )
        return cls(
            class_probs,
            u_probs,
            max(n_records, 2),
            1 + n_records * _INITIAL_DUPLICATE_RATE,
        )

    def fitted(self, candidates: DataFrame) -> LinkageModel:
        """Return a model fitted to the candidate comparisons by expectation-maximisation."""
        levels, indicators, counts, rarity = _collect_comparison_patterns(
            candidates, F.round(self.rarity())
        )
        model = self
        posteriors = np.zeros((len(self.classes), len(levels)))
        for _ in range(_MAX_ITERATIONS):
            field_ratios = model._ratios()[:, np.arange(len(FIELDS)), levels - MISSING]
            odds = field_ratios.prod(axis=2) * model._sizes()[:, None]
            odds[-1] /= 2.0**rarity
            previous = posteriors
            posteriors = odds[:-1] / odds.sum(axis=0)
            if np.allclose(previous, posteriors, rtol=0, atol=_TOLERANCE):
                break
            expected_counts = posteriors * counts
            level_probs = [
                _estimate_level_probabilities(
                    class_counts, indicators, _INITIAL_LEVEL_PROBABILITIES
                )
                for class_counts in expected_counts
            ]
            class_probs = np.where(
                _LEARNED_FIELD_MASK[:, :, None], level_probs, self.classes
            )
            model = replace(
                self, classes=class_probs, n_matches=1 + expected_counts[0].sum()
            )
        return model

    def weight(self, field: str, level: int) -> float:
        """Return the evidence contributed by a field's comparison level, excluding value rarity."""
        m_probs = self.classes[0, FIELDS.index(field)]
        u_probs = self.strangers[FIELDS.index(field)]
        if level == DIFFERENT:
            return math.log2(min(m_probs[DIFFERENT] / u_probs[DIFFERENT], 1))
        return (
            0.0 if level == MISSING else math.log2(min(m_probs[level], m_probs[SAME]))
        )

    def rarity_of(self, field: str, level: int, bits: Column) -> Column:
        """Return an agreement's rarity in bits, capping fuzzy agreements at their overall rarity for the field."""
        return (
            bits
            if level == SAME
            else least(
                bits, lit(-math.log2(self.strangers[FIELDS.index(field), CLOSE]))
            )
        )

    def rarity(self) -> Column:
        """Return the total rarity (information content in bits) of the values on which each pair agrees."""

        def field_rarity(name: str) -> Column:
            close_case = when(
                col(name) == CLOSE, self.rarity_of(name, CLOSE, col(f"{name}_bits"))
            )
            return close_case.when(col(name) == SAME, col(f"{name}_bits"))

        groups = [
            *_DEPENDENT_FIELD_PAIRS,
            *(
                (name,)
                for name in FIELDS
                if not any(name in group for group in _DEPENDENT_FIELD_PAIRS)
            ),
        ]
        return sum(greatest(lit(0.0), *map(field_rarity, group)) for group in groups)

    def evidence(self) -> Column:
        """Return each pair's log2 likelihood ratio of being a match versus being unrelated."""
        return self.rarity() - log2(_multiply_field_factors(self._ratios()[-1]))

    def probability(self) -> Column:
        """Return each pair's posterior match probability."""
        *class_scores, unrelated_score = (
            _multiply_field_factors(ratios) * size
            for ratios, size in zip(self._ratios(), self._sizes().tolist())
        )
        return self.n_matches / (
            sum(class_scores) + unrelated_score / F.pow(2, self.rarity())
        )

    def evidence_needed(self, probability: float) -> float:
        """Return the minimum evidence needed to reach ``probability``. A link always requires at least one bit."""
        odds = (
            probability
            / max(1 - probability, 2**-53)
            * self._sizes()[-1]
            / self.n_matches
        )
        return math.log2(max(odds, 2**_MIN_EVIDENCE))

    def weights(self) -> pd.DataFrame:
        """Return the match weight in bits for each field and outcome, assuming a value of average rarity."""
        index = pd.MultiIndex.from_product(
            [FIELDS, LEVEL_NAMES], names=["field", "outcome"]
        )
        level_probs = pd.DataFrame(
            {
                "same_person": self.classes[0].ravel(),
                "strangers": self.strangers.ravel(),
            },
            index,
        )
        table = level_probs.assign(
            weight=np.log2(level_probs.same_person / level_probs.strangers)
        ).reset_index()
        return table[
            (table.outcome != "close") | table.field.str.endswith(("name", "date"))
        ].reset_index(drop=True)

    def _sizes(self) -> np.ndarray:
        """Return the number of pairs in each class, followed by the number of unrelated pairs.

        Related non-matches can't be counted, so each record is assumed to have one of each kind.
        """
        related_counts = [self.n_records / 2] * len(_RELATED_FIELDS_BY_CONTACT)
        return np.array(
            [self.n_matches, *related_counts, math.comb(self.n_records, 2)], float
        )

    def _ratios(self) -> np.ndarray:
        """Return likelihoods relative to a match, by field and outcome, for each class and for unrelated pairs."""
        class_ratios = np.concatenate(
            [~_KEY_FIELD_MASK[:, :, None], self.classes / self.classes[0]], axis=2
        )
        weights = [
            [self.weight(name, level) for level in (MISSING, DIFFERENT, CLOSE, SAME)]
            for name in FIELDS
        ]
        return np.concatenate([class_ratios, 0.5 ** np.array([weights])])


def _collect_comparison_patterns(
    comparisons: DataFrame, rarity: Column
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Collect the levels, one-hot level indicators, pair count and rarity of each distinct comparison pattern."""
    # The result collected to the driver is bounded: nine fields with four outcomes each, and a rarity in whole bits.
    patterns = (
        comparisons.groupBy(*FIELDS, rarity.cast("double").alias("rarity"))
        .count()
        .toArrow()
        .to_pandas()
    )
    patterns = patterns.sort_values([*FIELDS, "rarity"])
    levels = patterns[list(FIELDS)].to_numpy(int)
    indicators = (levels[:, :, None] == np.arange(len(LEVEL_NAMES))).astype(float)
    return (
        levels,
        indicators,
        patterns["count"].to_numpy(float),
        patterns["rarity"].to_numpy(float),
    )


def _estimate_level_probabilities(
    counts: np.ndarray, indicators: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    totals = np.tensordot(counts, indicators, 1) + prior
    return totals / totals.sum(axis=1, keepdims=True)


def _multiply_field_factors(field_factors: np.ndarray) -> Column:
    """Look up each field's factor by the row's comparison outcome and return their product."""
    tables = (
        ", ".join(f"{factor!r}D" for factor in factors)
        for factors in field_factors.tolist()
    )
    return expr(
        " * ".join(
            f"array({table})[{name} + {-MISSING}]"
            for name, table in zip(FIELDS, tables)
        )
    )
