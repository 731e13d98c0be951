"""Synthetic spelling noise: random typos and obfuscations of words."""

from __future__ import annotations

import random
from string import ascii_lowercase

from careledger.llm.character_grams import WILDCARD

_VOWEL_MASK_TABLE = str.maketrans(dict.fromkeys("aeiou", WILDCARD))


def generate_misspelling(word: str, rng: random.Random) -> str:
    """Return the word with one letter deleted, transposed, doubled, replaced or masked, or with all vowels masked."""
    index = rng.randrange(1, max(len(word), 2))
    prefix = word[:index]
    letter = word[index : index + 1]
    suffix = word[index + 1 :]
    variant_weights = {
        prefix + suffix: 3,
        prefix + suffix[:1] + letter + suffix[1:]: 3,
        prefix + WILDCARD + suffix: 2,
        word.translate(_VOWEL_MASK_TABLE): 1,
        prefix + 2 * letter + suffix: 1,
        prefix + rng.choice(ascii_lowercase) + suffix: 1,
    }
    return rng.choices([*variant_weights], [*variant_weights.values()])[0]


def generate_hard_negative(word: str, rng: random.Random) -> str:
    """Return an unrelated word that contains a substring of ``word`` up to half its length."""
    length = len(word) // 2
    start = rng.choice([0, len(word) - length, rng.randint(0, len(word) - length)])
    prefix, suffix = (
        "".join(rng.choices(ascii_lowercase, k=rng.choice([0, 3]))) for _ in range(2)
    )
    return prefix + word[start : start + length] + suffix
