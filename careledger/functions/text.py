"""Normalization and formatting of names, identifiers and labels."""

from __future__ import annotations

import string
import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    regexp_replace,
    rlike,
    rtrim,
    translate,
    upper,
    when,
)


def or_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def concat_name(*parts: Column | str) -> Column:
    """Join name parts with single spaces. Null parts are treated as empty, so their separators remain."""
    return concat_ws(" ", *map(or_empty, parts))


def normalize_for_comparison(column: Column | str) -> Column:
    """Normalize text to match the clinic databases' collation, which ignores case and trailing spaces."""
    return upper(rtrim(column))


def has_text(column: Column | str) -> Column:
    """Return whether the text contains a non-space character."""
    return rtrim(column) != ""


def digits(column: Column | str) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return regexp_replace(column, "[^0-9]", "")


def has_nonzero_digit(column: Column | str) -> Column:
    """Return whether a phone or patient number has a non-zero digit, unlike placeholders such as ``PENDING`` or ``0000``."""
    return rlike(column, lit("[1-9]"))


def sex(gender: Column | str) -> Column:
    """Normalize gender to ``F`` or ``M``, ignoring case. Any other value becomes ``unknown``."""
    normalized = upper(gender)
    return when(normalized.isin("F", "M"), normalized).otherwise("unknown")


def presence_flag(
    column: Column | str, present_label: str, missing_label: str
) -> Column:
    """Return ``present_label`` if the column is non-null, otherwise ``missing_label``."""
    return when(isnotnull(column), present_label).otherwise(missing_label)


def label_rank(column: str, labels: Sequence[str]) -> Column:
    """Return the label's 1-based position in ``labels``, or 0 for null and unlisted labels."""
    position = array_position(lit(list(labels)).cast("array<string>"), col(column))
    return coalesce(position, lit(0)).cast("int")


def to_ascii_letters(column: Column | str) -> Column:
    """Keep only the letters a to z after canonical decomposition (NFD) and lowercasing."""
    source_chars, ascii_chars = _build_ascii_translation()
    return regexp_replace(translate(column, source_chars, ascii_chars), "[^a-z]", "")


@cache
def _build_ascii_translation() -> tuple[str, str]:
    """Build the ``F.translate`` arguments that map uppercase and accented Latin letters to lowercase ASCII.

    Spark has no Unicode normalization. A canonical decomposition contains at most one ASCII letter, at its start, so a
    character-by-character translation gives the same result.
    """
    characters = (
        *string.ascii_uppercase,
        *filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))),
    )
    base_chars = {
        character: unicodedata.normalize("NFD", character).lower()[0]
        for character in characters
    }
    ascii_mapping = {
        character: base
        for character, base in base_chars.items()
        if base in string.ascii_lowercase
    }
    return "".join(ascii_mapping), "".join(ascii_mapping.values())
