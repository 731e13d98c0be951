"""A Bloom filter built from DataFrame operations, for dropping or routing rows before a shuffle.

The filter is a table of 16-word pages. Each key sets 4 bits in one word, and there is one page per 64 keys, giving a
false positive rate of about 1 in 200. The filter is capped at 128 MiB to bound its broadcast size; beyond that, more
keys only raise the false positive rate. There are no false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, get

from careledger.operators.skew import null_safe_join

BROADCAST_ROWS_SETTING = "spark.careledger.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000

MAX_PAGES = 2**20
_KEYS_PER_PAGE = 64
_WORDS_PER_PAGE = 16
_BITS_PER_KEY = 4
# At this many keys per page, the false positive rate exceeds 50%.
_SATURATED_KEYS_PER_PAGE = 512


def fits_broadcast(df: DataFrame, size: int) -> bool:
    """Return whether ``size`` narrow rows are within the session's ``spark.careledger.broadcastRows`` threshold."""
    return size <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


@dataclass(frozen=True)
class KeyFilter:
    """A null-safe membership filter keyed on all columns of ``keys``. ``size`` is the number of keys."""

    keys: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeyFilter:
        """Create a filter, counting the keys eagerly. ``keys_df`` is reread on every use, so it should be a scan."""
        return cls(keys_df, keys_df.count())

    @property
    def is_useful(self) -> bool:
        """Whether there are few enough keys for the filter to reject most non-matching rows."""
        return self.size <= MAX_PAGES * _SATURATED_KEYS_PER_PAGE

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` ahead of an exact join, keeping all matching rows and possibly some false positives."""
        if fits_broadcast(self.keys, self.size):
            return null_safe_join(
                df, broadcast(self.keys), self.keys.columns, "left_semi"
            )
        return self.split(df)[0] if self.is_useful else df

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that may match a key and rows that definitely do not."""
        page, word, bitmask = self._address()
        key_bits = self.keys.select(
            page.alias("_page"), word.alias("word"), bitmask.alias("bits")
        )
        words_sql = ", ".join(
            f"bit_or(if(word = {i}, bits, 0))" for i in range(_WORDS_PER_PAGE)
        )
        pages = key_bits.groupBy("_page").agg(expr(f"array({words_sql}) AS _words"))
        joined = df.join(broadcast(pages), page == col("_page"), "left")
        may_match = get("_words", word).bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined.filter(may_match).drop("_page", "_words"), joined.filter(
            ~may_match
        ).drop("_page", "_words")

    def _address(self) -> tuple[Column, Column, Column]:
        """Return a key's page index, word index and bitmask, each derived from different bits of one hash."""
        keys_sql = ", ".join(
            f"CAST(`{name}` AS {dtype})" for name, dtype in self.keys.dtypes
        )

        def slice_hash(bit_offset: int, modulus: int) -> str:
            return (
                f"int(pmod(shiftright(xxhash64({keys_sql}), {bit_offset}), {modulus}))"
            )

        n_pages = min(MAX_PAGES, math.ceil((self.size + 1) / _KEYS_PER_PAGE))
        bitmask = " | ".join(
            f"shiftleft(1L, {slice_hash(6 * i, 64)})" for i in range(_BITS_PER_KEY)
        )
        return (
            expr(slice_hash(32, n_pages)),
            expr(slice_hash(6 * _BITS_PER_KEY, _WORDS_PER_PAGE)),
            expr(bitmask),
        )
