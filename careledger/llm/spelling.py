"""Group the spelling variants in a corpus under their most frequent form.

Two words are neighbours if their edit distance is 1: a single code point inserted, deleted or substituted. Neighbours
are found with a :class:`~careledger.llm.position_index.PositionIndex` over the vocabulary, split into bounded blocks.

A block is defined by a window of letters and holds the words of two consecutive lengths that match outside it. A pair
of neighbours is counted only in the block whose window contains their first difference. Each word starts with its two
halves as windows. The window of an oversized block is bisected again, down to a single letter, where the alphabet
bounds the block size. This finds every neighbour without ever materializing a list of pairs.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    inline,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from careledger.llm.arrays import run_starts
from careledger.llm.position_index import PositionIndex
from careledger.llm.tables import select_id_and_text, spread
from careledger.llm.tasks import Batches, map_partitions
from careledger.operators.grouping import count_by, union_all
from careledger.operators.lookups import Lookup
from careledger.operators.skew import lookup_join
from careledger.sources.scratch import stage

# Regex character class for ASCII letters and the upper half of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# A block's budget of window letters is its word limit times this factor.
_LETTERS_PER_WORD = 16
_BLOCK_MATCH_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return one ``doc_id``, ``word`` row per maximal run of letters, lowercasing only A to Z.

    Null or empty text yields no rows, text is never truncated, and duplicate rows are counted separately. ``doc_id``
    may be null. Other columns are ignored.
    """
    word = explode(
        regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    ).alias("word")
    is_ascii = F.length("word") == octet_length("word")
    translated = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(is_ascii, lower("word")).otherwise(translated)
    return (
        spread(select_id_and_text(docs))
        .select("doc_id", word)
        .withColumn("word", lowercased)
    )


@dataclass(frozen=True)
class SpellingVariants:
    """Groups words that have at least ``min_length`` code points and occur at least ``min_count`` times.

    A word's form is its most frequent neighbour, provided that is at least ``min_ratio`` times as frequent. Ties go to
    the first in code-point order. ``block_words`` only controls task size and does not affect the result.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2
    block_words: int = 4096

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_ratio <= 1 or self.block_words < 1:
            raise ValueError(
                "a word needs a letter, a block a word, and a form must be more frequent than its variant"
            )

    def group_documents(self, docs: DataFrame) -> DataFrame:
        """Apply :meth:`group` to the words that :func:`extract_words` finds in the documents."""
        return self.group(extract_words(docs, self.min_length))

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Aggregate ``word`` occurrences into one row per word.

        Each row has the count ``n``, the neighbour count ``n_near``, the ``form`` and its count ``form_n`` (null if
        there is no form), and the ``root`` reached by following forms. Null words and other columns are ignored. Words
        may have any length and contain any code point except U+0000. Empty input produces empty output.
        """
        word_counts = count_by(
            occurrences.filter(F.length("word") >= self.min_length), ["word"], "n"
        )
        words = stage(word_counts.filter(col("n") >= self.min_count), "vocabulary")
        matches = map_partitions(
            self._blocks(words),
            partial(_search, n_words=self.block_words),
            _BLOCK_MATCH_SCHEMA,
        )
        best = F.min(struct((-col("best_n")).alias("rank"), col("best").alias("word")))
        neighbours = matches.groupBy("word").agg(
            F.sum("n_near").alias("n_near"), best.alias("best")
        )

        has_form = -col("best.rank") >= self.min_ratio * col("n")
        word_forms = words.join(neighbours, "word", "left").select(
            "word",
            when(has_form, col("best.word")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(has_form, -col("best.rank")).alias("form_n"),
        )
        word_forms = stage(word_forms, "forms")
        with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
        return with_roots.select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    def _blocks(self, words: DataFrame) -> DataFrame:
        """Return one row per word and block, most frequent first within a block. ``core`` is the window's substring.

        A window runs from ``start`` to ``stop`` in the block's shorter words, which have ``length`` letters.
        """
        length = col("length")
        width = col("stop") - col("start")
        with_lengths = words.withColumn(
            "length", explode(array(F.length("word"), F.length("word") - 1))
        )
        to_split = with_lengths.filter(length >= self.min_length).withColumns(
            {"start": lit(0), "stop": length}
        )
        finalized = []
        while True:
            halves = _bisect_windows(to_split).withColumn("hash", xxhash64(_block()))
            sizes = count_by(
                halves.filter(width > 1), ["hash", width.alias("width")], "size"
            ).filter(col("size") > 1)
            n_chars = col("size") * greatest("width", lit(_LETTERS_PER_WORD))
            oversized = Lookup.of(
                sizes.filter(n_chars > self.block_words * _LETTERS_PER_WORD).select(
                    "hash"
                ),
                ["hash"],
            )
            if not oversized.size:
                break
            finalized.append(oversized.join_to(halves, "left_anti"))
            to_split = stage(oversized.join_to(halves, "left_semi"), "crowded-words")
        core = substring(
            "word", col("start") + 1, width + F.length("word") - length
        ).alias("core")
        entries = union_all([*finalized, halves]).select(
            width.alias("width"),
            _block().alias("block"),
            (col("stop") == length).alias("at_end"),
            core,
            "word",
            "n",
        )
        return entries.repartition("block").sortWithinPartitions(
            "width", "block", desc("n"), "word"
        )


def _bisect_windows(windows: DataFrame) -> DataFrame:
    bounds = col("start"), expr("int((start + stop) div 2)"), col("stop")
    halves = [
        struct(start.alias("start"), stop.alias("stop"))
        for start, stop in pairwise(bounds)
    ]
    split = windows.select("word", "n", "length", inline(array(*halves)))
    return split.filter(col("start") < col("stop"))


def _block() -> Column:
    """Build the blocking key from the window's position and the word's letters outside it."""
    affixes = left("word", "start"), right("word", col("length") - col("stop"))
    return concat_ws(" ", "length", "start", "stop", *affixes)


def _search(batches: Batches, n_words: int) -> Batches:
    """Search sorted entries, indexing about ``n_words`` at a time in whole blocks of the same window width."""
    remainder = None
    for batch in chain(batches, [None]):
        parts = [part for part in (remainder, batch) if part is not None and len(part)]
        if not parts:
            continue
        entries = pa.concat_batches(parts)
        starts = run_starts(entries["block"])
        # Unless the input is exhausted, the last block may continue in the next batch.
        end = len(entries) if batch is None else starts[-1]
        starts = starts[starts < end]
        widths = entries["width"].to_numpy().astype(np.int64)
        chunk_ids = np.cumsum(widths.clip(_LETTERS_PER_WORD))[starts] // (
            n_words * _LETTERS_PER_WORD
        )
        chunk_starts = starts[
            (np.diff(chunk_ids, prepend=-1) != 0)
            | (np.diff(widths[starts], prepend=0) != 0)
        ]
        yield from (
            _search_blocks(entries[start:stop])
            for start, stop in pairwise([*chunk_starts, end])
        )
        remainder = entries[end:]


def _search_blocks(entries: pa.RecordBatch) -> pa.RecordBatch:
    width = entries["width"][0].as_py()
    at_end = entries["at_end"].to_numpy(zero_copy_only=False)
    substrings = np.array(entries["core"].to_pylist(), f"<U{width + 1}")
    index = PositionIndex(substrings.view("<u4").reshape(len(substrings), -1))
    bounds = np.append(run_starts(entries["block"]), len(entries))
    starts, stops = (
        np.repeat(offsets, np.diff(bounds)) for offsets in (bounds[:-1], bounds[1:])
    )
    # Pairs of longer words are counted in another block, where they are the shorter words.
    counts, first_matches = index.one_edit_away(
        starts, stops, at_end, replace_up_to=width
    )
    hits = np.flatnonzero(counts)
    best = entries.take(first_matches[hits])
    columns = {
        "word": entries["word"].take(hits),
        "n_near": counts[hits],
        "best": best["word"],
        "best_n": best["n"],
    }
    return pa.record_batch(columns)


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping. Counts increase along a path, so none cycles."""
    edges = word_forms.select("word", col("form").alias("root")).dropna()
    while True:
        next_hops = stage(
            lookup_join(edges, edges.toDF("root", "onward"), ["root"], "left"), "roots"
        )
        edges = next_hops.select("word", coalesce("onward", "root").alias("root"))
        if next_hops.filter(col("onward").isNotNull()).isEmpty():
            return edges
