"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks."""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    regexp_replace,
    sequence,
    xxhash64,
)

from careledger.operators.grouping import count_by, shuffle_partitions, union_all
from careledger.operators.skew import find_hot_keys, lookup_join
from careledger.sources.scratch import materialize

# Up to this many distinct words per block, comparing all pairs is cheaper than a hundred signatures per word.
SPARSE_BLOCK_WORDS = 128
# Beyond this length a word has too many deletion variants, and enough letters for a coarser signature.
LONG_WORD_LETTERS = 32
# Records that share a word are salted into slices of about this size for the join.
RECORDS_PER_SLICE = 1000


def find_similar_pairs(
    records: DataFrame, max_edits: int, sparse_block_words: int = SPARSE_BLOCK_WORDS
) -> DataFrame:
    """Return all pairs of records in the same block whose words are within Levenshtein distance ``max_edits``.

    ``records`` has a unique ``id``, a ``block`` and a ``word`` of the letters a to z. The result has ``id``, a higher
    ``other_id``, ``block`` and ``distance``. Words are deduplicated within each block before they are compared.
    """
    records = materialize(records.select("id", "block", "word").dropna())
    hot_keys = find_hot_keys(records, ["block", "word"])
    words = count_by(records, ["block", "word"], "n_records")
    block_sizes = count_by(words, ["block"], "block_words")
    words = lookup_join(
        words, block_sizes, ["block"], "inner", hot=find_hot_keys(records, ["block"])
    )
    words = materialize(
        words.withColumn("slices", ceil(col("n_records") / RECORDS_PER_SLICE))
    )

    signatures = _signatures(words, max_edits, sparse_block_words)
    fuzzy_matches = (
        # Force a sort-merge join: Spark's size estimate misses the expansion into signatures, so it might broadcast.
        signatures.join(
            signatures.withColumnRenamed("word", "other_word").hint("merge"),
            ["signature", "block"],
        )
        .filter(col("word") < col("other_word"))
        .select(
            "block",
            "word",
            "other_word",
            levenshtein("word", "other_word", max_edits).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
    slice_counts = words.select("block", col("word").alias("other_word"), "slices")
    exact_matches = words.filter(col("n_records") > 1).select(
        "block",
        "word",
        col("word").alias("other_word"),
        "slices",
        lit(0).alias("distance"),
    )
    word_pairs = fuzzy_matches.join(slice_counts, ["block", "other_word"]).unionByName(
        exact_matches
    )

    left = lookup_join(
        records, word_pairs, ["block", "word"], "inner", hot=hot_keys
    ).withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    right = lookup_join(
        records, words, ["block", "word"], "inner", hot=hot_keys
    ).select(
        "block",
        col("word").alias("other_word"),
        pmod(xxhash64("id"), "slices").alias("slice"),
        col("id").alias("other_id"),
    )
    pairs = left.join(right.hint("merge"), ["block", "other_word", "slice"])
    return pairs.filter((col("distance") > 0) | (col("id") < col("other_id"))).select(
        least("id", "other_id").alias("id"),
        greatest("id", "other_id").alias("other_id"),
        "block",
        "distance",
    )


def _signatures(words: DataFrame, max_edits: int, sparse_block_words: int) -> DataFrame:
    """Generate signatures such that any two words of a block within ``max_edits`` edits share at least one."""
    is_sparse = col("block_words") <= sparse_block_words
    length = F.length("word")
    dense_blocks = words.filter(~is_sparse).repartition(
        shuffle_partitions(words), "word"
    )
    variant_dfs = [
        words.filter(is_sparse & (col("block_words") > 1)).withColumn("rest", lit("")),
        _deletion_signatures(
            dense_blocks.filter(length <= LONG_WORD_LETTERS), max_edits
        ),
        _letter_class_signatures(
            dense_blocks.filter(length > LONG_WORD_LETTERS - max_edits), max_edits
        ),
    ]
    signature = xxhash64("rest").alias("signature")
    return union_all(df.select("block", "word", signature) for df in variant_dfs)


def _deletion_signatures(words: DataFrame, max_edits: int) -> DataFrame:
    """Generate each word's variants with up to ``max_edits`` deletions, as ``rest``. Only similar words share one."""
    variants = words.withColumns({"rest": col("word"), "_cut": lit(1)})
    for _ in range(max_edits):
        # Deleting just past the end is a no-op, which yields the variants with fewer deletions.
        variants = variants.withColumn(
            "_cut", explode(sequence("_cut", F.length("rest") + 1))
        )
        variants = variants.withColumn("rest", overlay("rest", lit(""), "_cut", 1))
    return variants


def _letter_class_signatures(words: DataFrame, max_edits: int) -> DataFrame:
    """Project each word onto every pair of letter classes, as ``rest``, by removing all other letters.

    An edit affects at most two letters. There are two more classes than the edits can affect, so similar words have
    the same projection for at least one pair.
    """
    n_classes = 2 * max_edits + 2
    classes = [string.ascii_lowercase[offset::n_classes] for offset in range(n_classes)]
    projections = [
        regexp_replace("word", f"[^{first}{second}]", "")
        for first, second in combinations(classes, 2)
    ]
    return words.withColumn("rest", explode(array(*projections)))
