"""Candidate pair generation (blocking): find every pair that could reach the match threshold without a cross join.

A record's tokens are the exact values it shares with other records, plus blocking keys shared by similar values. The
model bounds how much each shared token can add to the match weight, so :mod:`careledger.operators.threshold_join` can
prune exactly the pairs that cannot reach the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    transform,
    unix_date,
    when,
    xxhash64,
)

from careledger.cohorts.demographics import NAME_COLUMNS
from careledger.identity.comparison import (
    CLOSE,
    DIFFERENT,
    FIELDS,
    MAX_DAYS,
    MAX_EDITS,
    SAME,
    LinkageRecords,
)
from careledger.identity.mixture import LinkageModel
from careledger.operators.grouping import count_by, union_all
from careledger.operators.lookups import Lookup
from careledger.operators.similarity import find_similar_pairs
from careledger.operators.threshold_join import (
    SMALL_BLOCK_SIZE,
    ThresholdJoin,
    group_tokens_by_record,
)
from careledger.operators.tiles import TILE_ROWS, tiled_join
from careledger.sources.scratch import stage, stage_compressed

# (field, agreement level) pairs, roughly ordered from most to least discriminating.
_BLOCKING_SLOTS = (
    *(
        (name, SAME)
        for name in (
            "number",
            "phone",
            "birthdate",
            "neighbourhood",
            *reversed(NAME_COLUMNS),
            "district",
        )
    ),
    *((name, CLOSE) for name in (*NAME_COLUMNS, "birthdate")),
    ("sex", SAME),
)
_TARGET_RANDOM_PAIRS = 40_000


@dataclass(frozen=True)
class CandidateSearch:
    """Staged blocking ``tokens``, one row per record, and exact-duplicate pairs (``twins``).

    Exact duplicates match on every field. Each is paired only with the lowest id in its group, which represents the
    group in all other comparisons.
    """

    tokens: DataFrame
    twins: DataFrame

    @classmethod
    def of(cls, records: LinkageRecords) -> CandidateSearch:
        """Build the blocking tokens, which are independent of the model."""
        min_ids = Lookup.of_repeats(
            records.rows, ["content"], F.min("id").alias("lowest")
        )
        duplicates = (
            min_ids.join_to_few(records.rows, "inner")
            .filter(col("lowest") < col("id"))
            .select("lowest", "id")
        )
        duplicates = Lookup.of(duplicates, ["id"])
        keys_by_level = {
            SAME: records.shared,
            CLOSE: _build_name_blocking_keys(records.rows).unionByName(
                _build_birthdate_blocking_keys(records.rows)
            ),
        }
        blocking_keys = union_all(
            df.withColumn("level", lit(level)) for level, df in keys_by_level.items()
        )
        slot_names = lit([f"{name} {level}" for name, level in _BLOCKING_SLOTS])
        slot = array_position(slot_names, concat_ws(" ", "field", "level"))
        tokens = blocking_keys.select(
            "id",
            (slot - 1).cast("int").alias("slot"),
            xxhash64("value").alias("key"),
            "bits",
        )
        deduplicated = duplicates.join_to_few(
            records.rows.select("id", "present"), "left_anti"
        )
        record_tokens = stage_compressed(
            group_tokens_by_record(
                tokens.join(deduplicated.hint("shuffle_hash"), "id")
            ),
            "tokens",
        )
        return cls(record_tokens, duplicates.rows.toDF("id", "other_id"))

    def pairs(
        self,
        model: LinkageModel,
        min_probability: float,
        small_block: int = SMALL_BLOCK_SIZE,
    ) -> DataFrame:
        """Return candidate pairs (``id`` < ``other_id``), including every pair that scores at least ``min_probability``."""

        def with_gain(token: Column) -> Column:
            gains = (
                model.weight(name, level) + model.rarity_of(name, level, token["bits"])
                for name, level in _BLOCKING_SLOTS
            )
            gain = coalesce(
                *(when(token["slot"] == slot, gain) for slot, gain in enumerate(gains))
            )
            return token.withField("gain", greatest(gain, lit(0.0))).dropFields("bits")

        records = self.tokens.withColumn("tokens", transform("tokens", with_gain))
        slot_fields = [FIELDS.index(name) for name, _ in _BLOCKING_SLOTS]
        penalties = [model.weight(name, DIFFERENT) for name in FIELDS]
        threshold_join = ThresholdJoin(slot_fields, penalties, small_block)
        return threshold_join.pairs_of_records(
            records, model.evidence_needed(min_probability)
        ).union(self.twins)


def sample_random_pairs(records: LinkageRecords) -> DataFrame:
    """Sample a few pairs per record by hashing ids. Small datasets get more per record so that rare outcomes appear."""
    block_size = min(max(2 * _TARGET_RANDOM_PAIRS // (records.size + 1), 2), 20)
    block = pmod(xxhash64("id"), records.size // block_size + 1)
    return generate_block_pairs(records.rows.select("id", block.alias("block")))


def generate_block_pairs(
    df: DataFrame, records_per_slice: int = TILE_ROWS
) -> DataFrame:
    """Self-join distinct (``id``, ``block``) rows, returning each pair (``id`` < ``other_id``) once per shared block."""
    pairs = tiled_join(
        df, df.withColumnRenamed("id", "other_id"), ["block"], records_per_slice
    )
    return pairs.filter(col("id") < col("other_id")).select("id", "other_id")


def _build_birthdate_blocking_keys(df: DataFrame) -> DataFrame:
    """Assign each birth date to two overlapping buckets, so that close dates share at least one."""
    first_bucket = floor(unix_date("birthdate") / MAX_DAYS)
    buckets = explode(array(first_bucket, first_bucket + 1).cast("array<string>"))
    with_birthdate = df.dropna(subset="birthdate")
    return with_birthdate.select(
        "id", lit("birthdate"), buckets, "birthdate_bits"
    ).toDF("id", "field", "value", "bits")


def _build_name_blocking_keys(df: DataFrame) -> DataFrame:
    """Build a few blocking keys per name, so that similar names share at least one.

    A name's ``hub`` is the most frequent name similar to it, and each pair of similar names is keyed by the more frequent
    of their hubs. All misspellings of a common name therefore share one key instead of needing one per pair.
    """
    name_structs = (
        F.struct(lit(name), col(name), col(f"{name}_bits")) for name in NAME_COLUMNS
    )
    name_structs = [
        struct.cast("struct<field: string, word: string, bits: double>")
        for struct in name_structs
    ]
    names = df.select("id", inline(array(*name_structs))).dropna()
    name_counts = stage(
        count_by(names, ["word"], "n").select(
            F.struct("n", "word").alias("id"), "word"
        ),
        "names",
    )
    similar_pairs = stage(
        find_similar_pairs(name_counts.withColumn("block", lit(0)), MAX_EDITS).select(
            "id", "other_id"
        ),
        "close-names",
    )
    similar_pairs = similar_pairs.union(similar_pairs.select("other_id", "id"))
    hubs = similar_pairs.groupBy("id").agg(
        F.max(greatest("id", "other_id")).alias("hub")
    )
    pairs_with_hubs = similar_pairs.join(hubs, "id").join(
        hubs.toDF("other_id", "other_hub"), "other_id"
    )
    blocking_keys = pairs_with_hubs.select(
        "id.word", greatest("hub", "other_hub")["word"].alias("value")
    ).distinct()
    return Lookup.of(blocking_keys, ["word"]).join_to(names, "inner").drop("word")
