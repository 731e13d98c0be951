"""A branch-and-bound self-join that finds every pair of records whose score can reach a threshold.

A pair's score is a sum over fields: a gain where the two agree, a penalty where both have the field and disagree, and
zero otherwise. To agree on a field, they must share one of its tokens.

A block is defined by a list of tokens and contains the records that have all of them. Small blocks generate candidate
pairs directly. Oversized blocks are split by each later token, until few records share the same tokens. A record is
pruned from a block when even matching on all its later tokens could not reach the threshold.

That leaves the pairs in an oversized block that share no further tokens. Their score can be computed from the block's
gains and the fields present in each record, so they are only generated if it reaches the threshold. A value shared by
thousands of records therefore costs a few rows per record, and the block size limit never causes a missed match.

Each record's tokens are stored in a single row, from which its blocks are recomputed at each depth. Only block keys and
ids are shuffled, producing a filter of the oversized blocks. A false positive in that filter splits a small block too,
which only yields pairs that the block has already generated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    collect_list,
    explode,
    get,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from careledger.operators.grouping import union_all
from careledger.operators.key_filter import KeyFilter
from careledger.operators.lookups import Lookup
from careledger.operators.tiles import tiled_join
from careledger.sources.scratch import materialize, stage_compressed

SMALL_BLOCK_SIZE = 8
# Tolerance for floating-point differences caused by summation order.
_EPSILON = 1e-6


@dataclass(frozen=True)
class ThresholdJoin:
    """A threshold self-join over fields with the given mismatch ``penalties``, which must all be 0 or less.

    Tokens are assigned to slots, and ``slots`` maps each slot to its field index. Slot order does not affect which
    qualifying pairs are found, but putting the most selective slots first yields the fewest extra candidates.
    """

    slots: Sequence[int]
    penalties: Sequence[float]
    small_block: int = SMALL_BLOCK_SIZE

    def pairs(self, tokens: DataFrame, threshold: float) -> DataFrame:
        """Return distinct candidate pairs with ``id`` less than ``other_id``.

        The result is a superset of the pairs that share a token and reach the threshold. It also includes all pairs
        that share an individually rare token. ``tokens`` has distinct rows of ``id``, ``slot`` and ``key``, each with
        the maximum ``gain`` from sharing that token (non-negative) and ``present``, a bitmask of the record's fields.
        """
        return self.pairs_of_records(group_tokens_by_record(tokens), threshold)

    def pairs_of_records(self, records: DataFrame, threshold: float) -> DataFrame:
        """Like :meth:`pairs`, but for tokens already grouped by :func:`group_tokens_by_record`."""
        min_score = threshold - _EPSILON
        gained = col("gained")
        can_reach_threshold = gained + col("prospect") >= min_score
        records = stage_compressed(self._with_prospects(records), "tokens")
        entries = self._extended(
            records.withColumns({"block": lit(0), "gained": lit(0.0), "last": lit(-1)})
        )
        small, oversized = [], []
        while True:
            blocks = stage_compressed(self._blocks(entries), "blocks")
            small.append(blocks.select("ids").dropna())
            to_split = KeyFilter.of(blocks.select("block").dropna())
            if not to_split.size:
                break
            members = to_split.narrow(entries.filter(can_reach_threshold))
            oversized.append(
                members.filter(gained >= min_score).select(
                    "id", "block", "gained", "open"
                )
            )
            entries = self._extended(members).filter(can_reach_threshold)

        pairs = union_all(small).select("ids", explode("ids").alias("id"))
        pairs = pairs.select("id", explode("ids").alias("other_id"))
        if oversized:
            pairs = pairs.union(
                self._enough_as_they_are(
                    stage_compressed(union_all(oversized), "crowds"), min_score
                )
            )
        return pairs.filter(col("id") < col("other_id")).distinct()

    def _blocks(self, entries: DataFrame) -> DataFrame:
        """Return one row per block of two or more records: sorted ``ids`` if small, otherwise the ``block`` key."""
        # Spark also applies this limit before the shuffle, so each task sends only enough rows to detect an oversized block.
        row_number = F.row_number().over(Window.partitionBy("block").orderBy("id"))
        capped = entries.select("block", "id", row_number.alias("place")).filter(
            col("place") <= self.small_block + 1
        )
        blocks = (
            capped.groupBy("block")
            .agg(sort_array(collect_list("id")).alias("ids"))
            .filter(size("ids") > 1)
        )
        is_small = size("ids") <= self.small_block
        return blocks.withColumns(
            {"ids": when(is_small, col("ids")), "block": when(~is_small, col("block"))}
        )

    def _extended(self, entries: DataFrame) -> DataFrame:
        """Expand each entry into one sub-block per later token whose field is still unmatched."""
        field_bit = get(lit([1 << field for field in self.slots]), "slot")
        exploded = entries.drop("prospect").select("*", inline("tokens"))
        return exploded.filter(
            (col("slot") > col("last")) & (col("open").bitwiseAND(field_bit) > 0)
        ).select(
            "id",
            "tokens",
            "prospects",
            xxhash64("block", "slot", "key").alias("block"),
            (col("gained") + col("gain")).alias("gained"),
            (col("open") - field_bit).alias("open"),
            col("slot").alias("last"),
            get("prospects", "slot").alias("prospect"),
        )

    def _with_prospects(self, records: DataFrame) -> DataFrame:
        """Add ``prospects`` to each record: for each slot, an upper bound on the gain from its later tokens."""
        slots = range(len(self.slots))
        max_gains = (
            f"array_max(filter(tokens, token -> token.slot = {slot}).gain) AS best{slot}"
            for slot in slots
        )

        def build_upper_bound_sql(slot: int) -> str:
            by_field = {}
            for later_slot in slots[slot + 1 :]:
                by_field.setdefault(self.slots[later_slot], []).append(
                    f"best{later_slot}"
                )
            by_field.pop(self.slots[slot], None)
            return " + ".join(
                [
                    "0D",
                    *(
                        f"greatest(0D, {', '.join(columns)})"
                        for columns in by_field.values()
                    ),
                ]
            )

        upper_bounds = (
            f"array({', '.join(map(build_upper_bound_sql, slots))}) AS prospects"
        )
        return records.selectExpr("*", *max_gains).selectExpr(
            "id", "tokens", "present AS open", upper_bounds
        )

    def _enough_as_they_are(self, oversized: DataFrame, min_score: float) -> DataFrame:
        """Return the pairs that reach the threshold even if they disagree on every remaining ``open`` field."""
        groups = oversized.groupBy("block", "open").agg(F.max("gained").alias("gained"))
        # The self-join is bounded: a block has at most one group per subset of the fields.
        group_pairs = groups.join(
            groups.toDF("block", "other_open", "other_gained"), "block"
        )
        score = least("gained", "other_gained") + self._penalty(
            col("open").bitwiseAND(col("other_open"))
        )
        qualifying = Lookup.of(
            group_pairs.filter(score >= min_score).select(
                "block", "open", "other_open"
            ),
            ["block", "open"],
        )
        members = oversized.select("block", "open", "id")
        if not qualifying.size:
            return members.select("id", col("id").alias("other_id")).limit(0)
        left = materialize(qualifying.join_to(members, "inner"))
        right = members.toDF("block", "other_open", "other_id")
        return tiled_join(left, right, ["block", "other_open"]).select("id", "other_id")

    def _penalty(self, field_mask: Column) -> Column:
        return sum(
            bit_get(field_mask, lit(field)) * float(penalty)
            for field, penalty in enumerate(self.penalties)
        )


def group_tokens_by_record(tokens: DataFrame) -> DataFrame:
    """Return one row per record: its ``id``, its ``present`` bitmask, and the other columns as a ``tokens`` array."""
    token = struct(*tokens.drop("id", "present").columns)
    return tokens.groupBy("id").agg(
        F.max("present").alias("present"), collect_list(token).alias("tokens")
    )
