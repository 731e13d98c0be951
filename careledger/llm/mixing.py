"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

A word budget is allocated to sources by weight. A source that would exceed ``max_epochs`` is clamped to that cap, and
the excess is redistributed to the others by weight until no source exceeds it. A source allocated 2.4 epochs then
contributes every document twice, plus a third copy of the first documents in a seeded order, up to 0.4 of its words.

Sources are kept in DataFrames throughout, so this scales to as many sources as there are web hosts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    get,
    least,
    lit,
    posexplode,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from careledger.llm.prefix_sums import with_exclusive_prefix_sum
from careledger.llm.tables import (
    WORD_PATTERN,
    select_id_and_text,
    spread,
    text_or_empty,
)
from careledger.operators.lookups import Lookup
from careledger.operators.skew import null_safe_join
from careledger.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches documents with a null source."""
    _check_weights([*weights.values(), default])

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    _check_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_prefix_sum(
            sources, [asc_nulls_last("source")], lit(1), "rank"
        )
        weight_array = array(*(lit(float(weight)) for weight in weights))
        return ranked.withColumn(
            "weight", get(weight_array, (col("rank") % len(weights)).cast("int"))
        ).drop("rank")

    return assign_weights


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    The targets sum to ``budget_share`` of the total size, or less if every source with a nonzero weight is clamped.
    """
    sources = materialize(sources)
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, n_clamped = 0.0, -1
    while True:
        is_clamped = weight * level >= cap
        stats = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            (
                F.sum("source_size") * float(budget_share)
                - F.sum(when(is_clamped, cap).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_clamped, weight)).alias("free_weight"),
        ).first()
        # The level never decreases, so each iteration either clamps another source or terminates.
        if stats.n_clamped == n_clamped or not stats.free_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(level, stats.left / stats.free_weight)
        n_clamped = stats.n_clamped


@dataclass(frozen=True)
class Mixture:
    """A data mixture, defined by source weights and a budget given as a fraction of the input's total word count.

    A source's sampled word count differs from its target by at most half a document. Sampling depends on the seed and
    the documents, not on row order or partitioning.

    A null ``source`` is treated as its own source. Null or empty texts have size 0 and are repeated like any other,
    and long texts are never truncated. A source with no words or zero weight contributes nothing. Duplicate rows each
    count toward the size, and are selected or dropped together. ``doc_id`` may be null or non-unique. Empty input
    produces empty output.
    """

    weighting: Weighting
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the budget can't be negative, and at least one epoch must be allowed"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``source`` and ``size`` in words, its source's ``source_size``, ``weight`` and
        ``target``, and the number of ``copies`` to emit. Other columns are ignored.
        """
        doc_sizes = self._measure(docs)
        planned = (
            self._quotas(doc_sizes)
            .join_to(doc_sizes, "inner")
            .withColumn("copies", _copy_count())
        )
        return planned.select(
            "doc_id", "source", "size", "source_size", "weight", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row with all its columns, once per copy, in a seeded random order that spreads out the copies."""
        rows = docs.select(
            col("source").cast("string"), self._draw(), struct("*").alias("row")
        )
        planned = self._quotas(self._measure(docs)).join_to(rows, "inner")
        copies = planned.select(
            "row",
            posexplode(array_repeat("draw", _copy_count())).alias("epoch", "draw"),
        )
        # Duplicate rows share a sort key. Also partition by input partition id so they don't all land in one task.
        keyed = copies.select(
            "row",
            xxhash64("draw", "epoch").alias("place"),
            spark_partition_id().alias("part"),
        )
        return (
            keyed.repartition("place", "part")
            .sortWithinPartitions("place")
            .select("row.*")
        )

    def _draw(self) -> Column:
        return xxhash64(
            lit(self.seed), col("doc_id").cast("long"), text_or_empty()
        ).alias("draw")

    def _measure(self, docs: DataFrame) -> DataFrame:
        texts = spread(select_id_and_text(docs, col("source").cast("string")))
        word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long")
        return materialize(
            texts.select("doc_id", "source", word_count.alias("size"), self._draw())
        )

    def _quotas(self, doc_sizes: DataFrame) -> Lookup:
        """Compute each source's target, ``whole_epochs``, and ``last_draw``, the inclusive cutoff for an extra copy."""
        sources = materialize(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = water_fill(
            self.weighting(sources), self.budget_share, self.max_epochs
        )
        n_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        quotas = targets.withColumns(
            {
                "whole_epochs": n_epochs,
                "rest": col("target") - n_epochs * col("source_size"),
            }
        )

        draw_sizes = doc_sizes.groupBy("source", "draw").agg(
            F.sum("size").alias("size")
        )
        cumulative = with_exclusive_prefix_sum(
            draw_sizes, ["draw"], col("size"), "before", keys=["source"]
        )
        cumulative = Lookup.of(
            quotas.select("source", "rest"), ["source"], match_nulls=True
        ).join_to(cumulative, "inner")
        sampled = cumulative.filter(col("before") + col("size") / 2 < col("rest"))
        cutoffs = sampled.groupBy("source").agg(F.max("draw").alias("last_draw"))
        return Lookup.of(
            null_safe_join(quotas, cutoffs, ["source"], "left"),
            ["source"],
            match_nulls=True,
        )


def _copy_count() -> Column:
    return (
        col("whole_epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
    ).cast("int")


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or not all(
        math.isfinite(weight) and weight >= 0 for weight in weights
    ):
        raise ValueError("give at least one weight, each finite and not negative")
