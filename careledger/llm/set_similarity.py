"""Exact Jaccard similarity between sets, and connected components for groups too large for all-pairs comparison.

Large groups are pruned by prefix filtering (Xiao et al., 2008). With elements ordered from rare to common, two similar
sets share one of their first few. Documents that only have a passage in common fill that prefix with their own
shingles and are filtered out. The rest are compared with the most central set of each prefix element, its anchor,
which connects a group of near-duplicates in linear time.

The remaining candidates are pairs from different components that share a prefix element, their join key. In each pair,
the set that tolerates more differences is the probe (``leads``): it is joined with the key's other components. A probe
with a high join fan-out uses :mod:`~careledger.llm.set_signatures` as its keys instead, if that yields fewer rows.
Probes are processed in rounds of increasing size, stopping as soon as no key spans multiple components.

There are no false negatives: a pair is skipped only if it is already connected, or if a bound rules it out. Sets that
fall just below the threshold, and only because of elements that other sets also contain, are still compared pairwise,
in tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from careledger.llm.set_signatures import build_partition_signatures
from careledger.operators.components import connected_components
from careledger.operators.grouping import count_by
from careledger.operators.key_filter import KeyFilter
from careledger.operators.lookups import Lookup
from careledger.operators.skew import (
    NO_HOT_KEYS,
    find_hot_keys,
    hot_key_threshold,
    lookup_join,
)
from careledger.operators.tiles import tiled_join
from careledger.sources.scratch import materialize, stage

PARITY_WORDS = 16
# Look for cheaper join keys when a probe's prefix matches more sets than this.
_FEW_MEETINGS = 256
# Number of probes per key compared in the first round, and the growth factor for each later round.
_FIRST_TURN = 256
_ROUND_GROWTH_FACTOR = 16
# Added to allowances so that floating-point error never makes one too small.
_EPSILON = 1e-6


@dataclass(frozen=True)
class SetSimilarity:
    """Links stored ``sets`` whose Jaccard similarity is at least ``threshold``.

    Each set has a unique ``doc_id``, its ``size``, its distinct ``elements``, and a ``parity`` bitmap: one bit for each
    of 1,024 element buckets, indicating whether the set has an odd number of elements in that bucket.
    """

    sets: DataFrame
    threshold: Fraction

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return distinct ``doc_id``, ``other_id`` pairs whose full sets are similar. Unpaired sets aren't shuffled."""
        pair_lookup = Lookup.of(
            pairs.select("doc_id", "other_id").distinct(), ["doc_id", "other_id"]
        )
        joined = pair_lookup.rows
        for key, name in (("doc_id", "own"), ("other_id", "other")):
            sets = self.sets.select(
                col("doc_id").alias(key), col("elements").alias(name)
            )
            filtered_sets = KeyFilter(
                pair_lookup.rows.select(key), pair_lookup.size
            ).narrow(sets)
            hot = (
                find_hot_keys(pair_lookup.rows, [key])
                if pair_lookup.size > hot_key_threshold(pairs)
                else NO_HOT_KEYS
            )
            joined = lookup_join(joined, filtered_sets, [key], "inner", hot=hot)
        overlap = F.size(array_intersect("own", "other"))
        return joined.filter(
            self._is_enough(overlap, F.size("own"), F.size("other"))
        ).select("doc_id", "other_id")

    def components(self, candidates: DataFrame, large_group: Lookup) -> DataFrame:
        """Return ``node`` and ``root`` for the graph of verified ``candidates`` and all links in ``large_group``."""
        if not large_group.size:
            return connected_components(self.confirmed(candidates))
        shared = stage(self._shared_elements(large_group), "shared-elements")
        prefixes = materialize(self._prefixes(shared))
        to_anchors = prefixes.filter(
            (col("doc_id") != col("other_id")) & self._may_link()
        )
        components = connected_components(
            self.confirmed(
                candidates.unionByName(to_anchors.select(candidates.columns))
            )
        )

        roles = when(col("allowance") >= 0, lit([False, True])).otherwise(lit([False]))
        keys = prefixes.select(
            "doc_id", col("element").alias("key"), explode(roles).alias("leads")
        )
        if not (key_rows := _find_candidates(keys, components)):
            return components
        key_rows = _with_cheaper_join_keys(key_rows, shared, components)
        cutoff = 0.0
        probes_per_key = _FIRST_TURN
        priority = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
        while key_rows:
            pending = key_rows.filter(col("leads") & (priority >= cutoff))
            max_pending = count_by(pending, ["key"], "n").agg(F.max("n")).first()[0]
            if not max_pending:
                break
            cutoff += (1 - cutoff) * probes_per_key / max_pending
            probes_per_key *= _ROUND_GROWTH_FACTOR
            pairs = self._across_components(
                pending.filter(priority < cutoff),
                key_rows.filter(~col("leads")),
                shared,
            )
            components = connected_components(components.union(self.confirmed(pairs)))
            key_rows = _find_candidates(key_rows, components) if cutoff < 1 else None
        return components

    def _is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with these sizes and this intersection size meet the Jaccard threshold."""
        overlap = overlap.cast("long")
        total_size = size.cast("long") + other_size
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def _may_link(self) -> Column:
        """Check whether two sets can be similar, assuming this row's element is the rarest one they share."""
        return self._is_enough(
            least("remaining", "other_remaining"), col("size"), col("other_size")
        )

    def _shared_elements(self, large_group: Lookup) -> DataFrame:
        """Return each set's ``elements`` shared with another group member, most common first, and its ``allowance``.

        Two sets are similar if and only if they differ in no more of these elements than the sum of their allowances.
        """
        members = large_group.join_to_few(self.sets.drop("parity"), "left_semi")
        elements = members.select(
            "doc_id", "size", explode("elements").alias("element")
        )
        common = Lookup.of_repeats(elements, ["element"]).join_to_few(elements, "inner")
        common_first = sort_array(
            collect_list(struct("group_size", "element")), asc=False
        )["element"]
        sets = common.groupBy("doc_id", "size").agg(common_first.alias("elements"))
        min_overlap = col("size") * float(2 * self.threshold / (1 + self.threshold))
        return sets.withColumn("allowance", F.size("elements") - min_overlap + _EPSILON)

    def _prefixes(self, shared: DataFrame) -> DataFrame:
        """Return one row per set and prefix ``element`` that could yield a match, paired with that element's anchor.

        ``remaining`` counts the set's elements from this one onward.
        """
        remaining = col("remaining")
        size = col("size")
        ranked = shared.select(
            "doc_id",
            "size",
            "allowance",
            posexplode("elements").alias("remaining", "element"),
        )
        prefixes = ranked.withColumn("remaining", remaining + 1).filter(
            self._is_enough(remaining, size, remaining)
        )

        # The size of the largest set that could still be similar, before rounding.
        max_size = remaining * float(1 + 1 / self.threshold) - size
        other = struct(*_with_other_prefix("doc_id", "size", "remaining"))
        element_stats = Lookup.of_repeats(
            prefixes,
            ["element"],
            max_by(other, struct(remaining / size, bitwise_not("doc_id"))).alias(
                "anchor"
            ),
            F.min(size).alias("least_size"),
            F.max(max_size).alias("most_reach"),
        )
        joined = element_stats.join_to(prefixes, "inner")
        size_filtered = joined.filter(
            (ceil(max_size) >= col("least_size")) & (ceil("most_reach") >= size)
        )
        return size_filtered.select(
            "element", "doc_id", "size", "remaining", "allowance", "anchor.*"
        )

    def _across_components(
        self, probes: DataFrame, targets: DataFrame, shared: DataFrame
    ) -> DataFrame:
        """Pair probes with sets from other components that have the same join key and satisfy all bounds.

        A probe outside the key's largest component joins all its targets; a probe inside joins only those outside.
        """
        columns = ["doc_id", "size", "allowance", "component", "parity"]
        set_metadata = self.sets.select("doc_id", "parity").join(
            shared.drop("elements"), "doc_id"
        )
        probe_outside = explode(
            when(col("outside"), lit([False, True])).otherwise(lit([True]))
        )
        probe_keys = Lookup.of(
            probes.select("key", "outside").distinct(), ["key", "outside"]
        )
        targets = probe_keys.join_to(
            targets.withColumn("outside", probe_outside), "left_semi"
        )
        combined = stage(
            probes.unionByName(targets).join(set_metadata, "doc_id"), "contenders"
        )
        probe_side = combined.filter("leads").select("key", "outside", *columns)
        target_side = combined.filter(~col("leads")).select(
            "key", "outside", *_with_other_prefix(*columns)
        )
        pairs = tiled_join(probe_side, target_side, ["key", "outside"])
        # Each differing parity bit implies at least one element in the symmetric difference of the two sets.
        min_diff = expr(
            " + ".join(
                f"bit_count(parity[{i}] ^ other_parity[{i}])"
                for i in range(PARITY_WORDS)
            )
        )
        size = col("size")
        other_size = col("other_size")
        may_match = self._is_enough(
            floor((size + other_size - min_diff) / 2), size, other_size
        )
        is_valid_probe = col("allowance") >= F.abs("other_allowance")
        return pairs.filter(
            (col("component") != col("other_component")) & is_valid_probe & may_match
        )


def _with_other_prefix(*columns: str) -> list[Column]:
    return [col(name).alias(f"other_{name.removeprefix('doc_')}") for name in columns]


def _find_candidates(keys: DataFrame, components: DataFrame) -> DataFrame | None:
    """Return the ``doc_id``, ``key``, ``leads`` rows whose key spans multiple components, or ``None`` if none do.

    Adds each row's ``component``, whether it is ``outside`` the key's largest, and the probe's join ``cost`` in rows.
    """
    roots = Lookup.stored(components.withColumnRenamed("node", "doc_id"), ["doc_id"])
    component = coalesce("root", "doc_id").alias("component")
    labelled = roots.join_to(keys, "left", hot=NO_HOT_KEYS).select(
        "doc_id", "key", "leads", component
    )
    sizes = labelled.groupBy("key", "component").agg(
        count_if(~col("leads")).alias("n"), count("*").alias("rows")
    )
    key_stats = sizes.groupBy("key").agg(
        F.max(struct("n", "component")).alias("largest"),
        F.sum("n").alias("n_targets"),
        F.sum("rows").alias("group_size"),
        count("*").alias("n_components"),
    )
    has_both_roles = col("n_targets").between(1, col("group_size") - 1)
    active_keys = Lookup.of(
        key_stats.filter(has_both_roles & (col("n_components") > 1)), ["key"]
    )
    if not active_keys.size:
        return None
    outside = col("component") != col("largest.component")
    cost = col("n_targets") - when(outside, 0).otherwise(col("largest.n"))
    rows = (
        replace(active_keys, has_group_sizes=True)
        .join_to_few(labelled, "inner")
        .filter(~col("leads") | (cost > 0))
    )
    return stage(
        rows.select(*labelled.columns, outside.alias("outside"), cost.alias("cost")),
        "meetings",
    )


def _with_cheaper_join_keys(
    key_rows: DataFrame, shared: DataFrame, components: DataFrame
) -> DataFrame:
    """Replace a probe's prefix join keys with partition signatures wherever that lowers its join cost."""
    is_probe, cost = col("leads"), col("cost")
    probe_costs = (
        key_rows.filter(is_probe).groupBy("doc_id").agg(F.sum(cost).alias("old_cost"))
    )
    costly = Lookup.of(probe_costs.filter(col("old_cost") > _FEW_MEETINGS), ["doc_id"])
    if not costly.size:
        return key_rows
    with_allowance = materialize(
        key_rows.join(shared.select("doc_id", "allowance"), "doc_id")
    )
    probes = costly.join_to(
        with_allowance.filter(is_probe), "left_semi", hot=NO_HOT_KEYS
    )
    keys = stage(
        build_partition_signatures(probes, with_allowance.filter(~is_probe), shared),
        "signatures",
    )
    sig_rows = _find_candidates(keys, components) or key_rows.limit(0)

    cost_rank = row_number().over(
        Window.partitionBy("doc_id", "grade").orderBy(cost, "key")
    )
    ranked = (
        keys.filter(is_probe)
        .join(sig_rows, ["doc_id", "key", "leads"], "left")
        .withColumn("rank", cost_rank)
    )
    chosen = ranked.filter(col("rank") <= col("needed"))
    chosen = chosen.withColumn(
        "new_cost", F.sum(coalesce(cost, lit(0))).over(Window.partitionBy("doc_id"))
    )
    chosen = materialize(
        costly.join_to(chosen, "inner", hot=NO_HOT_KEYS).filter(
            col("new_cost") < col("old_cost")
        )
    )
    unchanged = key_rows.join(
        chosen.select("doc_id", "leads").distinct(), ["doc_id", "leads"], "left_anti"
    )
    return unchanged.unionByName(sig_rows.filter(~is_probe)).unionByName(
        chosen.filter(cost > 0).select(sig_rows.columns)
    )
