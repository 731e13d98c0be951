"""Cluster near-duplicate documents with MinHash and tensored LSH banding.

Documents with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets, and every candidate
pair is verified against its full shingle sets. Pairs are generated only for small buckets. Documents in oversized
buckets go to :mod:`careledger.llm.set_similarity`, which links them exactly, usually without enumerating their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    isnull,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from careledger.llm.minhash import (
    SHINGLE_SETS_SCHEMA,
    SIGNATURES_SCHEMA,
    MinHasher,
    min_half_keys,
)
from careledger.llm.set_similarity import SetSimilarity
from careledger.llm.tables import select_id_and_text, spread, text_hash
from careledger.llm.tasks import map_slices
from careledger.operators.components import connected_components
from careledger.operators.grouping import first_per_key
from careledger.operators.lookups import Lookup
from careledger.operators.skew import NO_HOT_KEYS
from careledger.sources.scratch import materialize, stage


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words is a single shingle. There are no
    false positives. The false negative probability is at most ``max_miss`` for a pair at the threshold, and far lower
    for more similar pairs. ``small_bucket`` is the maximum bucket size for direct pairwise comparison; it only selects
    the comparison strategy.

    Rows with a null or empty text, or a null ``doc_id``, are never linked. All shingles are used regardless of text
    length. Rows that share a ``doc_id`` are treated as one document, represented by the text with the lowest hash.
    Other columns are not read. Empty input produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    max_miss: float = 1e-5
    seed: int = 0
    small_bucket: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.max_miss < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "the threshold and the miss rate must lie between 0 and 1, and a shingle needs a word"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its connected component),
        and ``kept`` (whether it is the document with that id).
        """
        signatures = self._sign(docs)
        roots = self._components(docs, signatures, _find_duplicate_ids(signatures))
        joined = roots.join_to_few(signatures.select("doc_id", "n_shingles"), "left")
        component_id = coalesce("root", "doc_id").alias("component_id")
        is_kept = col("root").isNull().alias("kept")
        return joined.select("doc_id", "n_shingles", component_id, is_kept)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove near duplicates, keeping each cluster's row with the lowest ``doc_id``. All columns are preserved."""
        signatures = self._sign(docs)
        duplicate_ids = _find_duplicate_ids(signatures)
        rows = docs.select(
            col("doc_id").cast("long"), text_hash(), struct("*").alias("row")
        )
        canonical_rows = self._components(docs, signatures, duplicate_ids).join_to_few(
            rows, "left_anti"
        )
        return _deduplicate_by_id(canonical_rows, duplicate_ids).select("row.*")

    @property
    def _hasher(self) -> MinHasher:
        return MinHasher(
            self.shingle_words, min_half_keys(self.threshold, self.max_miss), self.seed
        )

    def _sign(self, docs: DataFrame) -> DataFrame:
        signatures = map_slices(
            spread(select_id_and_text(docs, text_hash())),
            self._hasher.signatures,
            SIGNATURES_SCHEMA,
        )
        return stage(signatures, "minhash-signatures")

    def _components(
        self, docs: DataFrame, signatures: DataFrame, duplicate_ids: Lookup
    ) -> Lookup:
        """Return the component ``root`` of each ``doc_id`` that is connected to a lower id."""
        valid = _deduplicate_by_id(signatures, duplicate_ids).filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        canonical_ids = Lookup.of_repeats(
            valid, ["set_hash"], F.min("doc_id").alias("root")
        )
        valid = canonical_ids.join_to_few(valid, "left").withColumn(
            "root", coalesce("root", "doc_id")
        )
        is_duplicate = col("root") != col("doc_id")

        buckets = materialize(self._buckets(valid.filter(~is_duplicate)))
        members = buckets.select(
            explode("members").alias("doc_id"), (size("members") == 1).alias("crowded")
        )
        candidates = Lookup.of(
            members.groupBy("doc_id").agg(F.max("crowded").alias("crowded")), ["doc_id"]
        )
        oversized_bucket_docs = Lookup.stored(
            candidates.rows.filter("crowded"), ["doc_id"]
        )
        texts = _deduplicate_by_id(
            candidates.join_to_few(
                spread(select_id_and_text(docs, text_hash())), "left_semi"
            ),
            duplicate_ids,
        )
        shingle_sets = stage(
            map_slices(texts, self._hasher.sets, SHINGLE_SETS_SCHEMA), "shingle-sets"
        )

        similarity = SetSimilarity(
            shingle_sets, Fraction(self.threshold).limit_denominator(10**6)
        )
        components = similarity.components(
            _generate_bucket_pairs(buckets, oversized_bucket_docs),
            oversized_bucket_docs,
        )
        all_components = connected_components(
            components.union(valid.filter(is_duplicate).select("doc_id", "root"))
        )
        return Lookup.stored(
            all_components.withColumnRenamed("node", "doc_id"), ["doc_id"]
        )

    def _buckets(self, signatures: DataFrame) -> DataFrame:
        """Return the distinct ``members`` lists of small buckets, and a singleton per document in an oversized bucket.

        Table keys can only collide if both of their halves do, so keys are built from shared half keys only.
        """
        half_keys = signatures.select("doc_id", explode("halves").alias("half"))
        shared_halves = Lookup.of_repeats(half_keys, ["half"]).join_to_few(
            half_keys, "left_semi"
        )
        doc_halves = shared_halves.groupBy("doc_id").agg(
            sort_array(collect_list("half")).alias("halves")
        )
        half_pairs = _explode_pairs(
            materialize(doc_halves.filter(size("halves") > 1)),
            col("halves"),
            "one",
            "two",
        )
        bucket_keys = half_pairs.select("doc_id", xxhash64("one", "two").alias("key"))
        collisions = Lookup.of_repeats(bucket_keys, ["key"]).join_to_few(
            bucket_keys, "inner"
        )

        is_oversized = col("group_size") > self.small_bucket
        grouped = collisions.groupBy(
            when(~is_oversized, col("key")), when(is_oversized, col("doc_id"))
        )
        return (
            grouped.agg(sort_array(collect_set("doc_id")).alias("members"))
            .select("members")
            .distinct()
        )


def _explode_pairs(
    df: DataFrame, array_col: Column, first_name: str, second_name: str
) -> DataFrame:
    """Explode an array column into one row per pair of elements. The array length must be bounded."""
    exploded = df.select("*", posexplode(array_col).alias("_at", first_name))
    return exploded.withColumn(
        second_name, explode(F.slice(array_col, col("_at") + 2, size(array_col)))
    )


def _generate_bucket_pairs(
    buckets: DataFrame, oversized_bucket_docs: Lookup
) -> DataFrame:
    """Generate candidate pairs from small buckets, excluding pairs where both documents are in oversized buckets."""
    pairs = (
        _explode_pairs(buckets, col("members"), "other_id", "doc_id")
        .select("doc_id", "other_id")
        .distinct()
    )
    for id_col in ("doc_id", "other_id"):
        # There are no hot keys because each document is in a bounded number of small buckets.
        pairs = (
            oversized_bucket_docs.keyed_as(id_col)
            .join_to(pairs, "left", hot=NO_HOT_KEYS)
            .withColumnRenamed("crowded", f"{id_col}_in")
        )
    return pairs.filter(isnull("doc_id_in") | isnull("other_id_in")).select(
        "doc_id", "other_id"
    )


def _find_duplicate_ids(signatures: DataFrame) -> Lookup:
    return Lookup.of_repeats(signatures.dropna(subset="doc_id"), ["doc_id"])


def _deduplicate_by_id(df: DataFrame, duplicate_ids: Lookup) -> DataFrame:
    """Keep the row with the lowest ``text_hash`` for each duplicate ``doc_id``. Rows with other ids aren't shuffled."""
    if not duplicate_ids.size:
        return df
    deduplicated = first_per_key(
        duplicate_ids.join_to_few(df, "left_semi"), ["doc_id"], ["text_hash"]
    )
    return duplicate_ids.join_to_few(df, "left_anti").unionByName(deduplicated)
