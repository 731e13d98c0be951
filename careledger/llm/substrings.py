"""Substring deduplication: remove passages that occur more than once in a corpus.

Every window of consecutive words gets two Rabin-Karp hashes. One selects the window's shuffle bucket, and the other is
the fingerprint counted there. Duplicate windows are mapped back to their documents and merged into maximal spans.

One Spark row per window would be several times the size of the text, so the windows of a chunk of documents are packed
into one shard per bucket, at about ten bytes each. The saving diminishes above about a terabyte, where a chunk has only
about one window per bucket. Windows are deduplicated within each chunk before the shuffle, so a passage that appears
in every third document doesn't skew a bucket.

The bucket count scales with the corpus, so the 64-bit fingerprints only need to distinguish a few million windows.
Expect about one false positive per 100 TB of text.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    octet_length,
    size,
    struct,
)

from careledger.llm import arrays
from careledger.llm.tables import select_id_and_text, parallelism, spread, text_hash
from careledger.llm.tasks import Batches, map_partitions, ship_library, slices
from careledger.llm.words import Words, locate_words, window_hashes
from careledger.operators.lookups import Lookup
from careledger.operators.skew import find_hot_keys
from careledger.sources.scratch import stage

WINDOW_WORDS = 35
TEXT_BYTES_PER_CHUNK = 2 * 2**20
TEXT_BYTES_PER_BUCKET = 8 * 2**20
# Above this many buckets, a task processes several buckets sequentially.
MAX_COUNTING_TASKS = 2**17

# In addition to its shards, each chunk has one summary row listing its ``documents`` and its duplicate windows.
_REPEATS_SCHEMA = "chunk long, positions binary, documents array<struct<doc_id: long, text_hash: long, n_words: long>>"
_SHARD_SCHEMA = f"{_REPEATS_SCHEMA}, bucket int, fingerprints binary"
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find the maximal word spans covered by windows that also occur elsewhere, in the same document or another.

    Returns ``doc_id``, ``text_hash`` and ``spans`` for documents with at least one span. Each span is a zero-based
    word range from ``start`` (inclusive) to ``stop`` (exclusive). Adjacent spans are merged.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_id_and_text(docs, text_hash())
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(parallelism(docs), math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET))
    # Sort so that a retried task produces the same chunks.
    sorted_texts = spread(texts).sortWithinPartitions("doc_id", "text_hash")
    shards = map_partitions(
        sorted_texts,
        partial(_hash_chunks, window=window, buckets=buckets),
        _SHARD_SCHEMA,
    )
    partitioned = shards.repartitionById(
        min(buckets, MAX_COUNTING_TASKS), "bucket"
    ).sortWithinPartitions("bucket")
    duplicates = map_partitions(partitioned, _count_buckets, _REPEATS_SCHEMA)
    spans = duplicates.groupBy("chunk").applyInArrow(
        lambda chunk: _merge_windows(chunk, window),
        f"doc_id long, text_hash long, spans {_SPANS_TYPE}",
    )
    return spans.dropDuplicates(["doc_id", "text_hash"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each row's :func:`repeated_spans` from its ``text``, including the first occurrence.

    Adds or overwrites ``n_words`` (before removal), ``n_removed`` and ``removed_spans``; other columns pass through.
    Whitespace following a span is removed with it, and all other whitespace is preserved.

    Text that is null, empty or shorter than a window is unchanged, and very long text is searched in full. Duplicate
    rows match each other, so all lose their text. Rows with a null or non-unique ``doc_id`` are each evaluated on
    their own text. Empty input produces empty output.
    """
    rows = docs.select(
        col("doc_id").cast("long"), text_hash(), struct("*").alias("row")
    )
    annotated = _with_spans(rows, stage(repeated_spans(docs, window), "repeated-spans"))
    ship_library(docs.sparkSession)
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF when a caller filters on its result.
    remove_udf = arrow_udf(
        _cut_spans, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    cleaned = annotated.select(
        "row", "spans", remove_udf(col("row.text").cast("string"), "spans").alias("cut")
    )
    row = col("row").withField("text", col("cut.text"))
    row = row.withField("n_words", col("cut.n_words")).withField(
        "n_removed", col("cut.n_removed")
    )
    row = row.withField("removed_spans", coalesce("spans", array().cast(_SPANS_TYPE)))
    return cleaned.select(row.alias("row")).select("row.*")


def _with_spans(rows: DataFrame, staged_spans: DataFrame) -> DataFrame:
    """Join the staged ``spans`` to their rows. The join does not shuffle documents that have no spans."""
    # Size the lookup by span count rather than document count, since one long document can have any number of spans.
    n_spans = staged_spans.agg(F.sum(size("spans"))).first()[0] or 0
    spans = Lookup(staged_spans, ("doc_id", "text_hash"), n_spans, match_nulls=True)
    return spans.join_to_few(
        spread(rows),
        "left",
        hot=None if spans.is_small else find_hot_keys(rows, ["doc_id"]),
    )


def _hash_chunks(batches: Batches, window: int, buckets: int) -> Batches:
    first_chunk = TaskContext.get().partitionId() << 32
    for chunk, docs in enumerate(
        slices(batches, max_bytes=TEXT_BYTES_PER_CHUNK), first_chunk
    ):
        words = Words.of(docs["text"])
        positions = words.window_starts(window)
        fingerprint_hashes, bucket_hashes = words.hashes()
        fingerprints = window_hashes(fingerprint_hashes, positions, window)
        is_duplicate, keep = _find_repeats(fingerprints)
        yield _build_chunk_summary(chunk, docs, words, positions[is_duplicate], buckets)
        bucket_ids = (
            arrays.splitmix64(window_hashes(bucket_hashes, positions[keep], window))
            % buckets
        )
        yield _build_shards(
            chunk,
            bucket_ids.astype(np.min_scalar_type(buckets)),
            positions[keep],
            fingerprints[keep],
        )


def _find_repeats(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: fingerprints that occur more than once, and the first occurrence of every fingerprint."""
    codes = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    return (np.bincount(codes) > 1)[codes], arrays.is_run_start(
        np.maximum.accumulate(codes)
    )


def _build_chunk_summary(
    chunk: int, docs: pa.RecordBatch, words: Words, repeated: np.ndarray, buckets: int
) -> pa.RecordBatch:
    doc_metadata = docs.select(["doc_id", "text_hash"]).append_column(
        "n_words", pa.array(words.counts)
    )
    documents = pa.StructArray.from_arrays(
        doc_metadata.columns, doc_metadata.schema.names
    )
    return pa.record_batch(
        {
            "chunk": [chunk],
            "positions": arrays.pack_ascending(repeated, np.array([0, len(repeated)])),
            "documents": arrays.to_lists(documents, [0, len(documents)]),
            "bucket": (
                arrays.splitmix64(np.array([chunk], np.uint64)) % buckets
            ).astype(np.int32),
            "fingerprints": [b""],
        }
    )


def _build_shards(
    chunk: int, bucket_ids: np.ndarray, positions: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(bucket_ids, kind="stable")
    shard_starts = np.flatnonzero(arrays.is_run_start(bucket_ids[order]))
    bounds = np.append(shard_starts, len(order))
    documents_type = pa.list_(
        pa.struct(dict.fromkeys(("doc_id", "text_hash", "n_words"), pa.int64()))
    )
    return pa.record_batch(
        {
            "chunk": np.full(len(shard_starts), chunk),
            "positions": arrays.pack_ascending(positions[order], bounds),
            "documents": pa.nulls(len(shard_starts), documents_type),
            "bucket": bucket_ids[order[shard_starts]].astype(np.int32),
            "fingerprints": arrays.to_binary(fingerprints[order], bounds),
        }
    )


def _count_buckets(batches: Batches) -> Batches:
    def split_runs(batch: pa.RecordBatch) -> Batches:
        starts = np.flatnonzero(arrays.is_run_start(batch["bucket"].to_numpy()))
        return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))

    for _, bucket in groupby(
        chain.from_iterable(map(split_runs, batches)),
        key=lambda run: run["bucket"][0].as_py(),
    ):
        yield from _count_bucket(bucket)


def _count_bucket(batches: Batches) -> Batches:
    """Pass summary rows through, and filter each shard to the windows that also occur in another chunk."""
    shards = []
    for batch in batches:
        yield batch.filter(batch["documents"].is_valid()).select(
            ["chunk", "positions", "documents"]
        )
        shards.append(batch.filter(batch["documents"].is_null()))
    if not shards:
        return
    shards = pa.concat_batches(shards)
    duplicate_indices = np.flatnonzero(
        _find_repeats(arrays.from_binary(shards["fingerprints"], np.uint64)[0])[0]
    )
    positions, bounds = arrays.unpack_ascending(shards["positions"])
    bounds = np.searchsorted(duplicate_indices, bounds)
    packed = arrays.pack_ascending(positions[duplicate_indices], bounds)
    duplicates = pa.record_batch(
        {
            "chunk": shards["chunk"],
            "positions": packed,
            "documents": shards["documents"],
        }
    )
    yield duplicates.filter(np.diff(bounds) > 0)


def _merge_windows(chunk: pa.Table, window: int) -> pa.Table:
    documents = chunk["documents"].combine_chunks().flatten()
    bounds = arrays.lengths_to_bounds(documents.field("n_words").to_numpy())
    positions = np.sort(arrays.unpack_ascending(chunk["positions"].combine_chunks())[0])
    doc_indices = np.searchsorted(bounds, positions, side="right") - 1
    is_start = arrays.is_run_start(doc_indices) | (
        np.diff(positions, prepend=0) > window
    )
    offsets = positions - bounds[doc_indices]
    spans = pa.StructArray.from_arrays(
        [offsets[is_start], offsets[np.roll(is_start, -1)] + window], ["start", "stop"]
    )
    affected_docs, n_spans = np.unique(doc_indices[is_start], return_counts=True)
    keys = {
        name: documents.field(name).take(affected_docs)
        for name in ("doc_id", "text_hash")
    }
    return pa.table(
        {**keys, "spans": arrays.to_lists(spans, arrays.lengths_to_bounds(n_spans))}
    )


def _cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _cut_slice(docs)
            for docs in slices([pa.record_batch({"text": texts, "spans": spans})])
        ]
    )


def _cut_slice(docs: pa.RecordBatch) -> pa.Array:
    data, byte_bounds = arrays.from_binary(docs["text"])
    word_starts = np.append(locate_words(data, byte_bounds)[1], len(data))
    word_bounds = np.searchsorted(word_starts, byte_bounds)
    spans, span_bounds = arrays.from_lists(docs["spans"])
    doc_indices = arrays.segment_ids(span_bounds)
    start, stop = (
        spans.field(name).to_numpy() + word_bounds[doc_indices]
        for name in ("start", "stop")
    )
    span_bytes = (
        np.minimum(word_starts[stop], byte_bounds[doc_indices + 1]) - word_starts[start]
    )

    retained = np.delete(data, arrays.concat_ranges(word_starts[start], span_bytes))
    texts = arrays.to_binary(
        retained, byte_bounds - arrays.lengths_to_bounds(span_bytes)[span_bounds]
    ).view(pa.string())
    indices = pa.array(
        np.arange(len(texts)),
        mask=docs["text"].is_null().to_numpy(zero_copy_only=False),
    )
    columns = [
        texts.take(indices),
        np.diff(word_bounds),
        np.diff(arrays.lengths_to_bounds(stop - start)[span_bounds]),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
