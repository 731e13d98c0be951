"""Pack documents into training sequences by concatenating all token ids and splitting at a fixed length.

The first pass encodes each partition and stages every document with its partition-local offset. Prefix sums of the
partition totals convert these to global offsets, so the second pass can split each document independently. No text or
tokens are shuffled until full sequences are assembled. The staged table keeps the order stable across task retries.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)

from careledger.llm import arrays
from careledger.llm.prefix_sums import with_block_offsets
from careledger.llm.tables import select_id_and_text, spread
from careledger.llm.tasks import (
    Batches,
    map_partitions,
    map_slices,
    ship_library,
    slices,
)
from careledger.llm.tokenizing import TEXT_BYTES_PER_CALL, DocumentEncoder
from careledger.sources.scratch import stage

SEQUENCE_TOKENS = 2048
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, encoder: DocumentEncoder, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per piece. All sequences but the last are full.

    A piece holds ``length`` of its document's ``doc_tokens`` ids, beginning at ``start``, as little-endian unsigned
    32-bit integers in ``ids``. It is placed at ``offset`` in sequence ``sequence_id``. Documents are packed in input
    partition order, so sort or shuffle the input to change the order.

    Null or empty text encodes to just the end token, and long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null ``doc_id``. Other columns are ignored. Empty input gives no rows.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence has at least one token")
    encode = partial(
        _encode_partition, encoder=docs.sparkSession.sparkContext.broadcast(encoder)
    )
    schema = "doc_id long, ids binary, doc_tokens long, part long, position long"
    encoded = stage(
        map_partitions(spread(select_id_and_text(docs)), encode, schema),
        "encoded-documents",
    )
    with_offsets = with_block_offsets(encoded, "part", col("doc_tokens"), "before")
    stream = with_offsets.select(
        "doc_id", "ids", (col("before") + col("position")).alias("position")
    )
    return map_slices(
        stream,
        partial(_cut, dtype=encoder.dtype, size=sequence_tokens),
        _PIECES_SCHEMA,
        column="ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``input_ids``, unpadded ``n_tokens`` and piece ``boundaries``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """

    def pad_sequences(packed: pa.Array) -> pa.Array:
        ids, bounds = arrays.from_binary(packed, "<u4")
        lengths = np.diff(bounds)
        padding = np.where(np.bitwise_count(lengths) == 1, 0, sequence_tokens - lengths)
        padded_ids = np.insert(
            ids.astype(np.int32), np.repeat(bounds[1:], padding), pad_id
        )
        return arrays.to_lists(padded_ids, arrays.lengths_to_bounds(lengths + padding))

    ship_library(pieces.sparkSession)
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        arrow_udf(pad_sequences, "array<int>")(concatenated_ids).alias("input_ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def _encode_partition(batches: Batches, encoder: Broadcast) -> Batches:
    partition_id = TaskContext.get().partitionId()
    position = 0
    for docs in slices(batches, max_bytes=TEXT_BYTES_PER_CALL):
        ids, bounds = encoder.value.encode(docs["text"])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "ids": arrays.to_binary(ids, bounds),
                "doc_tokens": np.diff(bounds),
                "part": np.full(len(docs), partition_id),
                "position": position + bounds[:-1],
            }
        )
        position += len(ids)


def _cut(docs: pa.RecordBatch, dtype: np.dtype, size: int) -> pa.RecordBatch:
    ids, bounds = arrays.from_binary(docs["ids"], dtype)
    starts = docs["position"].to_numpy()
    doc_tokens = np.diff(bounds)
    ends = starts + doc_tokens
    n_pieces = (ends - 1) // size - starts // size + 1
    doc_idx = arrays.segment_ids(arrays.lengths_to_bounds(n_pieces))
    seq_id = arrays.concat_ranges(starts // size, n_pieces)
    position = np.maximum(starts[doc_idx], seq_id * size)
    length = np.minimum(ends[doc_idx], (seq_id + 1) * size) - position
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": position - starts[doc_idx],
            "length": length,
            "ids": arrays.to_binary(
                ids.astype("<u4"), arrays.lengths_to_bounds(length)
            ),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": seq_id,
            "offset": position - seq_id * size,
        }
    )
