"""Store a tokenized corpus as a folder of random-access token files, with a manifest that defines their order.

Tasks write the files directly, so the folder must be on a file system that PyArrow can access from every executor: a
shared mount, HDFS, S3 or GCS. Each task attempt uses unique file names, and only files in the manifest are read.
Spark commits the manifest last, so failed and speculative tasks don't affect the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    spark_partition_id,
    substring,
)

from careledger.llm import arrays
from careledger.llm.addressable_codes import TokenFile, encode_file
from careledger.llm.prefix_sums import with_block_offsets
from careledger.llm.tables import select_id_and_text, text_hash, text_or_empty
from careledger.llm.tasks import Batches, map_partitions, slices
from careledger.llm.tokenizing import TEXT_BYTES_PER_CALL, DocumentEncoder
from careledger.operators.grouping import shuffle_partitions
from careledger.sources.files import SharedPath
from careledger.sources.scratch import stage

TOKENS_PER_FILE = 2**23
_TOKENS_PER_BATCH = 2**20
_SORT_PREFIX_LENGTH = 32
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long"


@dataclass(frozen=True)
class TokenStore:
    """A stored tokenized corpus. Positions are token offsets from the start of the first document."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: DocumentEncoder,
        tokens_per_file: int = TOKENS_PER_FILE,
    ) -> TokenStore:
        """Encode all documents into a new folder, in ascending ``doc_id`` order.

        A file is closed once it has at least ``tokens_per_file`` tokens; documents never span files. Null or empty text
        is encoded as just the end token, and text is never truncated. Each row is one document, ordered by
        :func:`sort_for_storage`. Other columns are ignored. Empty input produces an empty manifest.
        """
        spark = docs.sparkSession
        target = SharedPath(spark, folder)
        if target.names():
            raise FileExistsError(f"{folder} is not empty")
        sorted_docs = sort_for_storage(docs)
        broadcast_encoder = spark.sparkContext.broadcast(encoder)
        write = partial(
            _write_files,
            folder=str(target),
            encoder=broadcast_encoder,
            tokens_per_file=tokens_per_file,
        )
        files = stage(
            map_partitions(sorted_docs, write, f"{_MANIFEST_SCHEMA}, part long"),
            "token-files",
        )
        with_offsets = with_block_offsets(files, "part", col("n_tokens"), "before")
        manifest = with_offsets.withColumn("start", col("before") + col("start")).drop(
            "part", "before"
        )
        manifest.write.parquet(str(target / "manifest.parquet"))
        return cls(spark, str(target))

    def manifest(self) -> DataFrame:
        """Return each ``file`` with the position of its first token (``start``), its ``n_tokens`` and ``n_docs``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest.parquet"
        )

    def documents(self) -> DataFrame:
        """Read all files: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
        files = self.manifest()
        read = partial(_read_documents, folder=str(SharedPath(self.spark, self.folder)))
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_partitions(
            files.repartition(shuffle_partitions(files)), read, schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Read the ``token_id`` at each distinct ``position`` by random access. Out-of-range positions are dropped."""
        start = col("start")
        stop = col("start") + col("n_tokens")
        position = col("position")
        range_bins = sequence(
            floor(start / TOKENS_PER_FILE), floor(stop / TOKENS_PER_FILE)
        )
        files = self.manifest().withColumn("stretch", explode(range_bins))
        keys = positions.select(
            position.cast("long"), floor(position / TOKENS_PER_FILE).alias("stretch")
        ).distinct()
        matched = keys.join(files, "stretch").filter(
            (start <= position) & (position < stop)
        )
        read = partial(_read_tokens, folder=str(SharedPath(self.spark, self.folder)))
        return map_partitions(
            matched.sortWithinPartitions("position"),
            read,
            "position long, token_id long",
        )


def sort_for_storage(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, sorted within and across partitions, with null ids first.

    Rows with the same id are ordered by a text prefix, then by a hash of the full text, so the keys that Spark samples
    stay short. Partition boundaries can separate any two such rows, or identical rows from different input partitions.
    """
    text_prefix = substring(text_or_empty(), 1, _SORT_PREFIX_LENGTH)
    source_partition = spark_partition_id()
    keyed = select_id_and_text(
        docs,
        text_prefix.alias("opening"),
        text_hash(),
        source_partition.alias("origin"),
    )
    sort_keys = keyed.drop("text").columns
    return (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop folder URI to a PyArrow file system and path."""
    scheme, _, location = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _write_files(
    batches: Batches, folder: str, encoder: Broadcast, tokens_per_file: int
) -> Batches:
    task, start = TaskContext.get(), 0
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    for file_index, (doc_ids, ids, lengths) in enumerate(
        _encode_file_chunks(batches, encoder.value, tokens_per_file)
    ):
        filename = f"tokens-{task.partitionId():07d}-{file_index:05d}-{task.taskAttemptId()}.dac"
        bounds = arrays.lengths_to_bounds(np.concatenate(lengths))
        with fs.open_output_stream(f"{path}/{filename}") as file:
            file.write(
                encode_file(pa.concat_arrays(doc_ids), np.concatenate(ids), bounds)
            )
        entry = {
            "file": filename,
            "start": start,
            "n_tokens": int(bounds[-1]),
            "n_docs": len(bounds) - 1,
        }
        yield pa.RecordBatch.from_pylist([{**entry, "part": task.partitionId()}])
        start += entry["n_tokens"]


def _encode_file_chunks(
    batches: Batches, encoder: DocumentEncoder, tokens_per_file: int
) -> Iterator[tuple]:
    """Yield the document ids, token ids and document lengths for each file, each as a tuple of consecutive chunks."""
    chunks, n_tokens = [], 0
    for docs in slices(batches, max_bytes=min(TEXT_BYTES_PER_CALL, tokens_per_file)):
        ids, bounds = encoder.encode(docs["text"])
        # Copy the column, since a reference to it would keep the whole batch of texts in memory.
        chunks.append(
            (pa.array(docs["doc_id"].to_pylist(), pa.int64()), ids, np.diff(bounds))
        )
        n_tokens += len(ids)
        if n_tokens >= tokens_per_file:
            yield tuple(zip(*chunks))
            chunks, n_tokens = [], 0
    if chunks:
        yield tuple(zip(*chunks))


def _read_documents(batches: Batches, folder: str) -> Batches:
    fs, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as source:
            file = TokenFile(source)
            doc_ids, bounds = file.documents()
            batch_starts = np.flatnonzero(
                arrays.is_run_start(bounds[:-1] // _TOKENS_PER_BATCH)
            )
            for start, stop in pairwise([*batch_starts, len(doc_ids)]):
                batch_bounds = bounds[start : stop + 1]
                ids = arrays.to_binary(
                    file.read(batch_bounds[0], batch_bounds[-1]),
                    batch_bounds - batch_bounds[0],
                )
                token_ranges = {
                    "start": entry["start"] + batch_bounds[:-1],
                    "n_tokens": np.diff(batch_bounds),
                }
                yield pa.record_batch(
                    {"doc_id": doc_ids[start:stop], **token_ranges, "ids": ids}
                )


def _read_tokens(batches: Batches, folder: str) -> Batches:
    fs, path = _resolve_filesystem(folder)
    for batch in batches:
        positions, file_starts = batch["position"].to_numpy(), batch["start"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(arrays.is_run_start(file_starts)), len(file_starts)]
        ):
            with fs.open_input_file(f"{path}/{batch['file'][start].as_py()}") as source:
                file = TokenFile(source)
                ids = [
                    int(file.read(offset, offset + 1)[0])
                    for offset in positions[start:stop] - file_starts[start]
                ]
            yield pa.record_batch({"position": positions[start:stop], "token_id": ids})
