"""Exact round-trip tests for encoding, token files and packing, using the tokenizer library as the reference."""

from __future__ import annotations

import json
from collections import Counter
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit
from tokenizers import Tokenizer

from careledger.llm import tokenizing
from careledger.llm.addressable_codes import TokenFile, encode_file
from careledger.llm.packing import assemble_sequences, pack_documents
from careledger.llm.token_store import TokenStore
from careledger.llm.tokenizing import DocumentEncoder, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    collect_row_counts,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
ASCII_FRAGMENTS = [*"ab AZ09 \n\n\t\r.,'|<>_`[@", "'s", "'ll", " the", "<|endoftext|>"]
NON_ASCII_FRAGMENTS = [*"éÉàíÿ×Σİß日😀\u0301\u00a0\u0085\u2003\u3000"]
tricky_texts = st.lists(
    st.sampled_from(ASCII_FRAGMENTS + NON_ASCII_FRAGMENTS), min_size=40
).map("".join)


@pytest.fixture(scope="module")
def encoders() -> dict[str, DocumentEncoder]:
    return {
        name: DocumentEncoder(tokenizer_path(name), end_id=1) for name in (BYTES, WORDS)
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 30_000),
        *(prose(seed, 7 * seed) for seed in range(60)),
    ]
    edge_case_rows = [(2**62, "b"), (2**62, "a"), (2**62, "a"), (None, "c")]
    return [
        *((37 * i % 101 - 50, text) for i, text in enumerate(texts)),
        *edge_case_rows,
    ]


def encode_texts(encoder: DocumentEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def unpack_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.none() | st.text() | tricky_texts, min_size=1))
def test_piecewise_encoding_matches_reference_tokenizer(encoders, name, texts):
    assert encode_texts(encoders[name], texts) == [
        reference_token_ids(name, text, 1) for text in texts
    ]


def test_encoding_is_correct_after_full_cache_resets(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 100)
    for text in (prose(1, 50), prose(2, 50), prose(1, 60)):
        assert encode_texts(encoders[BYTES], [text]) == [
            reference_token_ids(BYTES, text, 1)
        ]


def test_context_dependent_tokenizer_encodes_whole_texts(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTES)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    text = "one, two.\nthree"
    path.write_text(json.dumps(config))
    assert encode_texts(DocumentEncoder(str(path), 0), [text]) == [
        [*Tokenizer.from_file(str(path)).encode(text).ids, 0]
    ]


def test_special_token_can_be_encoded_as_plain_text(encoders):
    assert encode_texts(encoders[BYTES], ["<|endoftext|>"]) == [[50256, 1]]
    assert (
        50256
        not in encode_texts(
            DocumentEncoder(tokenizer_path(BYTES), 1, special_as_text=True),
            ["<|endoftext|>"],
        )[0]
    )


class CountingReader(pa.BufferReader):
    bytes_read = 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += size
        return super().read_at(size, offset)


@pytest.mark.parametrize(
    ("n_tokens", "n_ids"), [(0, 1), (1, 1), (512, 256), (1024, 257), (300_000, 70_000)]
)
def test_token_file_supports_random_access(n_tokens, n_ids):
    rng = np.random.default_rng(n_ids)
    ids = rng.permutation(
        np.append(np.arange(n_ids), rng.zipf(1.3, n_tokens) % n_ids)[:n_tokens]
    ).astype(np.uint32)
    content = encode_file(pa.array([None, 7]), ids, np.array([0, 0, n_tokens]))
    reader = CountingReader(content)
    token_file = TokenFile(reader)
    assert token_file.documents()[0].to_pylist() == [None, 7]
    for start, stop in [
        (0, n_tokens),
        *np.sort(rng.integers(0, n_tokens + 1, (50, 2))),
    ]:
        assert np.array_equal(token_file.read(start, stop), ids[start:stop])
    for position in rng.permutation(n_tokens)[:600]:
        reader.bytes_read = 0
        assert token_file.read(position, position + 1)[0] == ids[position]
        assert reader.bytes_read <= 2 * 73 + 1
    with pytest.raises(IndexError):
        token_file.read(0, n_tokens + 1)
    with pytest.raises(ValueError, match="bytes instead of"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_store_round_trips_documents_in_order_and_supports_token_lookup(
    crowded_spark, encoders, rows, tmp_path
):
    folder = tmp_path / "token files 100%"
    store = TokenStore.write(
        documents(crowded_spark, rows),
        str(folder),
        encoders[BYTES],
        tokens_per_file=2000,
    )
    # Simulate a partial file left by a lost executor; it is not listed in the manifest.
    (folder / "tokens-0000000-00000-999999.dac").write_bytes(b"cut off")
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = [reference_token_ids(BYTES, text, 1) for _, text in sorted_rows]
    expected = list(
        zip(
            (doc_id for doc_id, _ in sorted_rows),
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )

    stored = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [
        (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row.ids))
        for row in stored
    ] == expected
    assert store.manifest().count() > 5
    stream = [*chain(*ids)]
    tokens_df = store.tokens_at(
        crowded_spark.range(-97, len(stream) + 200, 97).toDF("position")
    )
    assert collect_row_counts(tokens_df, "position", "token_id") == Counter(
        (i, stream[i]) for i in range(0, len(stream), 97)
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(crowded_spark, rows), str(folder), encoders[BYTES])


@pytest.mark.parametrize(("doc", "n_texts"), [(None, 600), (7, 600), (7, 1)])
def test_write_distributes_rows_with_same_id_across_tasks(
    crowded_spark, encoders, tmp_path, doc, n_texts
):
    header = "A header that is longer than the opening by which texts are sorted: "
    text = concat(lit(header), (col("id") % n_texts).cast("string"))
    docs_df = crowded_spark.range(0, 600, 1, 12).select(
        lit(doc).alias("doc_id"), text.alias("text")
    )
    store = TokenStore.write(docs_df, str(tmp_path), encoders[BYTES])

    assert max(entry.n_docs for entry in store.manifest().collect()) <= 300
    stored = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [row.start for row in stored] == [
        *accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    ]
    expected = Counter(
        (doc, *reference_token_ids(BYTES, f"{header}{i % n_texts}", 1))
        for i in range(600)
    )
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in stored) == expected
    )


def test_packed_sequences_are_full_and_contain_each_token_once(
    crowded_spark, encoders, rows
):
    packed_df = pack_documents(
        documents(crowded_spark, rows), encoders[WORDS], sequence_tokens=100
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    positions = [100 * chunk.sequence_id + chunk.offset for chunk in chunks]
    assert positions == [
        *accumulate((chunk.length for chunk in chunks[:-1]), initial=0)
    ]
    assert all(
        0 < chunk.length == len(chunk.ids) // 4 <= 100 - chunk.offset
        for chunk in chunks
    )

    stream = [*chain(*(unpack_token_ids(chunk.ids) for chunk in chunks))]
    spans = {
        (chunk.doc_id, position - chunk.start, chunk.doc_tokens)
        for chunk, position in zip(chunks, positions)
    }
    reconstructed = Counter(
        (doc_id, *stream[start : start + length]) for doc_id, start, length in spans
    )
    assert reconstructed == Counter(
        (doc_id, *reference_token_ids(WORDS, text, 1)) for doc_id, text in rows
    )

    sequences = sorted(
        assemble_sequences(packed_df, pad_id=0, sequence_tokens=100).collect()
    )
    assert [*chain(*(row.input_ids[: row.n_tokens] for row in sequences))] == stream
    assert [boundary.offset for row in sequences for boundary in row.boundaries] == [
        chunk.offset for chunk in chunks
    ]


@pytest.mark.parametrize(("text", "length"), [("a b c", 4), ("a b c d", 16)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoders, text, length
):
    packed_df = pack_documents(
        documents(spark, [(1, text)]), encoders[WORDS], sequence_tokens=16
    )
    (sequence,) = assemble_sequences(packed_df, pad_id=0, sequence_tokens=16).collect()
    assert (
        sequence.input_ids == [*reference_token_ids(WORDS, text, 1), *[0] * 16][:length]
    )


def test_empty_input_produces_no_tokens(spark, encoders, tmp_path):
    assert pack_documents(documents(spark, []), encoders[WORDS]).isEmpty()
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), encoders[BYTES])
        .documents()
        .isEmpty()
    )
