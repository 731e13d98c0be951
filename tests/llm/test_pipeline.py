"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from careledger.sources.scratch import stage
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    reference_token_ids,
    prose,
    collect_row_counts,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {doc_id: prose(doc_id, 120) for doc_id in range(60)}
    passage = prose("passage", 55)
    texts = {
        **clean_texts,
        10: f"{passage}\n{clean_texts[10]}",
        11: f"{passage} {clean_texts[11]}",
        100: clean_texts[0],
        101: replace_words(clean_texts[1], [30, 90]),
        102: replace_words(clean_texts[2], range(120), "###"),
        103: passage,
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[5]]).withColumn(
        "n_chars", F.length("text").cast("long")
    )

    results = [docs_df]
    for name, apply_stage in corpus_pipeline.STAGES:
        results.append(stage(apply_stage(spark, results[-1], ""), name))
    _, filtered_df, deduplicated_df, cleaned_df, mixed_df, packed_df = results

    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == cleaned_df.dtypes
        == mixed_df.dtypes
        == docs_df.dtypes
    )
    assert collect_row_counts(filtered_df, "doc_id") == Counter(
        zip([*clean_texts, 5, 100, 101, 103])
    )
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        zip([*clean_texts, 103])
    )
    expected = Counter(
        (doc_id, text, len(text), "extra") for doc_id, text in clean_texts.items()
    )
    assert (
        collect_row_counts(cleaned_df, "doc_id", "text", "n_chars", "n_words")
        == expected
    )
    copy_counts = collect_row_counts(mixed_df, "doc_id")
    source_counts = Counter(doc_id % 3 for (doc_id,) in copy_counts.elements())
    assert all(
        abs(source_counts[source] - 60 * weight / 8) <= 0.5
        for source, weight in enumerate([5, 2, 1])
    )

    token_counts = Counter()
    for chunk in packed_df.collect():
        ids = reference_token_ids("word_bpe_49k.json", clean_texts[chunk.doc_id], 1)
        assert (
            np.frombuffer(chunk.ids, "<u4").tolist()
            == ids[chunk.start : chunk.start + chunk.length]
        )
        token_counts[chunk.doc_id, len(ids)] += chunk.length
    assert {
        (doc_id,): total / length for (doc_id, length), total in token_counts.items()
    } == copy_counts


def test_later_stages_preserve_null_empty_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose("long", 60_000)]
    docs_df = documents(
        spark, [(doc_id, text, None, "web") for doc_id, text in enumerate(texts)]
    )
    for apply_stage in (
        corpus_pipeline.cut_repeated_passages,
        corpus_pipeline.mix_sources,
    ):
        assert collect_row_counts(
            apply_stage(spark, docs_df, ""), "doc_id", "text"
        ) == Counter(enumerate(texts))


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
