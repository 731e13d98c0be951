"""Tests for the queries on the sample tables, checked against reference SQL, brute force or held-out labels."""

from __future__ import annotations

import html
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from careledger.llm import plain_sql, queries
from careledger.llm.sampling import LabelledSample
from careledger.llm.toxicity import ToxicityTraining
from tests.llm.corpora import reference_token_ids
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def labelled(sample) -> pd.DataFrame:
    docs, labels = (
        pd.read_parquet(f"{sample}/{name}.parquet") for name in ("documents", "labels")
    )
    docs["checksum"] = [zlib.crc32(str(doc_id).encode()) for doc_id in docs.doc_id]
    return docs.merge(labels, how="left").sort_values("doc_id")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, plain_sql.KEPT_WORDS_SQL),
        (queries.near_duplicate_groups, plain_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.write_manifest, plain_sql.MERKLE_PROOFS_SQL),
        (queries.spelling_variants, plain_sql.SPELLING_VARIANTS_SQL),
    ],
    ids=["passages", "groups", "proofs", "variants"],
)
def test_query_matches_reference_sql(spark, sample, labelled, query, sql):
    with duckdb.connect() as connection:
        connection.register(
            "documents", labelled[["doc_id", "text", "lang", "source", "n_chars"]]
        )
        assert_same_rows(query(spark, sample), pa.table(connection.sql(sql)))


def test_source_mix_matches_corpus_size(spark, sample, labelled):
    mix = labelled.merge(queries.build_source_mix(spark, sample).toPandas())
    sources = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()


def test_nearest_neighbour_recall_is_at_least_95_percent(spark, sample):
    embeddings = pd.read_parquet(f"{sample}/embeddings.parquet")
    matrix = np.stack(embeddings.embedding).astype(float)
    scores = pd.DataFrame(matrix @ matrix.T, embeddings.vec_id, embeddings.vec_id)
    expected = {
        (query, vec_id)
        for query in scores
        if query % 20 == 0
        for vec_id in scores[query].drop(query).nlargest(20).index
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.find_nearest_neighbours(spark, sample).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.95 * len(expected)


def test_token_files_match_reference_tokenizer(spark, sample, labelled):
    stored = labelled.merge(queries.token_files(spark, sample).toPandas())
    ids = [
        np.array(reference_token_ids("byte_bpe_50k.json", text, 0), "<u4")
        for text in labelled.text
    ]
    assert stored.ids_crc32.tolist() == [*map(zlib.crc32, ids)]
    assert (stored.start + stored.n_tokens).tolist() == np.cumsum(
        [*map(len, ids)]
    ).tolist()


def test_packed_chunks_match_reference_tokenizer(spark, sample, labelled):
    ids = {
        row.doc_id: np.array(
            reference_token_ids("word_bpe_49k.json", row.text, 1), "<u4"
        )
        for row in labelled.itertuples()
    }
    chunks = queries.build_packing_report(spark, sample).collect()
    assert all(
        zlib.crc32(ids[chunk.doc_id][chunk.start :][: chunk.length]) == chunk.ids_crc32
        for chunk in chunks
    )
    total_tokens = sum(map(len, ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert max(chunk.sequence_id for chunk in chunks) == (total_tokens - 1) // 2048


def test_toxicity_f1_on_held_out_documents(spark, sample, labelled):
    scored = labelled.merge(queries.toxicity_scores(spark, sample).toPandas())
    assert scored.held_out.tolist() == (labelled.checksum % 4 == 2).tolist()
    test_set = scored[scored.held_out & scored.toxic.notna()]
    assert (
        2
        * (test_set.toxic * test_set.predicted).sum()
        / (test_set.toxic.sum() + test_set.predicted.sum())
        > 0.85
    )


def test_toxicity_model_is_robust_to_misspelt_insults(sample):
    large_sample_dir = Path(sample).with_name("sf0.1")
    docs = pd.read_parquet(large_sample_dir / "documents.parquet").merge(
        pd.read_parquet(large_sample_dir / "labels.parquet")
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id]
    )
    train_set = docs[~held_out]
    test_set = docs[held_out]
    examples = LabelledSample(
        pa.array([*train_set.text]),
        train_set.toxic.to_numpy(int),
        [False, True],
        np.bincount(train_set.toxic),
    )
    model = ToxicityTraining().fit_sample(examples)
    flagged = model.probabilities(pa.array([*test_set.text])) >= 0.3
    true_positives = test_set.text[flagged & (test_set.toxic == 1)]
    assert 2 * len(true_positives) / (flagged.sum() + test_set.toxic.sum()) >= 0.95

    labels_by_word = (
        docs.assign(word=docs.text.str.findall("[a-z]+").map(set))
        .explode("word")
        .groupby("word")
        .toxic
    )
    insult_pattern = re.compile(
        "|".join(
            labels_by_word.size().index[
                (labels_by_word.size() > 50) & (labels_by_word.mean() == 1)
            ]
        )
    )
    edits = [r"\1\2\4", r"\1\3\2\4", r"\1\2*\4", r"\1\g<2>0\4", r"\1\2\3\3\4"]
    for edit in edits:
        texts = [
            insult_pattern.sub(
                lambda match: re.sub("(.)(.)(.)(.*)", edit, match[0]), text
            )
            for text in true_positives
        ]
        assert texts != [*true_positives]
        assert np.mean(model.probabilities(pa.array(texts)) >= 0.3) >= 0.9


def test_quality_per_class_recall_on_held_out_documents(spark, sample, labelled):
    scored = labelled.merge(queries.quality_scores(spark, sample).toPandas())
    assert scored.held_out.tolist() == (labelled.checksum % 4 == 2).tolist()
    test_set = scored[scored.held_out & scored.quality.notna()]
    assert (test_set.quality == test_set.predicted).groupby(
        test_set.quality
    ).mean().min() > 0.9


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.language_predictions],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample, labelled, tmp_path, query
):
    docs = labelled.assign(
        source="other", lang=labelled.lang.mask(labelled.checksum % 3 == 1, "xx")
    )
    labels = labelled.dropna(subset="toxic").astype({"toxic": int, "quality": int})
    labels.loc[labels.checksum % 4 == 2, ["toxic", "quality"]] ^= 1
    docs[["doc_id", "text", "lang", "source"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    labels[["doc_id", "toxic", "quality"]].to_parquet(tmp_path / "labels.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, sample))


def test_language_accuracy_on_held_out_documents(spark, sample, labelled):
    predictions = labelled.merge(queries.language_predictions(spark, sample).toPandas())
    assert predictions.held_out.tolist() == (labelled.checksum % 3 == 1).tolist()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_extracted_main_text_matches_article_content(spark, sample):
    pages = pd.read_parquet(f"{sample}/pages.parquet")
    extracted = pages.merge(queries.main_texts(spark, sample).toPandas())
    articles = pages.html.str.extract("(?s)<article>(.*)</article>")[0].str.replace(
        "<[^>]*>", " ", regex=True
    )
    assert (
        extracted.text.str.split().tolist()
        == articles.map(html.unescape).str.split().tolist()
    )


def test_quality_rules_reject_low_quality_and_keep_clean_documents(
    spark, sample, labelled
):
    assessed = labelled.merge(queries.evaluate_quality(spark, sample).toPandas())
    assert len(assessed) == len(labelled)
    retention_rate = assessed[~assessed.base_failed].groupby("quality").kept.mean()
    assert retention_rate[0] < 0.02
    assert retention_rate[1] > 0.99
