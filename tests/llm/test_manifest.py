"""Tests for Merkle manifests against reference trees built level by level."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from careledger.llm.manifest import Manifest, TreeLayout
from careledger.llm.witnesses import (
    IncrementalMerkleTree,
    compute_merkle_root,
    sha256_of,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, collect_row_counts


def build_reference_merkle_tree(
    leaves: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    nodes, witnesses, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        for leaf_index, witness in enumerate(witnesses):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % fanout
            witness.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + fanout]),
                )
            )
        nodes = [
            sha256_of("".join(nodes[start : start + fanout]))
            for start in range(0, len(nodes), fanout)
        ]
        leaves_per_node *= fanout
    return nodes[0], witnesses


def compute_leaf_hash(
    doc_id: int | None, text: str | None, lang: str | None, source: str | None
) -> str:
    fields = (doc_id, source, lang, None if text is None else len(text), text)
    return sha256_of(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_reference_proofs(rows: list[tuple], fanout: int) -> Counter:
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(*row))
            for row in rows
            if row[2] == lang
        )
        for lang in languages
    ]
    subtrees = [
        build_reference_merkle_tree([leaf for *_, leaf in group], fanout)
        for group in groups
    ]
    root, subroot_witnesses = build_reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return Counter(
        (doc_id, leaf, subroot, root, tuple(witness + subroot_witness))
        for group, (subroot, witnesses), subroot_witness in zip(
            groups, subtrees, subroot_witnesses
        )
        for (_, doc_id, leaf), witness in zip(group, witnesses)
    )


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    conflicting_columns = dict.fromkeys(
        ("group", "leaf", "position", "block", "witness", "copy"), lit("extra")
    )
    return documents(spark, rows).withColumns(
        {"n_chars": length("text"), **conflicting_columns}
    )


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_incremental_tree_matches_reference_root_and_witnesses(fanout):
    for size in [*range(1, 83), 512, 513]:
        digests = [sha256_of(str(index)) for index in range(size)]
        tree = IncrementalMerkleTree(fanout)
        leaves = [*map(tree.append, digests)]
        root = tree.finish()
        assert (
            root,
            [leaf.witness() for leaf in leaves],
        ) == build_reference_merkle_tree(digests, fanout)
        assert {
            compute_merkle_root(leaf.digest, leaf.witness()) for leaf in leaves
        } == {root}


def test_witness_grows_as_sibling_subtrees_complete():
    tree = IncrementalMerkleTree(2)
    first_leaf, witness_lengths = tree.append("a"), []
    for digest in "bcdefgh":
        tree.append(digest)
        witness_lengths.append(len(first_leaf.witness()))
    assert witness_lengths == [1, 1, 2, 2, 2, 2, 3]


def test_edge_case_proofs_match_reference_across_block_levels(crowded_spark, tmp_path):
    sizes = {None: 3, "": 1, "en": 28, "é": 9, "z": 4, "😀": 2, "￿": 1}
    rows = [
        (7 * index - 50, prose(index, 3), lang, "web")
        for lang, size in sizes.items()
        for index in range(size)
    ]
    rows += [
        (None, text, "en", None) for text in (*EDGE_CASE_TEXTS, prose("long", 100_000))
    ] + [rows[5]] * 20
    manifest = Manifest.write(
        make_corpus(crowded_spark, rows),
        str(tmp_path),
        TreeLayout(fanout=3, block_height=1),
    )
    proofs = (
        manifest.proofs()
        .select("doc_id", "leaf", "subroot", "root", "witness")
        .collect()
    )
    assert Counter(
        (*row[:4], tuple(map(tuple, row.witness))) for row in proofs
    ) == build_reference_proofs(rows, 3)
    assert manifest.root() == proofs[0].root


def test_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(doc_id, f"Text {doc_id}", "en", "web") for doc_id in range(20)]
    rows += [
        (20, "", "de", "web"),
        (21, "one", "de", "web"),
        (21, "two", "de", "web"),
        (None, "no id", None, None),
    ]
    Manifest.write(make_corpus(spark, rows), str(tmp_path))
    manifest = Manifest.open(spark, str(tmp_path))
    # Corrupt three rows: edit the text, shift a field boundary, and replace an empty string with null.
    modified_rows = [
        (0, "text 0", "en", "web"),
        (1, "Text 1", "ben", "we"),
        (20, None, "de", "web"),
    ]
    received_df = make_corpus(
        spark, [*modified_rows, *rows[3:20], *rows[21:], (99, "added", "en", "web")]
    )

    results = manifest.verify(received_df).collect()
    assert len(results) == len(rows)
    failures = {row.doc_id: row for row in results if not row.verified}
    assert failures.keys() == {0, 1, 2, 20}
    assert failures[2].folded_root is None
    assert all(
        failures[row[0]].folded_root
        == compute_merkle_root(compute_leaf_hash(*row), failures[row[0]].witness)
        for row in modified_rows
    )
    assert collect_row_counts(manifest.unlisted(received_df), "doc_id") == Counter(
        zip([0, 1, 20, 99])
    )
    with pytest.raises(FileExistsError):
        Manifest.write(received_df, str(tmp_path))


@pytest.mark.parametrize(
    "rows", [[], [(1, "only", "en", "web")]], ids=["empty", "single"]
)
def test_root_is_leaf_hash_for_single_row_and_none_when_empty(spark, tmp_path, rows):
    manifest = Manifest.write(make_corpus(spark, rows), str(tmp_path))
    assert manifest.root() == (compute_leaf_hash(*rows[0]) if rows else None)
    assert manifest.verify(make_corpus(spark, rows)).select(
        "witness", "verified"
    ).collect() == [([], True)] * len(rows)
