"""A Merkle manifest of a corpus: a root hash that commits to every row, and a short inclusion proof per row.

Each group of rows (by language by default) has a Merkle tree over its leaves, ordered by ``doc_id``. The groups'
subroots, ordered by group name with nulls first, are the leaves of a top-level tree.

Each tree is split into aligned blocks of a fixed height, and a task hashes one block at a time with an
:class:`~careledger.llm.witnesses.IncrementalMerkleTree`. The block roots are recursively grouped into blocks until one
root remains, so no task holds more than one block, regardless of group size.

The manifest folder stores the ``leaves`` and the witness (Merkle path) of each of the bottom-level ``blocks``. A leaf's
proof is its witness within the block followed by the block's witness. Proofs are recomputed on demand and are never
stored or shuffled.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    transform,
)

from careledger.llm.prefix_sums import with_exclusive_prefix_sum
from careledger.llm.tasks import ship_library
from careledger.llm.witnesses import WITNESS_TYPE, IncrementalMerkleTree, Subtree
from careledger.operators.skew import lookup_join, null_safe_join
from careledger.sources.files import SharedPath
from careledger.sources.scratch import stage

_LEAVES_SCHEMA = "group string, position long, doc_id long, leaf string"
_BLOCKS_SCHEMA = (
    f"group string, block long, subroot string, root string, witness {WITNESS_TYPE}"
)
_ARROW_WITNESS = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class TreeLayout:
    """A manifest's hashed fields and tree shape. ``block_height`` only controls task size and affects no digest."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fanout: int = 8
    block_height: int = 4

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_height < 1 or "doc_id" not in self.fields:
            raise ValueError(
                "a tree needs a fanout of 2 or more, blocks of some height, and doc_id among its fields"
            )

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as ``<byte length>:<text>``, or as ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(value, lit("-")) for value in prefixed)), 256
        ).alias("leaf")

    def with_block(self, nodes: DataFrame) -> DataFrame:
        """Add the index of the ``block`` that contains each ``position``."""
        return nodes.withColumn(
            "block", expr(f"position div {self.fanout**self.block_height}")
        )

    def grow(self, block: pa.Table) -> tuple[str, list[Subtree]]:
        """Build a tree from a block's sorted rows and return its root and leaves.

        A partial last block is hashed to the same height as the others.
        """
        tree = IncrementalMerkleTree(self.fanout)
        leaves = [tree.append(digest) for digest in block["leaf"].to_pylist()]
        return (
            tree.finish(self.block_height if block["block"][0].as_py() else 0),
            leaves,
        )


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest.

    Every row is a leaf, including duplicates. Null and empty fields hash differently, and texts are hashed in full
    regardless of length. Null group values form their own group, a null ``doc_id`` sorts first, and ties on ``doc_id``
    are broken by leaf hash. Columns outside the layout are ignored. Empty input produces no leaves and no root.
    """

    spark: SparkSession
    folder: str
    layout: TreeLayout

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, layout: TreeLayout = TreeLayout()
    ) -> Manifest:
        """Hash all rows and write the manifest to a new folder. Texts are read once and never shuffled."""
        manifest = cls(docs.sparkSession, folder, layout)
        output_dir = SharedPath(manifest.spark, folder)
        if output_dir.names():
            raise FileExistsError(f"{folder} is not empty")
        ship_library(manifest.spark)
        group = col(layout.group).cast("string").alias("group")
        # Duplicate rows can go in any order. A unique tiebreaker lets a large run of them span range partitions.
        tiebreaker = monotonically_increasing_id().alias("copy")
        hashed = stage(
            docs.select(group, col("doc_id").cast("long"), layout.leaf(), tiebreaker),
            "leaves",
        )
        indexed = with_exclusive_prefix_sum(
            hashed, ["doc_id", "leaf", "copy"], lit(1), "position", keys=["group"]
        )
        indexed.drop("copy").write.parquet(str(output_dir / "leaves.parquet"))

        blocks = stage(
            _with_root_and_witness(
                _compute_block_roots(manifest.leaves(), layout), layout
            ),
            "blocks",
        )
        subroots = blocks.filter(col("position") == 0).select(
            col("group").alias("name"), col("top").alias("leaf")
        )
        ordered = with_exclusive_prefix_sum(
            subroots, ["name"], lit(1), "position"
        ).withColumn("group", lit(""))
        group_proofs = _with_root_and_witness(
            stage(ordered, "subroots"), layout
        ).select("name", "top", "witness")
        joined = lookup_join(
            blocks,
            group_proofs.toDF("group", "root", "above"),
            ["group"],
            "inner",
            match_nulls=True,
        )
        block_proofs = joined.select(
            "group", "position", "top", "root", concat("witness", "above")
        )
        block_proofs.toDF("group", "block", "subroot", "root", "witness").write.parquet(
            str(output_dir / "blocks.parquet")
        )
        (output_dir / _LAYOUT_FILE).write_text(json.dumps(asdict(layout)))
        return manifest

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        """Open a fully written manifest."""
        layout = json.loads((SharedPath(spark, folder) / _LAYOUT_FILE).read_text())
        return cls(
            spark, folder, TreeLayout(**layout | {"fields": tuple(layout["fields"])})
        )

    def root(self) -> str | None:
        """Return the root hash to publish, or ``None`` if the manifest is empty."""
        first_row = self._blocks().select("root").first()
        return first_row and first_row.root

    def leaves(self) -> DataFrame:
        """Return each row's ``group``, ``position`` within the group, ``doc_id`` and ``leaf`` hash."""
        return self.spark.read.schema(_LEAVES_SCHEMA).parquet(
            f"{self.folder}/leaves.parquet"
        )

    def proofs(self) -> DataFrame:
        """Return :meth:`leaves` with ``subroot``, ``root``, and the ``witness`` that proves inclusion in both."""
        return self._with_proofs(self.leaves())

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a received copy of the corpus, returning :meth:`proofs` with ``folded_root`` and ``verified``.

        ``folded_root`` is recomputed from the received row with the leaf's ``doc_id``, and ``verified`` is true if it
        equals the root. If several rows match, an unchanged one is preferred, then the one with the lowest leaf hash.
        If none match, ``folded_root`` is null.
        """
        received = stage(
            docs.select(col("doc_id").cast("long"), self.layout.leaf()).distinct(),
            "received",
        )
        min_hashes = received.groupBy("doc_id").agg(F.min("leaf").alias("lowest"))
        joined = stage(
            lookup_join(
                self.leaves(), min_hashes, ["doc_id"], "left", match_nulls=True
            ),
            "claims",
        )
        hash_matches = col("lowest").eqNullSafe(col("leaf"))
        received_hashes = received.select("leaf", col("leaf").alias("unchanged"))
        mismatched = lookup_join(
            joined.filter(~hash_matches), received_hashes, ["leaf"], "left"
        )
        claims = joined.filter(hash_matches).unionByName(
            mismatched, allowMissingColumns=True
        )
        claims = claims.withColumn("claimed", coalesce("unchanged", "lowest")).drop(
            "unchanged", "lowest"
        )
        recomputed = self._with_proofs(claims).withColumn(
            "folded_root", folded_root(col("claimed"), col("witness"))
        )
        return recomputed.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        ).drop("claimed")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of received rows not in the manifest (modified or added rows)."""
        received = docs.select(
            col("doc_id").cast("long"), self.layout.leaf()
        ).distinct()
        return received.join(
            self.leaves().select("leaf").distinct(), "leaf", "left_anti"
        ).select("doc_id", "leaf")

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(_BLOCKS_SCHEMA).parquet(
            f"{self.folder}/blocks.parquet"
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        layout = self.layout

        def build_proofs(rows: pa.Table, stored_block: pa.Table) -> pa.Table:
            rows, (block,) = rows.sort_by("position"), stored_block.to_pylist()
            block_witness = [(step["left"], step["right"]) for step in block["witness"]]
            witnesses = pa.array(
                [leaf.witness() + block_witness for leaf in layout.grow(rows)[1]],
                _ARROW_WITNESS,
            )
            for name in ("subroot", "root"):
                rows = rows.append_column(name, pa.repeat(block[name], len(rows)))
            return rows.append_column("witness", witnesses).drop_columns("block")

        ship_library(self.spark)
        cogrouped = (
            layout.with_block(leaves)
            .groupBy("group", "block")
            .cogroup(self._blocks().groupBy("group", "block"))
        )
        return cogrouped.applyInArrow(
            build_proofs,
            f"{leaves.schema.toDDL()}, subroot string, root string, witness {WITNESS_TYPE}",
        )


def folded_root(leaf: Column, witness: Column) -> Column:
    """Recompute the root from a leaf hash and its witness. No other data is needed to check a proof."""
    return aggregate(
        witness,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(witness: Column) -> Column:
    """Hash all siblings in a witness, level by level and from left to right."""
    return sha2(
        concat_ws(
            "", transform(witness, lambda step: concat(step["left"], step["right"]))
        ),
        256,
    )


def _compute_block_roots(nodes: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return each block's root as a ``leaf`` of the next level up, with the block index as its ``position``."""

    def compute_root(block: pa.Table) -> pa.Table:
        root, _ = layout.grow(block.sort_by("position"))
        return pa.table(
            {
                "group": block["group"][:1],
                "position": block["block"][:1],
                "leaf": [root],
            }
        )

    blocks = layout.with_block(nodes.select("group", "position", "leaf")).groupBy(
        "group", "block"
    )
    return stage(
        blocks.applyInArrow(compute_root, "group string, position long, leaf string"),
        "block-roots",
    )


def _with_root_and_witness(nodes: DataFrame, layout: TreeLayout) -> DataFrame:
    """Build a tree over each group's nodes, adding its root as ``top`` and each node's Merkle path as ``witness``."""

    def add_witnesses(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        root, leaves = layout.grow(block)
        witnesses = pa.array([leaf.witness() for leaf in leaves], _ARROW_WITNESS)
        return block.append_column("top", pa.repeat(root, len(block))).append_column(
            "witness", witnesses
        )

    blocks = layout.with_block(nodes)
    schema = f"{blocks.schema.toDDL()}, top string, witness {WITNESS_TYPE}"
    local_proofs = blocks.groupBy("group", "block").applyInArrow(add_witnesses, schema)
    if blocks.filter(col("block") > 0).isEmpty():
        return local_proofs.drop("block")
    block_proofs = _with_root_and_witness(
        _compute_block_roots(nodes, layout), layout
    ).select("group", "position", "top", "witness")
    join_keys = ["group", "block"]
    joined = null_safe_join(
        local_proofs.drop("top"),
        block_proofs.toDF(*join_keys, "top", "above"),
        join_keys,
        "left",
    )
    return joined.withColumn("witness", concat("witness", "above")).drop(
        "block", "above"
    )
