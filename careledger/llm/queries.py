"""Queries that run each operator on a full table from a source folder, with production parameters.

Results are compact reports with digests instead of text and token ids. Call the operators directly for full output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from careledger.llm.extraction import ExtractorTrainingConfig
from careledger.llm.language import LanguageTrainingConfig
from careledger.llm.line_quality import QualityTrainingConfig
from careledger.llm.manifest import Manifest, proof_digest
from careledger.llm.mixing import Mixture, cyclic_weights
from careledger.llm.near_duplicates import NearDuplicateDetector
from careledger.llm.neighbours import VectorIndex
from careledger.llm.packing import pack_documents
from careledger.llm.quality import QualityRules
from careledger.llm.spelling import SpellingVariants
from careledger.llm.substrings import remove_repeated_passages
from careledger.llm.tables import WHITESPACE_PATTERN, read_table, text_or_empty
from careledger.llm.token_store import TokenStore
from careledger.llm.tokenizing import DocumentEncoder, tokenizer_path
from careledger.llm.toxicity import ToxicityTraining
from careledger.sources.scratch import new_scratch_folder

TRAINING_MIX = Mixture(cyclic_weights([5, 2, 1]), budget_share=1.0, max_epochs=3)


def packing_encoder(tokenizers: str | None = None) -> DocumentEncoder:
    """Return the encoder for training sequences: lower-case word BPE with end-of-document token id 1."""
    return DocumentEncoder(tokenizer_path("word_bpe_49k.json", tokenizers), end_id=1)


def substring_dedup(spark: SparkSession, source: str, window: int = 35) -> DataFrame:
    """Remove repeated passages and report word counts and the SHA-256 of each whitespace-normalized result."""
    deduplicated = remove_repeated_passages(
        read_table(spark, source, "documents").select("doc_id", "text"), window
    )
    normalized_text = trim(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def build_source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target.

    Source weights cycle through 5, 2, 1 in name order. The mix is the same size as the corpus, with at most 3 epochs.
    """
    plan = TRAINING_MIX.plan(read_table(spark, source, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def find_nearest_neighbours(
    spark: SparkSession, source: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Search for the top ``k`` neighbours by inner product of each embedding whose id is a multiple of ``every``."""
    vectors = read_table(spark, source, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % every == 0), k
    )


def token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and report each document's offset and checksum.

    Uses byte-level BPE with end-of-document token id 0.
    """
    encoder = DocumentEncoder(tokenizer_path("byte_bpe_50k.json", tokenizers), end_id=0)
    output_dir = output or new_scratch_folder(spark, "tokens")
    stored_docs = TokenStore.write(
        read_table(spark, source, "documents"), output_dir, encoder
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_packing_report(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report each segment's position and checksum."""
    return with_checksums(
        pack_documents(
            read_table(spark, source, "documents"), packing_encoder(tokenizers)
        )
    )


def with_checksums(segments: DataFrame) -> DataFrame:
    """Replace the ``ids`` column of packed segments with its checksum, ``ids_crc32``."""
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_groups(
    spark: SparkSession, source: str, threshold: float = 0.85
) -> DataFrame:
    """Return the lowest id in each document's near-duplicate group, and whether the document has that id."""
    return NearDuplicateDetector(threshold).groups(
        read_table(spark, source, "documents")
    )


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity score and prediction. A quarter of the labels are held out from training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    model = ToxicityTraining().fit(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's most likely language and its probability. A third are held out from training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, of=3)
    model = LanguageTrainingConfig().fit(docs.filter(~held_out))
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, source, "pages")
    return ExtractorTrainingConfig().fit(crawl=pages).extract(pages)


def evaluate_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    results = QualityRules().assess(read_table(spark, source, "documents"))
    return results.drop("n_lines", "n_capitals").withColumn(
        "distance", F.round("distance", 4)
    )


def quality_scores(
    spark: SparkSession, source: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's learned quality score and prediction. A quarter of labels are held out from training."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    model = QualityTrainingConfig().fit(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def write_manifest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the Merkle manifest of all documents and report each document's leaf, roots and proof hash."""
    output_dir = output or new_scratch_folder(spark, "manifest")
    return proof_report(
        Manifest.write(read_table(spark, source, "documents"), output_dir).proofs()
    )


def verify_manifest(spark: SparkSession, source: str, manifest: str) -> DataFrame:
    """Verify the source copy of each document in ``manifest`` against the Merkle root."""
    return proof_report(
        Manifest.open(spark, manifest).verify(read_table(spark, source, "documents"))
    )


def proof_report(proofs: DataFrame) -> DataFrame:
    """Return proofs by ``doc_id``, replacing each witness with its digest, ``proof_sha256``."""
    hashed_proofs = proofs.withColumn("witness", proof_digest(col("witness")))
    return hashed_proofs.withColumnRenamed("witness", "proof_sha256").drop(
        "group", "position"
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each corpus word to its more frequent variant at edit distance 1, and to the root of that variant chain."""
    return SpellingVariants().group_documents(read_table(spark, source, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
