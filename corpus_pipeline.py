"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. The first stage drops null and empty texts, and the second deduplicates repeated rows;
each stage also handles such rows when run alone, as documented by its operator. Long texts are never truncated; they
are packed into multiple sequences. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from careledger.llm.near_duplicates import NearDuplicateDetector
from careledger.llm.packing import pack_documents
from careledger.llm.quality import QualityRules
from careledger.llm.queries import TRAINING_MIX, packing_encoder
from careledger.llm.substrings import remove_repeated_passages
from careledger.llm.tables import read_table
from careledger.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return QualityRules().apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents connected by a five-word shingle similarity of 0.8 or more."""
    return NearDuplicateDetector(threshold=0.8, shingle_words=5).apply(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 35 words or more, update ``n_chars``, and drop documents emptied as a result."""
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", row_without_text)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return (
        cleaned_df.filter(~all_words_removed).select(row.alias("row")).select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to approximate its target. Upsampled copies keep their ``doc_id``."""
    return TRAINING_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2,048 tokens. Returns each segment with its token ids and their checksum."""
    return pack_documents(docs, packing_encoder()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs
