"""Helpers for reading corpus tables, and the column conventions shared by the operators.

Documents have an integer ``doc_id`` and a ``text``. Each operator first selects the columns it needs, or packs the
whole row into one struct, so other columns can have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from careledger.sources.database import table_path
from careledger.sources.files import SharedPath

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from a folder."""
    return spark.read.parquet(table_path(folder, name))


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def parallelism(df: DataFrame) -> int:
    """Return the number of tasks that can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files. Larger inputs are returned unchanged."""
    files = df.inputFiles()
    if not 0 < 2 * len(files) <= parallelism(df):
        return df
    all_small = all(
        SharedPath(df.sparkSession, file, escaped=True).size() <= ROW_GROUP_BYTES
        for file in files
    )
    return df.repartition(parallelism(df)) if all_small else df


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the column values."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)
