"""Parse the manually maintained lookup from encounter types to visit types.

Lines have the format ``18:41, encounter label:visit label`` and come from a text file or a global property.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from careledger.sources.database import Database, broadcast_if_small
from careledger.sources.delivery import deliver
from careledger.sources.files import SharedPath

# Capture groups: encounter type, visit type, labels.
_ENTRY_PATTERN = r"(?s)^ *([0-9]{1,9}) *: *([0-9]{1,9}) *,(.*)"
# Labels may contain colons, so split on the last one.
_TWO_LABELS_PATTERN = r"(?s)^(.*):(.*)"
_LABEL_PADDING_PATTERN = r"^ +|[ -]+\z"


def load_visit_mapping(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read the lookup file ``source`` into a typed table, with one row per distinct entry.

    Headers and malformed lines don't fail the job. They are written to ``skipped_lines`` for the maintainer to review.
    """
    lines = read_file_lines(spark, source)
    with deliver(
        Database(spark),
        (),
        output,
        "load_visit_mapping",
        SharedPath(spark, source).version(),
    ) as delivery:
        written = delivery.write_all(
            {
                "visit_mapping": parse_lookup(lines),
                "skipped_lines": skipped_lines(lines),
            }
        )
    return written["visit_mapping"]


def load_visit_lookup(db: Database, path: str | None = None) -> DataFrame:
    """Load the lookup entries from ``path`` if given, otherwise from the database's global properties."""
    entries = parse_lookup(
        read_file_lines(db.spark, path) if path else read_property_lines(db)
    )
    return broadcast_if_small(entries, path or db.path("global_property"))


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with LF or CRLF line endings into a ``line`` column."""
    return spark.read.text(str(path), lineSep="\n").select(
        _strip_carriage_return("value").alias("line")
    )


def read_property_lines(db: Database) -> DataFrame:
    """Split the lookup property into one row per ``line``. Returns no rows if the property is missing or null."""
    lookup = db.table("global_property").filter(
        col("property") == db.codes.visit_lookup_property
    )
    lines = lookup.select(explode(split("property_value", "\n")).alias("line"))
    return lines.select(_strip_carriage_return("line").alias("line"))


def parse_lookup(lines: DataFrame) -> DataFrame:
    """Parse the lines into distinct lookup entries. An encounter type can have multiple entries."""
    labels = regexp_extract("line", _ENTRY_PATTERN, 3)
    has_both_labels = labels.contains(":")
    encounter_label = when(
        has_both_labels, regexp_extract(labels, _TWO_LABELS_PATTERN, 1)
    ).otherwise(labels)
    visit_label = when(has_both_labels, regexp_extract(labels, _TWO_LABELS_PATTERN, 2))
    entries = lines.filter(col("line").rlike(_ENTRY_PATTERN)).select(
        regexp_extract("line", _ENTRY_PATTERN, 1)
        .try_cast("int")
        .alias("encounter_type"),
        regexp_extract("line", _ENTRY_PATTERN, 2).try_cast("int").alias("visit_type"),
        regexp_replace(encounter_label, _LABEL_PADDING_PATTERN, "").alias(
            "encounter_label"
        ),
        regexp_replace(visit_label, _LABEL_PADDING_PATTERN, "").alias("visit_label"),
    )
    return entries.distinct()


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that don't match the entry format."""
    return lines.filter(col("line").rlike(r"\S") & ~col("line").rlike(_ENTRY_PATTERN))


def _strip_carriage_return(column: str) -> Column:
    return regexp_replace(column, r"\r\z", "")
