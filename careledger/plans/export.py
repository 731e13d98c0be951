"""Export a facility's records up to its cut-off date as a standalone database for the central import."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from careledger.functions.dates import DateLike, is_on_or_before_day
from careledger.functions.logic import is_live
from careledger.operators.grouping import count_by, stack_tables
from careledger.operators.lookups import Lookup
from careledger.operators.skew import lookup_join, shuffled_lookup_join
from careledger.plans.handover import open_prepared, prepare_facility
from careledger.repair.properties import property_value
from careledger.scope import HANDOVER_CODE, HANDOVER_CUTOFF, HANDOVER_FACILITY
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import OutputWriter, deliver
from careledger.sources.parallel import map_concurrently
from careledger.sources.schemas import END_COLUMNS, REFERENCES, SCHEMAS, START_COLUMNS

# Tables grouped in dependency order: each table only references tables in earlier groups.
_DEPENDENCY_LEVELS = (
    ("patient", "program_workflow_state", "global_property"),
    (
        "encounter",
        "visit",
        "patient_program",
        "person_name",
        "person_address",
        "person_attribute",
        "patient_identifier",
    ),
    ("obs", "patient_state"),
)

Tables = dict[str, DataFrame]


def facility_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    facility_code: str = HANDOVER_CODE,
    location: int = HANDOVER_FACILITY,
    cutoff: DateLike = HANDOVER_CUTOFF,
) -> DataFrame:
    """Run one facility's full handover: prepare its database under ``prepared``, then export it under ``export``.

    Returns the export manifest, ``packing_list``. See :func:`prepare_facility` and :func:`export_prepared`.
    """
    db = open_database(spark, source, *SCHEMAS)
    with deliver(
        db, SCHEMAS, output, "facility_export", facility_code, location, cutoff
    ) as writer:
        prepared_path = str(writer.folder / "prepared")
        writer.once(
            "preparation",
            lambda: prepare_facility(
                spark, db, prepared_path, facility_code, location, cutoff
            ),
        )
        return export_prepared(
            spark, open_prepared(db, prepared_path), str(writer.folder / "export")
        )


def export_prepared(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export a snapshot of a prepared database as of the end of the cut-off date stored in its properties.

    The export includes all twelve tables. It contains the non-voided rows dated on or before the cut-off whose patient,
    encounter, enrolment and state are also exported, so it satisfies foreign key constraints. A visit, enrolment or
    state that ended after the cut-off is exported as still open. Appointments for later dates are unchanged.

    All other rows are written under ``left_out``, with the first ``reason`` that applies: ``voided``, ``undated``,
    ``after_cutoff``, or ``missing_<table>`` if the referenced row in that table is not exported.

    Returns ``packing_list``, the manifest stored with the export. For each table it has the source, exported and
    excluded row counts, and a checksum that the receiver can verify with :func:`table_totals`.
    """
    db = open_database(spark, source, *SCHEMAS)
    facility_code = property_value(db, db.codes.facility_code_property)
    cutoff = property_value(db, db.codes.cutoff_property)
    if not (facility_code and cutoff):
        raise ValueError(
            "the database is not stamped with a facility code and a cut-off date; prepare it first"
        )

    with deliver(db, SCHEMAS, output, "export_prepared") as writer:
        exported, excluded = write_export(writer, db, cutoff)
        totals = table_totals(exported)
        for name, tables in (
            ("n_source", {name: db.table(name) for name in SCHEMAS}),
            ("n_left_out", excluded),
        ):
            totals = totals.join(
                count_by(stack_tables(tables), ["table_name"], name),
                "table_name",
                "left",
            )
        metadata = lit(facility_code).alias("facility_code"), lit(cutoff).cast(
            "date"
        ).alias("cutoff")
        manifest = totals.select(
            *metadata, "table_name", "n_source", "n_exported", "n_left_out", "checksum"
        )
        return writer.write("packing_list", manifest.fillna(0))


def write_export(
    writer: OutputWriter, db: Database, cutoff: DateLike, by: str | None = None
) -> tuple[Tables, Tables]:
    """Write each table's exported and excluded rows, separately for each value of column ``by`` if given."""
    exported, excluded = {}, {}

    def write_table(name: str) -> None:
        valid_df, excluded_df = _split_for_export(
            db, name, cutoff, exported, [by] if by else []
        )
        exported[name], excluded[name] = layout_writer.write_all(
            {name: valid_df, f"left_out/{name}": excluded_df}, by
        ).values()

    sources = {
        f"{folder}{name}": db.table(name)
        for name in SCHEMAS
        for folder in ("", "left_out/")
    }
    with writer.keeping_layout(sources, by) as layout_writer:
        for names in _DEPENDENCY_LEVELS:
            map_concurrently(db.spark, names, write_table)
    return exported, excluded


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, ``n_exported``, and a row-order-independent ``checksum`` of its schema columns."""
    hashes = {
        name: df.select(xxhash64(*SCHEMAS[name].names).alias("hash"))
        for name, df in tables.items()
    }
    stacked = stack_tables(hashes, col("hash").cast("decimal(38,0)"))
    # Add a placeholder row with a null hash per table so that empty tables are included.
    placeholders = stacked.sparkSession.createDataFrame(
        pa.table({"table_name": list(tables)})
    )
    checksum = coalesce(F.sum("hash"), lit(0)).cast("string")
    by_table = stacked.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "table_name"
    )
    return by_table.agg(count("hash").alias("n_exported"), checksum.alias("checksum"))


def _split_for_export(
    db: Database, name: str, cutoff: DateLike, exported: Tables, within: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows to export and rows to exclude, given the tables already exported."""
    table = db.table(name)
    reason = _direct_exclusion_reason(name, cutoff)
    valid_df = table.filter(reason.isNull())
    excluded_df = table.filter(reason.isNotNull()).withColumn("reason", reason)
    if name in REFERENCES:
        broken_refs = _find_broken_references(db, name, valid_df, exported, within)
        excluded_df = excluded_df.unionByName(
            broken_refs.join_to_few(valid_df.drop("reason"), "inner")
        )
        valid_df = broken_refs.join_to_few(valid_df, "left_anti")
    if end_col := END_COLUMNS.get(name):
        valid_df = valid_df.withColumn(
            end_col, when(is_on_or_before_day(end_col, cutoff), col(end_col))
        )
    return valid_df, excluded_df


def _direct_exclusion_reason(name: str, cutoff: DateLike) -> Column:
    """Return the reason a row is excluded regardless of its foreign keys, or null if there is none."""
    reasons = [when(~is_live(), "voided")] if "voided" in SCHEMAS[name].names else []
    if start_col := START_COLUMNS.get(name):
        reasons.append(
            when(col(start_col).isNull(), "undated").when(
                ~is_on_or_before_day(start_col, cutoff), "after_cutoff"
            )
        )
    return coalesce(*reasons, lit(None).cast("string"))


def _find_broken_references(
    db: Database, name: str, df: DataFrame, exported: Tables, within: Sequence[str]
) -> Lookup:
    """Find the foreign key combinations that reference a row missing from the export. Only ids are shuffled."""
    keys = [*within, *REFERENCES[name]]
    references = df.select(*keys).distinct()
    reasons = []
    for column, parent in REFERENCES[name].items():
        ids = exported[parent].select(
            *within, col(f"{parent}_id").alias(column), lit(True).alias(f"has_{parent}")
        )
        join = (
            lookup_join if parent == "program_workflow_state" else shuffled_lookup_join
        )
        references = join(
            references,
            ids,
            [*within, column],
            "left",
            hot=db.hot_keys(name, *within, column),
        )
        reasons.append(
            when(
                col(column).isNotNull() & col(f"has_{parent}").isNull(),
                f"missing_{parent}",
            )
        )
    broken_refs = references.select(*keys, coalesce(*reasons).alias("reason")).dropna(
        subset="reason"
    )
    return Lookup.of(broken_refs, keys, match_nulls=True)
