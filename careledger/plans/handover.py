"""Prepare a facility database for handover to the central database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
)

from careledger.cohorts.demographics import get_patient_numbers
from careledger.functions.dates import DateLike
from careledger.functions.logic import is_live, sum_if
from careledger.operators.grouping import find_duplicate_groups, stack_tables, union_all
from careledger.repair.encounters import (
    FORM_TABLES,
    duplicate_forms,
    find_superseded_duplicates,
    void_forms,
)
from careledger.repair.locations import relocate
from careledger.repair.properties import (
    handover_properties,
    merge_properties,
    handover_properties_by_database,
)
from careledger.scope import HANDOVER_CODE, HANDOVER_CUTOFF, HANDOVER_FACILITY
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import OutputWriter, deliver
from careledger.sources.facility_databases import (
    DATABASE_ID,
    database_ids,
    replicate_per_database,
)
from careledger.sources.schemas import EVENT_TABLES

_RECORD_TABLES = (*EVENT_TABLES, "patient_identifier")
_TABLES = (*_RECORD_TABLES, "global_property")


def prepare_facility(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    facility_code: str = HANDOVER_CODE,
    location: int = HANDOVER_FACILITY,
    cutoff: DateLike = HANDOVER_CUTOFF,
) -> DataFrame:
    """Set one facility's handover properties and event locations, void duplicate forms and audit patient numbers.

    All input rows are treated as belonging to that facility. The cut-off is only recorded here; the export applies it.
    Writes the five changed tables, ``voided_encounters``, ``remaining_duplicates`` and ``duplicate_identifiers``.

    Returns a report with columns ``section``, ``item`` and ``n``, listing the properties written, the relocated and
    voided row counts per table, and each duplicated patient number.
    """
    db = open_database(spark, source, *_TABLES)
    updates = handover_properties(db, facility_code, cutoff)
    extra_tables = {
        "global_property": merge_properties(db.table("global_property"), updates)
    }
    with deliver(
        db, _TABLES, output, "prepare_facility", facility_code, location, cutoff
    ) as writer:
        written = _write_prepared(writer, db, lit(location), further=extra_tables)

    metrics = [("relocated", name) for name in EVENT_TABLES] + [
        ("voided", name) for name in FORM_TABLES
    ]
    totals = array(
        *(
            struct(*_report_line(change, lit(name), _total(change, name)))
            for change, name in metrics
        )
    )
    properties = written["global_property"].join(updates, "property", "left_semi")
    duplicates = written["duplicate_identifiers"]
    return union_all(
        [
            properties.select(
                _report_line(
                    "property", concat_ws("=", "property", "property_value"), lit(1)
                )
            ),
            _change_deltas(db, written, lit(location))
            .agg(totals.alias("lines"))
            .select(inline("lines")),
            duplicates.select(
                _report_line(
                    "duplicate_identifier", col("identifier"), col("group_size")
                )
            ),
        ]
    )


def prepare_databases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    facility_codes: Mapping[int, str] | None = None,
    cutoff: DateLike = HANDOVER_CUTOFF,
    databases: Sequence[int] | None = None,
) -> DataFrame:
    """Prepare multiple facility databases in one run, each independently as in :func:`prepare_facility`.

    Each table holds the rows of all databases, with an integer ``database_id`` giving the source facility's location.
    Only ``global_property`` may omit it, in which case its settings apply to every database. A facility missing from
    ``facility_codes`` uses its location as its code. Handover properties are set for ``databases``, which defaults to
    all databases with at least one row.

    The output tables and the identifier audit are partitioned by facility. Returns the counts of repaired rows and
    duplicate identifiers per database.
    """
    db = open_database(spark, source, *_TABLES)
    databases = database_ids(db, _RECORD_TABLES) if databases is None else databases
    code_overrides = {
        int(database): code for database, code in dict(facility_codes or {}).items()
    }
    codes = {
        database: code_overrides.get(database, str(database)) for database in databases
    }
    settings = replicate_per_database(db.table("global_property"), databases)
    extra_tables = {
        "global_property": merge_properties(
            settings, handover_properties_by_database(db, codes, cutoff), [DATABASE_ID]
        )
    }
    with deliver(db, _TABLES, output, "prepare_databases", codes, cutoff) as writer:
        written = _write_prepared(
            writer, db, col(DATABASE_ID), by=DATABASE_ID, further=extra_tables
        )

    changes = _change_deltas(db, written, col(DATABASE_ID), [DATABASE_ID])
    totals = changes.groupBy(DATABASE_ID).agg(
        F.sum("relocated").alias("n_relocated"),
        _total("voided", "encounter").alias("n_voided_encounters"),
        _total("voided", "obs").alias("n_voided_obs"),
    )
    duplicates = (
        written["duplicate_identifiers"]
        .groupBy(DATABASE_ID)
        .agg(count("*").alias("n_duplicate_identifiers"))
    )
    return (
        totals.join(duplicates, DATABASE_ID, "full")
        .fillna(0)
        .withColumnRenamed(DATABASE_ID, "location_id")
    )


def open_prepared(db: Database, output: str) -> Database:
    """Return ``db`` with the prepared tables read from ``output`` and all other tables unchanged."""
    prepared = Database(db.spark, output)
    return db.replace(
        **{name: prepared.path(name) for name in (*EVENT_TABLES, "global_property")}
    )


def _write_prepared(
    writer: OutputWriter,
    db: Database,
    location: Column,
    by: str | None = None,
    further: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Write the repaired event tables and the audits, separately for each value of column ``by`` if given."""
    within = [by] if by else []
    types = db.codes.deduplicated_types
    voided = writer.write(
        "voided_encounters",
        find_superseded_duplicates(db.table("encounter"), types, within),
    )
    prepared = relocate(db.replace(**void_forms(db, voided, within)), location)
    patient_numbers = get_patient_numbers(db.table("patient_identifier"), db.codes)
    tables = {
        **{name: prepared.table(name) for name in EVENT_TABLES},
        "duplicate_identifiers": find_duplicate_groups(
            patient_numbers, [*within, "identifier"]
        ),
        **(further or {}),
    }
    with writer.keeping_layout(
        {name: db.table(name) for name in EVENT_TABLES}, by
    ) as layout_writer:
        written = layout_writer.write_all(tables, by)
    writer.write(
        "remaining_duplicates", duplicate_forms(written["encounter"], types, within)
    )
    return written


def _change_deltas(
    db: Database,
    written: Mapping[str, DataFrame],
    location: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``relocated`` and ``voided`` deltas that sum to the number of changes per ``table_name``.

    Non-voided input rows count as +1 and non-voided output rows as -1, which avoids joining input to output.
    """
    relocated = (~col("location_id").eqNullSafe(location)).cast("int")
    live = is_live().cast("int")
    before = {name: db.table(name) for name in EVENT_TABLES}
    after = {name: written[name] for name in FORM_TABLES}
    return union_all(
        [
            stack_tables(
                before, *within, relocated.alias("relocated"), live.alias("voided")
            ),
            stack_tables(
                after, *within, lit(0).alias("relocated"), (-live).alias("voided")
            ),
        ]
    )


def _total(change: str, table: str) -> Column:
    return coalesce(sum_if(col("table_name") == table, change), lit(0))


def _report_line(section: str, item: Column, number: Column) -> list[Column]:
    return [
        lit(section).alias("section"),
        item.alias("item"),
        number.cast("long").alias("n"),
    ]
