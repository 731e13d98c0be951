"""Import facility databases into one central database and generate every facility's reports from it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from careledger.functions.dates import DateLike
from careledger.operators.grouping import first_per_key
from careledger.plans.central import ID_COLUMNS, import_tables
from careledger.plans.network import network_handover, open_exports
from careledger.reports.call_list import NEW_START, write_call_lists
from careledger.reports.register import Labelling, write_registers
from careledger.scope import (
    CALL_LIST_END,
    CALL_LIST_START,
    HANDOVER_CUTOFF,
    REGISTER_END,
    REGISTER_START,
    Scope,
)
from careledger.sources.database import Database, Source, open_database, table_path
from careledger.sources.delivery import OutputWriter, deliver
from careledger.sources.facility_databases import (
    DATABASE_ID,
    database_ids,
    replicate_per_database,
)
from careledger.sources.parallel import run_concurrently
from careledger.sources.schemas import SCHEMAS

_ID_MAP_SCHEMA = f"table_name string, local_id long, central_id long, {DATABASE_ID} int"


def central_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    facility_codes: Mapping[int, str] | None = None,
    cutoff: DateLike = HANDOVER_CUTOFF,
    call_start: DateLike = CALL_LIST_START,
    call_end: DateLike = CALL_LIST_END,
    register_start: DateLike = REGISTER_START,
    register_end: DateLike = REGISTER_END,
) -> DataFrame:
    """Hand over the facility databases, import all twelve tables, and write every call list and register.

    Equivalent to running :func:`network_handover` into the central folder's ``handover`` subfolder, followed by
    :func:`import_and_report`. A restart resumes after the last completed step or table.
    """
    db = open_database(spark, source, *SCHEMAS)
    periods = Scope(call_start, call_end), Scope(register_start, register_end)
    with deliver(
        db, SCHEMAS, output, "central_reports", facility_codes, cutoff, periods
    ) as writer:
        folder = str(writer.folder / "handover")
        writer.once(
            "handover",
            lambda: network_handover(spark, db, folder, facility_codes, cutoff),
        )
        writer.once(
            "import", lambda: _import_all(writer, open_exports(spark, folder, db.codes))
        )
        return _report(writer, db, *periods)


def import_and_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    call_start: DateLike = CALL_LIST_START,
    call_end: DateLike = CALL_LIST_END,
    register_start: DateLike = REGISTER_START,
    register_end: DateLike = REGISTER_END,
) -> DataFrame:
    """Import facility exports into the central folder, and write every facility's call list and register from it.

    Ids are remapped as in :func:`central_import`. Their order is preserved, so the same name, address and identifier
    rank first. Settings are stored per facility. The state dictionary is deduplicated; on conflict, the entry from the
    lowest facility id is kept. The folder can then be used as the source of any job.

    Re-importing a facility overwrites its rows without changing any central id. The reports cover all facilities
    imported so far. Returns one row per report entry, with both the patient's local id and central id.
    """
    exports = open_database(spark, source, *SCHEMAS)
    periods = Scope(call_start, call_end), Scope(register_start, register_end)
    with deliver(exports, SCHEMAS, output, "central_reports", periods) as writer:
        writer.once("import", lambda: _import_all(writer, exports))
        return _report(writer, exports, *periods)


def _import_all(writer: OutputWriter, exports: Database) -> None:
    databases = database_ids(exports, ID_COLUMNS)
    import_tables(writer, exports, ID_COLUMNS, databases)

    def write_per_facility(source_table: str, target_table: str) -> DataFrame:
        df = replicate_per_database(exports.table(source_table), databases)
        return writer.write_partitions(target_table, df, DATABASE_ID, databases)

    write_per_facility("global_property", "global_property")
    schema = write_per_facility("program_workflow_state", "sent_dictionaries").schema
    all_states = writer.spark.read.schema(schema).parquet(
        table_path(str(writer.folder), "sent_dictionaries")
    )
    deduplicated = first_per_key(
        all_states, ["program_workflow_state_id"], [DATABASE_ID]
    )
    writer.write("program_workflow_state", deduplicated.drop(DATABASE_ID))


def _report(
    writer: OutputWriter, source: Database, call_period: Scope, register_period: Scope
) -> DataFrame:
    spark, folder = writer.spark, str(writer.folder)
    central = Database(
        spark,
        overrides={name: table_path(folder, name) for name in SCHEMAS},
        codes=source.codes,
    )
    calls, in_care = run_concurrently(
        spark,
        lambda: write_call_lists(writer, central, call_period),
        lambda: write_registers(
            writer, central, register_period, Labelling(central, None, False)
        ),
    )
    common_columns = ["location_id", "patient_id", "nid", "bairro"]
    reason = (
        when(col("a_faltar") == NEW_START, "new_start")
        .otherwise("late")
        .alias("report")
    )
    calls = calls.select(
        reason, *common_columns, "nome", "apelido", "telefone", "data_proxima_consulta"
    )
    in_care = in_care.select(
        lit("in_care").alias("report"), *common_columns, "nomecompleto", "tipo_saida"
    )
    entries = calls.unionByName(in_care, allowMissingColumns=True)

    id_map = (
        spark.read.schema(_ID_MAP_SCHEMA)
        .parquet(table_path(folder, "id_map"))
        .filter("table_name = 'patient'")
    )
    source_ids = id_map.select(
        col("central_id").alias("patient_id"),
        col("local_id").alias("source_patient_id"),
    )
    joined = entries.join(source_ids, "patient_id")
    return joined.select(
        "location_id",
        "report",
        "source_patient_id",
        *entries.drop("location_id", "report").columns,
    )
