"""Hand over all facility databases in a single run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from careledger.functions.dates import DateLike
from careledger.operators.grouping import count_by, stack_tables
from careledger.plans.export import write_export
from careledger.plans.handover import open_prepared, prepare_databases
from careledger.scope import HANDOVER_CUTOFF
from careledger.sources.database import Database, Source, open_database, table_path
from careledger.sources.delivery import deliver
from careledger.sources.facility_databases import (
    DATABASE_ID,
    database_ids,
    replicate_per_database,
)
from careledger.sources.schemas import SCHEMAS
from careledger.vocabulary import Vocabulary

_SHARED_TABLES = ("program_workflow_state", "global_property")


def network_handover(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    facility_codes: Mapping[int, str] | None = None,
    cutoff: DateLike = HANDOVER_CUTOFF,
) -> DataFrame:
    """Prepare and export every facility database, each independently of the others.

    The input format is the same as for :func:`prepare_databases`; the state dictionary, like the settings, may be shared
    by all facilities. Writes ``prepared``, including each facility's identifier audit, and ``export``, following the
    rules of :func:`export_prepared`. Every table is partitioned by facility; use :func:`open_export` to read a single
    facility. Rows without a ``database_id`` are quarantined under ``set_aside``.

    Returns the stored ``manifest``: one row per facility and table, with the exported facility code and cut-off date
    and the exported and excluded row counts.
    """
    db = open_database(spark, source, *SCHEMAS)
    databases = database_ids(db, SCHEMAS.keys() - _SHARED_TABLES)
    has_db_id = col(DATABASE_ID).isNotNull()
    tables = _with_database_id(db, databases)
    valid_db = db.replace(**{name: df.filter(has_db_id) for name, df in tables.items()})
    quarantined = {
        name: df.filter(~has_db_id).withColumn("reason", lit("no_database"))
        for name, df in tables.items()
    }

    with deliver(
        db, SCHEMAS, output, "network_handover", facility_codes, cutoff
    ) as writer:
        writer.under("set_aside").write_all(quarantined)
        folder = str(writer.folder / "prepared")
        writer.once(
            "preparation",
            lambda: prepare_databases(
                spark, valid_db, folder, facility_codes, cutoff, databases
            ),
        )
        prepared = valid_db.replace(
            **_with_database_id(open_prepared(valid_db, folder), databases)
        )
        exported, excluded = write_export(
            writer.under("export"), prepared, cutoff, DATABASE_ID
        )

        def get_property(key: str) -> Column:
            return F.max(when(col("property") == key, col("property_value")))

        code = get_property(db.codes.facility_code_property)
        day = get_property(db.codes.cutoff_property)
        metadata = (
            exported["global_property"]
            .groupBy(DATABASE_ID)
            .agg(code.alias("facility_code"), day.alias("cutoff"))
        )
        keys = [DATABASE_ID, "table_name"]
        manifest = metadata.withColumn("table_name", explode(lit(list(SCHEMAS))))
        for name, dfs in (("n_exported", exported), ("n_left_out", excluded)):
            manifest = manifest.join(
                count_by(stack_tables(dfs, DATABASE_ID), keys, name), keys, "left"
            )
        return writer.write(
            "manifest", manifest.fillna(0).withColumnRenamed(DATABASE_ID, "location_id")
        )


def open_exports(
    spark: SparkSession, output: str, codes: Vocabulary | None = None
) -> Database:
    """Open all exports from a completed :func:`network_handover`, distinguished by ``database_id``."""
    exports = Database(spark, f"{Database(spark, output).root}/export", codes=codes)
    facility_rows = (
        spark.read.parquet(table_path(output, "manifest"))
        .select("location_id")
        .distinct()
        .collect()
    )
    return exports.replace(
        **_with_database_id(exports, [facility for (facility,) in facility_rows])
    )


def open_export(spark: SparkSession, output: str, facility: int) -> Database:
    """Open one facility's export from a completed :func:`network_handover`, reading only its partitions."""
    exports = Database(spark, f"{Database(spark, output).root}/export")
    tables = _with_database_id(exports, [facility])
    facility_tables = {
        name: df.filter(col(DATABASE_ID) == facility).drop(DATABASE_ID)
        for name, df in tables.items()
    }
    return exports.replace(**facility_tables)


def _with_database_id(db: Database, databases: Sequence[int]) -> dict[str, DataFrame]:
    """Return all tables with a ``database_id`` column, which shared tables and stored empty tables otherwise lack."""
    return {name: replicate_per_database(db.table(name), databases) for name in SCHEMAS}
