"""Merge facility databases with colliding ids into one central database.

The lower 32 bits of an id are preserved. Its upper bits and its database id are mapped to the number of a block of
central ids. Block allocations are permanent. A foreign key can therefore be remapped in the same way as the primary key
it references, without looking up the parent row or joining the tables to each other.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, shiftleft, shiftright, when
from pyspark.sql.types import StructType

from careledger.operators.grouping import count_by, stack_tables, union_all
from careledger.operators.lookups import Lookup
from careledger.operators.sequences import Ordering
from careledger.operators.skew import NO_HOT_KEYS, find_hot_keys, shuffled_lookup_join
from careledger.session import tasks_sized_for
from careledger.sources.batch_tables import AppendTable, by_range
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import OutputWriter, deliver
from careledger.sources.facility_databases import DATABASE_ID, database_ids
from careledger.sources.parallel import map_concurrently
from careledger.sources.schemas import REFERENCES, ROW_KEYS
from careledger.sources.scratch import materialize, stage_compressed

# Each table's primary key, if any, and foreign keys. State ids are excluded because all facilities share that dictionary.
ID_COLUMNS = {
    name: tuple(
        column
        for column in (ROW_KEYS.get(name), *REFERENCES.get(name, ()))
        if column not in (None, "state")
    )
    for name in ("patient", *REFERENCES)
}
# Patient history tables, excluding the tables of identifying details.
HISTORY_TABLES = (
    "patient",
    "encounter",
    "obs",
    "visit",
    "patient_program",
    "patient_state",
)

_OFFSET_BITS = 32
_BLOCK_KEYS = [DATABASE_ID, "local_block"]
_BLOCKS_SCHEMA = f"{DATABASE_ID} int, local_block long, central_block int"


def central_import(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Import facility databases into the central folder, remapping primary and foreign keys to central ids.

    The six tables must have a ``database_id``, as for :func:`prepare_databases`. They are written in full, partitioned
    by facility, along with an ``id_map`` from table and local id to central id. Re-importing a facility overwrites its
    rows without changing any central id or affecting other facilities. Dangling foreign keys remain dangling.

    Returns one row per imported patient, with their source, central id and counts of related rows.
    """
    db = open_database(spark, source, *HISTORY_TABLES)
    databases = database_ids(db, HISTORY_TABLES)
    with deliver(db, HISTORY_TABLES, output, "central_import") as writer:
        central = import_tables(writer, db, HISTORY_TABLES, databases)
    row_counts = map_concurrently(
        spark, HISTORY_TABLES, lambda name: central[name].count()
    )
    with tasks_sized_for(spark, max(row_counts.values())):
        return stage_compressed(_rows_per_patient(central), "imported_patients")


def import_tables(
    writer: OutputWriter, db: Database, names: Collection[str], databases: Sequence[int]
) -> dict[str, DataFrame]:
    """Overwrite the given databases' partitions in the named tables and ``id_map``, and return the written rows."""
    blocks = _allocate_blocks(writer, db, names)
    tables = {
        name: _remap_ids(db.table(name), blocks, *ID_COLUMNS[name]) for name in names
    }
    local_ids = {
        name: db.table(name).withColumn("local_id", col(ROW_KEYS[name]))
        for name in names
        if name in ROW_KEYS
    }
    ids = stack_tables(
        local_ids, DATABASE_ID, "local_id", col("local_id").alias("central_id")
    )
    tables["id_map"] = _remap_ids(ids, blocks, "central_id")
    with writer.keeping_layout(
        {**{name: db.table(name) for name in names}, "id_map": ids}, DATABASE_ID
    ) as layout_writer:
        overwrite_partitions = partial(
            layout_writer.write_partitions, column=DATABASE_ID, values=databases
        )
        return map_concurrently(
            db.spark, tables, lambda name: overwrite_partitions(name, tables[name])
        )


def _allocate_blocks(
    writer: OutputWriter, db: Database, names: Collection[str]
) -> Lookup:
    """Allocate the next free central blocks to unmapped local blocks, and return all allocations."""
    schema = StructType.fromDDL(_BLOCKS_SCHEMA)
    allocated = AppendTable(
        db.spark, writer.folder / "id_blocks", schema, by_range("central_block")
    )
    ids = (
        db.table(name).select(DATABASE_ID, explode(array(*ID_COLUMNS[name])))
        for name in names
    )
    required = (
        union_all(ids)
        .select(DATABASE_ID, _local_block("col"))
        .dropna(subset="local_block")
        .distinct()
    )
    new_blocks = materialize(
        required.join(allocated.read(), _BLOCK_KEYS, "left_anti").withColumn(
            "queue", lit(0)
        )
    )
    if not new_blocks.filter(col(DATABASE_ID).isNull()).isEmpty():
        raise ValueError(
            f"some rows have no {DATABASE_ID}, so their ids can't be told from those of other rows"
        )
    numbered = Ordering(
        ["queue"], _BLOCK_KEYS, find_hot_keys(new_blocks, ["queue"])
    ).with_row_number(new_blocks, "place")
    central_block = (col("place") + allocated.read().count()).cast("int")
    allocated.append(writer.run, numbered.withColumn("central_block", central_block))
    return Lookup.stored(allocated.read(), _BLOCK_KEYS)


def _local_block(column: str) -> Column:
    return shiftright(column, _OFFSET_BITS).alias("local_block")


def _remap_ids(table: DataFrame, blocks: Lookup, *columns: str) -> DataFrame:
    df = table
    for column in columns:
        base_id = shiftleft(col("central_block").cast("long"), _OFFSET_BITS)
        joined = blocks.join_to(df.select("*", _local_block(column)), "left")
        df = joined.withColumn(
            column, base_id + col(column).bitwiseAND(2**_OFFSET_BITS - 1)
        ).select(*table.columns)
    return df


def _rows_per_patient(central: dict[str, DataFrame]) -> DataFrame:
    join = partial(shuffled_lookup_join, hot=NO_HOT_KEYS)

    def count_direct(table: str, patient_column: str = "patient_id") -> DataFrame:
        return central[table].select(
            col(patient_column).alias("patient_id"), lit(1).cast("long").alias("n")
        )

    def count_via_parent(table: str, parent: str) -> DataFrame:
        key = [ROW_KEYS[parent]]
        return join(central[parent], count_by(central[table], key, "n"), key, "inner")

    counts = {
        "n_encounters": count_direct("encounter"),
        "n_obs": count_direct("obs", "person_id"),
        "n_encounter_obs": count_via_parent("obs", "encounter"),
        "n_visits": count_direct("visit"),
        "n_enrolments": count_direct("patient_program"),
        "n_states": count_via_parent("patient_state", "patient_program"),
    }
    sums = (
        F.sum(when(col("table_name") == name, col("n"))).alias(name) for name in counts
    )
    totals = stack_tables(counts, "patient_id", "n").groupBy("patient_id").agg(*sums)
    source_ids = (
        central["id_map"]
        .filter(col("table_name") == "patient")
        .select(DATABASE_ID, "local_id", "central_id")
    )
    source_ids = source_ids.toDF("source_location", "source_patient_id", "patient_id")
    patients = join(
        central["patient"].select("patient_id"), source_ids, ["patient_id"], "inner"
    )
    return (
        join(patients, totals, ["patient_id"], "left")
        .select(*source_ids.columns, *counts)
        .fillna(0)
    )
