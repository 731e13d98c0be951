"""Tests for the multi-stage handover, export and reporting pipelines."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from careledger import Database
from careledger.audits.integrity import orphan_references
from careledger.definitions import sql_definition
from careledger.operators.grouping import union_all
from careledger.plans import central_reporting, handover, network, reporting_run
from careledger.plans.central import HISTORY_TABLES, central_import
from careledger.plans.export import export_prepared, facility_export, table_totals
from careledger.plans.handover import prepare_databases, prepare_facility
from careledger.reports.call_list import followup_list
from careledger.sources.facility_databases import DATABASE_ID
from careledger.sources.manifest import UnfinishedOutputError
from careledger.sources.schemas import EVENT_TABLES, SCHEMAS, SchemaError
from tests.awkward_records import STATE_DICTIONARY
from tests.support import (
    ClinicBuilder,
    assert_matches_definition,
    assert_same_rows,
    count_total_broadcast_rows,
    count_total_shuffled_rows,
    run_sql,
    collect_sorted_tuples,
)


def stop(*_: object) -> None:
    raise InterruptedError


def union_databases(
    databases: dict[int | None, Database], tables: Iterable[str]
) -> Database:
    """Return the first database with the given tables unioned across all databases and tagged by database ID."""
    id_literals = {db_id: lit(db_id).cast("int") for db_id in databases}
    unioned_tables = {
        name: union_all(
            db.table(name).withColumn(DATABASE_ID, id_literals[db_id])
            for db_id, db in databases.items()
        )
        for name in tables
    }
    return next(iter(databases.values())).replace(**unioned_tables)


def partition_by_facility(
    db: Database, tables: Iterable[str], folder: Path
) -> Database:
    """Return the database with the given tables copied for facilities 7 and 8 and partitioned on disk by facility."""
    combined_db = union_databases({7: db, 8: db}, tables)
    for name in tables:
        combined_db.table(name).write.partitionBy(DATABASE_ID).parquet(
            str(folder / name)
        )
    partitioned = {
        name: db.spark.read.schema(combined_db.table(name).schema).parquet(
            str(folder / name)
        )
        for name in tables
    }
    return db.replace(**partitioned)


def test_export_matches_prepared_database_as_of_cutoff(spark, tmp_path):
    clinic = ClinicBuilder(7)
    clinic.tables["program_workflow_state"] = STATE_DICTIONARY
    patient_id = clinic.patient()
    voided_patient_id = clinic.patient(voided=1)
    clinic.pickup(patient_id, "2018-12-20 23:59", "2019-01-19")
    survivor_id = clinic.pickup(
        patient_id, "2018-12-20 23:59", "2019-01-20", location_id=None
    )
    clinic.pickup(patient_id, "2018-12-21", "2019-01-21")
    clinic.pickup(voided_patient_id, "2018-01-01", "2018-02-01")
    clinic.form(patient_id, 6, None, {"concept_id": 1410, "obs_datetime": "2018-01-01"})
    clinic.pickup(99, "2018-01-01", "2018-02-01")
    clinic.add("obs", person_id=patient_id, concept_id=5573, obs_datetime="2018-01-01")
    clinic.add("person_name", person_id=patient_id)
    clinic.add("person_name", person_id=voided_patient_id)
    states = (
        {"state": 6, "end_date": "2019-02-01"},
        {"state": 9, "start_date": "2019-02-01"},
        {"state": 99},
    )
    clinic.enrol(
        patient_id, 2, "2018-01-01", *states, date_completed="2018-12-20 10:00"
    )

    manifest_df = facility_export(
        spark, clinic.write(tmp_path / "in"), str(tmp_path / "out")
    )

    export_db = Database(spark, str(tmp_path / "out" / "export"))
    assert collect_sorted_tuples(
        export_db.table("encounter"), "encounter_id", "location_id"
    ) == [(survivor_id, 410)]
    obs = collect_sorted_tuples(
        export_db.table("obs"), "encounter_id", "value_datetime"
    )
    assert obs == [(None, None), (survivor_id, datetime(2019, 1, 20))]
    assert collect_sorted_tuples(
        export_db.table("patient_state"), "state", "end_date"
    ) == [(6, None)]
    assert collect_sorted_tuples(
        export_db.table("patient_program"), "date_completed"
    ) == [(datetime(2018, 12, 20, 10),)]
    assert collect_sorted_tuples(
        export_db.table("global_property"), "property_value"
    ) == [("200693",), ("2018-12-20",)]
    assert orphan_references(spark, export_db).isEmpty()

    name_manifest_df = manifest_df.filter("table_name = 'person_name'")
    assert collect_sorted_tuples(
        name_manifest_df, "facility_code", "cutoff", "n_source", "n_exported"
    ) == [("200693", date(2018, 12, 20), 2, 1)]
    totals_df = table_totals({name: export_db.table(name) for name in SCHEMAS})
    assert_same_rows(totals_df, manifest_df.select(*totals_df.columns))

    assert all(
        row.n_source == row.n_exported + row.n_left_out for row in manifest_df.collect()
    )
    excluded_dir = tmp_path / "out" / "export" / "left_out"
    encounters, obs = (
        run_sql(excluded_dir, f"FROM {name} ORDER BY encounter_id")
        for name in ("encounter", "obs")
    )
    assert encounters["reason"].to_pylist() == [
        "voided",
        "after_cutoff",
        "missing_patient",
        "undated",
        "missing_patient",
    ]
    assert obs["reason"].to_pylist()[2:4] == ["missing_patient", "missing_encounter"]


def test_interrupted_preparation_resumes_without_duplicating_properties(
    spark, tmp_path, monkeypatch
):
    clinic = ClinicBuilder(7)
    clinic.add(
        "global_property",
        property="metadata.hfc",
        property_value="outdated",
        uuid="kept",
    )
    clinic.pickup(1, "2018-01-01", "2018-02-01")
    clinic.pickup(1, "2018-01-01", "2018-02-01")
    source = clinic.write(tmp_path / "in")
    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(handover, "duplicate_forms", stop)
        prepare_facility(spark, source, str(output))
    initial_properties = run_sql(output, "FROM global_property ORDER BY property")

    report_df = prepare_facility(spark, source, str(output))
    assert (
        run_sql(output, "FROM global_property ORDER BY property") == initial_properties
    )
    assert initial_properties["property_value"].to_pylist() == ["2018-12-20", "200693"]
    assert initial_properties["uuid"][1].as_py() == "kept"
    assert collect_sorted_tuples(
        report_df.filter("section = 'voided'"), "item", "n"
    ) == [("encounter", 1), ("obs", 1)]


def test_export_of_edge_cases_keeps_all_valid_obs_and_has_no_orphans(
    spark, crowded_spark, awkward, tmp_path
):
    facility_export(crowded_spark, awkward, str(tmp_path))
    active_patients_sql = "SELECT patient_id FROM patient WHERE voided = 0"
    encounters_sql = f"""SELECT encounter_id FROM ({sql_definition("deduplicated_encounters")})
                WHERE voided = 0 AND encounter_datetime < '2018-12-21' AND patient_id IN ({active_patients_sql})"""
    obs_sql = f"""SELECT * REPLACE (410 AS location_id) FROM obs
                  WHERE voided = 0 AND obs_datetime < '2018-12-21' AND person_id IN ({active_patients_sql})
                    AND (encounter_id IS NULL OR encounter_id IN ({encounters_sql}))"""
    assert_same_rows(
        run_sql(tmp_path / "export", "FROM obs"), run_sql(awkward, obs_sql)
    )
    assert orphan_references(spark, str(tmp_path / "export")).isEmpty()


def test_export_rejects_unprepared_database(spark, awkward):
    with pytest.raises(ValueError, match="prepare it first"):
        export_prepared(spark, awkward)


def test_databases_with_overlapping_ids_are_prepared_independently(spark, tmp_path):
    clinic = ClinicBuilder(7)
    clinic.pickup(1, "2018-01-01", "2018-02-01")
    clinic.add("patient_identifier", patient_id=1, identifier="a1", identifier_type=2)
    clean_db = Database(spark, clinic.write(tmp_path / "clean"))
    clinic.pickup(1, "2018-01-01", "2018-02-01")
    clinic.add("patient_identifier", patient_id=1, identifier="A1 ", identifier_type=2)
    duplicates_db = Database(spark, clinic.write(tmp_path / "doubled"))
    combined_db = union_databases(
        {7: clean_db, 8: duplicates_db}, (*EVENT_TABLES, "patient_identifier")
    )

    report_df = prepare_databases(
        spark,
        combined_db,
        str(tmp_path / "out"),
        facility_codes={8: "X8"},
        cutoff="2019-01-31",
    )

    properties = run_sql(
        tmp_path / "out",
        "SELECT database_id, property_value FROM global_property ORDER BY ALL",
    )
    assert properties.to_pydict() == {
        DATABASE_ID: [7, 7, 8, 8],
        "property_value": ["2019-01-31", "7", "2019-01-31", "X8"],
    }
    assert collect_sorted_tuples(report_df, *report_df.columns) == [
        (7, 0, 0, 0, 0),
        (8, 4, 1, 1, 1),
    ]
    partition_df = spark.read.parquet(
        str(tmp_path / "out" / "obs.parquet" / f"{DATABASE_ID}=8")
    )
    assert collect_sorted_tuples(
        partition_df, "encounter_id", "location_id", "voided"
    ) == [(1, 8, 1), (2, 8, 0)]
    with pytest.raises(SchemaError, match=DATABASE_ID):
        prepare_databases(spark, clean_db)


def test_network_handover_resumes_and_exports_each_facility_independently(
    spark, tmp_path, monkeypatch
):
    clinic = ClinicBuilder(0)
    clinic.tables["program_workflow_state"] = STATE_DICTIONARY
    clinic.pickup(1, "2018-01-01", "2018-02-01")
    no_patient_db = Database(spark, clinic.write(tmp_path / "without"))
    clinic.add(
        "visit",
        patient_id=clinic.patient(),
        date_started="2018-12-20 08:00",
        date_stopped="2018-12-21",
    )
    complete_db = Database(spark, clinic.write(tmp_path / "whole"))
    facility_tables = SCHEMAS.keys() - {"program_workflow_state", "global_property"}
    combined_db = union_databases(
        {7: complete_db, 8: no_patient_db, None: no_patient_db}, facility_tables
    )
    for name in facility_tables:
        pq.write_table(combined_db.table(name).toArrow(), tmp_path / f"{name}.parquet")
    source = complete_db.replace(
        **{name: str(tmp_path / f"{name}.parquet") for name in facility_tables}
    )
    output = tmp_path / "out"

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(network, "write_export", stop)
        network.network_handover(spark, source, str(output), {7: "X7"})
    initial_properties = run_sql(
        output / "prepared", "FROM global_property ORDER BY ALL"
    )
    manifest_df = network.network_handover(spark, source, str(output), {7: "X7"})

    assert (
        run_sql(output / "export", "FROM global_property ORDER BY ALL")
        == initial_properties
    )
    assert manifest_df.count() == 2 * len(SCHEMAS)
    encounter_counts = collect_sorted_tuples(
        manifest_df.filter("table_name = 'encounter'"),
        "facility_code",
        "cutoff",
        "n_exported",
        "n_left_out",
    )
    assert encounter_counts == [("8", "2018-12-20", 0, 1), ("X7", "2018-12-20", 1, 0)]
    assert run_sql(output / "export" / "left_out", "FROM encounter")[
        "reason"
    ].to_pylist() == ["missing_patient"]
    assert run_sql(output / "set_aside", "FROM obs")["reason"].to_pylist() == [
        "no_database"
    ]
    export_db = network.open_export(spark, str(output), 7)
    assert collect_sorted_tuples(
        export_db.table("visit"), "location_id", "date_stopped"
    ) == [(7, None)]
    assert export_db.table("person_name").isEmpty()


def test_handover_of_partitioned_databases_does_not_shuffle_obs(
    spark, clinic, tmp_path, written
):
    patient_id = clinic.patient()
    for day in ("2018-01-01", "2018-01-01", "2018-02-01"):
        clinic.pickup(patient_id, day, "2018-03-01")
    source = partition_by_facility(
        Database(spark, clinic.write(tmp_path / "in")),
        central_reporting.ID_COLUMNS,
        tmp_path,
    )

    manifest_df = network.network_handover(spark, source, str(tmp_path / "out"))

    assert collect_sorted_tuples(
        manifest_df.filter("table_name = 'obs'"), "n_exported", "n_left_out"
    ) == [(2, 1), (2, 1)]
    partition_df = spark.read.parquet(
        str(tmp_path / "out" / "export" / "obs.parquet" / f"{DATABASE_ID}=8")
    )
    assert collect_sorted_tuples(partition_df, "encounter_id", "location_id") == [
        (2, 8),
        (3, 8),
    ]
    obs_dfs = [df for path, df in written.items() if path.endswith("/obs.parquet")]
    assert len(obs_dfs) == 4
    assert count_total_shuffled_rows(obs_dfs, "concept_id") == 0


def test_central_reporting_resumes_after_interruption_and_handles_resubmission(
    spark, tmp_path, monkeypatch
):
    clinic = ClinicBuilder(0)
    central_dir = str(tmp_path / "central")
    clinic.tables["program_workflow_state"] = STATE_DICTIONARY
    clinic.pickup(patient_id := clinic.patient(), "2018-05-10", "2018-06-12")
    for given_name in ("First", "Second"):
        clinic.add("person_name", person_id=patient_id, given_name=given_name)
    facility_db = Database(spark, clinic.write(tmp_path / "in"))
    facility_tables = central_reporting.ID_COLUMNS
    for name in facility_tables:
        pq.write_table(
            union_databases({7: facility_db, 8: facility_db}, [name])
            .table(name)
            .toArrow(),
            tmp_path / f"{name}.parquet",
        )
    source = facility_db.replace(
        **{name: str(tmp_path / f"{name}.parquet") for name in facility_tables}
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(central_reporting, "write_registers", stop)
        central_reporting.central_reports(spark, source, central_dir)
    monkeypatch.setattr(central_reporting, "network_handover", stop)
    columns = "location_id", "report", "source_patient_id", "nome", "patient_id"
    initial_rows = collect_sorted_tuples(
        central_reporting.central_reports(spark, source, central_dir), *columns
    )
    assert [row[:4] for row in initial_rows] == [
        (facility, report, 1, "First ")
        for facility in (7, 8)
        for report in ("late", "new_start")
    ]
    assert initial_rows[0][4] != initial_rows[2][4]

    clinic.location = 8
    clinic.tables["encounter"][0]["location_id"] = 8
    clinic.pickup(patient_id, "2018-06-13", "2018-07-13")
    resubmitted_db = union_databases(
        {8: Database(spark, clinic.write(tmp_path / "again"))}, facility_tables
    )
    assert collect_sorted_tuples(
        central_reporting.import_and_report(spark, resubmitted_db, central_dir),
        *columns,
    ) == [*initial_rows[:2], initial_rows[3]]
    assert run_sql(central_dir, "FROM program_workflow_state").num_rows == len(
        STATE_DICTIONARY
    )
    assert (
        collect_sorted_tuples(
            followup_list(spark, central_dir, facility=7), "patient_id"
        )
        == [initial_rows[0][4:]] * 2
    )


def test_colliding_ids_map_to_central_ids_that_are_stable_across_imports(
    spark, tmp_path
):
    clinic = ClinicBuilder(0)
    patient_id = clinic.patient()
    outlier_id = -(2**62)
    clinic.patient(patient_id=outlier_id)
    clinic.pickup(patient_id, "2018-01-01", "2018-02-01", "2018-02-01")
    clinic.add(
        "obs",
        person_id=outlier_id,
        encounter_id=99,
        concept_id=1,
        obs_datetime="2018-01-01",
    )
    clinic.enrol(outlier_id, 2, "2018-01-01", {"state": 6})
    first_db = Database(spark, clinic.write(tmp_path / "first"))
    central_dir = tmp_path / "central"

    report_df = central_import(
        spark,
        union_databases({7: first_db, 8: first_db}, HISTORY_TABLES),
        str(central_dir),
    )
    counts = collect_sorted_tuples(
        report_df,
        "source_location",
        "source_patient_id",
        "n_obs",
        "n_encounter_obs",
        "n_states",
    )
    assert counts == [
        (facility, *row)
        for facility in (7, 8)
        for row in ((outlier_id, 1, 0, 1), (patient_id, 2, 2, 0))
    ]
    patients = run_sql(central_dir, "FROM patient ORDER BY ALL")
    assert len(patients["patient_id"].unique()) == 4

    clinic.tables["patient_state"].clear()
    clinic.add(
        "visit", visit_id=2**50, patient_id=patient_id, date_started="2018-01-01"
    )
    second_db = Database(spark, clinic.write(tmp_path / "second"))
    central_import(
        spark, union_databases({7: second_db}, HISTORY_TABLES), str(central_dir)
    )
    assert run_sql(central_dir, "FROM patient ORDER BY ALL") == patients
    assert run_sql(central_dir, "FROM patient_state")[DATABASE_ID].to_pylist() == [8]
    assert (
        run_sql(
            central_dir, "FROM visit JOIN patient USING (patient_id, database_id)"
        ).num_rows
        == 1
    )
    assert run_sql(central_dir, "FROM obs").num_rows == 6


def test_import_of_partitioned_databases_does_not_shuffle_obs(
    spark, clinic, tmp_path, written
):
    clinic.pickup(clinic.patient(), "2018-01-01", "2018-02-01", "2018-02-01")
    source = partition_by_facility(
        Database(spark, clinic.write(tmp_path / "in")), HISTORY_TABLES, tmp_path
    )

    for _ in range(2):
        report_df = central_import(spark, source, str(tmp_path / "central"))
        assert collect_sorted_tuples(
            report_df, "source_location", "n_obs", "n_encounter_obs"
        ) == [(7, 2, 2), (8, 2, 2)]
        (obs_df,) = (
            df for path, df in written.items() if path.endswith("/obs.parquet")
        )
        assert count_total_shuffled_rows([obs_df], "concept_id") == 0


def test_import_counts_rows_without_broadcasting_patients_or_encounters(
    spark, clinic, tmp_path, written
):
    clinic.pickup(clinic.patient(), "2018-01-01", "2018-02-01", "2018-02-01")
    db = Database(spark, clinic.write(tmp_path))
    report_df = central_import(spark, union_databases({7: db, 8: db}, HISTORY_TABLES))
    assert collect_sorted_tuples(
        report_df, "source_location", "n_encounters", "n_encounter_obs"
    ) == [(7, 1, 2), (8, 1, 2)]
    count_dfs = [
        df for df in (report_df, *written.values()) if "n_encounter_obs" in df.columns
    ]
    assert count_total_broadcast_rows(count_dfs, "_id") == 0


def test_interrupted_reporting_run_resumes_from_incomplete_stage(
    spark, awkward, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reporting_run, "write_registers", stop)
        reporting_run.repair_and_report(spark, awkward, str(tmp_path))
    with pytest.raises(UnfinishedOutputError):
        Database(spark, str(tmp_path))
    existing_files = set(tmp_path.rglob("part-*"))

    counts_df = reporting_run.repair_and_report(spark, awkward, str(tmp_path))
    assert_matches_definition(counts_df, awkward, "repair_and_report")
    changed_files = set(tmp_path.rglob("part-*")) ^ existing_files
    assert {path.relative_to(tmp_path).parts[0] for path in changed_files} == {
        "care_register"
    }
