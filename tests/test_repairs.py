"""Tests that repair jobs preserve all rows, update only the intended values, and are idempotent."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql.functions import desc

from careledger import Database
from careledger.audits.duplicates import dedup_lost_observations, duplicate_members
from careledger.audits.integrity import state_interval_audit
from careledger.definitions import sql_definition
from careledger.identity.clusters import merge_duplicate_patients
from careledger.listings.patients import patient_pseudonyms
from careledger.listings.repairs import write_void_list
from careledger.repair.encounters import dedup_encounters, dedup_pharmacy
from careledger.repair.locations import pooled_location_repair
from careledger.repair.observations import (
    cascade_void,
    dedup_observations,
    rescue_lost_answers,
    void_duplicate_obs,
)
from careledger.repair.properties import upsert_properties
from careledger.repair.state_dates import close_overlapping_states
from careledger.sources.schemas import EVENT_TABLES
from tests.support import (
    ClinicBuilder,
    assert_matches_definition,
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize(("kind", "other_kind"), [(18, 21), (21, 18)])
def test_dedup_encounters_keeps_latest_duplicate(spark, tmp_path, kind, other_kind):
    clinic = ClinicBuilder(418)
    for timestamp, location in (
        *[("2018-01-01", 418)] * 3,
        ("2018-02-01", 418),
        ("2018-02-01", 7),
        (None, 7),
        (None, 7),
    ):
        clinic.form(
            1,
            kind,
            timestamp,
            {"concept_id": 9001, "obs_datetime": "2018-01-01"},
            location_id=location,
        )
    clinic.form(1, other_kind, "2018-01-01")
    clinic.form(1, other_kind, "2018-01-01")

    output = tmp_path / "out"
    result_df = dedup_encounters(
        spark, clinic.write(tmp_path / "in"), kind, str(output)
    )
    assert collect_sorted_tuples(
        result_df.filter("voided = 1"), "encounter_id", "superseded_by"
    ) == [(1, 3), (2, 3), (4, 5)]
    repaired_db = Database(spark, str(output))
    assert collect_sorted_tuples(repaired_db.live("encounter"), "encounter_id") == [
        (3,),
        (5,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert collect_sorted_tuples(repaired_db.live("obs"), "encounter_id") == [
        (3,),
        (5,),
        (6,),
        (7,),
    ]
    remaining_df = spark.read.parquet(str(output / "remaining_duplicates.parquet"))
    assert collect_sorted_tuples(
        remaining_df, "patient_id", "encounter_datetime", "group_size"
    ) == [(1, None, 2)]


def test_dedup_pharmacy_only_voids_duplicates_and_is_idempotent(
    spark, crowded_spark, awkward, tmp_path
):
    dedup_pharmacy(crowded_spark, awkward, str(tmp_path / "once"))
    dedup_pharmacy(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    superseded_sql = f"SELECT encounter_id FROM ({sql_definition('superseded_encounters')}) WHERE encounter_type = 18"
    for table in ("encounter", "obs"):
        voided_expr = f"if(encounter_id IN ({superseded_sql}), 1, voided) AS voided"
        expected = run_sql(awkward, f"SELECT * REPLACE ({voided_expr}) FROM {table}")
        assert_same_rows(run_sql(tmp_path / "once", f"FROM {table}"), expected)
        assert_same_rows(run_sql(tmp_path / "twice", f"FROM {table}"), expected)


def test_cascade_voids_only_active_obs_of_voided_encounters(
    crowded_spark, awkward, tmp_path
):
    cascade_void(crowded_spark, awkward, str(tmp_path))
    should_void = "voided = 0 AND encounter_id IN (SELECT encounter_id FROM encounter WHERE voided <> 0)"
    expected = run_sql(
        awkward, f"SELECT * REPLACE (if({should_void}, 1, voided) AS voided) FROM obs"
    )
    assert_same_rows(run_sql(tmp_path, "FROM obs"), expected)


def test_dedup_observations_keeps_latest_by_date_created(
    spark, crowded_spark, awkward, tmp_path
):
    dedup_observations(crowded_spark, awkward, str(tmp_path))
    row_number_expr = """row_number() OVER (
        PARTITION BY encounter_id, person_id, concept_id, obs_datetime, value_coded, value_datetime, value_numeric,
                     value_text, location_id, voided
        ORDER BY date_created DESC)"""
    is_duplicate = f"voided = 0 AND encounter_id IS NOT NULL AND {row_number_expr} > 1"
    expected = run_sql(
        awkward, f"SELECT * REPLACE (if({is_duplicate}, 1, voided) AS voided) FROM obs"
    )
    assert_same_rows(run_sql(tmp_path, "FROM obs"), expected)
    assert dedup_observations(spark, str(tmp_path)).count() == 0


def test_void_duplicate_obs_keeps_one_of_many_identical_rows(crowded_spark, tmp_path):
    obs_row = {
        "encounter_id": 1,
        "person_id": 1,
        "concept_id": 9001,
        "obs_datetime": "2018-01-01",
    }
    obs_df = Database(crowded_spark, write_tables(tmp_path, obs=[obs_row] * 500)).table(
        "obs"
    )
    assert collect_sorted_tuples(
        void_duplicate_obs(obs_df).groupBy("voided").count(), "voided", "count"
    ) == [(0, 1), (1, 499)]


def test_dedup_loses_only_conflicting_obs_after_recovery(spark, awkward, tmp_path):
    rescue_lost_answers(spark, awkward, str(tmp_path))
    before = Database(spark, awkward)
    after = before.replace(obs=str(tmp_path / "obs.parquet"))
    assert_same_rows(
        after.table("obs").drop("encounter_id"),
        before.table("obs").drop("encounter_id"),
    )
    assert collect_sorted_tuples(
        dedup_lost_observations(spark, after).select("kind").distinct(), "kind"
    ) == [("conflict",)]


def test_closing_states_removes_overlaps_and_changes_only_end_dates(
    spark, awkward, tmp_path
):
    close_overlapping_states(spark, awkward, str(tmp_path))
    before = Database(spark, awkward)
    after = before.replace(patient_state=str(tmp_path / "patient_state.parquet"))
    assert_same_rows(
        after.table("patient_state").drop("end_date"),
        before.table("patient_state").drop("end_date"),
    )
    other_problems_df = state_interval_audit(spark, before).filter(
        "problem <> 'overlap'"
    )
    assert_same_rows(state_interval_audit(spark, after), other_problems_df)


def test_pooled_repair_changes_only_null_locations(spark, awkward, tmp_path):
    pooled_location_repair(spark, awkward, str(tmp_path))
    before = Database(spark, awkward)
    after = Database(spark, str(tmp_path))
    for table in EVENT_TABLES:
        assert_same_rows(
            after.table(table).drop("location_id"),
            before.table(table).drop("location_id"),
        )
        assert (
            before.table(table)
            .filter("location_id IS NOT NULL")
            .exceptAll(after.table(table))
            .isEmpty()
        )


def test_patient_merge_reassigns_all_events_and_leaves_no_duplicates(
    spark, awkward, tmp_path
):
    merge_duplicate_patients(spark, awkward, str(tmp_path))
    id_mapping_sql = f"SELECT patient_id AS old, survivor_id FROM ({sql_definition('merge_duplicate_patients')})"
    for table, patient_key in EVENT_TABLES.items():
        select_clause = f"SELECT t.* REPLACE (coalesce(survivor_id, {patient_key}) AS {patient_key})"
        expected = run_sql(
            awkward,
            f"{select_clause} FROM {table} t LEFT JOIN ({id_mapping_sql}) ON old = {patient_key}",
        )
        assert_same_rows(run_sql(tmp_path, f"FROM {table}"), expected)
    merged_db = Database(
        spark,
        str(tmp_path),
        {"patient_identifier": f"{awkward}/patient_identifier.parquet"},
    )
    assert merge_duplicate_patients(spark, merged_db).count() == 0


def test_upsert_properties_is_idempotent(spark, awkward, tmp_path):
    first_run_df = upsert_properties(spark, awkward, str(tmp_path / "once"))
    rows = {row.property: row for row in first_run_df.collect()}
    assert tuple(rows["metadata.hfc"]) == (
        "metadata.hfc",
        "200693",
        "old",
        "u2",
        "updated",
    )
    assert tuple(rows["METADATA.DATETOIMPORTTO"]) == (
        "METADATA.DATETOIMPORTTO",
        "",
        None,
        "u3",
        "kept",
    )
    inserted = rows["metadata.dateToImportTo"]
    assert (inserted.property_value, inserted.action, inserted.uuid) == (
        "2018-12-20",
        "inserted",
        str(uuid.UUID(inserted.uuid)),
    )

    second_run_df = upsert_properties(spark, str(tmp_path / "once"))
    assert_same_rows(
        second_run_df, first_run_df.replace("inserted", "updated", "action")
    )


def test_duplicate_summary_counts_groups_and_is_zero_for_empty_input(
    spark, awkward, tmp_path
):
    def count_duplicate_groups(source: str) -> int:
        duplicate_members(spark, source, str(tmp_path / "out"))
        return (
            spark.read.parquet(str(tmp_path / "out" / "summary.parquet"))
            .first()
            .n_groups
        )

    members_sql = sql_definition("duplicate_members")
    groups_sql = f"SELECT DISTINCT patient_id, encounter_type, encounter_datetime FROM ({members_sql})"
    assert count_duplicate_groups(awkward) == run_sql(awkward, groups_sql).num_rows
    assert count_duplicate_groups(write_tables(tmp_path / "empty")) == 0


def test_write_void_list_overwrites_previous_output(spark, sample, awkward, tmp_path):
    write_void_list(spark, sample, str(tmp_path))
    assert_matches_definition(
        write_void_list(spark, awkward, str(tmp_path)), awkward, "superseded_encounters"
    )


def test_pseudonyms_are_unique_uuids_and_stable_across_actions(spark, awkward):
    pseudonyms_df = patient_pseudonyms(spark, awkward)
    assert (
        len({uuid.UUID(row.pseudonym) for row in pseudonyms_df.collect()})
        == run_sql(awkward, "FROM patient").num_rows
    )
    assert_same_rows(pseudonyms_df, pseudonyms_df.orderBy(desc("patient_id")))
