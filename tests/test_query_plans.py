"""Test the physical plan properties that determine how jobs scale."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from careledger import Database
from careledger.catalog import jobs
from careledger.cohorts.programs import get_enrolment_states
from careledger.cohorts.treatment import get_starts_with_measures
from careledger.operators.key_filter import BROADCAST_ROWS_SETTING
from careledger.repair.encounters import void_forms
from careledger.reports.call_list import build_call_lists
from careledger.scope import Scope
from careledger.session import settings_for_now
from careledger.sources.database import SMALL_TABLE_BYTES_SETTING
from careledger.sources.snapshot import open_snapshot, write_snapshot
from tests.support import (
    ClinicBuilder,
    count_total_broadcast_rows,
    count_shuffled_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location: .*/{table}\.parquet", node)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "followup_list",
        "care_register",
        "link_encounters_to_visits",
        "facility_moves",
        "active_on_treatment",
        "state_census",
        "similar_patients",
        "approx_facility_overlap",
    ],
)
def test_jobs_use_equi_joins_and_only_visit_linking_runs_python(
    spark, awkward, plan_of, name
):
    plan = plan_of(jobs()[name](spark, awkward))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert bool(re.search("InArrow|InPandas", plan)) == (
        name == "link_encounters_to_visits"
    )


def test_repair_shuffles_few_unchanged_observations(crowded_spark, tmp_path):
    clinic = ClinicBuilder(418)
    for patient_id in range(1000):
        clinic.pickup(patient_id, "2018-01-01", "2018-02-01", "2018-03-01")
    db = Database(crowded_spark, clinic.write(tmp_path))
    repaired_df = void_forms(db, db.table("encounter").where("encounter_id <= 20"))[
        "obs"
    ]
    assert 40 <= count_shuffled_rows(repaired_df, "value_text") <= 60
    assert collect_sorted_tuples(
        repaired_df.groupBy("voided").count(), "voided", "count"
    ) == [(0, 1960), (1, 40)]


def test_facility_scope_prunes_observations_and_names_before_shuffle(
    crowded_spark, tmp_path
):
    clinic = ClinicBuilder(212)
    for _ in range(500):
        patient_id = clinic.patient()
        clinic.add("person_name", person_id=patient_id, family_name="Sitoe")
        # Observations keep facility 212 even when their encounter is at 418.
        start_obs = {"concept_id": 1190, "value_datetime": "2018-01-01"}
        clinic.form(
            patient_id,
            6,
            "2018-02-01",
            start_obs,
            location_id=418 if patient_id <= 5 else 212,
        )
    db = Database(crowded_spark, clinic.write(tmp_path))

    starts_df = get_starts_with_measures(db, Scope(facility=418))
    assert (
        collect_sorted_tuples(starts_df, "recorded_at") == [(datetime(2018, 1, 1),)] * 5
    )
    assert count_shuffled_rows(starts_df, "encounter_id") <= 15
    followup_df = jobs()["followup_list"](crowded_spark, db)
    assert 5 <= count_shuffled_rows(followup_df, "family_name") <= 15


@pytest.mark.parametrize("name", ["followup_list", "care_register"])
def test_small_tables_give_the_same_report_in_a_single_plan(
    spark, awkward, plan_of, name
):
    direct_df = jobs()[name](spark, awkward)
    with settings_for_now(spark, {SMALL_TABLE_BYTES_SETTING: "0"}):
        pruned_df = jobs()[name](spark, awkward)
    assert "ExistingRDD" not in plan_of(direct_df) and "ExistingRDD" in plan_of(
        pruned_df
    )
    assert Counter(direct_df.collect()) == Counter(pruned_df.collect()) != Counter()


def test_void_list_over_row_limit_is_not_broadcast_despite_small_files(
    spark, clinic, tmp_path
):
    form_ids = [
        clinic.pickup(clinic.patient(), "2018-01-01", "2018-02-01") for _ in range(10)
    ]
    db = Database(spark, clinic.write(tmp_path))
    with settings_for_now(spark, {BROADCAST_ROWS_SETTING: "2"}):
        repaired_dfs = void_forms(
            db, db.table("encounter").where(col("encounter_id").isin(form_ids[:5]))
        ).values()
    for df in repaired_dfs:
        assert collect_sorted_tuples(df, "encounter_id", "voided") == [
            (form_id, int(form_id in form_ids[:5])) for form_id in form_ids
        ]
    assert count_total_broadcast_rows(repaired_dfs, "encounter_id") == 0


def test_table_of_unknown_size_is_treated_as_large(spark, awkward):
    db = Database(spark, awkward)
    assert db.is_small("patient", "obs")
    assert not db.replace(obs=db.table("obs")).is_small("patient", "obs")


def test_skewed_enrolment_join_is_split_across_partitions(crowded_spark, tmp_path):
    clinic = ClinicBuilder(418)
    hot_enrolment_id = clinic.enrol(1, 2, "2018-01-01", *[{"state": 6}] * 100)
    for patient_id in range(2, 202):
        clinic.enrol(patient_id, 2, "2018-01-01", {"state": 6})
    db = Database(crowded_spark, clinic.write(tmp_path))
    db = db.replace(patient_state=db.table("patient_state").repartition(3))
    # Disable AQE so that Spark's own skew handling cannot account for the split.
    with settings_for_now(
        crowded_spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"},
    ):
        rows = (
            get_enrolment_states(db)
            .select("patient_program_id", spark_partition_id())
            .collect()
        )
    assert len(rows) == 300
    assert (
        len(
            {
                partition_id
                for enrolment_id, partition_id in rows
                if enrolment_id == hot_enrolment_id
            }
        )
        > 1
    )


def test_call_list_scans_encounters_once_and_pushes_down_observation_filters(
    spark, awkward, plan_of
):
    db = Database(spark, awkward)
    facility_scans = find_table_scans(
        plan_of(get_starts_with_measures(db, Scope(facility=418))), "encounter"
    )
    assert facility_scans and all(
        "EqualTo(location_id,418)" in scan for scan in facility_scans
    )
    plan = plan_of(build_call_lists(db, Scope("2018-01-01", "2018-06-20")))
    assert len(find_table_scans(plan, "encounter")) == 1
    assert 1 <= len(find_table_scans(plan, "obs")) <= 3
    for scan in find_table_scans(plan, "obs"):
        assert re.search(r"PushedFilters: .*concept_id,\[?\d", scan)
        assert "value_text" not in scan


def test_snapshot_facility_filter_uses_partition_pruning(
    spark, awkward, tmp_path, plan_of
):
    write_snapshot(spark, awkward, str(tmp_path))
    plan = plan_of(open_snapshot(spark, str(tmp_path), facility=212).table("obs"))
    assert re.search(r"PartitionFilters: .*location_id#\d+ = 212", plan)
