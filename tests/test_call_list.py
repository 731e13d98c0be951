"""Test each call list rule with one synthetic patient. The reporting period is 2017-07-21 to 2018-06-20."""

from __future__ import annotations

from dataclasses import replace

import pytest

from careledger import Database, Vocabulary
from careledger.cohorts.appointments import missed_pickup
from careledger.reports.call_list import (
    LATE,
    NEW_START,
    followup_list,
    followup_list_all_facilities,
)
from careledger.reports.worklists import weekly_missed_pickups
from tests.support import ClinicBuilder, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    clinic = ClinicBuilder(418)

    def add_patient(case: str) -> int:
        patient_id = clinic.patient()
        clinic.add(
            "patient_identifier",
            patient_id=patient_id,
            identifier=case,
            identifier_type=2,
        )
        return patient_id

    def make_children_obs(count: float, time: str) -> dict:
        return {"concept_id": 5573, "value_numeric": count, "obs_datetime": time}

    clinic.form(
        add_patient("older start"),
        18,
        "2018-01-10",
        {"concept_id": 1190, "value_datetime": "2016-05-01"},
    )
    clinic.pickup(add_patient("last midnight"), "2018-06-20 00:00")
    clinic.pickup(add_patient("last morning"), "2018-06-20 10:00")
    obs = (
        make_children_obs(4, "2018-01-10"),
        make_children_obs(2, "2018-03-01"),
        make_children_obs(6, "2018-06-20"),
    )
    clinic.form(
        add_patient("parent"),
        18,
        "2018-01-10",
        *obs,
        make_children_obs(float("nan"), "2018-01-10"),
    )

    clinic.pickup(
        returning_patient := add_patient("came again"), "2018-01-10", "2018-02-10"
    )
    clinic.pickup(returning_patient, "2018-09-01", "2018-10-01")
    clinic.pickup(
        no_due_date_patient := add_patient("no date"), "2018-01-10", "2018-02-10"
    )
    clinic.pickup(no_due_date_patient, "2018-02-10")
    clinic.pickup(duplicate_pickup_patient := add_patient("voided twin"), "2018-02-10")
    clinic.pickup(duplicate_pickup_patient, "2018-02-10", "2018-03-10", voided=1)

    for due_day in ("17", "16", "09", "08"):
        clinic.pickup(
            add_patient(f"due {due_day}"), "2017-05-01", f"2018-06-{due_day} 09:00"
        )
    clinic.pickup(add_patient("two dates"), "2017-05-01", "2018-06-12", "2018-07-12")
    mismatched_time_obs = {
        "concept_id": 5096,
        "value_datetime": "2018-06-12",
        "obs_datetime": "2017-05-01 00:00:01",
    }
    clinic.form(add_patient("a second off"), 18, "2017-05-01", mismatched_time_obs)

    clinic.pickup(
        new_late_patient := add_patient("new and late"), "2018-05-12", "2018-06-12"
    )
    clinic.add(
        "person_address",
        person_id=new_late_patient,
        state_province="P",
        county_district="D",
        address2="X",
    )
    clinic.add("person_name", person_id=new_late_patient, given_name="Wrong", voided=1)
    clinic.add("person_name", person_id=new_late_patient, given_name="Ana")
    clinic.add(
        "person_name",
        person_id=new_late_patient,
        given_name="Later",
        family_name="Later",
    )
    for phone in ("849", "821", "", " "):
        clinic.add(
            "person_attribute",
            person_id=new_late_patient,
            person_attribute_type_id=9,
            value=phone,
        )
    clinic.enrol(new_late_patient, 8, "2018-03-01")

    clinic.enrol(add_patient("transferred in"), 2, "2018-01-10", {"state": 29})
    clinic.enrol(add_patient("enrolled at nine"), 2, "2018-01-10 09:00", {"state": 29})
    for case, end_date in (("left", None), ("left and came back", "2018-08-01")):
        clinic.pickup(exited_patient := add_patient(case), "2017-05-01", "2018-06-12")
        clinic.enrol(
            exited_patient,
            2,
            "2017-05-01",
            {"state": 7, "start_date": "2018-05-01", "end_date": end_date},
        )
    clinic.pickup(add_patient("elsewhere"), "2018-01-10", location_id=7)
    return clinic.write(tmp_path_factory.mktemp("clinic"))


@pytest.fixture(scope="module")
def calls(spark, folder) -> dict:
    return {
        (row.nid, row.a_faltar): row for row in followup_list(spark, folder).collect()
    }


def listed(calls: dict, reason: str) -> set[str]:
    return {case for case, call_reason in calls if call_reason == reason}


def test_new_starts(calls):
    assert listed(calls, NEW_START) == {
        "last midnight",
        "parent",
        "came again",
        "no date",
        "voided twin",
        "new and late",
        "enrolled at nine",
    }


def test_late_patients(calls):
    assert listed(calls, LATE) == {
        "due 16",
        "due 09",
        "two dates",
        "new and late",
        "left and came back",
    }
    assert calls["two dates", LATE].data_proxima_consulta == "12/06/2018"


def test_child_count_is_maximum_recorded_before_period_end(calls):
    assert calls["parent", NEW_START].filhos == 4


def test_new_start_shows_latest_pickup_only_if_it_has_due_date(calls):
    actual = {
        case: calls[case, NEW_START].data_ultima_consulta
        for case in ("came again", "no date", "voided twin")
    }
    assert actual == {
        "came again": "01/09/2018",
        "no date": None,
        "voided twin": "10/02/2018",
    }


def test_contact_details(calls):
    new_start_row = calls["new and late", NEW_START]
    late_row = calls["new and late", LATE]
    assert (new_start_row.nome, new_start_row.apelido, new_start_row.telefone) == (
        "Ana ",
        "",
        "821",
    )
    assert (new_start_row.provincia, new_start_row.distrito, new_start_row.gravida) == (
        "P",
        "D",
        "TRUE",
    )
    assert (late_row.provincia, late_row.distrito, late_row.gravida) == ("D", "X", "")


def test_addresses_can_be_aligned(spark, folder):
    aligned_df = followup_list(spark, folder, align_address=True).filter(
        "nid = 'new and late'"
    )
    assert collect_sorted_tuples(aligned_df, "provincia", "distrito") == [
        ("P", "D"),
        ("P", "D"),
    ]


def test_lateness_window_and_codes_are_configurable(spark, folder):
    assert collect_sorted_tuples(
        missed_pickup(spark, folder, min_days=3, max_days=4), "days_late"
    ) == [(3,), (4,)]
    custom_codes_db = Database(
        spark, folder, codes=replace(Vocabulary(), exit_states=(10,))
    )
    assert missed_pickup(spark, custom_codes_db).count() == 6


def test_rerun_overwrites_period_output_even_with_empty_result(spark, folder, tmp_path):
    output_dir = tmp_path / "lists"
    assert followup_list_all_facilities(spark, folder, str(output_dir)).count() == 13
    period_dir = output_dir / "call_list" / "2017-07-21_2018-06-20.parquet"
    assert {path.name for path in period_dir.glob("location_id=*")} == {
        "location_id=7",
        "location_id=418",
    }
    assert (
        followup_list_all_facilities(
            spark, write_tables(tmp_path / "empty"), str(output_dir)
        ).count()
        == 0
    )


def test_rerunning_one_week_preserves_other_weeks(spark, folder, tmp_path):
    def read_weekly_counts() -> list[tuple]:
        df = spark.read.parquet(str(tmp_path / "weeks" / "missed_pickups.parquet"))
        return [
            (str(cutoff), n)
            for cutoff, n in collect_sorted_tuples(
                df.groupBy("cutoff").count(), "cutoff", "count"
            )
        ]

    weekly_missed_pickups(spark, folder, str(tmp_path / "weeks"))
    # The 10 February and 10 March due dates each appear twice: at 4 and 11 days overdue.
    prior_weeks = [
        ("2018-02-14", 1),
        ("2018-02-21", 1),
        ("2018-03-14", 1),
        ("2018-03-21", 1),
        ("2018-06-13", 2),
    ]
    assert read_weekly_counts() == [*prior_weeks, ("2018-06-20", 5)]
    empty_source = write_tables(tmp_path / "empty")
    assert (
        weekly_missed_pickups(
            spark, empty_source, str(tmp_path / "weeks"), "2018-06-20", "2018-06-20"
        ).count()
        == 0
    )
    assert read_weekly_counts() == prior_weeks
