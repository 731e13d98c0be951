"""Test the extracts and cohort building blocks against hand-computed results for a small synthetic clinic."""

from __future__ import annotations

from datetime import datetime

import pytest

from careledger.catalog import jobs
from tests.awkward_records import STATE_DICTIONARY
from tests.support import ClinicBuilder, at, on, collect_sorted_tuples

ANA, RUI, DELETED = 1, 2, 3
ACTIVE = "ACTIVO NO PROGRAMA"
ABANDONED = "ABANDONO"
STARTED = "INICIAR"
DIED = "OBITOU"
ARRIVED = "TRANSFERIDO DE"
JANUARY, FEBRUARY, MARCH, APRIL, MAY, JULY = (
    datetime(2018, month, 1) for month in (1, 2, 3, 4, 5, 7)
)

EXPECTED = {
    "patient_profiles": (
        "given_name address1",
        [(None, None), (None, None), ("Ana", "well")],
    ),
    "full_names": ("full_name", ["Ana  Sitoe"]),
    "name_variants": (
        "given_name middle_name family_name",
        [("", "Maria", ""), ("Ana", "", "Sitoe")],
    ),
    "home_addresses": ("address1", ["well"]),
    "address_book": ("landmark neighbourhood", [("school", None), ("well", "north")]),
    "recorded_phones": ("phone", ["82", "82", "84"]),
    "phones_to_try": ("patient_id phone", [(ANA, "82"), (ANA, "84"), (RUI, None)]),
    "reachable_patients": ("patient_id has_phone", [(ANA, "SIM"), (RUI, "NAO")]),
    "patient_ages": ("patient_id age", [(ANA, 29), (RUI, None)]),
    "first_pickups": (
        "patient_id first_pickup",
        [(ANA, FEBRUARY), (DELETED, FEBRUARY)],
    ),
    "last_seen": (
        "patient_id last_seen_at",
        [(ANA, JULY), (RUI, datetime(2018, 6, 20)), (DELETED, FEBRUARY)],
    ),
    "first_contacts": (
        "first_contact_at",
        [datetime(2016, 2, 29, 8), datetime(2017, 1, 1), FEBRUARY],
    ),
    "patient_facilities": (
        "patient_id location_id",
        [(ANA, 212), (ANA, 418), (RUI, 418), (DELETED, 418)],
    ),
    "patient_timeline": (
        "table_name",
        ["encounter"] * 12 + ["patient_program"] * 4 + ["visit"],
    ),
    "scan_table": ("patient_program_id", [1, 2, 3, 4, 5]),
    "live_rows": ("visit_id", [1]),
    "facility_encounters": ("encounter_id", [1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12]),
    "period_enrolments": ("patient_program_id", [2, 3, 5]),
    "pregnancy_answers": ("concept_id", [1279]),
    "form_answers": (
        "concept_id",
        [1279, 1410, 1410, 1982, 5096, 5096, 5096, 6263, 6263, 6309, 6309],
    ),
    "appointment_slips": (
        "due_on",
        ["01/03/2018", "01/03/2018", "01/04/2018", "09/08/2018"],
    ),
    "open_due_dates": (
        "patient_id picked_up_at due_at",
        [(ANA, FEBRUARY, MARCH), (ANA, FEBRUARY, APRIL)],
    ),
    "standing_pickup_appointment": ("patient_id next_pickup", [(ANA, APRIL)]),
    "first_followup": (
        "patient_id first_seen_at",
        [(ANA, MARCH), (RUI, datetime(2017, 7, 21))],
    ),
    "last_followup": ("patient_id seen_at next_consultation", [(ANA, MARCH, MAY)]),
    "contact_consent": ("patient_id consented_at", [(ANA, MAY)]),
    "new_start_followups": (
        "patient_id started_at consented_at first_seen_at",
        [
            (ANA, FEBRUARY, MAY, MARCH),
            (RUI, JANUARY, None, datetime(2017, 7, 21)),
        ],
    ),
    "treatment_states": (
        "state concept_id",
        [(6, 6269), (6, 6269), (9, 1707), (10, 1366)],
    ),
    "care_exits": ("patient_id name", [(ANA, ABANDONED), (ANA, STARTED), (RUI, DIED)]),
    "ranked_care_states": (
        "label_rank name",
        [(0, None), *enumerate([ARRIVED, ACTIVE, STARTED, ABANDONED, DIED])],
    ),
    "leading_labels": ("patient_id tipo_saida", [(ANA, ACTIVE), (RUI, ARRIVED)]),
    "labelled_registrations": (
        "patient_id name",
        [(ANA, ACTIVE), (RUI, DIED), (RUI, ARRIVED)],
    ),
    "confirmed_registrations": ("patient_id", [ANA]),
    "still_on_treatment": ("patient_id enrolled_at", [(ANA, MARCH)]),
    "original_enrolments": ("patient_program_id", [1, 2, 5]),
    "annual_reviews": (
        "review_at",
        [datetime(2017, 2, 28, 8), *(datetime(2019, month, 1) for month in (1, 3, 4))],
    ),
    "final_state": (
        "patient_id program_id state is_open is_exit",
        [
            (ANA, 1, 31, True, False),
            (ANA, 2, 6, False, False),
            (RUI, 2, 10, True, True),
        ],
    ),
    "duplicate_form_groups": (
        "patient_id encounter_datetime group_size",
        [(ANA, FEBRUARY, 2)],
    ),
    "count_duplicate_groups": ("n_groups", [1]),
    "superseded_encounters": ("encounter_id superseded_by", [(3, 4)]),
    "deduplicated_encounters": (
        "encounter_id voided",
        [(form_id, int(form_id == 3)) for form_id in range(1, 13)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    clinic = ClinicBuilder(418)
    clinic.tables["program_workflow_state"] = STATE_DICTIONARY
    for fields in ({"birthdate": "1990-06-01"}, {}, {"voided": 1}):
        clinic.patient(**fields)
    clinic.add("person_name", person_id=ANA, given_name="Anna", voided=1)
    clinic.add("person_name", person_id=ANA, given_name="Ana", family_name="Sitoe")
    clinic.add("person_name", person_id=ANA, middle_name="Maria")
    clinic.add("person_address", person_id=ANA, address1="well", address5="north")
    clinic.add("person_address", person_id=ANA, address1="school")
    for person_id, phone in ((ANA, "84"), (ANA, "82"), (ANA, "82"), (RUI, " ")):
        clinic.add(
            "person_attribute",
            person_id=person_id,
            person_attribute_type_id=9,
            value=phone,
        )

    for patient_id in (ANA, RUI):
        clinic.form(
            patient_id, 32, "2018-01-01", {"concept_id": 6263, "value_coded": 6259}
        )
    clinic.pickup(ANA, "2018-02-01", "2018-03-01")
    clinic.pickup(ANA, "2018-02-01", "2018-04-01")
    clinic.pickup(ANA, "2018-07-01", "2018-08-09", location_id=212)
    clinic.pickup(DELETED, "2018-02-01", "2018-03-01")
    next_consultation = {"concept_id": 1410, "value_datetime": "2018-05-01"}
    clinic.form(
        ANA,
        6,
        "2018-03-01",
        next_consultation,
        {"concept_id": 1279},
        {"concept_id": 1982, "value_coded": 45},
    )
    clinic.form(RUI, 9, "2017-07-20 23:59")
    clinic.form(RUI, 9, "2017-07-21", next_consultation)
    clinic.form(RUI, 9, "2018-06-20")
    clinic.form(ANA, 34, "2018-04-01", {"concept_id": 6309, "value_coded": 6308})
    clinic.form(ANA, 35, "2018-05-01", {"concept_id": 6309, "value_coded": 6307})
    clinic.add("visit", patient_id=RUI, date_started="2017-01-01", location_id=None)
    clinic.add("visit", patient_id=RUI, date_started="2010-01-01", voided=1)

    clinic.enrol(
        ANA, 1, "2016-02-29 08:00", *({"state": state} for state in (2, 4, 1, 31))
    )
    clinic.enrol(
        ANA,
        2,
        "2018-04-01",
        {"state": 6, "end_date": "2018-12-20"},
        {"state": 9, "start_date": "2018-12-21"},
    )
    clinic.enrol(ANA, 2, "2018-03-01")
    clinic.enrol(RUI, 1, "2018-01-01", {"state": 5}, {"state": 28}, voided=1)
    clinic.enrol(RUI, 2, "2018-01-01", {"state": 6}, {"state": 10})
    return clinic.write(tmp_path_factory.mktemp("clinic"))


@pytest.mark.parametrize("name", EXPECTED)
def test_extract_returns_expected_rows(spark, folder, name):
    columns, rows = EXPECTED[name]
    assert collect_sorted_tuples(jobs()[name](spark, folder), *columns.split()) == (
        rows if " " in columns else list(zip(rows))
    )


def test_care_paths_are_sorted_by_care_stage(spark, folder):
    actual = [
        (row.patient_id, row.name)
        for row in jobs()["care_paths"](spark, folder).collect()
    ]
    assert actual == [
        (ANA, None),
        (ANA, ACTIVE),
        (ANA, STARTED),
        (ANA, ABANDONED),
        (RUI, ARRIVED),
        (RUI, DIED),
    ]


def test_location_is_reassigned_in_all_four_event_tables(clinic, results):
    clinic.pickup(1, at(0), at(30), location_id=None)
    clinic.add("visit", patient_id=1, date_started=at(0), voided=1)
    clinic.enrol(1, 2, at(0), location_id=410)
    assert results("relocated_events", "table_name recorded_location location_id") == [
        ("encounter", None, 410),
        ("obs", 418, 410),
        ("patient_program", 410, 410),
        ("visit", 418, 410),
    ]


def test_entry_delays_are_in_calendar_days(clinic, results):
    clinic.pickup(1, "2018-01-01 23:59", date_created="2018-01-02 00:01")
    clinic.pickup(1, None)
    assert results("entry_delays", "encounter_id delay_days") == [(1, 1), (2, None)]


def test_flat_table_aggregates_repeated_obs_to_one_value(clinic, results):
    date_obs = (
        {"concept_id": concept, "value_datetime": at(day)}
        for concept in (5096, 1190)
        for day in (31, 59)
    )
    children_obs = (
        {"concept_id": 5573, "value_numeric": count}
        for count in (2.0, 3.0, float("nan"))
    )
    voided_plan_obs = {"concept_id": 1255, "value_coded": 1256, "voided": 1}
    clinic.form(
        1, 6, at(0), *date_obs, *children_obs, {"concept_id": 1600}, voided_plan_obs
    )
    clinic.form(1, 6, at(0))
    actual = results(
        "encounter_flat_table",
        "n_obs next_pickup recorded_start children pregnant starts_treatment",
    )
    assert actual == [
        (0, None, None, None, False, False),
        (8, MARCH, FEBRUARY, 3.0, True, False),
    ]


def test_home_visits_list_consenting_untraced_patients_12_to_90_days_late(
    clinic, results
):
    def add_overdue_patient(days_late: int, consent_code: int = 6307) -> int:
        patient_id = clinic.patient()
        clinic.pickup(patient_id, at(0), at(100 - days_late))
        clinic.form(
            patient_id, 34, at(0), {"concept_id": 6309, "value_coded": consent_code}
        )
        return patient_id

    _, first_tied, second_tied, most_overdue, _ = map(
        add_overdue_patient, (11, 12, 12, 90, 91)
    )
    add_overdue_patient(50, consent_code=6308)
    clinic.form(add_overdue_patient(50), 21, at(50))
    clinic.form(most_overdue, 21, at(9))
    actual = results(
        "home_visit_worklist", "priority patient_id days_late", end=on(100)
    )
    assert actual == [(1, most_overdue, 90), (2, first_tied, 12), (3, second_tied, 12)]
