"""Test the analytics jobs against hand-computed results for synthetic patients on both sides of each boundary."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from careledger.analytics.caseload import active_on_treatment, caseload_balance
from tests.support import at, on

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    date(2018, month, 1) - timedelta(1) for month in range(2, 7)
)


def test_pickup_is_late_from_four_days_overdue(clinic, results):
    for patient_id, return_day in ((1, 33), (2, 34)):
        clinic.pickup(patient_id, at(0), at(30))
        clinic.pickup(patient_id, at(return_day))
    clinic.pickup(3, at(0), at(97))
    clinic.pickup(4, at(0), at(20), at(96))
    assert results("pickup_lateness", "patient_id days_late outcome", end=on(100)) == [
        (1, None, "no_due_date"),
        (1, 3, "kept"),
        (2, None, "no_due_date"),
        (2, 4, "late"),
        (3, 3, "waiting"),
        (4, 4, "missing"),
    ]


def test_episode_ends_when_more_than_60_days_overdue(clinic, results):
    clinic.pickup(1, at(0), at(30))
    clinic.pickup(1, at(90))
    clinic.pickup(1, at(181), at(100))
    columns = "episode first_pickup_day last_pickup_day n_pickup_days due_day days_away"
    assert results("treatment_episodes", columns) == [
        (1, on(0), on(90), 2, on(120), None),
        (2, on(181), on(181), 1, on(211), 61),
    ]


def test_days_covered_counts_overlapping_intervals_once(clinic, results):
    for pickup_day, due_day in ((-10, 20), (10, 40), (50, 80)):
        clinic.pickup(1, at(pickup_day), at(due_day))
    columns = "days_observed days_covered longest_gap coverage"
    assert results("days_covered", columns, start=on(0), end=on(99)) == [
        (100, 70, 20, 0.7)
    ]


def test_return_within_30_days_is_credited_to_latest_tracing(clinic, results):
    clinic.pickup(1, at(0))
    for patient_id, tracing_days, return_day in (
        (1, (40, 40), 70),
        (2, (40,), 71),
        (3, (40, 50), 55),
    ):
        for day in tracing_days:
            clinic.form(patient_id, 21, at(day))
        clinic.pickup(patient_id, at(return_day))
    assert results(
        "tracing_outcomes",
        "patient_id traced_on n_encounters last_pickup_day days_to_return credited",
    ) == [
        (1, on(40), 2, on(0), 30, True),
        (2, on(40), 1, None, 31, False),
        (3, on(40), 1, None, 15, False),
        (3, on(50), 1, None, 5, True),
    ]


def test_treatment_starts_are_banded_by_rounded_age(clinic, results):
    for gender, birthdate in (("F", on(-5292)), ("f", on(-5293)), (None, on(1))):
        clinic.pickup(clinic.patient(gender=gender, birthdate=birthdate), at(0))
    expected = [
        *(("F", "0-14", 1), ("F", "15-24", 1), ("F", "all", 2)),
        *(
            ("all", "0-14", 1),
            ("all", "15-24", 1),
            ("all", "all", 3),
            ("all", "unknown", 1),
        ),
        *(("unknown", "all", 1), ("unknown", "unknown", 1)),
    ]
    actual = results(
        "treatment_starts_by_age_and_sex", "location_id sex age_band n_starts"
    )
    assert actual == [(facility, *row) for facility in (None, 418) for row in expected]


def test_each_cascade_stage_is_subset_of_previous_stage(clinic, results):
    histories = (
        (False, [at(5)]),
        (True, []),
        (True, [at(10), "2018-09-21"]),
        (True, [at(21), "2018-09-20"]),
    )
    for is_enrolled, pickup_times in histories:
        patient_id = clinic.patient()
        clinic.form(patient_id, 32, at(0), {"concept_id": 6263, "value_coded": 6260})
        if is_enrolled:
            clinic.form(patient_id, 5, at(0))
        for pickup_time in pickup_times:
            clinic.pickup(patient_id, pickup_time)
    columns = "registration_year n_registered n_enrolled n_started n_collecting median_days_to_start"
    assert results("care_cascade", columns) == [(2018, 4, 3, 2, 1, 15.5)]


def test_retention_requires_pickup_within_completed_window(clinic, results):
    for pickups in (
        ("01-01", "09-28"),
        ("01-01", "09-29"),
        ("01-01", "06-30"),
        ("01-01", "07-01"),
        ("03-31", "10-01"),
    ):
        patient_id = clinic.patient()
        for day in pickups:
            clinic.pickup(patient_id, f"2018-{day}")
    assert results(
        "cohort_retention", "cohort months_after n_eligible n_retained retention"
    ) == [(on(0), 6, 4, 2, 0.5)]


def test_patient_drops_out_after_more_than_120_days(clinic, results):
    for pickup_days in ((0, 120, 240), (0, 121), (0, 100), (200,)):
        patient_id = clinic.patient(gender="F")
        for day in pickup_days:
            clinic.pickup(patient_id, at(day))
    assert results(
        "retention_survival", "duration_days n_at_risk n_dropouts survival", end=on(300)
    ) == [
        (120, 3, 1, pytest.approx(2 / 3)),
        (220, 2, 1, pytest.approx(1 / 3)),
    ]


def test_move_without_timely_transfer_record_is_silent_transfer(clinic, results):
    for patient_id, transfer_in_day in ((1, 70), (2, 71)):
        clinic.pickup(patient_id, at(0))
        clinic.pickup(patient_id, at(40), location_id=212)
        clinic.enrol(patient_id, 2, at(transfer_in_day), {"state": 29}, location_id=212)
    clinic.enrol(1, 2, at(20), {"state": 7})
    for day, facility in ((0, 418), (10, None), (20, 418)):
        clinic.pickup(3, at(day), location_id=facility)
    columns = "from_location to_location n_moves n_patients n_declared_out n_declared_in n_silent"
    assert results("facility_moves", columns) == [(418, 212, 2, 2, 1, 1, 1)]


def test_state_transitions_merge_consecutive_duplicate_states(clinic, results):
    for states in (((6, 0), (6, 5), (9, 10)), ((6, 0), (9, 21)), ((6, 0), (10, 0))):
        clinic.enrol(
            1,
            2,
            at(0),
            *({"state": state, "start_date": on(day)} for state, day in states),
        )
    assert results(
        "state_transitions", "from_state to_state n_transitions share median_days"
    ) == [
        (6, 9, 2, 2 / 3, 15.5),
        (6, 10, 1, 1 / 3, 0.0),
    ]


def test_patient_is_late_from_4_days_and_lost_after_60_days(clinic, results):
    for days_late in (3, 4, 60, 61):
        clinic.pickup(clinic.patient(), at(0), str(MARCH - timedelta(days_late)))
    clinic.pickup(clinic.patient(), "2018-03-10", location_id=None)
    actual = results(
        "active_on_treatment",
        "month_end location_id n_on_time n_late n_lost",
        start=MARCH,
        end=MARCH,
    )
    assert actual == [(MARCH, None, 1, 0, 0), (MARCH, 418, 1, 2, 1)]


def test_caseload_balance_classifies_inflows_and_outflows(clinic, results):
    returning_patient = clinic.patient()
    moving_patient = clinic.patient()
    clinic.pickup(returning_patient, "2018-01-05", "2018-01-29")
    clinic.pickup(returning_patient, "2018-05-10", "2018-06-10")
    clinic.pickup(moving_patient, "2018-01-10", "2018-02-10")
    clinic.pickup(moving_patient, "2018-02-10", "2018-06-30", location_id=212)
    columns = "location_id month_end n_opening n_new n_returned n_moved_in n_moved_out n_interrupted n_closing"
    assert results("caseload_balance", columns, start=on(0), end=MAY) == [
        (212, FEBRUARY, 0, 0, 0, 1, 0, 0, 1),
        *((212, month, 1, 0, 0, 0, 0, 0, 1) for month in (MARCH, APRIL, MAY)),
        (418, JANUARY, 0, 2, 0, 0, 0, 0, 2),
        (418, FEBRUARY, 2, 0, 0, 0, 1, 0, 1),
        (418, MARCH, 1, 0, 0, 0, 0, 1, 0),
        (418, MAY, 0, 0, 1, 0, 0, 0, 1),
    ]


def test_caseload_balance_reconciles_with_active_patient_counts(spark, awkward):
    balance_rows = caseload_balance(spark, awkward).collect()
    for row in balance_rows:
        inflow = row.n_new + row.n_returned + row.n_moved_in
        outflow = row.n_moved_out + row.n_interrupted
        assert row.n_opening + inflow - outflow == row.n_closing
    active_counts = {
        row[:2]: row.n_on_time + row.n_late
        for row in active_on_treatment(spark, awkward).collect()
    }
    closing_counts = {row[:2]: row.n_closing for row in balance_rows if row.n_closing}
    assert (
        closing_counts
        == {key: count for key, count in active_counts.items() if count}
        != {}
    )


def test_state_census_includes_start_date_and_excludes_end_date(clinic, results):
    active_state = {"state": 6, "start_date": JANUARY, "end_date": MARCH}
    clinic.enrol(
        1, 2, at(0), active_state, active_state, {"state": 9, "start_date": MARCH}
    )
    actual = results(
        "state_census", "month_end state n_patients", start=on(0), end=MARCH
    )
    assert actual == [(JANUARY, 6, 1), (FEBRUARY, 6, 1), (MARCH, 9, 1)]


def test_projection_applies_monthly_transition_rates_iteratively(clinic, results):
    clinic.enrol(1, 2, at(0), {"state": 6})
    clinic.enrol(2, 2, at(0), {"state": 6}, {"state": 9, "start_date": MARCH})
    actual = results(
        "caseload_projection",
        "months_ahead state expected",
        end=MARCH,
        months_back=2,
        months_ahead=2,
    )
    assert actual == [(1, 6, 0.75), (1, 9, 1.25), (2, 6, 0.5625), (2, 9, 1.4375)]


def test_evidence_after_365_days_starts_new_pregnancy_episode(clinic, results):
    pregnant_twice, treated_late, untreated, too_recent = (
        clinic.patient() for _ in range(4)
    )
    clinic.form(
        pregnant_twice, 5, None, {"concept_id": 1279, "obs_datetime": "2016-01-01"}
    )
    clinic.form(
        pregnant_twice,
        6,
        "2016-12-31",
        {"concept_id": 1600, "obs_datetime": "2019-01-01"},
        location_id=None,
    )
    clinic.enrol(pregnant_twice, 8, "2017-01-01")
    clinic.pickup(pregnant_twice, "2016-12-31")
    clinic.pickup(pregnant_twice, "2016-12-31 12:00")
    for patient_id, time in (
        (treated_late, "2016-01-01"),
        (untreated, "2018-06-20"),
        (too_recent, "2018-06-20 00:01"),
    ):
        clinic.form(patient_id, 6, time, {"concept_id": 1982, "value_coded": 44})
    clinic.pickup(treated_late, "2017-01-01")
    assert results(
        "pregnancy_treatment_coverage",
        "patient_id opened_on last_evidence_on treatment n_pickup_days",
    ) == [
        (pregnant_twice, date(2016, 1, 1), date(2016, 12, 31), "during", 1),
        (pregnant_twice, date(2017, 1, 1), date(2017, 1, 1), "before", 0),
        (treated_late, date(2016, 1, 1), date(2016, 1, 1), "after", 0),
        (untreated, date(2018, 6, 20), date(2018, 6, 20), "none", 0),
    ]
