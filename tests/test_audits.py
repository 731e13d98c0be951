"""Test the audit jobs against hand-computed findings for a few synthetic records."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from careledger import Database
from careledger.audits.differences import apply_differences, diff_tables, snapshot_diff
from careledger.sources.schemas import SchemaError
from tests.support import assert_same_rows, at, on, collect_sorted_tuples


def test_encounter_counts_include_voided_rows_and_null_locations(clinic, results):
    clinic.pickup(1, at(0))
    clinic.pickup(1, None, voided=1)
    clinic.pickup(1, at(0), location_id=None)
    assert results("count_by_location", "location_id n_encounters") == [
        (None, 1),
        (418, 2),
    ]


def test_data_entry_is_late_after_30_days(clinic, results):
    entry_fields = {"date_created": at(31)}
    clinic.pickup(1, at(1), at(31), **entry_fields)
    clinic.pickup(1, at(0), **entry_fields)
    clinic.pickup(1, at(-100), voided=1, **entry_fields)
    clinic.form(1, 6, None, **entry_fields)
    clinic.form(1, 6, at(32), **entry_fields)
    columns = "entry_month n_entered n_voided n_no_time n_pickups n_no_due_date n_future n_late median_delay"
    assert results("facility_data_quality", columns) == [
        (on(31), 5, 1, 1, 2, 1, 1, 1, 30.5)
    ]


def test_recorded_start_date_agrees_within_30_day_tolerance(clinic, results):
    for recorded_day in (69, 70, 130, 131):
        clinic.form(
            clinic.patient(),
            18,
            at(100),
            {"concept_id": 1190, "value_datetime": at(recorded_day)},
        )
    clinic.pickup(clinic.patient(), at(100))
    clinic.form(
        clinic.patient(), 6, at(100), {"concept_id": 1190, "value_datetime": at(0)}
    )
    assert dict(results("treatment_start_disagreement", "finding n_patients")) == {
        "agree": 2,
        "recorded_earlier": 1,
        "recorded_later": 1,
        "not_recorded": 1,
        "recorded_only": 1,
    }


def test_identifier_matching_ignores_case_and_trailing_spaces(clinic, results):
    for patient_id, identifier in ((1, "a1"), (1, "A1 "), (2, "A1"), (3, " A1")):
        clinic.add(
            "patient_identifier",
            patient_id=patient_id,
            identifier=identifier,
            identifier_type=2,
        )
    clinic.add("patient_identifier", patient_id=4, identifier="A1", identifier_type=3)
    clinic.add(
        "patient_identifier", patient_id=5, identifier="A1", identifier_type=2, voided=1
    )
    actual = results(
        "duplicate_identifiers", "identifier patient_id own_rows n_rows n_patients"
    )
    assert actual == [("A1", 1, 2, 3, 2), ("A1", 2, 1, 3, 2)]


def test_same_day_duplicates_require_distinct_times_at_same_facility(clinic, results):
    for time in ("00:00", "23:59", "00:00"):
        clinic.pickup(1, f"2018-01-01 {time}", location_id=None)
    for time in ("2018-01-01 09:00", "2018-01-01 09:00", "2018-01-02"):
        clinic.pickup(1, time)
    actual = results(
        "same_day_duplicates",
        "location_id encounter_day n_encounters n_times last_at keep_id",
    )
    assert actual == [(None, on(0), 3, 2, datetime(2018, 1, 1, 23, 59), 3)]


def test_voiding_duplicate_can_clear_late_status(clinic, results):
    corrected_due_date = clinic.patient()
    missing_due_date = clinic.patient()
    clinic.pickup(corrected_due_date, "2018-05-01", "2018-06-16")
    clinic.pickup(corrected_due_date, "2018-05-01", "2018-06-17")
    clinic.pickup(missing_due_date, "2018-05-01", "2018-06-09")
    clinic.pickup(missing_due_date, "2018-05-01")
    assert results(
        "repair_impact", "patient_id due_before due_after late_before late_after"
    ) == [
        (corrected_due_date, datetime(2018, 6, 17), datetime(2018, 6, 17), True, False),
        (missing_due_date, datetime(2018, 6, 9), None, True, False),
    ]


def test_obs_encounter_location_comparison_is_null_safe(clinic, results):
    clinic.form(
        1,
        6,
        at(0),
        {},
        {"person_id": 2},
        {"obs_datetime": at(1), "location_id": 7},
        {"location_id": None},
    )
    clinic.form(
        1,
        6,
        at(0),
        {"location_id": None},
        {"person_id": 2, "voided": 1},
        location_id=None,
    )
    actual = results(
        "obs_encounter_mismatch",
        "encounter_id n_obs n_other_person n_other_time n_other_location",
    )
    assert actual == [(1, 4, 1, 1, 2)]


def test_encounters_count_from_day_after_earliest_recorded_death(clinic, results):
    clinic.enrol(
        1,
        2,
        at(0),
        {"state": 10, "start_date": on(50)},
        {"state": 10, "start_date": on(10)},
    )
    clinic.pickup(1, f"{on(10)} 23:59")
    clinic.pickup(1, at(11))
    clinic.form(1, 6, at(20))
    clinic.form(1, 21, at(30))
    actual = results(
        "encounters_after_death",
        "died_on n_encounters n_pickups first_after last_after",
    )
    assert actual == [(on(10), 2, 1, datetime(2018, 1, 12), datetime(2018, 1, 21))]


def test_unrecorded_exit_is_flagged_after_60_days(clinic, results):
    never_collected, recently_enrolled, lost, not_yet_lost, moved, exited = (
        clinic.patient() for _ in range(6)
    )
    clinic.enrol(never_collected, 2, at(139))
    clinic.enrol(recently_enrolled, 2, at(140))
    clinic.enrol(exited, 2, at(0), {"state": 9})
    for patient_id, due_day, facility in (
        (lost, 139, 418),
        (not_yet_lost, 140, 418),
        (moved, 140, 212),
    ):
        clinic.enrol(patient_id, 2, at(0))
        clinic.pickup(patient_id, at(100), at(due_day), location_id=facility)
    actual = results("unrecorded_exits", "patient_id finding", end=on(200))
    assert actual == [
        (never_collected, "never_collected"),
        (lost, "lost"),
        (moved, "moved"),
    ]


def test_applying_snapshot_diff_reproduces_new_snapshot(spark, clinic, tmp_path):
    weight = {"concept_id": 1, "value_numeric": math.nan}
    note = {"concept_id": 2, "value_text": "seen"}
    clinic.form(
        1,
        6,
        at(0),
        weight,
        weight,
        weight,
        note,
        {"concept_id": 3, "value_coded": 418, "location_id": None},
    )
    for _ in range(2):
        clinic.form(1, 6, None)
    old_path = clinic.write(tmp_path / "old")
    encounters = clinic.tables["encounter"]
    observations = clinic.tables["obs"]
    encounters[0] |= {"voided": 1, "location_id": None}
    encounters[2]["encounter_id"] = 9
    observations[3]["value_text"] = "seen "
    observations[4] |= {"value_coded": None, "location_id": 418}
    del observations[:2]
    new_db = Database(spark, clinic.write(tmp_path / "new"))
    output_dir = tmp_path / "out"

    summary_df = snapshot_diff(spark, old_path, new_db.root, str(output_dir))

    assert collect_sorted_tuples(summary_df, *summary_df.columns) == [
        ("encounter", "added", "", 1),
        ("encounter", "changed", "location_id,voided", 1),
        ("encounter", "removed", "", 1),
        ("encounter", "same", "", 1),
        ("obs", "added", "", 2),
        ("obs", "removed", "", 4),
        ("obs", "same", "", 1),
    ]
    for name in ("encounter", "obs"):
        diff_df = spark.read.parquet(str(output_dir / f"{name}.parquet"))
        assert_same_rows(
            apply_differences(Database(spark, old_path).table(name), diff_df),
            new_db.table(name),
        )
    with pytest.raises(SchemaError, match="voided"):
        diff_tables(new_db.table("obs"), new_db.table("obs").drop("voided"), None)
