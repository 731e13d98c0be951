"""Test the pre-treatment register and state reports, using one synthetic patient per rule."""

from __future__ import annotations

import pytest

from careledger.plans.reporting_run import repair_and_report
from careledger.reports.register import (
    care_register,
    care_register_all_facilities,
    register_reconciliation,
)
from careledger.reports.states import state_history, state_summary
from tests.awkward_records import STATE_DICTIONARY
from tests.support import ClinicBuilder, collect_sorted_tuples

ACTIVE = 1
ABANDONED = 2
STARTED = 4
DIED = 5
TRANSFERRED_IN = 28


def make_clinic() -> ClinicBuilder:
    clinic = ClinicBuilder(212)
    clinic.tables["program_workflow_state"] = STATE_DICTIONARY
    return clinic


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    clinic = make_clinic()

    def register_patient(
        case: str,
        *states: int,
        birthdate: str | None = None,
        **enrolment_fields: object,
    ) -> int:
        patient_id = clinic.patient(birthdate=birthdate)
        clinic.add(
            "patient_identifier",
            patient_id=patient_id,
            identifier=case,
            identifier_type=3,
        )
        clinic.form(
            patient_id, 32, "2015-03-01", {"concept_id": 6263, "value_coded": 6260}
        )
        clinic.enrol(
            patient_id,
            1,
            "2015-03-01",
            *({"state": state} for state in states),
            **enrolment_fields,
        )
        return patient_id

    active_id = register_patient(
        "active, abandoned", ABANDONED, ACTIVE, ACTIVE, birthdate="2018-06-21"
    )
    clinic.add(
        "person_name", person_id=active_id, given_name="Ana", family_name="Sitoe"
    )
    register_patient("abandoned", ABANDONED)
    register_patient("started", STARTED)
    register_patient("no state")
    deceased_id = register_patient("active, died", ACTIVE, DIED, birthdate="2018-06-20")
    clinic.form(
        deceased_id,
        6,
        None,
        {
            "concept_id": 1190,
            "value_datetime": "2016-01-01",
            "obs_datetime": "2019-01-01",
        },
    )
    register_patient("transferred in, died", DIED, TRANSFERRED_IN)
    clinic.enrol(register_patient("on treatment", ACTIVE), 2, "2016-01-01")
    register_patient("never taken in here", ACTIVE, location_id=7)
    clinic.form(
        register_patient("by intake form", ACTIVE, location_id=7, voided=1),
        7,
        "2015-03-01",
    )
    return clinic.write(tmp_path_factory.mktemp("clinic"))


@pytest.fixture(scope="module")
def register(spark, folder) -> dict:
    return {row.nid: row for row in care_register(spark, folder).collect()}


def test_register_lists_eligible_patients_with_expected_labels(register):
    assert {case: row.tipo_saida for case, row in register.items()} == {
        "active, abandoned": "ACTIVO NO PROGRAMA",
        "active, died": "OBITOU",
        "transferred in, died": "TRANSFERIDO DE",
        "by intake form": "ACTIVO NO PROGRAMA",
    }


def test_register_populates_names_ages_and_flags(register):
    assert register["active, abandoned"].nomecompleto == "Ana  Sitoe"
    assert (
        register["active, abandoned"].idade_actual,
        register["active, died"].idade_actual,
    ) == (0, 1)
    assert [case for case, row in register.items() if row.iniciou_tarv == "SIM"] == [
        "active, died"
    ]
    assert [
        case for case, row in register.items() if row.registado_progr_pre_tarv == "NAO"
    ] == ["by intake form"]


def test_label_rules_are_configurable(spark, folder):
    register_df = care_register(
        spark,
        folder,
        label_priority=["OBITOU", "ACTIVO NO PROGRAMA"],
        exclude_abandoned=True,
    )
    assert collect_sorted_tuples(register_df, "nid", "tipo_saida") == [
        ("active, died", "OBITOU"),
        ("by intake form", "ACTIVO NO PROGRAMA"),
        ("transferred in, died", "OBITOU"),
    ]


def test_register_reads_states_from_second_database(spark, folder, tmp_path):
    other_clinic = make_clinic()
    other_clinic.enrol(2, 1, "2015-03-01", {"state": DIED})
    register_df = care_register(
        spark, folder, state_source=other_clinic.write(tmp_path)
    )
    assert collect_sorted_tuples(register_df, "nid", "tipo_saida") == [
        ("abandoned", "OBITOU")
    ]


@pytest.fixture(scope="module")
def second_source(tmp_path_factory) -> str:
    other_clinic = make_clinic()
    for patient_id, states in (
        (1, (ACTIVE, ABANDONED)),
        (2, (ACTIVE,)),
        (5, (DIED,)),
        (6, (DIED, TRANSFERRED_IN)),
    ):
        other_clinic.enrol(
            patient_id, 1, "2015-03-01", *({"state": state} for state in states)
        )
    return other_clinic.write(tmp_path_factory.mktemp("states"))


def test_registers_are_partitioned_by_facility_and_overwritten_on_rerun(
    spark, folder, second_source, tmp_path
):
    assert care_register_all_facilities(spark, folder, str(tmp_path)).count() == 4
    care_register_all_facilities(
        spark, folder, str(tmp_path), state_source=second_source, exclude_abandoned=True
    )
    partition_dir = (
        tmp_path / "care_register" / "2010-09-21_2018-12-20.parquet" / "location_id=212"
    )
    actual = collect_sorted_tuples(
        spark.read.parquet(str(partition_dir)), "patient_id", "tipo_saida"
    )
    assert actual == [(2, "ACTIVO NO PROGRAMA"), (5, "OBITOU"), (6, "TRANSFERIDO DE")]


def test_reporting_run_applies_state_source_and_label_priority(
    spark, folder, second_source
):
    counts_df = repair_and_report(
        spark, folder, state_source=second_source, label_priority=["ACTIVO NO PROGRAMA"]
    )
    assert collect_sorted_tuples(counts_df, "location_id", "n_in_care") == [
        (7, 0),
        (212, 2),
    ]


def test_reconciliation_assigns_action_to_each_entry(
    spark, folder, second_source, tmp_path
):
    entries_df = register_reconciliation(
        spark, folder, str(tmp_path), state_source=second_source
    )
    assert collect_sorted_tuples(
        entries_df, "patient_id", "local_label", "checked_label", "action"
    ) == [
        (1, "ACTIVO NO PROGRAMA", None, "remove"),
        (2, None, "ACTIVO NO PROGRAMA", "add"),
        (5, "OBITOU", "OBITOU", "keep"),
        (6, "TRANSFERIDO DE", "OBITOU", "relabel"),
        (9, "ACTIVO NO PROGRAMA", None, "remove"),
    ]
    assert [path.name for path in tmp_path.glob("reconciliation/*/location_id=*")] == [
        "location_id=212"
    ]


def test_history_keeps_voided_rows_and_other_facilities(spark, folder):
    assert state_history(spark, folder).filter("location_id = 7").count() == 2
    assert state_history(spark, folder, program=8).count() == 0


def test_summary_is_sorted_by_patient_and_label_rank(spark, folder):
    summary = [
        (row.patient_id, row.label_rank, row.name)
        for row in state_summary(spark, folder).collect()
    ]
    assert summary[:2] == [(1, 1, "ACTIVO NO PROGRAMA"), (1, 3, "ABANDONO")]
    assert summary == sorted(summary)
