"""Codes that the clinics use for encounter types, concepts, coded answers, programmes and workflow states."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Vocabulary:
    """Default codes. A site with different codes passes its own instance to ``Database``."""

    # Encounter types.
    intake_types: tuple[int, ...] = (5, 7)
    adult_form_types: tuple[int, ...] = (5, 6)
    followup_types: tuple[int, ...] = (6, 9)
    pickup_type: int = 18
    tracing_type: int = 21
    care_book_type: int = 32
    counselling_types: tuple[int, ...] = (34, 35)

    # Question concepts (obs.concept_id), each followed by its relevant coded answers.
    treatment_plan: int = 1255
    plan_start: int = 1256
    recorded_start: int = 1190
    next_pickup: int = 5096
    next_consultation: int = 1410
    children: int = 5573
    pregnant: int = 1982
    pregnant_yes: int = 44
    weeks_pregnant: int = 1279
    pregnancy_date: int = 1600
    accepts_contact: int = 6309
    contact_yes: int = 6307
    care_book: int = 6263
    care_books: tuple[int, ...] = (6259, 6260)

    # Programmes.
    care_program: int = 1
    treatment_program: int = 2
    pregnancy_program: int = 8

    # Workflow states of the treatment programme (patient_state.state).
    transferred_in_state: int = 29
    transferred_out_state: int = 7
    exit_states: tuple[int, ...] = (7, 8, 9, 10)

    # Workflow state concepts (program_workflow_state.concept_id).
    died_concept: int = 1366
    exit_concepts: tuple[int, ...] = (1707, 1706, 1366, 1256)

    # Names of the workflow state concepts, as shown in reports.
    active_label: str = "ACTIVO NO PROGRAMA"
    transferred_in_label: str = "TRANSFERIDO DE"
    abandoned_label: str = "ABANDONO"
    transferred_out_label: str = "TRANSFERIDO PARA"
    died_label: str = "OBITOU"
    started_label: str = "INICIAR"

    # Visit types for a patient's first and subsequent follow-ups.
    first_followup_visit: int = 5
    later_followup_visit: int = 3

    # Attribute and identifier types.
    phone_attribute: int = 9
    patient_number_type: int = 2

    # Keys in global_property.
    facility_code_property: str = "metadata.hfc"
    cutoff_property: str = "metadata.dateToImportTo"
    visit_lookup_property: str = "visits.mapping"

    @property
    def treatment_form_types(self) -> tuple[int, ...]:
        """Encounter types that can record a treatment start."""
        return (*self.followup_types, self.pickup_type)

    @property
    def deduplicated_types(self) -> tuple[int, ...]:
        """Encounter types whose duplicates are voided by the repair jobs."""
        return (self.pickup_type, self.tracing_type)
