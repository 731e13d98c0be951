"""Table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
CODE = IntegerType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "patient": _table(patient_id=ID, gender=TEXT, birthdate=DAY, voided=CODE),
    "person_name": _table(
        person_name_id=ID,
        person_id=ID,
        given_name=TEXT,
        middle_name=TEXT,
        family_name=TEXT,
        voided=CODE,
    ),
    "person_address": _table(
        person_address_id=ID,
        person_id=ID,
        state_province=TEXT,
        county_district=TEXT,
        address1=TEXT,
        address2=TEXT,
        address5=TEXT,
        address6=TEXT,
        voided=CODE,
    ),
    "person_attribute": _table(
        person_id=ID, person_attribute_type_id=CODE, value=TEXT, voided=CODE
    ),
    "patient_identifier": _table(
        patient_identifier_id=ID,
        patient_id=ID,
        identifier=TEXT,
        identifier_type=CODE,
        voided=CODE,
        date_created=TIME,
    ),
    "encounter": _table(
        encounter_id=ID,
        patient_id=ID,
        encounter_type=CODE,
        encounter_datetime=TIME,
        location_id=CODE,
        voided=CODE,
        date_created=TIME,
        date_voided=TIME,
    ),
    "obs": _table(
        encounter_id=ID,
        person_id=ID,
        concept_id=CODE,
        obs_datetime=TIME,
        value_coded=CODE,
        value_datetime=TIME,
        value_numeric=DoubleType(),
        value_text=TEXT,
        location_id=CODE,
        voided=CODE,
        date_created=TIME,
    ),
    "visit": _table(
        visit_id=ID,
        patient_id=ID,
        date_started=TIME,
        date_stopped=TIME,
        location_id=CODE,
        voided=CODE,
    ),
    "patient_program": _table(
        patient_program_id=ID,
        patient_id=ID,
        program_id=CODE,
        date_enrolled=TIME,
        date_completed=TIME,
        location_id=CODE,
        voided=CODE,
    ),
    "patient_state": _table(
        patient_state_id=ID,
        patient_program_id=ID,
        state=ID,
        start_date=DAY,
        end_date=DAY,
        voided=CODE,
        date_created=TIME,
    ),
    "program_workflow_state": _table(
        program_workflow_state_id=ID,
        program_workflow_id=CODE,
        program_id=CODE,
        concept_id=CODE,
        concept_names=ArrayType(TEXT),
    ),
    "global_property": _table(
        property=TEXT, property_value=TEXT, description=TEXT, uuid=TEXT
    ),
}

# The normalized layout of a facility's source database, with separate person, workflow and concept name tables.
SOURCE_SCHEMAS = SCHEMAS | {
    "person": _table(person_id=ID, gender=TEXT, birthdate=DAY),
    "patient": _table(patient_id=ID, voided=CODE),
    "program_workflow": _table(program_workflow_id=CODE, program_id=CODE),
    "program_workflow_state": _table(
        program_workflow_state_id=ID, program_workflow_id=CODE, concept_id=CODE
    ),
    "concept_name": _table(concept_id=CODE, name=TEXT),
}

# The primary key column of each table that has one.
ROW_KEYS = {
    name: schema.names[0]
    for name, schema in SCHEMAS.items()
    if name not in ("obs", "person_attribute")
}

# The obs columns that can hold an observation's value.
ANSWER_COLUMNS = ("value_coded", "value_datetime", "value_numeric", "value_text")

# Tables that record events at a facility, mapped to their patient ID column.
EVENT_TABLES = {
    "obs": "person_id",
    "encounter": "patient_id",
    "visit": "patient_id",
    "patient_program": "patient_id",
}

# The event start column of each table, and the end column where there is one.
START_COLUMNS = {
    "encounter": "encounter_datetime",
    "obs": "obs_datetime",
    "visit": "date_started",
    "patient_program": "date_enrolled",
    "patient_state": "start_date",
}
END_COLUMNS = {
    "visit": "date_stopped",
    "patient_program": "date_completed",
    "patient_state": "end_date",
}

# Each table's foreign key columns, mapped to the tables they reference.
REFERENCES = {
    "person_name": {"person_id": "patient"},
    "person_address": {"person_id": "patient"},
    "person_attribute": {"person_id": "patient"},
    "patient_identifier": {"patient_id": "patient"},
    "encounter": {"patient_id": "patient"},
    "obs": {"person_id": "patient", "encounter_id": "encounter"},
    "visit": {"patient_id": "patient"},
    "patient_program": {"patient_id": "patient"},
    "patient_state": {
        "patient_program_id": "patient_program",
        "state": "program_workflow_state",
    },
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def check_schema(
    table: str, actual_schema: StructType, schemas: Mapping[str, StructType] = SCHEMAS
) -> None:
    """Raise a :class:`SchemaError` listing every missing column and type mismatch. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    expected_types = {
        field.name: field.dataType.simpleString() for field in schemas[table]
    }
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
