"""Tests for the research extract. All secrets used here are dummy values."""

from __future__ import annotations

import hmac

import pyarrow as pa

from careledger.definitions import sql_definition
from careledger.functions.pseudonyms import Pseudonymizer
from careledger.plans.research import EXTRACT_TABLES, research_extract
from tests.support import assert_same_rows, run_sql


def test_pseudonyms_and_date_shifts_are_hmacs_of_namespace_and_id(spark):
    for secret in ("made up", "é" * 70):
        pseudonymizer = Pseudonymizer(secret)
        df = spark.range(-1, 3).select(
            "id", pseudonymizer.of("visit", "id"), pseudonymizer.shift_days("id")
        )
        for row_id, pseudonym, shift in df.collect():
            messages = (
                f"{namespace}:{row_id}".encode() for namespace in ("visit", "shift")
            )
            pseudonym_digest, shift_digest = (
                hmac.digest(secret.encode(), message, "sha256") for message in messages
            )
            assert (pseudonym, shift) == (
                pseudonym_digest.hex()[:32],
                int(shift_digest.hex()[:15], 16) % 365 + 1,
            )


def test_extract_removes_identifiers_and_preserves_relationships_and_intervals(
    crowded_spark, awkward, tmp_path
):
    report = research_extract(
        crowded_spark, awkward, str(tmp_path), "made up"
    ).toArrow()
    assert_same_rows(
        report.drop(["pseudonym", "shift_days"]),
        run_sql(awkward, sql_definition("extracted_histories")),
    )
    assert len(report["shift_days"].unique()) > 10

    for name in EXTRACT_TABLES:
        schema = run_sql(tmp_path / "extract", f"FROM {name}").schema
        assert {field.name for field in schema if field.type == pa.int64()} <= {"state"}
        assert not {"value_text", "birthdate"} & set(schema.names)
    keys_join = f"JOIN '{tmp_path}/private/keys.parquet/*.parquet' k ON k.pseudonym = parent.patient_id"
    zero_shift_join = "JOIN (SELECT patient_id, 0 AS shift_days FROM patient WHERE voided = 0) k USING (patient_id)"
    created_columns = ("parent.date_created", "child.date_created")
    for parent, child, columns in (
        (
            "encounter",
            "obs",
            (
                "encounter_datetime",
                "date_voided",
                "obs_datetime",
                "value_datetime",
                *created_columns,
            ),
        ),
        (
            "patient_program",
            "patient_state",
            ("date_enrolled", "date_completed", "start_date", "end_date"),
        ),
    ):
        restored_dates = ", ".join(
            f"{column} + to_days(shift_days) AS t{i}"
            for i, column in enumerate(columns)
        )
        sql = f"SELECT k.patient_id, {restored_dates} FROM {parent} parent JOIN {child} child USING ({parent}_id) "
        active_filter = " WHERE parent.voided = 0 AND child.voided = 0"
        assert_same_rows(
            run_sql(tmp_path / "extract", sql + keys_join),
            run_sql(awkward, sql + zero_shift_join + active_filter),
        )
