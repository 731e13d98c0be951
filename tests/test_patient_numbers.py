"""Test resolution of duplicate patient identifiers. All identifiers are synthetic."""

from __future__ import annotations

import pytest

from careledger import Database
from careledger.audits.duplicates import duplicate_identifiers
from careledger.identity.numbers import resolve_shared_identifiers
from careledger.sources.delivery import OutputWriter
from tests.support import ClinicBuilder, run_sql, collect_sorted_tuples


def test_deduplicates_identifiers_without_reissuing_on_restart(
    spark, tmp_path, monkeypatch
):
    clinic = ClinicBuilder(418)
    output_dir = str(tmp_path / "out")
    original_write = OutputWriter.write
    for birthdate in ("1980-01-01", "1980-01-01", "1990-01-01", "1991-01-01", None):
        clinic.patient(birthdate=birthdate)
    identifiers = [
        (1, "a1"),
        (2, "A1 "),
        (3, "A1"),
        (3, "PENDING"),
        (4, "pending"),
        (4, "B2"),
        (5, "0000"),
        (77, "A1"),
    ]
    for patient_id, identifier in identifiers:
        clinic.add(
            "patient_identifier",
            patient_id=patient_id,
            identifier=identifier,
            identifier_type=2,
        )
    clinic.add(
        "patient_identifier",
        patient_id=2,
        identifier="r1-1",
        identifier_type=3,
        voided=1,
    )
    source_dir = clinic.write(tmp_path / "in")

    def write_or_interrupt(writer: OutputWriter, name: str, *args: object) -> object:
        if name == "patient_identifier":
            raise InterruptedError
        return original_write(writer, name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputWriter, "write", write_or_interrupt)
        resolve_shared_identifiers(spark, source_dir, output_dir)
    changes_df = resolve_shared_identifiers(spark, source_dir, output_dir)

    assert collect_sorted_tuples(changes_df, *changes_df.columns) == [
        (1, 1, "A1", "kept", False, None),
        (2, 1, "A1", "repeat", False, None),
        (3, 3, "A1", "clash", True, "R2-1"),
        (4, 3, "PENDING", "placeholder", True, "R2-1"),
        (5, 4, "PENDING", "placeholder", False, None),
        (8, 77, "A1", "clash", True, "R2-2"),
    ]
    stored = run_sql(output_dir, "FROM patient_identifier ORDER BY 1").to_pydict()
    assert stored["patient_identifier_id"] == [*range(1, 12)]
    assert stored["patient_id"] == [1, 1, 3, 3, 4, 4, 5, 77, 1, 3, 77]
    assert stored["voided"] == [0, 1, 1, 1, 1, 0, 0, 1, 1, 0, 0]
    assert duplicate_identifiers(spark, Database(spark, output_dir)).isEmpty()
