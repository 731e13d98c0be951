"""Tests for loading a normalized source database with separate person, workflow and concept name tables."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from careledger.sources.schemas import SOURCE_SCHEMAS, SchemaError
from careledger.sources.source_layout import load_source_database
from tests.support import ClinicBuilder, run_sql, collect_sorted_tuples

UNMERGED_TABLES = {
    "person": [(1, "F", date(1980, 3, 4)), (9, "M", None)],
    "patient": [(1, 0), (2, 1)],
    "program_workflow": [(10, 1)],
    "program_workflow_state": [(1, 10, 6269), (2, 10, 1707), (3, 77, 1366)],
    "concept_name": [
        (6269, "Activo no programa "),
        (6269, "ACTIVE"),
        (6269, "ACTIVE"),
        (1707, None),
        (5096, "OTHER"),
    ],
}


def test_load_source_database_is_idempotent_and_reports_missing_references(
    spark, tmp_path
):
    clinic = ClinicBuilder(418)
    output = tmp_path / "out"
    clinic.enrol(1, 1, "2015-03-01", {"state": 1}, {"state": 2})
    clinic.tables["obs"] = [{"person_id": 1, "concept_id": 5573}] * 2
    source = clinic.write(tmp_path / "in")
    table_paths = {name: str(tmp_path / f"{name}.parquet") for name in UNMERGED_TABLES}
    for name, rows in UNMERGED_TABLES.items():
        pq.write_table(
            pa.table([*zip(*rows)], to_arrow_schema(SOURCE_SCHEMAS[name])),
            table_paths[name],
        )

    load_source_database(spark, source, str(output), table_paths)
    loaded_df = load_source_database(spark, source, str(output), table_paths)

    expected = [
        (1, "F", date(1980, 3, 4), 0, 2, "ACTIVO NO PROGRAMA"),
        (2, None, None, 1, 0, ""),
    ]
    assert collect_sorted_tuples(loaded_df, *loaded_df.columns) == expected
    states = run_sql(output, "FROM program_workflow_state ORDER BY 1").to_pydict()
    assert states["program_id"] == [1, 1, None]
    assert states["concept_names"] == [["ACTIVE", "Activo no programa "], None, None]
    assert run_sql(output, "FROM obs").num_rows == 2
    problems_df = spark.read.parquet(str(output / "load_problems.parquet"))
    assert collect_sorted_tuples(problems_df, "problem", "row_id") == [
        ("no_person", 2),
        ("no_workflow", 3),
    ]

    with pytest.raises(FileNotFoundError, match="person"):
        load_source_database(spark, source)
    with pytest.raises(SchemaError, match="gender"):
        load_source_database(
            spark, source, tables=table_paths | {"person": table_paths["patient"]}
        )
