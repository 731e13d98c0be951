"""Test helpers for building small tables and comparing results against reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from careledger.definitions import sql_definition
from careledger.session import settings_for_now
from careledger.sources.schemas import SCHEMAS

Record = Mapping[str, object]

_DEFAULTS = {"voided": 0, "date_created": "2019-01-01"}


def on(day_offset: int) -> date:
    """Return the date ``day_offset`` days after 1 January 2018."""
    return date(2018, 1, 1) + timedelta(day_offset)


def at(day_offset: int) -> str:
    """Return the date from :func:`on` as an ISO string, parsed as midnight in timestamp columns."""
    return on(day_offset).isoformat()


def make_arrow_table(name: str, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from partial rows, parsing ISO dates and filling missing columns with defaults or null."""
    schema = to_arrow_schema(SCHEMAS[name])

    def coerce_value(field: pa.Field, value: object) -> object:
        if isinstance(value, str) and pa.types.is_temporal(field.type):
            return (date if pa.types.is_date(field.type) else datetime).fromisoformat(
                value
            )
        return value

    records = [
        {
            field.name: coerce_value(field, {**_DEFAULTS, **row}.get(field.name))
            for field in schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class ClinicBuilder:
    """Builds synthetic patient records for one facility, assigning sequential IDs in insertion order."""

    def __init__(self, location: int) -> None:
        self.location = location
        self.tables: dict[str, list[dict]] = {name: [] for name in SCHEMAS}

    def add(self, table: str, **columns: object) -> int:
        row_id = len(self.tables[table]) + 1
        self.tables[table].append(
            {f"{table}_id": row_id, "location_id": self.location, **columns}
        )
        return row_id

    def patient(self, **columns: object) -> int:
        return self.add("patient", **columns)

    def form(
        self,
        patient: int,
        encounter_type: int,
        timestamp: str | None,
        *observations: Record,
        **columns: object,
    ) -> int:
        encounter_id = self.add(
            "encounter",
            patient_id=patient,
            encounter_type=encounter_type,
            encounter_datetime=timestamp,
            **columns,
        )
        for obs in observations:
            self.add(
                "obs",
                **{
                    "encounter_id": encounter_id,
                    "person_id": patient,
                    "obs_datetime": timestamp,
                    **obs,
                },
            )
        return encounter_id

    def pickup(
        self, patient: int, timestamp: str | None, *due_dates: str, **columns: object
    ) -> int:
        observations = (
            {"concept_id": 5096, "value_datetime": due_date} for due_date in due_dates
        )
        return self.form(patient, 18, timestamp, *observations, **columns)

    def enrol(
        self,
        patient: int,
        program: int,
        timestamp: str,
        *states: Record,
        **columns: object,
    ) -> int:
        enrolment_id = self.add(
            "patient_program",
            patient_id=patient,
            program_id=program,
            date_enrolled=timestamp,
            **columns,
        )
        for state in states:
            self.add(
                "patient_state",
                **{
                    "patient_program_id": enrolment_id,
                    "start_date": timestamp[:10],
                    **state,
                },
            )
        return enrolment_id

    def write(self, folder: Path) -> str:
        return write_tables(folder, **self.tables)


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if files := [
                str(file)
                for file in ([path] if path.is_file() else path.rglob("*.parquet"))
            ]:
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet({files})")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a small tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    sortable_fields = (
        field for field in actual.schema if not pa.types.is_nested(field.type)
    )
    floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} should be {expected_row}"


def assert_matches_definition(
    actual: DataFrame | pa.Table, folder: str | Path, name: str
) -> None:
    """Assert that the named SQL definition returns a non-empty result that matches ``actual``."""
    expected = run_sql(folder, sql_definition(name))
    assert expected.num_rows > 0, f"these tables give {name} nothing to show"
    assert_same_rows(actual, expected)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as tuples, sorted with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run a query and count the rows written by shuffles whose schema contains ``column``."""
    matching_nodes = [
        node
        for node in _run_and_find_plan_nodes(df, "Exchange")
        if column in node.schema().catalogString()
    ]
    assert matching_nodes
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in matching_nodes
    )


def count_total_shuffled_rows(queries: Iterable[DataFrame], column: str) -> int:
    """Like :func:`count_shuffled_rows`, but sum over several queries and allow those that never shuffle ``column``."""
    shuffles = (
        node for df in queries for node in _run_and_find_plan_nodes(df, "Exchange")
    )
    matching_nodes = (
        node for node in shuffles if column in node.schema().catalogString()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in matching_nodes
    )


def count_total_broadcast_rows(queries: Iterable[DataFrame], column: str) -> int:
    """Run the queries and count the rows in broadcasts whose schema contains ``column``."""
    broadcasts = (
        node
        for df in queries
        for node in _run_and_find_plan_nodes(df, "BroadcastExchange")
    )
    matching_nodes = (
        node for node in broadcasts if column in node.schema().catalogString()
    )
    return sum(node.metrics().apply("numOutputRows").value() for node in matching_nodes)


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows read from Parquet files."""
    scans = _run_and_find_plan_nodes(df, "Scan parquet")
    assert scans
    return sum(node.metrics().apply("numOutputRows").value() for node in scans)


def _run_and_find_plan_nodes(df: DataFrame, node_name: str) -> list:
    def walk_plan(node: object) -> Iterator:
        yield node
        children = node.children()
        for i in range(children.size()):
            yield from walk_plan(children.apply(i))

    with settings_for_now(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = df.select("*")
        query.collect()
    return [
        node
        for node in walk_plan(query._jdf.queryExecution().executedPlan())
        if node.nodeName().strip() == node_name
    ]
