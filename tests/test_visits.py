"""Tests for visit lookup parsing and the auxiliary tables written by the visit jobs."""

from __future__ import annotations

import pytest

from careledger.reports.visits import build_visits, classify_visits
from careledger.sources.visit_lookup import load_visit_mapping
from tests.awkward_records import VISIT_LOOKUP
from tests.support import ClinicBuilder, assert_same_rows, collect_sorted_tuples


@pytest.fixture
def lookup_file(tmp_path) -> str:
    path = tmp_path / "lookup.txt"
    path.write_bytes(VISIT_LOOKUP.encode())
    return str(path)


def test_parses_lookup_file_and_reports_malformed_lines(spark, lookup_file, tmp_path):
    lookup_df = load_visit_mapping(spark, lookup_file, str(tmp_path / "out"))
    assert collect_sorted_tuples(lookup_df, *lookup_df.columns) == [
        (5, 40, ",", ","),
        (6, 3, "a", "later"),
        (6, 5, "a: b", "first"),
        (9, 1, "child", "other"),
        (9, 3, "child", "later"),
        (18, 41, "drugs", "refill"),
        (21, 43, "field", ""),
        (21, 44, "field", None),
    ]
    skipped_df = spark.read.parquet(str(tmp_path / "out" / "skipped_lines.parquet"))
    assert {row.line for row in skipped_df.collect()} == {
        "form:visit",
        "32:?, book:book",
        "1234567890:1,long:long",
        "\t7:1,a:b",
    }


def test_classifies_first_followup_separately_and_reports_unmapped_types(
    spark, lookup_file, tmp_path
):
    clinic = ClinicBuilder(418)
    for encounter_type, encounter_date in (
        (6, None),
        (9, "2018-02-01"),
        (6, "2018-01-01"),
        (18, "2018-03-01"),
        (35, "2018-04-01"),
    ):
        clinic.form(1, encounter_type, encounter_date)
    classified_df = classify_visits(
        spark, clinic.write(tmp_path / "in"), str(tmp_path / "out"), lookup_file
    )
    assert collect_sorted_tuples(classified_df, "encounter_id", "visit_type") == [
        (1, 3),
        (2, 3),
        (3, 5),
        (4, 41),
        (5, None),
    ]
    unmapped_df = spark.read.parquet(str(tmp_path / "out" / "unmapped_types.parquet"))
    assert collect_sorted_tuples(unmapped_df, "encounter_type", "n_encounters") == [
        (35, 1)
    ]


def test_visit_ids_are_unique_and_match_visit_encounters(
    spark, crowded_spark, awkward, tmp_path
):
    build_visits(spark, awkward, str(tmp_path / "first"))
    build_visits(crowded_spark, awkward, str(tmp_path / "second"))
    visits_df = spark.read.parquet(str(tmp_path / "first" / "visits.parquet"))
    visit_encounters_df = spark.read.parquet(
        str(tmp_path / "second" / "visit_encounters.parquet")
    )
    encounter_counts_df = (
        visit_encounters_df.groupBy("visit_id").count().toDF("visit_id", "n_encounters")
    )
    assert_same_rows(visits_df.select("visit_id", "n_encounters"), encounter_counts_df)
