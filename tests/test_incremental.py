"""Test tables that are updated incrementally in batches."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from careledger import Database
from careledger.incremental.encounter_changes import (
    CHANGE_SCHEMA,
    CentralEncounters,
    merge_encounter_changes,
)
from careledger.incremental.pickup_summary import PickupSummary, refresh_pickup_summary
from careledger.sources.batch_tables import KeyedTable
from tests.support import assert_matches_definition, collect_sorted_tuples


@pytest.fixture(scope="module")
def changes(spark) -> DataFrame:
    change_log = (
        (1, "2017-12-31", False),
        (1, "2018-02-20", True),
        (2, "2018-01-31 23:59:59.999999", True),
        (2, "2018-01-31 23:59:59.999999", False),
        (3, "2018-02-01", False),
        (4, "2018-03-01", False),
        (4, "2018-03-01 00:00:00.000001", True),
    )
    rows = [
        dict(
            zip(
                CHANGE_SCHEMA.names,
                (
                    encounter_id,
                    1,
                    18,
                    None,
                    None,
                    int(is_update),
                    datetime.fromisoformat(time),
                    is_update,
                ),
            )
        )
        for encounter_id, time, is_update in change_log
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), CHANGE_SCHEMA)


def test_merge_resumes_partially_processed_month(spark, changes, tmp_path):
    partial_df = merge_encounter_changes(
        spark, changes, "2018-01-01", "2018-02-10", str(tmp_path)
    )
    assert collect_sorted_tuples(partial_df, "encounter_id", "voided") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    recent_changes_df = changes.filter("changed_at >= '2018-02-01'")
    final_df = merge_encounter_changes(
        spark, recent_changes_df, "2018-01-01", "2018-03-01", str(tmp_path)
    )
    assert collect_sorted_tuples(final_df, "encounter_id", "voided") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_late_arriving_change_is_merged(spark, changes, tmp_path):
    log_dir = str(tmp_path / "log")
    output_dir = str(tmp_path / "out")
    changes.filter("encounter_id <> 2").coalesce(1).write.parquet(log_dir)
    partial_df = merge_encounter_changes(
        spark, log_dir, "2018-01-01", "2018-02-10", output_dir
    )
    assert collect_sorted_tuples(partial_df, "encounter_id", "voided") == [
        (1, 0),
        (3, 0),
    ]
    changes.filter("encounter_id = 2").coalesce(1).write.mode("append").parquet(log_dir)
    final_df = merge_encounter_changes(
        spark, log_dir, "2018-01-01", "2018-03-01", output_dir
    )
    assert collect_sorted_tuples(final_df, "encounter_id", "voided") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_refresh_processes_only_late_arriving_facility_file(
    spark, awkward, tmp_path, monkeypatch
):
    encounters = pq.read_table(f"{awkward}/encounter.parquet")
    input_dir = tmp_path / "in" / "encounter.parquet"
    late_mask = encounters["location_id"].fill_null(0).to_numpy() == 212
    input_dir.mkdir(parents=True)
    pq.write_table(encounters.filter(~late_mask), input_dir / "others.parquet")
    refresh_pickup_summary(
        spark, str(input_dir.parent), str(tmp_path / "out"), ["2018-01-01"]
    )

    def add_late_rows(summary: PickupSummary, label: str, batch_df: DataFrame) -> None:
        assert collect_sorted_tuples(
            batch_df.select("location_id").distinct(), "location_id"
        ) == [(212,)]
        original_add(summary, label, batch_df)

    original_add = PickupSummary.add
    monkeypatch.setattr(PickupSummary, "add", add_late_rows)
    pq.write_table(encounters.filter(late_mask), input_dir / "212.parquet")
    refreshed_df = refresh_pickup_summary(
        spark, str(input_dir.parent), str(tmp_path / "out"), ["2018-01-01"]
    )
    assert_matches_definition(refreshed_df, awkward, "refresh_pickup_summary")


def test_changes_can_be_replayed_in_any_order(spark, changes, tmp_path):
    central_table = CentralEncounters(spark, str(tmp_path))
    central_table.merge("updates", changes.filter("is_update"))
    central_table.merge("everything", changes)
    central_table.merge("inserts", changes.filter("NOT is_update"))
    assert collect_sorted_tuples(central_table.read(), "encounter_id", "voided") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 1),
    ]


def test_overlapping_and_interrupted_batches_count_rows_exactly_once(
    spark, awkward, tmp_path, monkeypatch
):
    def fail_upsert(*_: object) -> None:
        raise InterruptedError

    def add_batch(label: str, condition: str) -> None:
        PickupSummary(spark, str(tmp_path)).add(
            label, Database(spark, awkward).table("encounter").filter(condition)
        )

    add_batch("recent", "date_created >= '2018-01-01'")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        add_batch("older", "date_created < '2018-06-01'")
    add_batch("sent-again", "date_created < '2018-06-01'")
    add_batch("recent", "true")
    assert_matches_definition(
        PickupSummary(spark, str(tmp_path)).read(), awkward, "refresh_pickup_summary"
    )
