"""Tests that streaming jobs match their batch results regardless of input file boundaries or restarts."""

from __future__ import annotations

import os
import random
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, nullif

from careledger.catalog import jobs
from careledger.sources.batch_tables import (
    MAX_PARTITIONS,
    PAGE_ROWS,
    KeyedTable,
    by_hash,
    by_range,
)
from careledger.sources.files import SharedPath
from careledger.streaming import pickups
from careledger.streaming.intake import stream_void_duplicates
from careledger.streaming.pickups import (
    stream_missed_pickup_alerts,
    stream_pickup_appointments,
)
from tests.support import (
    ClinicBuilder,
    make_arrow_table,
    assert_matches_definition,
    count_scanned_rows,
    collect_sorted_tuples,
)

STREAMED_TABLES = {
    "stream_ingest_obs": ["obs"],
    "stream_void_duplicates": ["encounter"],
    "stream_identifier_collisions": ["patient_identifier"],
    "stream_pickup_appointments": ["encounter", "obs"],
    "stream_missed_pickup_alerts": ["obs"],
    "stream_daily_activity": ["encounter"],
    "stream_attendance_sessions": ["encounter"],
    "stream_current_state": ["patient_state"],
}


class StreamingSource:
    """A test database that splits each streamed table into three files and delivers them incrementally."""

    def __init__(
        self,
        source: str,
        folder: Path,
        tables: list[str],
        sort_by_date_created: bool = False,
    ) -> None:
        self.folder = folder
        self.waiting: dict[str, list[pa.Table]] = {}
        folder.mkdir()
        for path in Path(source).glob("*.parquet"):
            if path.stem not in tables:
                (folder / path.name).symlink_to(path)
                continue
            rows = pq.read_table(path)
            shuffled = rows.take(
                random.Random(0).sample(range(rows.num_rows), rows.num_rows)
            )
            rows = (
                shuffled.sort_by("date_created") if sort_by_date_created else shuffled
            )
            chunk_size = rows.num_rows // 3 + 1
            self.waiting[path.stem] = [
                rows.slice(offset, chunk_size)
                for offset in range(0, rows.num_rows, chunk_size)
            ]
            (folder / path.name).mkdir()

    def deliver(self, n_files: int) -> str:
        for table, chunks in self.waiting.items():
            for _ in range(n_files):
                write_stream_file(self.folder, table, chunks.pop(0))
        return str(self.folder)


def write_stream_file(folder: Path, table: str, rows: pa.Table) -> None:
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(rows, table_dir / f"{file_index}.parquet")
    os.utime(table_dir / f"{file_index}.parquet", (1_600_000_000 + file_index,) * 2)


def delete_last_commits(output: Path) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash just before the batch was committed."""
    for commits_dir in output.glob("_checkpoint*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def replayed(spark, awkward, tmp_path_factory) -> dict[str, Future]:
    """Run all streams concurrently: process two batches, restart, replay the second, then process a third."""

    def run_with_replay(name: str, folder: Path) -> DataFrame:
        source = StreamingSource(
            awkward,
            folder / "in",
            STREAMED_TABLES[name],
            name == "stream_pickup_appointments",
        )
        jobs()[name](spark, source.deliver(2), str(folder / "out"), files_per_batch=1)
        delete_last_commits(folder / "out")
        return jobs()[name](
            spark, source.deliver(1), str(folder / "out"), files_per_batch=1
        )

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_with_replay, name, tmp_path_factory.mktemp(name))
            for name in STREAMED_TABLES
        }
    return futures


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_with_replayed_batch_matches_sql_definition(replayed, awkward, name):
    assert_matches_definition(replayed[name].result(), awkward, name)


def test_failure_between_table_writes_within_batch_loses_no_data(
    spark, awkward, tmp_path, monkeypatch
):
    def raise_interrupted(*_: object) -> None:
        raise InterruptedError

    source = StreamingSource(awkward, tmp_path / "in", ["encounter"])
    output = str(tmp_path / "out")
    assert stream_void_duplicates(spark, source.deliver(0), output).isEmpty()
    stream_void_duplicates(spark, source.deliver(1), output)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        stream_void_duplicates(spark, source.deliver(1), output)
    void_list_df = stream_void_duplicates(spark, source.deliver(1), output)
    assert_matches_definition(void_list_df, awkward, "stream_void_duplicates")


def test_small_batch_reads_only_affected_partitions(spark, tmp_path):
    def write_encounters(*encounters: tuple[int, str]) -> None:
        base_row = {"patient_id": 1, "encounter_type": 18}
        rows = [
            {**base_row, "encounter_id": encounter_id, "encounter_datetime": day}
            for encounter_id, day in encounters
        ]
        write_stream_file(
            tmp_path / "in", "encounter", make_arrow_table("encounter", rows)
        )

    write_encounters(
        *(
            (year * 2**20 + offset, f"{year}-01-01")
            for year in range(2010, 2019)
            for offset in (0, 1)
        )
    )
    stream_void_duplicates(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    # Temporarily corrupt all pre-2018 output files so the next batch fails if it reads them.
    original_bytes = {
        path: path.read_bytes() for path in (tmp_path / "out").rglob("part-*.parquet")
    }
    older_files = [
        path
        for path in original_bytes
        if pq.ParquetFile(path).read()["encounter_datetime"][0].as_py().year < 2018
    ]
    assert len(older_files) == 16
    for path in older_files:
        path.write_bytes(bytes(len(original_bytes[path])))

    write_encounters((2018 * 2**20, "2018-01-01"), (2018 * 2**20 + 2, "2018-01-01"))
    void_list_df = stream_void_duplicates(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    for path in older_files:
        path.write_bytes(original_bytes[path])
    expected = [*(year * 2**20 for year in range(2010, 2019)), 2018 * 2**20 + 1]
    assert collect_sorted_tuples(void_list_df, "encounter_id") == [
        (encounter_id,) for encounter_id in expected
    ]


@pytest.mark.parametrize("n_rows", [100_000, 1_000_000])
def test_lookup_scans_at_most_one_page_per_key_regardless_of_table_size(
    spark, tmp_path, n_rows
):
    df = spark.range(n_rows).select(
        nullif(format_string("it's %d", "id"), lit("it's 0")).alias("key"), "id"
    )
    table = KeyedTable(
        spark, SharedPath(spark, str(tmp_path)), df.schema, ["key"], by_hash("key")
    )
    table.upsert("history", df)
    lookup_ids = range(0, n_rows, n_rows // 50)
    matched_df = table.read(within=df.filter(col("id").isin(*lookup_ids)).select("key"))
    assert collect_sorted_tuples(matched_df, "id") == [*zip(lookup_ids)]
    assert count_scanned_rows(matched_df) <= len(lookup_ids) * PAGE_ROWS


def test_central_id_blocks_map_to_distinct_partitions(spark):
    ids_df = spark.range(1, 81).select((col("id") * 2**32 + 30_000).alias("id"))
    assert ids_df.select(by_range("id") % MAX_PARTITIONS).distinct().count() == 80


def test_late_obs_is_recovered_without_joining_unrelated_encounters(
    spark, tmp_path, monkeypatch
):
    def write_batch(
        encounter_ids: range, obs_encounter_ids: range, date_created: str
    ) -> None:
        base_row = {
            "patient_id": 1,
            "encounter_type": 18,
            "concept_id": 5096,
            "value_datetime": "2019-01-01",
        }
        for table, ids in (("encounter", encounter_ids), ("obs", obs_encounter_ids)):
            rows = [
                base_row | {"encounter_id": encounter_id, "date_created": date_created}
                for encounter_id in ids
            ]
            write_stream_file(tmp_path / "in box", table, make_arrow_table(table, rows))

    def spy_on_join(encounters: DataFrame, obs: DataFrame, *args: object) -> DataFrame:
        if not encounters.isStreaming:
            join_input_counts.append((encounters.count(), obs.count()))
        return original_join(encounters, obs, *args)

    join_input_counts = []
    original_join = pickups._appointments
    monkeypatch.setattr(pickups, "_appointments", spy_on_join)
    write_batch(range(500), range(1, 500), "2018-01-01")
    write_batch(range(500, 1000), range(500, 1000), "2018-06-01")
    write_batch(range(1000, 1001), range(1000, 1001), "2018-06-02")
    write_batch(range(0), range(1), "2018-01-02")
    result_df = stream_pickup_appointments(
        spark, str(tmp_path / "in box"), str(tmp_path / "out"), files_per_batch=1
    )
    assert collect_sorted_tuples(result_df, "encounter_id") == [*zip(range(1001))]
    assert join_input_counts == [(1, 1)]


def test_appointments_behind_the_watermark_are_recovered(
    spark, awkward, tmp_path, caplog
):
    for table in ("encounter", "obs"):
        rows = pq.read_table(f"{awkward}/{table}.parquet")
        location_ids = rows["location_id"].fill_null(0).to_numpy()
        for mask in (
            location_ids == 418,
            location_ids == 212,
            (location_ids != 418) & (location_ids != 212),
        ):
            write_stream_file(tmp_path / "in", table, rows.filter(mask))
    for _ in range(2):
        result_df = stream_pickup_appointments(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
        )
        assert_matches_definition(result_df, awkward, "stream_pickup_appointments")
    assert caplog.text.count("came too late") == 1


def test_encounter_created_at_unix_epoch_produces_appointment(spark, tmp_path):
    clinic = ClinicBuilder(418)
    appointment_obs = {
        "concept_id": 5096,
        "value_datetime": "2018-02-01",
        "date_created": "1970-01-01",
    }
    clinic.form(1, 18, "2018-01-01", appointment_obs, date_created="1970-01-01")
    assert stream_pickup_appointments(spark, clinic.write(tmp_path)).count() == 1


def test_alert_fires_when_overdue_and_is_retracted_by_late_arriving_data(
    spark, tmp_path
):
    def write_pickup(pickup_date: str, due_date: str | None) -> None:
        obs_row = {
            "person_id": 1,
            "concept_id": 5096,
            "obs_datetime": pickup_date,
            "value_datetime": due_date,
        }
        write_stream_file(tmp_path / "in", "obs", make_arrow_table("obs", [obs_row]))

    def collect_alerts(as_of: str) -> list[tuple]:
        alerts_df = stream_missed_pickup_alerts(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), as_of=as_of
        )
        return collect_sorted_tuples(alerts_df, "alert_day", "returned_on")

    write_pickup("2018-01-01", "2018-02-01")
    assert collect_alerts("2018-02-04") == []
    assert collect_alerts("2018-02-05") == [(date(2018, 2, 5), None)]
    write_pickup("2018-02-04", None)
    assert collect_alerts("2018-02-05") == []
