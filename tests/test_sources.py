"""Tests for reading, validating and writing tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from careledger import Database, open_database
from careledger.sources import batch_tables
from careledger.sources.batch_tables import KeyedTable
from careledger.sources.delivery import deliver
from careledger.sources.files import SharedPath
from careledger.sources.manifest import MANIFEST_FILE, UnfinishedOutputError
from careledger.sources.schemas import SCHEMAS, SchemaError
from careledger.sources.scratch import scratch_root
from careledger.sources.snapshot import open_snapshot, write_snapshot
from careledger.sources.validation import load_validated_tables
from careledger.streaming.intake import stream_ingest_obs
from tests.support import assert_same_rows, collect_sorted_tuples, write_tables


def test_schema_mismatch_raises_before_writing_output(spark, awkward, tmp_path):
    visits_df = Database(spark, awkward).table("visit")
    invalid_df = visits_df.drop("date_stopped").withColumn(
        "visit_id", col("visit_id").cast("string")
    )
    with pytest.raises(
        SchemaError,
        match="visit_id should be bigint but is string; date_stopped .* is missing",
    ):
        load_validated_tables(
            spark,
            Database(spark, awkward, {"visit": invalid_df}),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_load_preserves_all_rows_and_extra_columns(spark, awkward, tmp_path):
    visits_df = Database(spark, awkward).table("visit").withColumn("note", lit("kept"))
    load_validated_tables(
        spark, Database(spark, awkward, {"visit": visits_df}), str(tmp_path)
    )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "visit.parquet")
    ).drop("outcome")
    assert_same_rows(
        Database(spark, str(tmp_path)).table("visit").unionByName(quarantined_df),
        visits_df,
    )


def test_override_of_unknown_table_raises(spark):
    with pytest.raises(KeyError, match="encounters"):
        Database(spark, overrides={"encounters": "somewhere"})


def test_snapshot_round_trip(spark, awkward, tmp_path):
    write_snapshot(spark, awkward, str(tmp_path))
    source = Database(spark, awkward)
    snapshot = open_snapshot(spark, str(tmp_path))
    for name in SCHEMAS:
        assert_same_rows(snapshot.table(name), source.table(name))
    facility_obs_df = open_snapshot(spark, str(tmp_path), facility=212).table("obs")
    assert_same_rows(facility_obs_df, source.table("obs").filter("location_id = 212"))
    for file in (tmp_path / "obs.parquet").rglob("part-*"):
        concept_ids = pq.ParquetFile(file).read()["concept_id"].to_pylist()
        assert concept_ids == sorted(concept_ids)


def test_snapshot_supports_empty_tables_and_null_locations(spark, tmp_path):
    source = write_tables(
        tmp_path / "in",
        visit=[{"visit_id": 1, "patient_id": 1, "date_started": "2018-01-01"}],
    )
    counts_df = write_snapshot(spark, source, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        counts_df.groupBy("n_rows").count(), "n_rows", "count"
    ) == [(0, 8), (1, 1)]
    snapshot = open_snapshot(spark, str(tmp_path / "out"))
    assert (
        snapshot.table("obs").count(),
        collect_sorted_tuples(snapshot.table("visit"), "location_id"),
    ) == (0, [(None,)])


def test_open_snapshot_rejects_missing_or_truncated_manifest(spark, tmp_path):
    with pytest.raises(UnfinishedOutputError):
        open_snapshot(spark, str(tmp_path))
    # The JSON is deliberately truncated to simulate a crash mid-write.
    (tmp_path / MANIFEST_FILE).write_text('{"job": "write_sn')
    with pytest.raises(UnfinishedOutputError):
        open_snapshot(spark, str(tmp_path))


def test_run_resumes_only_if_incomplete_with_same_settings_and_inputs(spark, tmp_path):
    source = write_tables(tmp_path / "in")

    def run_job(n_rows: int, setting: str, finish: bool) -> int:
        db = open_database(spark, source, "visit")
        with suppress(InterruptedError), deliver(
            db, ["visit"], str(tmp_path / "out"), "job", setting
        ) as delivery:
            output_count = delivery.write("numbers", spark.range(n_rows)).count()
            if not finish:
                raise InterruptedError
        return output_count

    assert run_job(1, "a", finish=False) == 1
    assert run_job(2, "a", finish=False) == 1
    assert run_job(3, "b", finish=False) == 3
    write_tables(tmp_path / "in", visit=[{"visit_id": 1}])
    assert run_job(4, "b", finish=True) == 4
    assert run_job(5, "b", finish=True) == 5


def test_job_does_not_overwrite_its_input(spark, tmp_path):
    source = write_tables(tmp_path / "in")
    with pytest.raises(ValueError, match="source folder"):
        write_snapshot(spark, source, f"file://{source}/")
    db_with_override = Database(
        spark, write_tables(tmp_path / "other"), {"visit": f"{source}/visit.parquet"}
    )
    with pytest.raises(ValueError, match="input"):
        load_validated_tables(spark, db_with_override, source)
    with pytest.raises(ValueError, match="source folder"):
        stream_ingest_obs(spark, source, source)
    assert all(
        path.is_file() and path.suffix == ".parquet"
        for path in (tmp_path / "in").iterdir()
    )


def test_job_rejects_unmanaged_directory_and_incomplete_output_of_another_job(
    spark, awkward, tmp_path
):
    with pytest.raises(FileExistsError):
        write_snapshot(spark, awkward, write_tables(tmp_path / "foreign"))
    with suppress(InterruptedError), deliver(
        Database(spark), (), str(tmp_path / "out"), "other_job"
    ):
        raise InterruptedError
    with pytest.raises(UnfinishedOutputError, match="other_job"):
        write_snapshot(spark, awkward, str(tmp_path / "out"))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_writes_are_idempotent_per_label_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_AFTER", 1)

    def make_df(*rows: tuple):
        columns = {
            name: pa.array(column, pa.int64())
            for name, column in zip(("owner", "item", "value"), zip(*rows))
        }
        return spark.createDataFrame(pa.table(columns))

    def open_table() -> KeyedTable:
        table_path = SharedPath(spark, str(tmp_path))
        return KeyedTable(
            spark,
            table_path,
            make_df((1, 1, 1)).schema,
            ["owner", "item"],
            col("owner"),
        )

    open_table().upsert(
        "first", make_df((1, 1, 10), (None, 1, 10), (None, 2, 20), (None, 3, 30))
    )
    open_table().replace(
        "second",
        make_df((None, 1, 10), (None, 2, 21)),
        within=make_df((None, 0, 0)).select("owner"),
    )
    open_table().upsert("third", make_df((2, 1, 40)))
    open_table().upsert("first", make_df((1, 1, 99)))

    table = open_table()
    assert collect_sorted_tuples(table.read(), "owner", "item", "value") == [
        (None, 1, 10),
        (None, 2, 21),
        (1, 1, 10),
        (2, 1, 40),
    ]
    assert table.versions.read_batch("second").filter("item = 1").isEmpty()
    # Only the partition written by two batches was compacted.
    assert {
        path.rpartition("/")[2] for path in table.versions.superseded_folders()
    } == {"partition=4095"}
    assert len(table.versions.superseded_folders()) == 2

    table.replace(
        "emptied",
        make_df((2, 1, 40)).limit(0),
        within=make_df((2, 0, 0)).select("owner"),
    )
    table.upsert("after", make_df((3, 1, 50)))
    assert collect_sorted_tuples(open_table().read().dropna(), "owner", "value") == [
        (1, 10),
        (3, 50),
    ]


@contextmanager
def jvm_zone(spark, name: str) -> Iterator[None]:
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(name))
    try:
        yield
    finally:
        timezone_cls.setDefault(original_timezone)
