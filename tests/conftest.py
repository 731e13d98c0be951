"""Shared fixtures: the Spark session and the two datasets that most tests use."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from careledger import build_session
from careledger.catalog import jobs
from careledger.operators.key_filter import BROADCAST_ROWS_SETTING
from careledger.operators.skew import HOT_KEY_ROWS_SETTING
from careledger.sources.database import SMALL_TABLE_BYTES_SETTING
from tests.awkward_records import STATE_DICTIONARY, generate_edge_case_records
from tests.support import ClinicBuilder, collect_sorted_tuples, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        # Test runs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # This time zone had DST transitions at midnight, which exposes code that treats local times as instants.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark: SparkSession) -> SparkSession:
    """Return a session with low thresholds, so small tables exercise hot-key, multi-task and multi-batch code paths."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "6")
    session.conf.set(BROADCAST_ROWS_SETTING, "2")
    session.conf.set(SMALL_TABLE_BYTES_SETTING, "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small edge-case tables with ties, nulls, boundary timestamps and dangling foreign keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_records(seed=1)
    )


@pytest.fixture
def clinic() -> ClinicBuilder:
    """Return a builder for facility 418 with only the workflow state lookup table populated."""
    clinic = ClinicBuilder(418)
    clinic.tables["program_workflow_state"] = STATE_DICTIONARY
    return clinic


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> dict[str, DataFrame]:
    """Spy on Spark's Parquet writes during the test, mapping each output path to the DataFrame written there."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str, **options: object) -> None:
        dfs_by_path[path] = writer._df
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return dfs_by_path


@pytest.fixture
def results(
    spark: SparkSession, clinic: ClinicBuilder, tmp_path: Path
) -> Callable[..., list[tuple]]:
    """Return a function that runs a job on the clinic's records and collects the given columns as sorted tuples."""

    def run_job(job: str, columns: str, **options: object) -> list[tuple]:
        return collect_sorted_tuples(
            jobs()[job](spark, clinic.write(tmp_path), **options), *columns.split()
        )

    return run_job
