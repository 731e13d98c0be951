"""Test the command-line interface."""

from __future__ import annotations

import pytest

from careledger import cli
from careledger.catalog import jobs
from careledger.listings.patients import address_book
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_options_match_job_parameters():
    arguments = "care_register records --facility 7 --end 2018-01-31 --exclude-abandoned --label-priority A B"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.source, options.facility, options.start, options.end) == (
        "records",
        7,
        "2010-09-21",
        "2018-01-31",
    )
    assert (options.exclude_abandoned, options.label_priority) == (True, ["A", "B"])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs())


def test_result_is_printed_to_stdout(awkward, capsys):
    cli.main(["count_by_location", awkward])
    assert "n_encounters" in capsys.readouterr().out


def test_table_path_can_be_overridden(awkward):
    with pytest.raises(SystemExit, match="table visit"):
        cli.main(
            [
                "load_validated_tables",
                awkward,
                "--overrides",
                f"visit={awkward}/patient.parquet",
            ]
        )


def test_invalid_source_directory_reports_missing_table(tmp_path):
    with pytest.raises(SystemExit, match="no table encounter"):
        cli.main(["count_by_location", str(tmp_path)])


def test_csv_preserves_quotes_line_breaks_and_spaces(spark, awkward, tmp_path):
    cli.main(
        ["address_book", awkward, "--save", str(tmp_path / "book"), "--format", "csv"]
    )
    expected_df = address_book(spark, awkward).replace("", None)
    saved_df = spark.read.csv(
        str(tmp_path / "book"),
        expected_df.schema,
        header=True,
        escape='"',
        multiLine=True,
    )
    assert_same_rows(saved_df.replace("", None), expected_df)
