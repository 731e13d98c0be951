"""Command-line interface: ``python -m careledger JOB SOURCE [options]``. Options come from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from careledger.catalog import Job, jobs
from careledger.session import build_session
from careledger.sources.jdbc import Connection
from careledger.sources.manifest import UnfinishedOutputError

# argparse options keyed by type annotation prefix. All other parameters are parsed as strings.
_ARGUMENT_OPTIONS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "Connection": {"type": Connection},
    "Mapping": {
        "type": lambda pair: pair.split("=", 1),
        "nargs": "+",
        "metavar": "NAME=VALUE",
    },
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence": {"nargs": "+"},
}


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``catalog`` (the clinic record jobs by default) and save its result or show the first rows."""
    catalog = catalog or jobs()
    options = vars(build_parser(catalog).parse_args(argv))
    job_name, output_path, file_format, n_rows = (
        options.pop(name) for name in ("job", "save", "format", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    try:
        result = catalog[job_name](build_session(), **options)
    except (ValueError, OSError, UnfinishedOutputError) as error:
        raise SystemExit(f"{job_name}: {error}") from error
    if output_path:
        write_options = {
            "header": True,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result.write.format(file_format).options(**write_options).save(output_path)
    else:
        result.show(n_rows, truncate=False)


def build_parser(catalog: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="careledger", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (catalog or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="a new folder for the returned rows"
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="of --save",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        options = next(
            (
                opts
                for prefix, opts in _ARGUMENT_OPTIONS_BY_TYPE.items()
                if parameter.annotation.startswith(prefix)
            ),
            {},
        )
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )
