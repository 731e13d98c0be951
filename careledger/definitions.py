"""Reference SQL definitions of the job outputs.

Each package stores them in its ``sql`` directory, one file per result. They are written for DuckDB, over views named
after the tables and with the jobs' default parameters. They favour readability over scalability, so they serve as
both documentation and an independent check. A ``${name}`` placeholder expands to the query in the file of that name.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def defined_results() -> dict[str, Path]:
    """Return a mapping from result name to SQL definition file."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def sql_definition(name: str) -> str:
    """Return the SQL query for ``name``, with placeholders expanded recursively."""
    template = Template(defined_results()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: sql_definition(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
