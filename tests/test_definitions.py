"""Test that every job with a SQL definition matches it exactly on the sample and edge-case tables.

The edge-case runs lower the hot key threshold to a few rows, so both skew-handling code paths are also checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from careledger.catalog import jobs
from careledger.definitions import defined_results
from tests.support import assert_matches_definition

DEFINED_JOBS = sorted(jobs().keys() & defined_results())


@pytest.fixture(scope="module")
def results(
    request, spark, crowded_spark, sample, awkward
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, since single-threaded query planning dominates small jobs."""
    args_by_dataset = {"sample": (spark, sample), "awkward": (crowded_spark, awkward)}

    def run_job(name: str, tables: str) -> pa.Table:
        return jobs()[name](*args_by_dataset[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(request, results, name, tables):
    assert_matches_definition(
        results[name, tables].result(), request.getfixturevalue(tables), name
    )
