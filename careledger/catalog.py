"""Registry of jobs that process clinic records, keyed by name.

A job is a public function that takes ``(spark, source, ...)`` and returns a DataFrame. Jobs defined in the packages
below are discovered automatically and exposed on the command line.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analytics",
    "audits",
    "cohorts",
    "identity",
    "incremental",
    "listings",
    "models",
    "plans",
    "repair",
    "reports",
    "sources",
    "streaming",
)


@cache
def jobs() -> dict[str, Job]:
    """Discover all jobs and return them by name, in package order."""
    registry = {}
    packages = [
        importlib.import_module(f"{__package__}.{name}") for name in JOB_PACKAGES
    ]
    for module_info in (
        info
        for pkg in packages
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    ):
        module_jobs = get_module_jobs(importlib.import_module(module_info.name))
        if duplicate_names := module_jobs.keys() & registry.keys():
            raise ValueError(f"two jobs are called {min(duplicate_names)}")
        registry |= module_jobs
    return registry


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    public_functions = {
        name: function for name, function in functions if not name.startswith("_")
    }
    return {
        name: job
        for name, job in public_functions.items()
        if job.__module__ == module.__name__ and _is_job(job)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )
