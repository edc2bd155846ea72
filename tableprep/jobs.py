"""Registry of jobs that can be run by name from the command line."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tableprep import plans, streaming

# A job takes a SparkSession and an input directory, plus an ``output_dir`` if it writes tables.
Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs and return them keyed by name, sorted by module."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda entry: entry[1].__module__))
