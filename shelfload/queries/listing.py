"""Registry of built-in jobs for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfload.queries import (
    csv_files,
    estimates,
    keys,
    loads,
    maintenance,
    predictions,
    profiles,
    quality,
    reports,
    streams,
)

JOB_MODULES = (
    csv_files,
    loads,
    keys,
    profiles,
    maintenance,
    quality,
    reports,
    streams,
    estimates,
    predictions,
)


def list_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
