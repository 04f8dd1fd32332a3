"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from geotopics.jobs import (
    answers,
    archives,
    estimates,
    history,
    ingest,
    keywords,
    maps,
    models,
    stores,
    streams,
    tiling,
)

_JOB_MODULES = (
    ingest,
    archives,
    tiling,
    answers,
    stores,
    maps,
    history,
    keywords,
    estimates,
    models,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
