"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from steadydose.plans import (
    behaviour,
    loading,
    population,
    prediction,
    quality,
    scoring,
    storage,
    streams,
    training,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    quality,
    scoring,
    storage,
    population,
    behaviour,
    training,
    prediction,
    streams,
)


def discover_jobs(modules: Iterable[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` (default: :mod:`steadydose.plans`)."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
