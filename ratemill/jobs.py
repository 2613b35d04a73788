"""Registry of the jobs that the CLI can run."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("ratemill.plans", "ratemill.models", "ratemill.streaming")

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name. It takes a session, an input directory and any options."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
