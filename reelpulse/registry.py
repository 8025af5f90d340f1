"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "reelpulse.plans.daily_run",
    "reelpulse.plans.niche_run",
    "reelpulse.plans.collection.jobs",
    "reelpulse.plans.csv_files.jobs",
    "reelpulse.plans.analysis.jobs",
    "reelpulse.plans.reports.jobs",
    "reelpulse.plans.archive.jobs",
    "reelpulse.plans.growth.jobs",
    "reelpulse.plans.words.jobs",
    "reelpulse.plans.searches.jobs",
    "reelpulse.plans.estimates.jobs",
    "reelpulse.plans.models.jobs",
    "reelpulse.streaming.jobs",
)
# Modules whose jobs read a landing folder or another job's output instead of the input tables.
FOLDER_JOB_MODULES = ()


def discover_jobs(
    modules: Sequence[str] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name. Each takes a session and a data folder."""
    return {
        name: job
        for module in modules
        for name, job in vars(import_module(module)).items()
        if inspect.isfunction(job)
        and job.__module__ == module
        and not name.startswith("_")
    }
