"""Registry of this package's jobs, grouped by topic."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# The modules whose public functions are jobs.
TOPICS = (
    "points",
    "activity",
    "extremes",
    "movement",
    "summaries",
    "quality",
    "curation",
    "trips",
    "places",
    "spatial",
    "company",
    "estimates",
    "models",
    "loads",
    "streams",
)


def get_jobs(*topics: str) -> dict[str, Job]:
    """Return the jobs for the given topics (all topics by default), keyed by name."""
    modules = (
        importlib.import_module(f"wayfold.plans.{topic}") for topic in topics or TOPICS
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


def get_job_sql(job: Job) -> str | None:
    """Return a job's reference SQL query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
