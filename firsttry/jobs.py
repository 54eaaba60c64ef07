"""Job registry."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from firsttry.plans import (
    comparison,
    deployment,
    effects,
    exploration,
    features,
    ingest,
    leakage,
    practice,
    predictions,
    quality,
    rate_checks,
    runs,
    sketches,
    submission,
    tuning,
    updates,
)
from firsttry.streaming import monitors, scoring

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    quality,
    exploration,
    sketches,
    practice,
    effects,
    features,
    rate_checks,
    leakage,
    updates,
    predictions,
    comparison,
    tuning,
    submission,
    deployment,
    runs,
    monitors,
    scoring,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def has_parameter(job: Job, parameter: str) -> bool:
    """Check whether a job accepts a parameter, such as ``output`` for jobs that write files."""
    return parameter in inspect.signature(job).parameters


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, if any. It reads views named after the tables."""
    package = job.__module__.rpartition(".")[0] or __package__
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
