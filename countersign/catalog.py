"""Discover jobs by name and load their reference SQL."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template
from types import ModuleType

from pyspark.sql import DataFrame

from countersign import plans, streaming

Job = Callable[..., DataFrame]

# Jobs that assign row numbers without a tie-breaker: job name -> (row number column, sort column).
UNRESOLVED_TIE_COLUMNS = {"signoff_report": ("view_id", "dsr_id")}

_JOB_PARAMETERS = ["spark", "source"]
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def jobs() -> dict[str, Job]:
    """Return all public functions in ``plans`` and ``streaming`` that take ``(spark, source)``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs_by_name |= get_module_jobs(import_module(module.name))
    return jobs_by_name


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {name: f for name, f in vars(module).items() if _is_job(f, module.__name__)}


def has_sql(name: str) -> bool:
    """Check whether a job has reference SQL. Jobs returning estimates or model scores have none."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the DuckDB query over the input tables that matches a job run with default parameters.

    The query is stored next to the job's code as ``<name>.sql``, where ``$other`` expands to
    ``other.sql`` as a subquery. Jobs never run it; tests use it as the reference implementation.
    """
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {key: f"(\n{load_sql(key)})" for key in template.get_identifiers()}
    return template.substitute(subqueries)


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == _JOB_PARAMETERS
    )
