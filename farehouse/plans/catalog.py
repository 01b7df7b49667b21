"""Registry of jobs by name, and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from farehouse.plans import (
    analytics,
    audits,
    files,
    loading,
    predictions,
    releases,
    steps,
    streams,
    updates,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    files,
    updates,
    releases,
    audits,
    analytics,
    predictions,
    streams,
    steps,
)

_SQL_DIR = resources.files("farehouse.plans") / "sql"


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }


def build_sql_statement(query: str) -> str:
    """Prefix a DuckDB query with the shared relations it may reference."""
    return f"{(_SQL_DIR / '_shared.sql').read_text(encoding='utf-8')}\nSELECT * FROM (\n{query})"


def get_sql_statements() -> dict[str, str]:
    """Return the equivalent DuckDB statement over the input tables for each job that has a SQL file."""
    return {
        name: build_sql_statement(sql_file.read_text(encoding="utf-8"))
        for name in get_all_jobs()
        if (sql_file := _SQL_DIR / f"{name}.sql").is_file()
    }
