"""Registry of jobs by name, with equivalent reference SQL where available."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "tierwatch.plans.scoring",
    "tierwatch.plans.reports",
    "tierwatch.plans.ingest",
    "tierwatch.plans.quality",
    "tierwatch.plans.exposure",
    "tierwatch.plans.changes",
    "tierwatch.plans.operations",
    "tierwatch.plans.network",
    "tierwatch.plans.learning",
    "tierwatch.streaming",
    "tierwatch.plans.steps",
)

_INCLUDE = re.compile(r"\{([a-z][\w ]*)\}")
_ARGUMENT = re.compile(r"\$(\d)")


def discover_jobs(package: str) -> dict[str, Job]:
    """Return the public functions of a package's `jobs` module, in definition order."""
    module = import_module(f"{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def jobs() -> dict[str, Job]:
    """Return all jobs. Each takes a session, data directory and options and returns a DataFrame."""
    return {
        name: job
        for package in PACKAGES
        for name, job in discover_jobs(package).items()
    }


def has_sql(name: str) -> bool:
    return name in _sql_files()


def render_sql(name: str, *args: str) -> str:
    """Render the DuckDB query that reproduces a job's default result from the input tables.

    In a SQL template, `{other}` includes the contents of `other.sql`, and `{other a b}` also
    substitutes `a` and `b` for its `$1` and `$2` placeholders.
    """
    sql = _ARGUMENT.sub(lambda match: args[int(match[1]) - 1], _sql_files()[name])
    return _INCLUDE.sub(lambda match: render_sql(*match[1].split()), sql).strip()


@cache
def _sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }
