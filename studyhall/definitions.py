"""Job discovery and loading of the reference SQL that defines each job's expected output."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

type Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a ``jobs`` module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(package: str, name: str) -> str:
    """Load the DuckDB query in ``<package>/sql/<name>.sql`` that tests compare the job against.

    ``${other}`` expands to ``other.sql`` in the same directory, and ``${package/other}`` to one in another package.
    """
    sql = (
        (files("studyhall") / package / "sql" / f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
    return re.sub(
        r"\$\{(?:(\w+)/)?(\w+)\}",
        lambda match: load_reference_sql(match[1] or package, match[2]),
        sql,
    )
