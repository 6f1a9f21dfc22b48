"""Look up predefined queries and their SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "preparation",
    "revenue",
    "customers",
    "payments",
    "quality",
    "files",
    "publishing",
    "incremental",
    "streams",
    "estimates",
    "models",
)

Query = Callable[..., DataFrame]

_STANDARD_RULES = "standard_rules"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: with (\w+))?\}\}")


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's queries keyed by name, in definition order."""
    module = import_module(f"{__package__}.{area}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of the query with default arguments.

    The SQL reads views named after the tables. It documents the query and verifies it independently
    of Spark. Returns None for estimates and models, which have no reference SQL.
    """
    return (
        read_statement(query.__name__) if query.__name__ in _find_sql_files() else None
    )


def read_statement(name: str, rules_name: str = _STANDARD_RULES) -> str:
    """Read `<name>.sql`, recursively expanding each `{{other}}` include from `<other>.sql`.

    Within `{{other with some_rules}}`, `<some_rules>.sql` overrides `standard_rules.sql`.
    """
    sql = (
        _find_sql_files()[rules_name if name == _STANDARD_RULES else name]
        .read_text("utf-8")
        .strip()
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: read_statement(match[1], match[2] or rules_name), sql
    )


@cache
def _find_sql_files() -> dict:
    root = resources.files(__package__)
    entries = (
        entry
        for folder in (root, *map(root.joinpath, AREAS))
        for entry in folder.iterdir()
    )
    sql_files = (entry for entry in entries if entry.name.endswith(".sql"))
    return {sql_file.name.removesuffix(".sql"): sql_file for sql_file in sql_files}
