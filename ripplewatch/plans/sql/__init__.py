"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries use whole-series windows, recursion and pairwise joins, which are readable but do not
scale. The tests run them on small data as an independent check of the Spark jobs.

Each file is named after the table it computes and references other files' results by name. Shared
steps live in ``steps``. A step prefixed with ``any_`` is a template for every series type:
requesting ``fleet_frames`` loads ``any_frames`` and replaces ``any_series`` with ``fleet_series``.
"""

import re
from functools import cache
from importlib.resources import files

_GENERIC_PREFIX = "any_"


@cache
def _read_sql_files(*folder: str) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for entry in files(__name__).joinpath(*folder).iterdir()
        if entry.name.endswith(".sql")
    }


def _get_sql_text(name: str) -> str | None:
    sql_by_name = _read_sql_files() | _read_sql_files("steps")
    series_type, _, step = name.partition("_")
    if name not in sql_by_name and _GENERIC_PREFIX + step in sql_by_name:
        return sql_by_name[_GENERIC_PREFIX + step].replace(
            _GENERIC_PREFIX, f"{series_type}_"
        )
    return sql_by_name.get(name)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(_read_sql_files())


def resolve_query_steps(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its transitive dependencies, in topological order."""
    sql_text, dependencies = _get_sql_text(name), {}
    for table in re.findall(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)", sql_text):
        if _get_sql_text(table):
            dependencies.update(resolve_query_steps(table))
    return {**dependencies, name: sql_text}


def build_query(name: str) -> str:
    """Build a self-contained query for ``name``, with each step as a materialized CTE."""
    ctes = (
        f"{table} AS MATERIALIZED (\n{sql_text})"
        for table, sql_text in resolve_query_steps(name).items()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
