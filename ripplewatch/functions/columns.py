"""Helpers for building columns from named SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Return an aliased column for each ``name="SQL"`` argument."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column for each ``name="SQL"`` argument."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def name_at(names: Sequence[str], index: str) -> str:
    """Return SQL that looks up the column name at zero-based ``index`` in ``names`` as a string."""
    return f"array({', '.join(map(repr, names))})[{index}]"
